"""Find documents that contain passages of a benchmark, even with some words replaced.

Spaced seeds look at a few words of a short span and skip the others: a mask such as
``1110101`` reads the words at its ones. Two texts that differ in a skipped word still give
the same seed. Documents and benchmark items are joined on the hashes of their seeds, and
around every hit the two texts are laid side by side and compared word by word. In scripts
written without spaces between words, every letter is a word of its own.

All of it is Spark SQL expressions. The benchmark's seeds are sent to every task in parts of
bounded size, so documents are neither shuffled nor collected, whatever they quote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.tables import read_table

MASKS = ("1110101", "1010111")
SPAN = len(MASKS[0])
# A passage counts if, of so many words in a row, at least this share is equal.
WINDOW_WORDS = 15
MIN_EQUAL = 0.8
# Letters of scripts written without spaces, and how many of them say about as much as one word:
# Chinese characters, Kana, Bopomofo and Yi; then the alphabets of Southeast Asia.
UNSPACED = {
    r"\x{3005}-\x{3007}\x{3041}-\x{312F}\x{31A0}-\x{31BF}\x{31F0}-\x{31FF}\x{3400}-\x{4DBF}\x{4E00}-\x{A48C}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{16FE0}-\x{18D8F}\x{1AFF0}-\x{1B2FF}\x{20000}-\x{3FFFF}": 2,
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{19DF}\x{1A20}-\x{1AAF}\x{1B00}-\x{1B7F}"
    r"\x{A980}-\x{A9FF}\x{AA60}-\x{AADF}": 4,
}
# Seeds sent to the tasks at once: a hash, an item's id, a place and a length each, about 50 bytes
# however long the item is. A larger benchmark takes several passes.
SEEDS_PER_PASS = 2_000_000


def words_of(text: Column) -> Column:
    """Letters and digits of each word in lower case; each letter of an unspaced script is a word."""
    apart = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"[{''.join(UNSPACED)}]", " $0 ")
    return F.split(apart, r"[^\p{L}\p{N}]+")


def window_of(words: Column) -> Column:
    """How many of an item's words say as much as ``WINDOW_WORDS`` words of a spaced script."""
    more = [
        F.size(F.filter(words, lambda w: w.rlike(f"^[{letters}]"))) * (worth - 1) for letters, worth in UNSPACED.items()
    ]
    return F.floor(WINDOW_WORDS * (1 + sum(more) / F.size(words))).cast("int")


def seeded(table: DataFrame) -> DataFrame:
    """One row for each place ``at`` and mask, with the hash ``seed`` of the words that the mask reads."""
    places = F.sequence(F.lit(0), F.size("words") - SPAN)
    read = [
        F.xxhash64(F.lit(number), *[F.get("words", F.col("at") + k) for k, bit in enumerate(mask) if bit == "1"])
        for number, mask in enumerate(MASKS)
    ]
    at = table.select("*", F.explode(F.when(F.size("words") >= SPAN, places)).alias("at"))
    return at.select("*", F.explode(F.array(*read)).alias("seed"))


def equal_share(ours: Column, theirs: Column, window: Column) -> Column:
    """Largest share of equal words in any ``window`` words of two word lists laid side by side."""
    equal = F.zip_with(ours, theirs, lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    width = F.least(F.size(theirs), window)
    windows = F.transform(
        F.sequence(F.lit(1), F.size(theirs) - width + 1),
        lambda i: F.aggregate(F.slice(equal, i, width), F.lit(0), lambda total, x: total + x),
    )
    return F.array_max(windows) / width


def find_contamination(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item that share a passage: (doc_id, item_id, equal_share).

    A passage is ``WINDOW_WORDS`` words, or a whole shorter item, of which at least
    ``MIN_EQUAL`` are the same in the same order; case and punctuation do not count.
    Where each letter is a word, a passage has two (Chinese, Japanese) or four times
    (Thai and its neighbours) as many, so that a common name or phrase is none.
    Items of fewer than ``SPAN`` words are no evidence of copying and never match, nor do
    null texts. Rows without an id are left out.
    """
    items = (
        benchmark.where("item_id IS NOT NULL")
        .select("item_id", F.filter(words_of(F.col("text")), lambda w: w != "").alias("words"))
        .where(F.size("words") >= SPAN)
        .distinct()
        .withColumn("window", window_of(F.col("words")))
    )
    # Items may share an id, so they are known by their words' hash as well.
    items = items.withColumn("item", F.xxhash64("words"))
    seeds = seeded(items).select("seed", "item_id", "item", F.size("words").alias("length"), F.col("at").alias("item_at"))
    passes = max(1, -(-seeds.count() // SEEDS_PER_PASS))
    places = seeded(
        documents.where("doc_id IS NOT NULL").select("doc_id", words_of(F.col(text_column)).alias("words"))
    )

    def hits(part: int) -> DataFrame:
        own = seeds.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part)
        # The item begins so many words into the document; before the first word there is nothing to compare.
        start = F.col("at") - F.col("item_at")
        beside = F.concat(
            F.array_repeat(F.lit(""), F.greatest(-start, F.lit(0))),
            F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0))),
        )
        return places.join(F.broadcast(own), "seed").select(
            "doc_id", "item_id", "item", start.alias("start"), beside.alias("beside")
        )

    found = reduce(DataFrame.unionByName, [hits(part) for part in range(passes)])
    return (
        found.dropDuplicates(["doc_id", "item_id", "item", "start", "beside"])
        .join(items, ["item_id", "item"])
        .withColumn("equal_share", equal_share(F.col("beside"), F.col("words"), F.col("window")))
        .where(F.col("equal_share") >= MIN_EQUAL)
        .groupBy("doc_id", "item_id")
        .agg(F.max("equal_share").alias("equal_share"))
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark; columns stay as they are.

    Each text is judged by itself, also where ids repeat or are missing."""
    own = F.struct("doc_id", F.xxhash64("text"))
    found = find_contamination(documents.select(own.alias("doc_id"), "text"), benchmark)
    named = documents.withColumn("_own", own)
    return named.join(found.select(F.col("doc_id").alias("_own")), "_own", "left_anti").select(documents.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items they contain."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
