"""Language of a text, by asking one Bloom filter which languages know its letter sequences.

The filter is bit-sliced: each slot holds a mask with one bit per language, in as many
64-bit words as the number of languages needs, so looking up a sequence of four letters
returns every language that uses it, in one go. The bits are counted per language over the
whole text, the hits that chance alone would give are taken off, and the language that
knows the largest share of the text's sequences is chosen.

A sequence belongs to a language if it makes up at least ``MIN_SHARE`` of the sequences of
that language's texts. This bounds the model: no language can have more than
1 / MIN_SHARE sequences. A sequence that is far rarer in one language than in another
mostly got there by quotation and does not count for it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.llm.splits import held_out
from tickflow.sources.tables import read_table

UNKNOWN = "und"
GRAM = 4
MIN_SHARE = 1e-5
MIN_SHARE_OF_LARGEST = 0.1
# Languages in one word of a mask.
WORD_BITS = 64
# At most about so many documents of each language are learned from.
DOCS_PER_LANGUAGE = 10_000
# Slots for each stored sequence, and how many of them one sequence marks.
SLOTS_PER_GRAM = 12
PROBES = 3
# Long texts are read in windows of so many characters, which bounds the memory of a task.
WINDOW = 1 << 20

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def grams(text: str) -> Iterator[np.ndarray]:
    """Mixed 64-bit codes of all letter sequences of a text; a run of other characters reads as one space."""
    for start in range(0, max(len(text), 1), WINDOW):
        letters = " " + _NOT_LETTERS.sub(" ", text[start : start + WINDOW + GRAM - 1].lower()) + " "
        points = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        if len(points) < GRAM:
            continue
        codes = points[: len(points) - GRAM + 1].copy()
        for k in range(1, GRAM):
            codes *= np.uint64(0x100000001B3)
            codes += points[k : len(points) - GRAM + 1 + k]
        codes *= np.uint64(0x9E3779B97F4A7C15)
        codes ^= codes >> np.uint64(29)
        yield codes


@dataclass(frozen=True)
class LanguageFilter:
    """``masks`` has one row of slots for every ``WORD_BITS`` languages."""

    languages: list[str]
    masks: np.ndarray
    false_hits: np.ndarray

    @staticmethod
    def build(languages: list[str], codes: dict[str, np.ndarray]) -> LanguageFilter:
        """A filter over each language's sequences; ``languages`` come in falling order of frequency."""
        most = max((len(c) for c in codes.values()), default=0)
        masks = np.zeros((-(-len(languages) // WORD_BITS), max(64, most * SLOTS_PER_GRAM)), np.uint64)
        filled = np.zeros(len(languages))
        for number, language in enumerate(languages):
            word, bit = masks[number // WORD_BITS], np.uint64(1 << number % WORD_BITS)
            for slots in probes(codes.get(language, np.empty(0, np.uint64)), len(word)):
                word[slots] |= bit
            filled[number] = np.count_nonzero(word & bit) / len(word)
        return LanguageFilter(languages, masks, filled**PROBES)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the winner's share of all languages' corrected hits."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        hits, total = np.zeros(len(self.languages)), 0
        for codes in grams(text):
            first, *others = probes(codes, self.masks.shape[1])
            for start, word in zip(range(0, len(hits), WORD_BITS), self.masks):
                known = word[first]
                for slots in others:
                    known &= word[slots]
                own = hits[start : start + WORD_BITS]
                own += [np.count_nonzero(known & np.uint64(1 << b)) for b in range(len(own))]
            total += len(codes)
        corrected = np.maximum((hits - total * self.false_hits) / (1 - self.false_hits + 1e-9), 0)
        best = int(corrected.argmax())
        return self.languages[best], float(corrected[best] / corrected.sum()) if corrected[best] > 0 else 0.0


def probes(codes: np.ndarray, slots: int) -> list[np.ndarray]:
    low, high = codes & np.uint64(0xFFFFFFFF), codes >> np.uint64(32)
    return [((low + np.uint64(k) * high) % np.uint64(slots)).astype(np.int64) for k in range(PROBES)]


def learn(spark: SparkSession, labelled: DataFrame) -> LanguageFilter:
    """Learn a filter for every ``lang`` from a bounded sample of its texts (by hash of ``doc_id``)."""
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not sizes:
        return LanguageFilter.build([], {})
    shares = F.create_map(
        *[x for r in sizes for x in (F.lit(r["lang"]), F.lit(min(1.0, DOCS_PER_LANGUAGE / r["count"])))]
    )
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(spread < F.coalesce(shares[F.col("lang")], F.lit(0.0))).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                found.setdefault(lang.as_py(), []).extend(grams(text.as_py()))
            for lang, codes in found.items():
                values, times = np.unique(np.concatenate(codes), return_counts=True) if codes else ([], [])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(values), pa.string()),
                        pa.array(np.asarray(values, np.uint64).view(np.int64)),
                        pa.array(np.asarray(times, np.int64)),
                    ],
                    names=["lang", "code", "times"],
                )

    folder = new_work_dir(spark, "language-grams")
    counted = sample.mapInArrow(count, "lang string, code long, times long")
    counted.groupBy("lang", "code").agg(F.sum("times").alias("times")).write.parquet(folder)
    counted = spark.read.parquet(folder)
    totals = counted.groupBy("lang").agg(F.sum("times").alias("total"))
    largest = F.max("share").over(Window.partitionBy("code"))
    kept = (
        counted.join(totals, "lang")
        .withColumn("share", F.col("times") / F.col("total"))
        .where((F.col("share") >= MIN_SHARE) & (F.col("times") > 1))
        .withColumn("largest", largest)
        .where(F.col("share") >= F.col("largest") * MIN_SHARE_OF_LARGEST)
        .select("lang", "code")
        .toPandas()
    )
    codes = {lang: group["code"].to_numpy(np.int64).view(np.uint64) for lang, group in kept.groupby("lang")}
    return LanguageFilter.build([r["lang"] for r in sizes], codes)


def identify(documents: DataFrame, model: LanguageFilter, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from the whole text alone.

    A null text or one without any letter is ``und`` with score 0. A text with letters
    but no known sequence gets the most frequent language with score 0. Columns of those
    two names in the input are replaced.
    """

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            names=["lang_pred", "score"],
        )

    kept = [c for c in documents.columns if c == text_column or c not in ("lang_pred", "score")]
    return (
        documents.select(*kept, predict(F.col(text_column)).alias("_found"))
        .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")})
        .drop("_found")
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the rows that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = learn(spark, documents.where(~held_out()))
    texts = documents.select("doc_id", held_out().alias("held_out"), "text")
    return identify(texts, model).select("doc_id", "held_out", "lang_pred", "score")
