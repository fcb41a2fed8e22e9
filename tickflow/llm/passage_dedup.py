"""Remove passages that an earlier document already has, by content-defined chunks.

A gear rolling hash runs over the bytes of a text. A chunk ends after each word at which
this hash is smaller than at the words around it. These places depend on the nearby text
alone, so a passage is cut the same way wherever it stands, and an insertion only moves the
cuts next to it. Chunks are compared by digest over the whole corpus: the document with the
smallest id keeps a chunk, and the others lose it if it belongs to a long enough passage.

In scripts written without spaces every letter is a word of its own, though one that says less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.sources.tables import read_table

# A cut has the smallest hash among so many words on either side: chunks have about nine words.
NEIGHBOURS = 4
# Doublings of the gear hash: it covers the last 2**3 bytes.
DOUBLINGS = 3
# Words that whole repeated chunks in a row must have. A passage loses up to a chunk at either
# end, where the text around it differs, so this is well below the 50 words meant to be caught.
MIN_REPEATED_WORDS = 20
# Seeds of the digests, which keep those of whole texts apart from those of chunks.
CHUNK_SEED, TEXT_SEED = 0, 1


def lone_letters(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and length of each letter of a script without spaces, in UTF-8.

    These are the blocks of Thai, Lao, Myanmar and Khmer, then Kana, Chinese characters and their supplements.
    """
    after = np.append(values[1:], 0).astype(np.uint8)
    southeast = ((values == 0xE0) & (after >= 0xB8) & (after <= 0xBB)) | (
        (values == 0xE1) & np.isin(after, [0x80, 0x81, 0x82, 0x9E, 0x9F])
    )
    at = np.flatnonzero(southeast | ((values >= 0xE3) & (values <= 0xE9)) | ((values == 0xF0) & (after >= 0xA0)))
    return at, np.where(values[at] == 0xF0, 4, 3)


def gear_table() -> np.ndarray:
    """One well-mixed 32-bit number for each byte value."""
    mixed = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(32)).astype(np.uint32)


def chunk(data: bytes, gear: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offsets at which chunks start and end, and how many words they are worth."""
    values = np.frombuffer(data, np.uint8)
    blank = np.concatenate([[True], (values == 32) | ((values >= 9) & (values <= 13)), [True]])
    begins = np.append(blank[:-2] & ~blank[1:-1], False)
    worth = np.ones(len(begins))
    if len(data) and values.max() >= 0xE0:
        at, size = lone_letters(values)
        begins[at + size] |= ~blank[1:][at + size]
        begins[at] = True
        # Two Chinese or Japanese letters, or four of the others, say about as much as a word.
        worth[at] = np.where(values[at] >= 0xE3, 0.5, 0.25)
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(~blank[1:-1] & (blank[2:] | begins[1:])) + 1
    if not len(starts):
        return starts, ends, starts
    rolling = gear[values]
    for doubling in range(DOUBLINGS):
        reach = 1 << doubling
        rolling[reach:] += rolling[:-reach] << np.uint32(reach)
    at = rolling[ends - 1] * np.uint32(0x9E3779B1)
    cut = np.ones(len(at), bool)
    for k in range(1, min(NEIGHBOURS + 1, len(at))):
        cut[k:] &= at[k:] < at[:-k]
        cut[:-k] &= at[:-k] <= at[k:]
    cut[-1] = True
    last = np.flatnonzero(cut)
    first = np.concatenate([[0], last[:-1] + 1])
    return starts[first], ends[last], np.add.reduceat(worth[starts], first)


def digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    found = (xxhash.xxh3_64_intdigest(data[a:b], CHUNK_SEED) for a, b in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(found, np.uint64, len(starts)).view(np.int64)


def whole_digest(data: bytes) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(data, TEXT_SEED)], np.uint64).view(np.int64)


def without_repeats(text: str, known: np.ndarray, gear: np.ndarray, min_words: int) -> str:
    """The text without runs of known chunks that together are worth at least ``min_words`` words."""
    data = text.encode("utf-8", "replace")
    if whole_digest(data)[0] in known:
        return ""
    starts, ends, words = chunk(data, gear)
    repeated = np.concatenate([[False], np.isin(digests(data, starts, ends), known), [False]])
    edges = np.flatnonzero(repeated[1:] != repeated[:-1]).reshape(-1, 2)
    upto = np.concatenate([[0], np.cumsum(words)])
    after = np.concatenate([starts, [len(data)]])
    kept, at = [], 0
    for first, end in edges.tolist():
        if upto[end] - upto[first] >= min_words:
            kept.append(data[at : starts[first]])
            at = after[end]
    return b"".join([*kept, data[at:]]).decode("utf-8", "replace") if at else text


def remove_repeated_passages(
    spark: SparkSession, documents: DataFrame, text_column: str = "text", min_words: int = MIN_REPEATED_WORDS
) -> DataFrame:
    """Every document, its text without the passages that a document with a smaller id has.

    Repeats within one document stay, as do rows without an id or text, and passages that rows of
    one id share. A text that repeats another as a whole becomes empty, however short it is.
    Columns stay as they are.
    """
    gear = gear_table()

    def list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = []
                for text in part.column("text"):
                    data = text.as_py().encode("utf-8", "replace")
                    chunks = digests(data, *chunk(data, gear)[:2])
                    found.append(np.unique(np.concatenate([chunks, whole_digest(data)[: len(chunks)]])))
                ids = np.repeat(part.column("doc_id").to_numpy(), [len(x) for x in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)), pa.array(ids)], names=["digest", "doc_id"]
                )

    folder = new_work_dir(spark, "chunks")
    texts = documents.select("doc_id", F.col(text_column).alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    texts.mapInArrow(list_chunks, "digest long, doc_id long").write.parquet(folder)
    chunks = spark.read.parquet(folder)
    folder = new_work_dir(spark, "chunk-owners")
    (
        chunks.groupBy("digest")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .where("last > owner")
        .select("digest", "owner")
        .write.parquet(folder)
    )
    # Both sides come from tables, so adaptive execution can split a chunk that very many documents have.
    known = (
        chunks.join(spark.read.parquet(folder), "digest")
        .where("doc_id > owner")
        .groupBy("doc_id")
        .agg(F.collect_list("digest").alias("digests"))
        .select(F.col("doc_id").alias("_of"), F.col("digests").alias("_known"))
    )

    @F.arrow_udf("string")
    def clean(texts: pa.Array, known: pa.Array) -> pa.Array:
        cleaned = []
        for text, digests_known in zip(texts, known):
            text = text.as_py()
            if text is not None and digests_known.is_valid:
                text = without_repeats(text, digests_known.values.to_numpy(), gear, min_words)
            cleaned.append(text)
        return pa.array(cleaned, pa.string())

    # The input may have any other column names, so its columns travel as one.
    rows = documents.select(F.struct("*").alias("_row")).join(known, F.col("_row.doc_id") == F.col("_of"), "left")
    cleaned = clean(F.col(f"_row.{text_column}"), F.col("_known"))
    return rows.select(*[cleaned.alias(c) if c == text_column else F.col(f"_row.`{c}`") for c in documents.columns])


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of earlier ones, with their lengths after and before."""
    documents = read_table(spark, data_dir, "documents")
    measured = documents.withColumn("n_chars_before", F.length("text").cast("long"))
    return remove_repeated_passages(spark, measured).withColumn("n_chars", F.length("text").cast("long"))
