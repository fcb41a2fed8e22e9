"""Pack documents of like length into training batches with the least padding.

Documents are cut into segments of at most ``MAX_LENGTH`` tokens. From the histogram of all
segment lengths, dynamic programming finds the bucket lengths that need the least padding in
total. Within a bucket, every segment is padded to the bucket's length, and as many segments
form a batch as fit its token budget. Packed documents carry their token ids, ready to train on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.llm.tokens import END_OF_TEXT, shared_encoder, tokenizer_file
from tickflow.sources.tables import read_table

MAX_LENGTH = 2_048
BUCKETS = 8
BATCH_TOKENS = 65_536
# Segments that one task puts into batches; fuller buckets are shared out.
SEGMENTS_PER_TASK = 16_000
# Ids in one batch of rows on their way from Python to Spark; a longer document is a batch of its own.
IDS_PER_BATCH = 2_000_000


def best_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The bucket lengths, at most ``buckets``, that need the least padding; ``lengths`` ascend."""
    if not len(lengths):
        return []
    number = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)]).astype(np.float64)
    # padding[i, j]: lengths i to j - 1 share a bucket, padded to the largest of them.
    tops = np.concatenate([[0], lengths]).astype(np.float64)
    padding = tops * (number - number[:, None]) - (tokens - tokens[:, None])
    padding[np.tril_indices(len(tops))] = np.inf
    least, cuts = padding[0], []
    least[0] = 0
    for _ in range(1, min(buckets, len(lengths))):
        total = least[:, None] + padding
        cuts.append(total.argmin(axis=0))
        least = total.min(axis=0)
        least[0] = 0
    at, chosen = len(lengths), []
    for cut in reversed(cuts):
        chosen.append(at)
        at = int(cut[at])
        if not at:
            break
    if at:
        chosen.append(at)
    return sorted(int(lengths[i - 1]) for i in chosen)


def pack(
    spark: SparkSession,
    lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Assign every token of ``lengths`` (``doc_id``, ``tokens``) to a place in a batch.

    Returns the columns of ``place_segments``. Documents with a null length or without tokens
    have nothing to pack and no row. Rows that repeat an id are packed like any other.
    """
    segments = lengths.where("tokens > 0").select(
        "doc_id", "tokens", F.explode(F.sequence(F.lit(0), F.expr(f"int((tokens - 1) div {max_length})"))).alias("segment")
    )
    start = F.col("segment").cast("long") * max_length
    segments = segments.withColumn("start", start).select(
        "doc_id", "segment", "start", F.least(F.col("tokens") - F.col("start"), F.lit(max_length)).cast("int").alias("length")
    )
    return place_segments(segments, buckets, batch_tokens)


def place_segments(segments: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Give every segment a place in a batch.

    Takes and returns one row per segment: ``doc_id``, ``segment`` (from 0), ``start`` and ``length``
    in the document's tokens, and any columns besides; adds ``bucket_length``, ``batch`` and ``slot``
    (from 0).
    """
    # One row for each length up to the largest allowed.
    histogram = segments.groupBy("length").count().orderBy("length").collect()
    sizes, counts = (np.array([r[i] for r in histogram], np.int64) for i in (0, 1))
    tops = best_buckets(sizes, counts, buckets)
    if not tops:
        return segments.select(
            "*", F.lit(0).alias("bucket_length"), F.lit("").alias("batch"), F.lit(0).alias("slot")
        )

    bucket = F.array_min(F.filter(F.lit(tops), lambda top: top >= F.col("length")))
    held = {top: int(counts[(sizes <= top) & (sizes > below)].sum()) for below, top in zip([0, *tops], tops)}
    shares = F.create_map(*[F.lit(x) for top, n in held.items() for x in (top, -(-n // SEGMENTS_PER_TASK))])
    share = F.pmod(F.xxhash64("doc_id", "segment"), shares[F.col("bucket_length")])
    place = F.row_number().over(Window.partitionBy("bucket_length", "share").orderBy("doc_id", "segment", "length")) - 1
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    return (
        segments.withColumn("bucket_length", bucket)
        .withColumn("share", share)
        .withColumn("place", place)
        .withColumn("batch", F.concat_ws("-", "bucket_length", "share", F.floor(F.col("place") / per_batch)))
        .withColumn("slot", (F.col("place") % per_batch).cast("int"))
        .drop("share", "place")
    )


def segment_rows(doc_ids: list[int | None], documents: list[np.ndarray], max_length: int) -> pa.RecordBatch:
    """Documents, as arrays of ids, cut into rows of at most ``max_length`` ids."""
    sizes = np.array([len(ids) for ids in documents])
    pieces = -(-sizes // max_length)
    owner = np.repeat(np.arange(len(documents)), pieces)
    segment = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    length = np.minimum(sizes[owner] - segment * max_length, max_length)
    ids = np.concatenate(documents)
    bounds = ids.itemsize * np.concatenate([[0], np.cumsum(length)])
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)]
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()).take(pa.array(owner)),
        "segment": pa.array(segment, pa.int32()),
        "start": pa.array(segment * max_length, pa.int64()),
        "length": pa.array(length, pa.int32()),
        "ids": pa.Array.from_buffers(pa.binary(), len(owner), buffers),
    }
    return pa.RecordBatch.from_pydict(columns)


def pack_documents(
    spark: SparkSession, documents: DataFrame, tokenizer_path: str | None = None, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Pack whole documents, each followed by an end-of-text token; a null text has only that token.

    Returns the columns of ``place_segments`` and ``ids``, the segment's token ids as little-endian
    numbers: of 16 bits if all ids of the tokenizer fit them, else of 32. Rows that repeat an id are packed like any other."""
    vocabulary = tokenizer_file(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        width = "<u2" if len(encoder.begins_word) <= 1 << 16 else "<u4"
        for batch in batches:
            doc_ids, encoded, waiting = [], [], 0
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(batch.column("text"))):
                if encoded and waiting + len(ids) > IDS_PER_BATCH:
                    yield segment_rows(doc_ids, encoded, max_length)
                    doc_ids, encoded, waiting = [], [], 0
                doc_ids.append(doc_id)
                encoded.append(np.append(ids, np.uint32(END_OF_TEXT)).astype(width))
                waiting += len(ids)
            if encoded:
                yield segment_rows(doc_ids, encoded, max_length)

    folder = new_work_dir(spark, "segments")
    rows = documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, segment int, start long, length int, ids binary"
    )
    rows.write.parquet(folder)
    return place_segments(spark.read.parquet(folder))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches over all documents."""
    return pack_documents(spark, read_table(spark, data_dir, "documents"))
