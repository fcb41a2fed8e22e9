"""Binary token files in patched frame-of-reference blocks, written and read by Spark tasks.

A file holds the ids of many documents one after another, in blocks of ``BLOCK`` ids. Of each
block the smallest id is subtracted, the rest is packed at a width that fits most of the
values, and the few that need more bits follow as exceptions. Layout, little-endian:

* for each block: smallest id (u4), number of ids (u4), number of exceptions (u4), width in
  bits (u4), the packed values, the exceptions' places (u4 each) and values (u4 each);
* id (i8) and number of tokens (i8) of each document, then the offset (i8) of each block;
* at the very end the numbers of documents and blocks (i8 each) and eight bytes ``PFORTOK1``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.config import new_work_dir, qualified
from tickflow.llm.tokens import END_OF_TEXT, shared_encoder, tokenizer_file
from tickflow.sources.tables import read_table

MAGIC = b"PFORTOK1"
BLOCK = 4_096
# Share of a block's values that the packed width has to fit.
FITTING = 0.95
# Ids sent back to Spark at a time, which bounds the memory of a reading task.
IDS_PER_BATCH = 1_000_000

MANIFEST = "first_id long, file string, documents long, tokens long"


def pack_block(ids: np.ndarray) -> bytes:
    least = ids.min()
    values = ids - least
    width = int(np.partition(values, int(FITTING * (len(values) - 1)))[int(FITTING * (len(values) - 1))]).bit_length()
    places = np.flatnonzero(values >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    exceptions = values[places]
    values[places] = 0
    lane = 16 if width <= 16 else 32
    bits = np.unpackbits(values.astype(f"<u{lane // 8}").view(np.uint8), bitorder="little")
    bits = bits.reshape(-1, lane)[:, :width]
    head = np.array([least, len(ids), len(places), width], "<u4")
    packed = np.packbits(bits, bitorder="little") if width else np.empty(0, np.uint8)
    return b"".join([head.tobytes(), packed.tobytes(), places.astype("<u4").tobytes(), exceptions.tobytes()])


def unpack_block(data: bytes) -> np.ndarray:
    least, count, exceptions, width = np.frombuffer(data, "<u4", 4).tolist()
    size, lane = -(-count * width // 8), 16 if width <= 16 else 32
    values = np.zeros((count, lane), np.uint8)
    if width:
        packed = np.frombuffer(data, np.uint8, size, 16)
        values[:, :width] = np.unpackbits(packed, bitorder="little", count=count * width).reshape(count, width)
    ids = np.packbits(values, bitorder="little").view(f"<u{lane // 8}").astype(np.uint32)
    places, patches = np.frombuffer(data, "<u4", 2 * exceptions, 16 + size).reshape(2, -1)
    ids[places] = patches
    return ids + np.uint32(least)


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder in a store that all tasks share."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(uri)


def write_token_files(documents: DataFrame, folder: str, vocabulary: bytes, end: int = END_OF_TEXT) -> DataFrame:
    """Encode ``text`` of all documents, add the id ``end`` to each, and write them in order of ``doc_id``.

    Returns one row per file (the columns of ``MANIFEST``). Evaluate it once, by writing it:
    a task that is run again writes a file of its own, and only the row that is kept counts.
    A null text is empty. Rows without an id come first; rows that repeat an id are ordered by text.
    """
    folder = qualified(documents.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, target, out = shared_encoder(vocabulary), None, None
        ids, lengths, offsets, waiting, waiting_size = [], [], [], [], 0

        def flush(final: bool) -> None:
            nonlocal waiting, waiting_size
            stream = np.concatenate(waiting) if waiting else np.empty(0, np.uint32)
            whole = len(stream) if final else len(stream) // BLOCK * BLOCK
            for at in range(0, whole, BLOCK):
                offsets.append(out.tell())
                out.write(pack_block(stream[at : min(at + BLOCK, whole)]))
            waiting, waiting_size = [stream[whole:]], len(stream) - whole

        for batch in batches:
            for doc_id, encoded in zip(batch.column("doc_id"), encoder.encode_all(batch.column("text"))):
                if out is None:
                    system, path = store(folder)
                    system.create_dir(path, recursive=True)
                    target = f"{path}/{uuid.uuid4().hex}.tokens"
                    out = system.open_output_stream(target)
                tokens = np.append(encoded, np.uint32(end))
                ids.append(doc_id.as_py())
                lengths.append(len(tokens))
                waiting.append(tokens)
                waiting_size += len(tokens)
                if waiting_size >= 64 * BLOCK:
                    flush(final=False)
        if out is None:
            return
        flush(final=True)
        known = [-1 if i is None else i for i in ids]
        for numbers in (known, lengths, offsets, [len(ids), len(offsets)]):
            out.write(np.array(numbers, "<i8").tobytes())
        out.write(MAGIC)
        out.close()
        yield pa.RecordBatch.from_pylist(
            [{"first_id": ids[0], "file": target.rpartition("/")[2], "documents": len(ids), "tokens": sum(lengths)}],
            schema=pa.schema(
                [("first_id", pa.int64()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]
            ),
        )

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, MANIFEST)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """All documents of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian 32-bit numbers)."""
    folder = qualified(manifest.sparkSession, folder)
    files = manifest.withColumn(
        "start",
        # One row per file: few enough for one task.
        F.sum("tokens").over(Window.orderBy(F.asc_nulls_first("first_id")).rowsBetween(Window.unboundedPreceding, -1)),
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = store(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(f"{path}/{row['file']}") as file:
                size = file.size()
                documents, blocks = np.frombuffer(file.read_at(16, size - 24), "<i8").tolist()
                if file.read_at(8, size - 8) != MAGIC:
                    raise ValueError(f"{row['file']} is no token file")
                index_at = size - 24 - 8 * (2 * documents + blocks)
                index = np.frombuffer(file.read_at(size - 24 - index_at, index_at), "<i8")
                ids, lengths, offsets = np.split(index, [documents, 2 * documents])
                stops = np.append(offsets[1:], index_at)
                starts = (row["start"] or 0) + np.cumsum(lengths) - lengths
                left, block, at = np.empty(0, np.uint32), 0, 0
                while at < documents:
                    upto = max(at + 1, int(np.searchsorted(np.cumsum(lengths[at:]), IDS_PER_BATCH)) + at)
                    wanted, pieces, have = int(lengths[at:upto].sum()), [left], len(left)
                    while have < wanted:
                        pieces.append(unpack_block(file.read_at(int(stops[block] - offsets[block]), int(offsets[block]))))
                        have += len(pieces[-1])
                        block += 1
                    stream = np.concatenate(pieces)
                    left = stream[wanted:].copy()
                    bounds = np.concatenate([[0], np.cumsum(lengths[at:upto])]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[at:upto]),
                            pa.array(starts[at:upto]),
                            pa.array(lengths[at:upto]),
                            pa.Array.from_buffers(
                                pa.binary(), upto - at, [None, pa.py_buffer(4 * bounds), pa.py_buffer(stream)]
                            ),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )
                    at = upto

    return files.repartition(max(1, manifest.count()), "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token files of all documents and return what they hold: each document's place,
    number of tokens and a checksum of its ids."""
    folder = new_work_dir(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(documents, f"{folder}/files", tokenizer_file(tokenizer_path)).write.parquet(f"{folder}/manifest")
    tokens = read_token_files(spark.read.schema(MANIFEST).parquet(f"{folder}/manifest"), f"{folder}/files")
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
