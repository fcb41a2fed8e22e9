"""Token files, packing and the corpus pipeline: exact round trips and comparisons with brute force."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tickflow.config import new_work_dir
from tickflow.llm import packing, token_store, tokens

TEXTS = ["", None, "  a  b\n\n \n c  ", "a <|endoftext|> b", "é\n  def  x():\n    return  1\n", " x", "x ", "a\nb c\td", "字 " * 9000]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_buffer(tokens.tokenizer_file())


@pytest.mark.parametrize("remembered", [tokens.REMEMBERED_CHARS, 200])
def test_encoding_by_words_equals_encoding_whole_texts(plain, monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_CHARS", remembered)
    monkeypatch.setattr(tokens, "STEP_BYTES", 50 * remembered)
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice(" \n\tab1!'é\x1c\xa0 s") for _ in range(rng.randrange(30))) for _ in range(5000)]
    for text, ids in zip(texts, tokens.Encoder(tokens.tokenizer_file()).encode_all(pa.array(texts)), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_every_white_space_after_a_space_or_line_break_is_kept(plain):
    blanks = [c for c in map(chr, range(0x3100)) if c.isspace()]
    texts = [f"one{gap}{blank}{end}" for gap in " \n" for blank in ["", *blanks] for end in ("", "two", ", \n")]
    for text, ids in zip(texts, tokens.Encoder(tokens.tokenizer_file()).encode_all(pa.array(texts)), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("count", [1, 5, 4096])
@pytest.mark.parametrize("above", [1, 2, 300, 50_257, 2**32 - 1])
def test_blocks_unpack_to_what_was_packed(count, above):
    ids = np.random.default_rng(above).integers(0, above, count).astype(np.uint32)
    ids[0] = above
    assert (token_store.unpack_block(token_store.pack_block(ids.copy())) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, plain):
    rows = [(i * 3 - 5, TEXTS[i % len(TEXTS)]) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    folder = new_work_dir(spark, "test-tokens")
    token_store.write_token_files(documents, f"{folder}/files", tokens.tokenizer_file()).write.parquet(f"{folder}/list")
    read = token_store.read_token_files(spark.read.parquet(f"{folder}/list"), f"{folder}/files").collect()
    at = 0
    for (doc_id, text), r in zip(rows, sorted(read, key=lambda r: r["doc_id"]), strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, tokens.END_OF_TEXT], "<u4")
        assert (r["doc_id"], r["start"], r["n_tokens"], zlib.crc32(r["ids"])) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    nothing = token_store.write_token_files(documents.limit(0), f"{folder}/none", tokens.tokenizer_file())
    assert nothing.count() == 0


def test_buckets_need_the_least_padding():
    rng = np.random.default_rng(3)
    for _ in range(100):
        n, most = int(rng.integers(1, 8)), int(rng.integers(1, 5))
        lengths, counts = np.sort(rng.choice(np.arange(1, 30), n, False)), rng.integers(1, 9, n)
        padding = lambda tops: sum(c * (min(t for t in tops if t >= x) - x) for x, c in zip(lengths, counts))
        choices = (c for k in range(min(most, n)) for c in itertools.combinations(lengths[:-1], k))
        found = packing.best_buckets(lengths, counts, most)
        assert len(found) <= most and padding(found) == min(padding((*c, lengths[-1])) for c in choices)


def test_every_token_is_packed_once_and_batches_keep_their_budget(spark, monkeypatch):
    monkeypatch.setattr(packing, "SEGMENTS_PER_TASK", 20)
    lengths = [(i, (i * 37) % 90) for i in range(150)] + [(900, 1000), (901, None), (3, 21)]
    packed = packing.pack(spark, spark.createDataFrame(lengths, "doc_id long, tokens long"), 64, 3, 256).toPandas()
    assert packed["length"].sum() == sum(n or 0 for _, n in lengths)
    assert (packed["length"] <= packed["bucket_length"]).all() and packed["bucket_length"].nunique() <= 3
    assert packed.groupby("batch")["bucket_length"].sum().max() <= 256
    assert not packed.duplicated(["batch", "slot"]).any()
    long = packed[packed["doc_id"] == 900].sort_values("start")
    assert long["start"].tolist() == list(range(0, 1000, 64)) and long["length"].sum() == 1000
    assert packing.pack(spark, spark.createDataFrame([], "doc_id long, tokens long")).count() == 0


def test_packed_documents_hold_all_token_ids(spark, plain, monkeypatch):
    monkeypatch.setattr(packing, "IDS_PER_BATCH", 500)
    rows = [(i, text) for i, text in enumerate([*TEXTS, "many words " * 50_000])] + [(None, "no id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(1))
    packed = packing.pack_documents(spark, documents, max_length=100).toPandas().sort_values("start")
    assert (packed["ids"].map(len) == 2 * packed["length"]).all() and packed["length"].max() == 100
    for doc_id, text in rows:
        own = packed[packed["doc_id"].isna() if doc_id is None else packed["doc_id"] == doc_id]
        ids = np.frombuffer(b"".join(own["ids"]), "<u2").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, tokens.END_OF_TEXT]
    assert packing.pack_documents(spark, documents.limit(0)).count() == 0
    wide = packing.segment_rows([1], [np.array([70_000, 1, 2], "<u4")], 2).to_pydict()
    assert np.frombuffer(b"".join(wide["ids"]), "<u4").tolist() == [70_000, 1, 2] and wide["start"] == [0, 2]


def test_the_pipeline_keeps_clean_documents_to_the_end(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        folder = new_work_dir(spark, f"test-{name}")
        stage(spark, docs, small_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if name != "packing":
            assert docs.columns == columns
            kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.6 * kept[0]
    assert docs.select("doc_id").distinct().count() == kept[-1]
