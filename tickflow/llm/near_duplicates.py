"""Near-duplicate documents by SimHash fingerprints, compared in BK-trees.

Two documents are linked if their 64-bit fingerprints differ in at most ``RADIUS``
bits. Fingerprints that close agree in at least one of ``RADIUS + 1`` bit ranges, so
they are dealt into shards by the value of each range and compared only there. Each
shard is a BK-tree: a node's children are keyed by their Hamming distance to it, and a
search follows only the edges that can still lead to something within the radius.

A shard reports who is connected, not every pair, and equal fingerprints are merged
before, so that groups of thousands of copies stay as cheap as their distinct texts.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.llm.components import connected_components
from tickflow.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
BITS = 64
# Fingerprints wanted in a shard, and the most that one tree holds; larger shards are cut up.
SHARD_SIZE = 512
TREE_SIZE = 16_384
# Shingles counted, and fingerprints searched for, at a time: both bound the memory of a task.
SHINGLE_STEP = 1 << 16
SEARCH_STEP = 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, count, SHINGLE_STEP):
        step = hashes[start : start + SHINGLE_STEP].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(step, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.uint64)[0])


class BKTree:
    """A tree over distinct 64-bit codes, built and searched level by level."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.children = np.full((len(codes), BITS + 1), -1, np.int32)
        slots = self.children.reshape(-1)
        waiting = np.arange(1, len(codes))
        parents = np.zeros(len(waiting), np.int64)
        while len(waiting):
            edges = parents * (BITS + 1) + np.bitwise_count(codes[waiting] ^ codes[parents])
            taken, first = np.unique(edges, return_index=True)
            slots[taken] = waiting[first]
            parents = slots[edges].astype(np.int64)
            below = parents != waiting
            waiting, parents = waiting[below], parents[below]

    def within(self, searched: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of searched codes and of the tree's codes at most ``radius`` bits away."""
        which, nodes = np.arange(len(searched)), np.zeros(len(searched), np.int64)
        found = []
        while len(which):
            distance = np.bitwise_count(searched[which] ^ self.codes[nodes]).astype(np.int64)
            near = distance <= radius
            found.append((which[near], nodes[near]))
            after = []
            for edge in range(-radius, radius + 1):
                key = distance + edge
                child = self.children[nodes, np.clip(key, 0, BITS)]
                on = (child >= 0) & (key > 0) & (key <= BITS)
                after.append((which[on], child[on].astype(np.int64)))
            which, nodes = (np.concatenate(x) for x in zip(*after))
        return tuple(np.concatenate(x) for x in zip(*found))


def connect(codes: np.ndarray, stored: np.ndarray, searched: np.ndarray, radius: int) -> np.ndarray:
    """Group number of every code, after linking the searched ones to the stored ones near them."""
    tree, group = BKTree(codes[stored]), np.arange(len(codes))
    for start in range(0, len(searched), SEARCH_STEP):
        step = searched[start : start + SEARCH_STEP]
        which, nodes = tree.within(codes[step], radius)
        left, right = group[step[which]], group[stored[nodes]]
        apart = left != right
        if not apart.any():
            continue
        for a, b in np.unique(np.stack([left[apart], right[apart]], axis=1), axis=0).tolist():
            while group[a] != a:
                a = int(group[a])
            while group[b] != b:
                b = int(group[b])
            group[max(a, b)] = min(a, b)
        while (group != group[group]).any():
            group = group[group]
    return group


def link_fingerprints(spark: SparkSession, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs (node, other) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one row per distinct ``code`` with its ``node`` number.
    """
    ranges = radius + 1
    width = BITS // ranges
    wanted = math.log2(max(prints.count() / SHARD_SIZE, 1))
    bits = min(math.ceil(wanted), width)
    value = lambda k: F.shiftrightunsigned("code", BITS - bits - k * width).bitwiseAND((1 << bits) - 1)
    keys = [F.struct(F.lit(k).alias("range"), value(k).alias("value")) for k in range(ranges)]
    if not bits:
        keys = [F.struct(F.lit(0).alias("range"), F.lit(0).cast("long").alias("value"))]
    dealt = prints.select("node", "code", F.inline(F.array(*keys)))

    # A shard above the tree size is cut into slices, and every two slices meet in a task of their own.
    crowded = dealt.groupBy("range", "value").count().where(F.col("count") > TREE_SIZE)
    slices = F.coalesce(F.ceil(F.col("count") / TREE_SIZE), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("node"), F.col("slices"))
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    sliced = (
        dealt.join(crowded, ["range", "value"], "left")
        .withColumn("slices", slices)
        .withColumn("slice", own)
        .withColumn("with", meets)
        .withColumns({"low": F.least("slice", "with"), "high": F.greatest("slice", "with")})
    )

    def search(shard: pa.Table) -> pa.Table:
        nodes = shard.column("node").to_numpy()
        order = np.argsort(nodes)
        nodes = nodes[order]
        codes = shard.column("code").to_numpy().view(np.uint64)[order]
        of = shard.column("slice").to_numpy()[order]
        stored, searched = np.flatnonzero(of == of.min()), np.flatnonzero(of == of.max())
        group = connect(codes, stored, searched, radius)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"node": nodes[linked], "other": nodes[group[linked]]})

    return (
        sliced.select("range", "value", "low", "high", "slice", "node", "code")
        .groupBy("range", "value", "low", "high")
        .applyInArrow(search, "node long, other long")
    )


def text_digest(text_column: str = "text") -> Column:
    return F.xxhash64(F.coalesce(text_column, F.lit("")))


def group_near_duplicates(
    spark: SparkSession,
    documents: DataFrame,
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``code`` (fingerprint), ``component_id`` and the text's ``digest``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links. Null
    and empty texts have fingerprint 0 and are linked like any other. Rows without an
    id are returned, but connect nothing; if no row of a fingerprint has an id, its
    ``component_id`` is null.
    """

    @F.arrow_udf("long")
    def code(texts: pa.Array) -> pa.Array:
        codes = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(codes.view(np.int64))

    folder = new_work_dir(spark, "fingerprints")
    documents.select(
        "doc_id", code(F.col(text_column)).alias("code"), text_digest(text_column).alias("digest")
    ).write.parquet(folder)
    prints = spark.read.parquet(folder)
    distinct = prints.groupBy("code").agg(F.min("doc_id").alias("node"))
    links = link_fingerprints(spark, distinct.where("node IS NOT NULL"), radius)
    components = connected_components(spark, links)
    named = distinct.join(components, "node", "left").select(
        "code", F.coalesce("component", "node").alias("component_id")
    )
    # Read from a table, both sides of the last join are shuffled for it alone, so that
    # adaptive execution can split the documents of a very common fingerprint.
    folder = new_work_dir(spark, "fingerprint-groups")
    named.write.parquet(folder)
    return prints.join(spark.read.parquet(folder), "code").select("doc_id", "code", "component_id", "digest")


def keep_one_of_each(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Documents with one row of each near-duplicate group: the one with the smallest id.

    Rows without an id stay, as nothing can name them. Where an id is given to several texts, each
    fingerprint of that id keeps one. Columns stay as they are.
    """
    groups = group_near_duplicates(spark, documents).where(F.col("doc_id") == F.col("component_id"))
    firsts = groups.groupBy("doc_id", "code").agg(F.min("digest").alias("_digest")).select("doc_id", "_digest")
    told_apart = documents.withColumn("_digest", text_digest())
    kept = told_apart.join(firsts, ["doc_id", "_digest"], "left_semi").dropDuplicates(["doc_id", "_digest"])
    return kept.unionByName(told_apart.where("doc_id IS NULL")).select(documents.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = group_near_duplicates(spark, read_table(spark, data_dir, "documents"))
    hexadecimal = F.lpad(F.lower(F.hex("code")), BITS // 4, "0")
    return groups.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")
