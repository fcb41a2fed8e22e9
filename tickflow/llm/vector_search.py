"""Exact nearest vectors by inner product, with candidates ruled out by a pivot table.

Every vector's distances to a few dozen pivot vectors are computed once. By the
triangle inequality, the largest difference between a query's and a candidate's
pivot distances is a lower bound of their distance, and with both norms known
that is an upper bound of their inner product. A query looks at candidates in the
order of this bound and stops once the next bound cannot enter its best k, so
the result is exact whatever the data look like.

Queries and candidates meet block by block: both are dealt into blocks of bounded
size and each pair of blocks is one group of work, however large the tables are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.sources.tables import read_table

SCALE = 64
PIVOTS = 16
PIVOT_SAMPLE = 2_000
QUERY_BLOCK = 4_096
CANDIDATE_BLOCK = 65_536
# Candidates that a query looks at first, and how much longer each later step is.
FIRST_STEP = 1_024
STEP_GROWTH = 32
# Queries whose products with a whole block are computed together, once one of them needs most of it.
QUERY_GROUP = 16
# Room for rounding in the bounds, which are far coarser than this.
SLACK = 1e-3


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """Each component as floor(scale * x); null for vectors that cannot take part: those that are null
    or hold a null or non-finite component. A component beyond the 64-bit range raises an error."""
    scaled = lambda x: x.cast("double") * scale
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    too_large = F.raise_error(F.lit("a vector's component does not fit 64 bits")).cast("long")
    whole = lambda x: F.when(F.abs(scaled(x)) < F.lit(2.0**63), F.floor(scaled(x))).otherwise(too_large)
    return F.when(finite, F.transform(vector, whole))


def _matrix(blobs: list[bytes], dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), dtype=dtype).reshape(len(blobs), -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1)[None, :] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Pack every vector with its distances to the pivots: (vec_id, vector, pivot_distances).

    The vectors are of one width, which is not zero."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            matrix = values.reshape(batch.num_rows, -1)
            near = _distances(matrix.astype(np.float64), pivots).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array([row.tobytes() for row in matrix], pa.binary()),
                    pa.array([row.tobytes() for row in near], pa.binary()),
                ],
                names=["vec_id", "vector", "pivot_distances"],
            )

    return vectors.mapInArrow(pack, "vec_id long, vector binary, pivot_distances binary")


def best_in_block(
    query_rows: np.ndarray,
    queries: np.ndarray,
    query_near: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    near: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its best k candidates of one block, its own row left out."""
    norms = (vectors.astype(np.float64) ** 2).sum(1)
    # Whole numbers this small are exact in floating point, which multiplies much faster.
    largest = max(abs(int(x)) for part in (queries, vectors) for x in (part.min(initial=0), part.max(initial=0)))
    for dtype, exact_below in ((np.float32, 2**24), (np.float64, 2**53), (np.int64, 2**63), (object, np.inf)):
        if largest**2 * vectors.shape[1] < exact_below:
            queries, vectors = queries.astype(dtype), vectors.astype(dtype)
            break
    # Squares of ordinary vectors fit single precision, which halves the memory to go through.
    precision = np.float32 if largest < 2**28 else np.float64
    norms, near, query_near = norms.astype(precision), near.astype(precision), query_near.astype(precision)
    products, first = queries[:0] @ vectors.T, 0
    columns = np.ascontiguousarray(near.T)
    for q in range(len(queries)):
        query, own = queries[q], query_rows[q]
        gap = np.abs(columns[0] - query_near[q, 0])
        for p in range(1, len(columns)):
            np.maximum(gap, np.abs(columns[p] - query_near[q, p]), out=gap)
        norm = float((query.astype(np.float64) ** 2).sum())
        # Single precision can lift a gap by a few parts in ten million: allow for it.
        slack = SLACK + 1e-6 * (norm + float(norms.max()))
        bound = (norm + norms - gap * gap) / 2 + slack
        bound[rows == own] = -np.inf
        best_ids, best_scores = np.empty(0, np.int64), np.empty(0, np.int64)
        step, open_to = FIRST_STEP, np.flatnonzero(bound > -np.inf)
        while len(open_to):
            if step < len(open_to) / 2:
                order = np.argpartition(-bound[open_to], step - 1)
                now, open_to = open_to[order[:step]], open_to[order[step:]]
            else:
                now, open_to = open_to, open_to[:0]
            if len(now) < len(ids) / 4:
                scores = vectors[now] @ query
            else:
                if q >= first + len(products):
                    products, first = queries[q : q + QUERY_GROUP] @ vectors.T, q
                scores = products[q - first][now]
            if len(best_ids) == k:
                ahead = scores >= best_scores[-1]
                now, scores = now[ahead], scores[ahead]
            elif len(scores) > k:
                ahead = scores >= np.partition(scores, -k)[-k]
                now, scores = now[ahead], scores[ahead]
            scores = scores.astype(np.int64)
            best_ids = np.concatenate([best_ids, ids[now]])
            best_scores = np.concatenate([best_scores, scores])
            order = np.lexsort((best_ids, -best_scores))[:k]
            best_ids, best_scores = best_ids[order], best_scores[order]
            if len(best_ids) == k:
                open_to = open_to[bound[open_to] >= best_scores[-1]]
            step *= STEP_GROWTH
        yield best_ids, best_scores


def top_k(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` best candidates of every query row, by inner product of whole-number vectors.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of longs; shorter ones count
    as filled up with zeros), ``is_query`` is a condition on ``vec_id``. Rows with a null
    id or vector take no part. Candidates are all rows but the query's own, so each row of a
    repeated id is searched for, and found, by itself. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query with fewer
    candidates gets all. A score that does not fit 64 bits raises an error.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector")))
    whole = usable.select("vec_id", filled.alias("vector"))
    # Pivots only steer how many candidates are ruled out, so a bounded sample serves.
    sample = [r["vector"] for r in whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()]
    schema = "query_id long, rank int, vec_id long, score long"
    if not sample:
        return spark.createDataFrame([], schema)
    pivots = spread_out(np.array(sample, dtype=np.float64), PIVOTS)

    folder = new_work_dir(spark, "pivot-table")
    numbered = pivot_table(whole, pivots).withColumns({"is_query": is_query, "row": F.monotonically_increasing_id()})
    numbered.write.parquet(folder)
    table = spark.read.parquet(folder)
    counts = table.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    tasks = spark.sparkContext.defaultParallelism
    slices = -(-counts["rows"] // CANDIDATE_BLOCK)
    blocks = max(-(-counts["queries"] // QUERY_BLOCK), min(2 * tasks // slices, -(-counts["queries"] // 64)), 1)

    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = table.where("is_query").drop("is_query").withColumns({"block": dealt(blocks), "slice": every(slices)})
    candidates = table.drop("is_query").withColumn("slice", dealt(slices)).withColumn("block", every(blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        query_rows = left["row"].to_numpy()
        found = list(
            best_in_block(
                query_rows,
                _matrix(left["vector"].tolist(), np.int64),
                _matrix(left["pivot_distances"].tolist(), np.float32),
                right["row"].to_numpy(),
                right["vec_id"].to_numpy(),
                _matrix(right["vector"].tolist(), np.int64),
                _matrix(right["pivot_distances"].tolist(), np.float32),
                k,
            )
        )
        counts = [len(ids) for ids, _ in found]
        return pd.DataFrame(
            {
                "query_row": np.repeat(query_rows, counts),
                "query_id": np.repeat(left["vec_id"].to_numpy(), counts),
                "vec_id": np.concatenate([ids for ids, _ in found]),
                "score": np.concatenate([scores for _, scores in found]),
            }
        )

    found = (
        queries.groupBy("block", "slice")
        .cogroup(candidates.groupBy("block", "slice"))
        .applyInPandas(search, "query_row long, query_id long, vec_id long, score long")
    )
    ranking = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def spread_out(sample: np.ndarray, count: int) -> np.ndarray:
    """Pivots far from each other: each next one is farthest from those chosen."""
    chosen = [0]
    nearest = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth embedding, searched among all others."""
    table = read_table(spark, data_dir, "embeddings")
    vectors = table.select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(spark, vectors, F.col("vec_id") % 20 == 0, 20)
