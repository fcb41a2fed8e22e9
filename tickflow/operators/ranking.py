"""Per-key ranking: latest or first row per key, top-n per group, global top-k.

All of them use ``row_number`` over a window and filter on the rank, a shape
Spark plans with a partial ``WindowGroupLimit`` before the shuffle, so only the
leading rows of every map partition cross the network even for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the first ``n`` rows per key in ``order`` (give a total order for determinism)."""
    rn = "__rank" if rank_col is None else rank_col
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= n)
    return out.drop(rn) if rank_col is None else out


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (pass descending columns for "latest")."""
    return top_n_per_key(df, keys, order, 1)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k with a rank column; plans as TakeOrderedAndProject (no full sort)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # The window runs over at most k rows after the limit.
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def global_row_number(
    df: DataFrame, bucket: Column, within: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Number all rows 1..n, greatest ``bucket`` first and in the order ``within`` inside each.

    ``bucket`` comes from the data, such as the minute of a timestamp, so it is the same
    wherever a row is processed. Rows are numbered within their bucket, and the sizes of
    the buckets before it, a table with one row per bucket, are added.
    """
    keyed = df.withColumn("__bucket", bucket)
    sizes = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(F.desc("__bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("__bucket").alias("__of"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")
    )
    local = F.row_number().over(Window.partitionBy("__bucket").orderBy(*within))
    out = keyed.withColumn("__local", local).join(offsets, F.col("__bucket").eqNullSafe(F.col("__of")))
    return out.withColumn(name, (F.col("__before") + F.col("__local")).cast("int")).drop(
        "__bucket", "__of", "__before", "__local"
    )
