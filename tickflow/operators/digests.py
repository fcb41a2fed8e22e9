"""Compare two versions of a large table by digests, and join only the parts that differ.

Most of a large table stays as it is between two versions. One pass over each reduces every
part, such as a trading day, to a digest; rows of parts with equal digests are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.operators.snapshots import capture_changes

# More parts than this share digests, so that the list of differing ones stays small enough for every task.
MAX_PARTS = 65_536


def part_number(part: Column) -> Column:
    return F.pmod(F.xxhash64(part), F.lit(MAX_PARTS)).cast("int")


def part_digests(rows: DataFrame, columns: Sequence[str], part: Column) -> DataFrame:
    """Number of rows and digest of each part, whatever the order of its rows."""
    # The hash passes over nulls, so without the flags ('a', null) would equal (null, 'a').
    row = F.xxhash64(*[value for c in columns for value in (F.col(c).isNull(), F.col(c))])
    # Halves of a hash can be added up for two billion rows before they leave a long.
    return rows.groupBy(part_number(part).alias("part")).agg(
        F.count("*").alias("rows"),
        F.sum(F.shiftrightunsigned(row, 32)).alias("high"),
        F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
    )


def differing_parts(old: DataFrame, new: DataFrame, columns: Sequence[str], part: Column) -> DataFrame:
    """The parts whose rows differ between two versions, as column ``part``."""
    both = part_digests(old, columns, part).unionByName(part_digests(new, columns, part))
    return both.groupBy("part", "rows", "high", "low").count().where("count = 1").select("part").distinct()


def changes_by_part(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare: Sequence[str], part: Column
) -> DataFrame:
    """The result of ``capture_changes``, found in the parts that differ.

    ``part`` may be computed from any of the compared columns: a row that moves to another part
    changes both. Keys must be unique in each version. A change stays unseen only if the 64-bit
    hashes of a part's rows add up to the same sums."""
    differing = F.broadcast(differing_parts(old, new, [*keys, *compare], part))
    old, new = (
        rows.withColumn("part", part_number(part)).join(differing, "part", "left_semi").select(*keys, *compare)
        for rows in (old, new)
    )
    return capture_changes(old, new, keys, compare)
