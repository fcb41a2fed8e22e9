"""Snapshot comparison: row changes between consecutive snapshots and validity ranges.

Snapshots are keyed by a date column. Each date is paired with the previous
one through a small table holding one row per distinct date, and rows are
then compared with one full outer join on (date, key), so every snapshot pair
is diffed in the same distributed pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def snapshot_pairs(snapshots: DataFrame, date_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """(group..., date, prev_date) for each snapshot date after the group's first."""
    dates = snapshots.select(*group_cols, date_col).distinct()
    w = Window.partitionBy(*group_cols).orderBy(date_col) if group_cols else Window.orderBy(date_col)
    # One row per snapshot date: tiny next to the rows it pairs.
    paired = dates.withColumn("prev_date", F.lag(date_col).over(w))
    return paired.where(F.col("prev_date").isNotNull())


def diff_consecutive(
    snapshots: DataFrame,
    date_col: str,
    keys: Sequence[str],
    compare: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Changes between each snapshot and the previous one, keyed by ``keys``.

    Returns group columns, ``date_col`` (the newer date), keys, ``op`` ('c' only
    in the newer, 'd' only in the older, 'u' any compared column differs, null
    equal to null) and the compared columns of both sides as ``new_*``/``old_*``.
    """
    pairs = snapshot_pairs(snapshots, date_col, group_cols)
    gk = list(group_cols)
    new = snapshots.join(pairs.select(*gk, date_col), gk + [date_col], "left_semi")
    old = snapshots.join(
        pairs.select(*gk, F.col(date_col).alias("__next"), F.col("prev_date").alias(date_col)),
        gk + [date_col],
    ).drop(date_col).withColumnRenamed("__next", date_col)
    on = gk + [date_col] + list(keys)
    n_present = F.col("__n_present").isNotNull()
    o_present = F.col("__o_present").isNotNull()
    j = new.withColumn("__n_present", F.lit(1)).alias("n").join(
        old.withColumn("__o_present", F.lit(1)).alias("o"), on=on, how="full_outer"
    )
    op = (
        F.when(~o_present, F.lit("c"))
        .when(~n_present, F.lit("d"))
        .when(~_same(compare, "n", "o"), F.lit("u"))
    )
    out = j.withColumn("op", op).where(F.col("op").isNotNull())
    return out.select(
        *on,
        "op",
        *[F.col(f"n.{c}").alias(f"new_{c}") for c in compare],
        *[F.col(f"o.{c}").alias(f"old_{c}") for c in compare],
    )


def change_envelope(keys: Sequence[str], compare: Sequence[str]) -> Column:
    """JSON change envelope {"before", "after", "op"} of a diff row; deletes have no after."""
    before = F.struct(*[F.col(k) for k in keys], *[F.col(f"old_{c}").alias(c) for c in compare])
    after = F.struct(*[F.col(k) for k in keys], *[F.col(f"new_{c}").alias(c) for c in compare])
    return F.to_json(
        F.struct(
            F.when(F.col("op") != "c", before).alias("before"),
            F.when(F.col("op") != "d", after).alias("after"),
            F.col("op").alias("op"),
        ),
        {"ignoreNullFields": "false"},
    )


def validity_ranges(
    snapshots: DataFrame, date_col: str, keys: Sequence[str], compare: Sequence[str]
) -> DataFrame:
    """One row per version of each key: (keys, valid_from, valid_to, compared columns).

    A version starts at a snapshot where the previous snapshot lacked the key or
    differed, and ends (``valid_to``) at the next snapshot that lacks it or
    differs; ``valid_to`` is null while the version lasts through the last date.
    """
    dates = snapshots.select(date_col).distinct()
    w_dates = Window.orderBy(date_col)
    # Global sequence number per snapshot date (one row per date).
    seq = dates.withColumn("__seq", F.row_number().over(w_dates))
    rows = snapshots.join(F.broadcast(seq), date_col)
    sig = F.struct(*[F.col(c) for c in compare])
    w = Window.partitionBy(*keys).orderBy("__seq")
    rows = rows.withColumns({"__prev_seq": F.lag("__seq").over(w), "__prev_sig": F.lag(sig).over(w)})
    starts = (F.col("__prev_seq").isNull()) | (F.col("__prev_seq") != F.col("__seq") - 1) | (
        ~F.col("__prev_sig").eqNullSafe(sig)
    )
    rows = rows.withColumn("__start", starts.cast("int"))
    rows = rows.withColumn("__version", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = rows.groupBy(*keys, "__version").agg(
        F.min("__seq").alias("__first"),
        F.max("__seq").alias("__last"),
        F.min_by(sig, F.col("__seq")).alias("__sig"),
    )
    ends = seq.select(F.col("__seq").alias("__end_seq"), F.col(date_col).alias("valid_to"))
    starts_d = seq.select(F.col("__seq").alias("__first"), F.col(date_col).alias("valid_from"))
    v = versions.join(F.broadcast(starts_d), "__first").withColumn("__end_seq", F.col("__last") + 1)
    v = v.join(F.broadcast(ends), "__end_seq", "left")
    return v.select(*keys, "valid_from", "valid_to", *[F.col("__sig")[c].alias(c) for c in compare])


def capture_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare: Sequence[str]
) -> DataFrame:
    """Row changes turning snapshot ``old`` into ``new``: op 'c', 'u' or 'd' per key.

    Comparing snapshots cannot see a change undone between them; a log reader
    would. Returns keys, op, ``new_*``/``old_*`` compared columns and the JSON
    ``envelope`` of each change.
    """
    n = new.select(*keys, *compare).withColumn("__n", F.lit(1))
    o = old.select(*keys, *compare).withColumn("__o", F.lit(1))
    j = n.alias("n").join(o.alias("o"), on=list(keys), how="full_outer")
    op = (
        F.when(F.col("__o").isNull(), F.lit("c"))
        .when(F.col("__n").isNull(), F.lit("d"))
        .when(~_same(compare, "n", "o"), F.lit("u"))
    )
    out = j.withColumn("op", op).where(F.col("op").isNotNull()).select(
        *keys,
        "op",
        *[F.col(f"n.{c}").alias(f"new_{c}") for c in compare],
        *[F.col(f"o.{c}").alias(f"old_{c}") for c in compare],
    )
    return out.withColumn("envelope", change_envelope(keys, compare))


def apply_snapshot_changes(
    old: DataFrame, changes: DataFrame, keys: Sequence[str], compare: Sequence[str]
) -> DataFrame:
    """Apply captured changes to ``old``: deletes and updates replace, inserts add."""
    kept = old.select(*keys, *compare).join(changes.select(*keys), on=list(keys), how="left_anti")
    upserts = changes.where(F.col("op") != "d").select(
        *keys, *[F.col(f"new_{c}").alias(c) for c in compare]
    )
    return kept.unionByName(upserts)
