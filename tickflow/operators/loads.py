"""Idempotent loads: insert-if-absent against a target keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.operators.ranking import latest_per_key


def first_write_wins(batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One candidate per key: the first in ``order`` (e.g. earliest fetch)."""
    return latest_per_key(batch, list(keys), list(order))


def insert_if_absent(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Rows of ``batch`` whose key the target lacks, and the target after inserting them.

    Stored rows never change and a rerun with the same batch inserts nothing, so
    the load is idempotent. Safe with one writer per target at a time.
    """
    fresh = first_write_wins(batch, keys, order).join(
        target.select(*keys),
        on=list(keys),
        how="left_anti",
    )
    cols = target.columns
    return fresh.select(*cols), target.unionByName(fresh.select(*cols))


def insert_into_table(
    table_dir: str,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    schema,
) -> None:
    """Append to the Parquet table at ``table_dir`` the batch rows whose key it lacks.

    Only new rows are written, so a load costs the batch, not the table. The
    files are listed before the write, the append commits as one job, and a
    rerun after a failure inserts only what is still missing.
    """
    spark = batch.sparkSession
    target = spark.read.schema(schema).parquet(table_dir)
    extra = [c for c in batch.columns if c not in target.columns]
    padded = target.withColumns({c: F.lit(None).cast(batch.schema[c].dataType) for c in extra})
    fresh, _ = insert_if_absent(padded, batch, keys, order)
    fresh.select(*schema.fieldNames()).write.mode("append").parquet(table_dir)
