"""JDBC writes: batched appends and emptying a table while keeping it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickflow.sources.jdbc import checked_identifier


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    credentials: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Bulk-insert rows in batches of ``batch_size``; ``num_partitions`` caps concurrent connections."""
    w = (
        df.write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", checked_identifier(table))
        .option("batchsize", str(batch_size))
        .options(**dict(credentials or {}))
    )
    if num_partitions:
        w = w.option("numPartitions", str(num_partitions))
    w.save()


def truncate_jdbc(
    spark: SparkSession, url: str, table: str, schema: StructType, credentials: Mapping[str, str] | None = None
) -> None:
    """Delete every row and keep the table: an empty overwrite with truncate=true."""
    (
        spark.createDataFrame([], schema)
        .write.format("jdbc")
        .mode("overwrite")
        .option("truncate", "true")
        .option("url", url)
        .option("dbtable", checked_identifier(table))
        .options(**dict(credentials or {}))
        .save()
    )
