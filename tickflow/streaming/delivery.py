"""Forward new lake rows to the warehouse trade table, idempotently across failures and restarts.

Each micro-batch drops deletes and all-null rows, parses trade times, stamps
``last_modified``, removes rows already delivered (equal in all five delivered
columns, in this batch or an earlier one) and writes its own batch folder with
overwrite. A failed write raises, the query stops without committing the
batch, and the restart replays it into the same folder: nothing is lost or
doubled. A JDBC target uses the same anti-join against the rows it holds.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tickflow.config import UPSERT_OPS, new_work_dir
from tickflow.functions.time import exchange_date, parse_trade_time
from tickflow.schemas import TRADE_LAKE, WAREHOUSE_TRADES
from tickflow.sinks.batches import batch_path, list_batches
from tickflow.sinks.jdbc import append_jdbc
from tickflow.sources.jdbc import read_jdbc
from tickflow.sources.streams import parquet_stream
from tickflow.sources.tables import table_path
from tickflow.streaming.runner import run_available

log = logging.getLogger(__name__)

DELIVERED_KEY = ("symbol", "time", "price", "volume", "id")
# Columns the warehouse read takes from the lake (op is needed to drop deletes).
LAKE_READ_COLUMNS = ("symbol", "time", "price", "volume", "id", "op")


def warehouse_rows(lake_rows: DataFrame) -> DataFrame:
    """Lake rows as warehouse rows: upserts with an id, time parsed, delivery stamp."""
    kept = lake_rows.where(F.col("op").isin(*UPSERT_OPS) & F.col("id").isNotNull())
    return kept.select(
        "symbol",
        parse_trade_time("time").alias("time"),
        "price",
        "volume",
        "id",
        F.current_timestamp().alias("last_modified"),
    )


def _null_safe_anti(batch: DataFrame, seen: DataFrame, keys) -> DataFrame:
    cond = None
    for k in keys:
        c = batch[k].eqNullSafe(seen[k])
        cond = c if cond is None else cond & c
    return batch.join(seen, cond, "left_anti")


_STORED = StructType(
    WAREHOUSE_TRADES.fields + [StructField("batch", LongType()), StructField("trade_date", DateType())]
)


class FolderTable:
    """Warehouse table as per-batch Parquet folders; a replayed batch overwrites its own folder.

    Each batch folder is partitioned by the trades' exchange date. Rows equal in
    all delivered columns share that date, so the rows a new batch must be
    checked against are read from its own dates' partitions only.
    """

    def __init__(self, path: str):
        self.path = path

    def _committed(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows of committed batches (before ``before``), read as one partitioned table."""
        ids = [b for b in list_batches(spark, self.path) if before is None or b < before]
        if not ids:
            return spark.createDataFrame([], _STORED)
        return spark.read.schema(_STORED).parquet(self.path).where(F.col("batch").isin(ids))

    def delivered_before(self, spark: SparkSession, batch_id: int, rows: DataFrame | None = None) -> DataFrame:
        seen = self._committed(spark, before=batch_id).drop("batch")
        if rows is None:
            return seen.drop("trade_date")
        # The trade dates one micro-batch touches: bounded by the calendar, a
        # handful of values, so they become a static partition filter.
        dates = [r[0] for r in rows.select(exchange_date("time")).distinct().collect()]
        known = [d for d in dates if d is not None]
        keep = F.col("trade_date").isin(known) if known else F.lit(False)
        if len(known) < len(dates):
            keep = keep | F.col("trade_date").isNull()
        return seen.where(keep).drop("trade_date")

    def write(self, df: DataFrame, batch_id: int) -> None:
        stored = df.withColumn("trade_date", exchange_date("time"))
        stored.write.mode("overwrite").partitionBy("trade_date").parquet(batch_path(self.path, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._committed(spark).select(*WAREHOUSE_TRADES.fieldNames())


class JdbcTable:
    """Warehouse table in a database. Rows already present (including those of a
    partially written earlier attempt) are anti-joined away before appending, so
    a retried batch completes the write without doubling rows."""

    def __init__(self, url: str, table: str, credentials=None, batch_size: int = 10_000):
        self.url, self.table, self.credentials, self.batch_size = url, table, credentials, batch_size

    def delivered_before(self, spark: SparkSession, batch_id: int, rows: DataFrame | None = None) -> DataFrame:
        return read_jdbc(spark, self.url, self.table, credentials=self.credentials)

    def write(self, df: DataFrame, batch_id: int) -> None:
        append_jdbc(df, self.url, self.table, self.credentials, self.batch_size)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_jdbc(spark, self.url, self.table, credentials=self.credentials)


def deliver_batch(
    batch: DataFrame,
    batch_id: int,
    target,
    on_rows: Callable[[int, int], None] | None = None,
    fail: Callable[[int], None] | None = None,
) -> None:
    """Deliver one micro-batch; its row count is observed during the write, without a second pass."""
    spark = batch.sparkSession
    rows = warehouse_rows(batch).dropDuplicates(list(DELIVERED_KEY))
    seen = target.delivered_before(spark, batch_id, rows).select(*DELIVERED_KEY)
    fresh = _null_safe_anti(rows, seen, DELIVERED_KEY)
    if fail is not None:
        fail(batch_id)
    obs = Observation(f"delivered_{batch_id}")
    target.write(fresh.observe(obs, F.count(F.lit(1)).alias("rows")), batch_id)
    if on_rows is not None:
        on_rows(batch_id, int(obs.get.get("rows", 0)))


def deliver_stream(
    spark: SparkSession,
    lake_path: str,
    warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    on_rows: Callable[[int, int], None] | None = None,
    fail: Callable[[int], None] | None = None,
):
    """Run the delivery query over everything in the lake now; returns the finished query.

    ``warehouse`` is a folder path or a table object (``FolderTable``, ``JdbcTable``).
    """
    target = FolderTable(warehouse) if isinstance(warehouse, str) else warehouse
    lake = parquet_stream(spark, lake_path, TRADE_LAKE, max_files_per_trigger).select(*LAKE_READ_COLUMNS)
    writer = lake.writeStream.foreachBatch(
        lambda df, bid: deliver_batch(df, bid, target, on_rows, fail)
    ).option("checkpointLocation", checkpoint)
    return run_available(writer)


def lake_to_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forward the lake's rows to a warehouse trade table; returns the table."""
    base = out_dir or new_work_dir(spark, "warehouse")
    deliver_stream(
        spark,
        table_path(data_dir, "trade_lake"),
        f"{base}/table",
        f"{base}/checkpoint",
        on_rows=lambda b, n: log.info("delivered batch %d: %d rows", b, n),
    )
    return FolderTable(f"{base}/table").read(spark)


# Reference SQL (DuckDB dialect) for the warehouse table; last_modified is the
# delivery time and is left out.
LAKE_TO_WAREHOUSE_SQL = """
SELECT DISTINCT symbol,
  CASE WHEN regexp_full_match(time, '[0-9]+') THEN timezone('UTC', make_timestamp(CAST(time AS BIGINT)))
       WHEN regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:?\\d{2})')
       THEN TRY_CAST(time AS TIMESTAMPTZ) END AS time,
  price, volume, id
FROM trade_lake WHERE op IN ('c', 'r', 'u') AND id IS NOT NULL
"""
