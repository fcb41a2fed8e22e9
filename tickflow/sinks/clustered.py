"""Tables laid out by symbol and time together, so that a range of either opens few files.

Files sorted by symbol are slow to read for one day, files sorted by day for one symbol. Here
rows lie along a curve that alternates between both, and a small index says which symbols and
times each file holds.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tickflow.sinks.batches import list_batches, read_latest_version, write_batch
from tickflow.sinks.dated import trading_day

ROWS_PER_FILE = 4_000_000
# Steps, as a power of two, into which the curve divides each column.
BITS = 10
INDEX = StructType(
    [
        StructField("file", StringType()),
        StructField("symbol", StringType()),
        StructField("first", TimestampType()),
        StructField("last", TimestampType()),
    ]
)


def steps(counts: DataFrame, column: str) -> DataFrame:
    """Each value of ``column`` with its step: equal steps hold about equally many rows.

    ``counts`` has a row per symbol and day; the values, listed symbols or days of the calendar, are few."""
    sizes = counts.groupBy(column).agg(F.sum("count").alias("count"))
    before = F.sum("count").over(Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1))
    share = F.coalesce(before, F.lit(0)) / F.sum("count").over(Window.partitionBy())
    return sizes.select(column, F.floor(share * 2**BITS).cast("long").alias(f"{column}_step"))


def alternate_bits(a: Column, b: Column) -> Column:
    """The bits of two steps in turn, highest first: numbers near each other are near in both."""
    bit = lambda number, k: F.shiftright(number, k).bitwiseAND(F.lit(1))
    pairs = [F.shiftleft(bit(a, k), 2 * k + 1) + F.shiftleft(bit(b, k), 2 * k) for k in range(BITS)]
    return functools.reduce(Column.__add__, pairs)


class ClusteredTable:
    """A table with ``symbol`` and ``time``, written as a whole and read by ranges of both."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self._indexes = f"{path}/index"

    def replace(self, rows: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Write ``rows`` as the table's new version; readers see it once its index is complete."""
        dated = rows.select(*self.schema.fieldNames()).withColumn("day", trading_day())
        counts = dated.groupBy("symbol", "day").count()
        total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
        for column in ("symbol", "day"):
            places = steps(counts, column).withColumnRenamed(column, "of")
            dated = dated.join(places, F.col(column).eqNullSafe(F.col("of")), "left").drop("of")
        curve = alternate_bits(F.col("symbol_step"), F.col("day_step"))
        # A busy symbol's day is one point of the curve; its time splits it up.
        laid = dated.withColumn("curve", curve).repartitionByRange(max(1, -(-total // rows_per_file)), "curve", "time")
        folder = f"{self.path}/rows-{uuid.uuid4().hex[:12]}"
        laid.sortWithinPartitions("symbol", "time").select(*self.schema.fieldNames()).write.parquet(folder)
        written = self.spark.read.schema(self.schema).parquet(folder)
        index = written.groupBy(F.col("_metadata.file_path").alias("file"), "symbol").agg(
            F.min("time").alias("first"), F.max("time").alias("last")
        )
        versions = list_batches(self.spark, self._indexes)
        write_batch(index, self._indexes, versions[-1] + 1 if versions else 0)

    def files(self, symbol: str | None = None, start: dt.datetime | None = None, end: dt.datetime | None = None) -> list[str]:
        """The files with rows of ``symbol`` from ``start`` to before ``end``; None stands for no limit."""
        index = read_latest_version(self.spark, self._indexes, INDEX)
        if index is None:
            return []
        within = _within(symbol, start, end, F.col("last"), F.col("first"))
        return [r.file for r in index.where(within).select("file").distinct().collect()]

    def read(self, symbol: str | None = None, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
        """The rows of ``symbol`` from ``start`` to before ``end``; None stands for no limit."""
        files = self.files(symbol, start, end)
        if not files:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*files)
        return rows.where(_within(symbol, start, end, F.col("time"), F.col("time")))


def _within(symbol, start, end, latest: Column, earliest: Column) -> Column:
    limits = [F.lit(True)]
    if symbol is not None:
        limits.append(F.col("symbol") == symbol)
    if start is not None:
        limits.append(latest >= F.lit(start))
    if end is not None:
        limits.append(earliest < F.lit(end))
    return functools.reduce(Column.__and__, limits)
