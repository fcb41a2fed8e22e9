"""Tables kept by trading date: a new version writes only the dates that changed.

Every write goes to a folder of its own, with a subfolder for each date. A small list says
which subfolder holds a date's current rows. Files of unchanged dates are never touched, and
a write that fails half-way changes nothing, since the new list comes last.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickflow.functions.time import exchange_date
from tickflow.sinks.batches import list_batches, read_latest_version, write_batch

FOLDERS = StructType([StructField("day", StringType()), StructField("folder", StringType())])
# The day of rows without a time.
NO_DAY = "none"


def trading_day(time: str | Column = "time") -> Column:
    return F.coalesce(exchange_date(time).cast("string"), F.lit(NO_DAY))


def days_of(rows: DataFrame) -> set[str]:
    """Trading days of ``rows``, by their ``time``; the calendar bounds their number."""
    return {r[0] for r in rows.select(trading_day()).distinct().collect()}


class DatedTable:
    """Rows with a ``time``, of which whole trading days can be read and replaced."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self._lists = f"{path}/days"

    def next_version(self) -> int:
        """The number of the next version; 0 if nothing has been written yet."""
        versions = list_batches(self.spark, self._lists)
        return versions[-1] + 1 if versions else 0

    def folders(self) -> dict[str, str]:
        """Every day that has rows, with the folder of its current ones."""
        newest = read_latest_version(self.spark, self._lists, FOLDERS)
        return {} if newest is None else {r.day: r.folder for r in newest.collect()}

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """The current rows, all or those of some trading days."""
        folders = self.folders()
        wanted = [folders[day] for day in (folders if days is None else days) if day in folders]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*wanted)

    def _written_days(self, folder: str) -> list[str]:
        """The days a write made subfolders for. Their names tell, so its rows need not be read again."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [entry.getPath().getName() for entry in files.listStatus(path)]
        return [name.removeprefix("day=") for name in names if name.startswith("day=")]

    def replace(self, rows: DataFrame, days: Iterable[str] = ()) -> None:
        """Put ``rows`` in place of all rows of their own trading days and of ``days``."""
        folder = f"{self.path}/rows-{uuid.uuid4().hex[:12]}"
        dated = rows.select(*self.schema.fieldNames()).withColumn("day", trading_day())
        # A few files for each day, however many tasks made the rows; a busy day is split up.
        dated.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(folder)
        current = {day: kept for day, kept in self.folders().items() if day not in set(days)}
        current |= {day: f"{folder}/day={day}" for day in self._written_days(folder)}
        lists = self.spark.createDataFrame(list(current.items()), FOLDERS).coalesce(1)
        write_batch(lists, self._lists, self.next_version())
