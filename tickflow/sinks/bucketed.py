"""Tables kept in buckets by a key, so that loads join them where they lie.

A frequent small load has to find out which of its keys the table has. With the table's files
dealt into buckets by that key, only the load is shuffled to them, never the stored rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickflow.operators.loads import first_write_wins

BUCKETS = 64


class BucketedTable:
    """A Parquet folder in buckets by ``key``, with one row per key.

    The folder must always be used with the same key and number of buckets, which are not written in
    it. Choose the number so that a bucket's keys fit one task; small tables need few."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = BUCKETS):
        self.spark, self.key, self.buckets, self.columns = spark, key, buckets, schema.fieldNames()
        # Only a catalogue knows buckets, so the folder gets a name in this session's.
        self.name = f"bucketed_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        spark.sql(
            f"CREATE TABLE {self.name} ({columns}) USING parquet "
            f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def absent(self, batch: DataFrame, order: Sequence[Column]) -> DataFrame:
        """The first row in ``order`` of every key of ``batch`` that the table lacks."""
        # Dealt like the table, the batch meets the stored keys where they are; the hint keeps those from being sent out.
        dealt = batch.repartition(self.buckets, self.key)
        stored = self.read().select(self.key)
        return first_write_wins(dealt, [self.key], order).join(stored.hint("merge"), self.key, "left_anti")

    def insert_absent(self, batch: DataFrame, order: Sequence[Column]) -> None:
        """Append the rows whose key the table lacks; a load that runs again adds nothing."""
        self.absent(batch, order).select(*self.columns).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)
