"""Merge the small files of a lake into large ones while others read and write it.

Landed files stay where they are. A merge writes its own folder and then, as its last step, a
new list of merged files and of the landed ones that they stand for. Readers follow the newest
finished list and add every landed file that it does not mention, so they see each row once
before, during and after a merge, also if it breaks off or files land in the meantime.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tickflow.sinks.batches import list_batches, read_latest_version, write_batch

TARGET_BYTES = 128 << 20
FILES = StructType([StructField("file", StringType()), StructField("merged", BooleanType())])


class MergedLake:
    """A Parquet lake: writers add files below ``landed``, readers use ``read``.

    One merge may run at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.schema = spark, schema
        self.landed, self._merged, self._lists = f"{path}/landed", f"{path}/merged", f"{path}/lists"

    def _sizes(self, paths: list[str]) -> dict[str, int]:
        """Size of every Parquet file below the folders or files ``paths``; contents are not read."""
        found = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        found = found.option("pathGlobFilter", "*.parquet").load(paths)
        return {r.path: r.length for r in found.select("path", "length").collect()}

    def _listed(self) -> dict[str, bool]:
        newest = read_latest_version(self.spark, self._lists, FILES)
        return {} if newest is None else {r.file: r.merged for r in newest.collect()}

    def files(self) -> dict[str, int]:
        """The files that hold the lake's current rows, with their sizes."""
        listed = self._listed()
        current = [file for file, merged in listed.items() if merged]
        return {file: size for file, size in self._sizes([self.landed, *current]).items() if listed.get(file, True)}

    def read(self) -> DataFrame:
        files = list(self.files())
        return self.spark.read.schema(self.schema).parquet(*files) if files else self.spark.createDataFrame([], self.schema)

    def merge(self, target_bytes: int = TARGET_BYTES) -> int:
        """Merge the files under half the target size into files near it; returns how many were merged."""
        listed = self._listed()
        small = {file: size for file, size in self.files().items() if 2 * size < target_bytes}
        if len(small) < 2:
            return 0
        folder = f"{self._merged}/{uuid.uuid4().hex[:12]}"
        rows = self.spark.read.schema(self.schema).parquet(*small)
        rows.coalesce(-(-sum(small.values()) // target_bytes)).write.parquet(folder)
        # Landed files stay listed as merged away; earlier merged files that went into these just leave.
        now = {file: merged for file, merged in listed.items() if file not in small}
        now |= {file: False for file in small if file not in listed}
        now |= {file: True for file in self._sizes([folder])}
        versions = list_batches(self.spark, self._lists)
        lists = self.spark.createDataFrame(list(now.items()), FILES).coalesce(1)
        write_batch(lists, self._lists, versions[-1] + 1 if versions else 0)
        return len(small)
