"""Per-micro-batch folders: exactly-once output for ``foreachBatch`` sinks.

A micro-batch writes ``<root>/batch=<id>`` with overwrite, so a replay of the
same batch after a failure replaces its own partial output. Readers list the
root and read every batch folder (or the newest, for versioned state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_PREFIX = "batch="


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"


def list_batches(spark: SparkSession, root: str) -> list[int]:
    """Committed batch ids under ``root`` (folders holding a _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hroot):
        return []
    ids = []
    for st in fs.listStatus(hroot):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(BATCH_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                ids.append(int(name[len(BATCH_PREFIX):]))
    return sorted(ids)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's folder; a replay of the same batch replaces only that folder."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(
    spark: SparkSession, root: str, schema: StructType, before: int | None = None
) -> DataFrame:
    """All committed batches (optionally only those before ``before``) as one DataFrame."""
    ids = [b for b in list_batches(spark, root) if before is None or b < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_path(root, b) for b in ids])


def read_latest_version(
    spark: SparkSession, root: str, schema: StructType, before: int | None = None
) -> DataFrame | None:
    """The newest committed batch folder (a full table version), or None."""
    ids = [b for b in list_batches(spark, root) if before is None or b < before]
    if not ids:
        return None
    return spark.read.schema(schema).parquet(batch_path(root, ids[-1]))
