"""File sinks: Parquet appends and versioned rewrites, CSV with a header, JSON lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

STREAM_METADATA = "_spark_metadata"


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _is_stream_sink(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/" + STREAM_METADATA)))


def write_new_version(
    df: DataFrame, path: str, inputs: tuple[str, ...] = (), partition_by: list[str] | None = None
) -> None:
    """Write ``df`` as a new lake version folder, which must not exist yet.

    Refuses one of the job's own inputs or a folder a streaming query writes
    (marked by its ``_spark_metadata`` log) with a clear message; any other
    existing folder is refused by the writer itself, so nothing is replaced.
    """
    norm = os.path.normpath(path)
    if any(os.path.normpath(i) == norm for i in inputs):
        raise ValueError(f"refusing to overwrite an input of the same job: {path}")
    if _is_stream_sink(df.sparkSession, path):
        raise ValueError(f"refusing to overwrite a streaming sink folder: {path}")
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV with a header; without a schema every column is a string. Quoted values may hold line breaks."""
    r = spark.read.option("header", "true").option("multiLine", "true").option("enforceSchema", "false")
    if schema is not None:
        r = r.schema(schema)
    else:
        r = r.option("inferSchema", "false")
    return r.csv(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


JSON_DOC_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("time", TimestampType()),
        StructField("doc", StringType()),
    ]
)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType = JSON_DOC_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).json(path)
