"""Streaming sources: the change topic (Kafka, or landed broker files) and tailed Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickflow.config import MAX_RECORDS_PER_TRIGGER, TRADE_TOPIC
from tickflow.schemas import BROKER_RECORD


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream accepts: folders as they are, a single file as a one-file glob."""
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Tail a Parquet folder with a declared schema (new files become micro-batches).

    Micro-batches can be capped by file count or by bytes (a batch still takes
    at least one whole file).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(stream_path(spark, path))


def topic_stream(
    spark: SparkSession,
    *,
    bootstrap_servers: str | None = None,
    topic: str = TRADE_TOPIC,
    starting_offsets: str = "earliest",
    max_records_per_trigger: int = MAX_RECORDS_PER_TRIGGER,
    landed_path: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Broker records of the change topic as a stream, in Kafka's record schema.

    With ``bootstrap_servers`` this subscribes to the topic from
    ``starting_offsets`` and caps each micro-batch at ``max_records_per_trigger``
    records. Otherwise it tails ``landed_path``, broker records landed as
    Parquet, where the cap is expressed in files or bytes per trigger; the
    topic filter is applied by the decoders downstream.
    """
    if bootstrap_servers:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("maxOffsetsPerTrigger", max_records_per_trigger)
            .option("failOnDataLoss", "true")
            .load()
        )
    if landed_path is None:
        raise ValueError("give bootstrap_servers or landed_path")
    return parquet_stream(spark, landed_path, BROKER_RECORD, max_files_per_trigger, max_bytes_per_trigger)
