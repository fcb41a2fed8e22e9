"""Land the trade change stream in a typed Parquet lake, quarantining undecodable records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickflow.config import MAX_RECORDS_PER_TRIGGER, TRADE_TOPIC, new_work_dir
from tickflow.operators.changes import decode_parsed, parse_records
from tickflow.plans.change_log import DECODED_LOG_SQL
from tickflow.schemas import BROKER_RECORD, PRICE
from tickflow.sinks.batches import read_batches, write_batch
from tickflow.sources.streams import topic_stream
from tickflow.sources.tables import table_path
from tickflow.streaming.runner import run_available, run_with_progress

LAKE_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("op", StringType()),
        StructField("row_key", StringType()),
        StructField("symbol", StringType()),
        StructField("time", TimestampType()),
        StructField("price", PRICE),
        StructField("volume", LongType()),
        StructField("match_type", StringType()),
        StructField("id", StringType()),
        StructField("insert_time", TimestampType()),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("raw", StringType()),
    ]
)


def land_batch(batch: DataFrame, lake_dir: str, quarantine_dir: str, batch_id: int, topic: str = TRADE_TOPIC) -> None:
    """Decode one micro-batch into the lake and quarantine folders (replay-safe).

    Records are kept decoded between the two writes, and raw text only where it goes to quarantine.
    The landing time is a constant of its micro-batch, so it is added afterwards: generated code
    that holds it is compiled anew each time, which is quick for the write but not for the decoder.
    """
    decoded = decode_parsed(parse_records(batch, topic)).select(
        "valid",
        *[c for c in LAKE_SCHEMA.fieldNames() if c != "insert_time"],
        "timestamp",
        F.when(~F.col("valid"), F.col("raw")).alias("raw"),
    )
    decoded.persist()
    lake = decoded.where("valid").withColumn("insert_time", F.current_timestamp())
    write_batch(lake.select(*LAKE_SCHEMA.fieldNames()), lake_dir, batch_id)
    write_batch(decoded.where(~F.col("valid")).select(*QUARANTINE_SCHEMA.fieldNames()), quarantine_dir, batch_id)
    decoded.unpersist()


def start_landing(records: DataFrame, lake_dir: str, quarantine_dir: str, checkpoint: str):
    """The landing query's writer: each micro-batch is decoded and written exactly once."""
    return (
        records.writeStream.foreachBatch(lambda df, bid: land_batch(df, lake_dir, quarantine_dir, bid))
        .option("checkpointLocation", checkpoint)
    )


def landing_writer(spark: SparkSession, data_dir: str, base: str, max_records: int = MAX_RECORDS_PER_TRIGGER):
    """The landing query over landed broker records, at most ``max_records`` of them per micro-batch.

    A file source counts files and a task reads at least one, so the records are first laid out
    in files so small that a micro-batch has one for every core.
    """
    staged = f"{base}/records"
    files = min(spark.sparkContext.defaultParallelism, max_records)
    records = spark.read.schema(BROKER_RECORD).parquet(table_path(data_dir, "cdc_records"))
    records.write.mode("ignore").option("maxRecordsPerFile", max_records // files).parquet(staged)
    stream = topic_stream(spark, landed_path=staged, max_files_per_trigger=files)
    return start_landing(stream, f"{base}/lake", f"{base}/quarantine", f"{base}/checkpoint")


def changes_to_lake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the change stream from its earliest offset into a typed lake; returns the lake."""
    base = out_dir or new_work_dir(spark, "landing")
    run_available(landing_writer(spark, data_dir, base))
    return read_batches(spark, f"{base}/lake", LAKE_SCHEMA)


def stream_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_records: int = MAX_RECORDS_PER_TRIGGER
) -> DataFrame:
    """Per micro-batch of the landing stream: batch id, input rows and source offsets."""
    base = out_dir or new_work_dir(spark, "landing")
    return run_with_progress(spark, landing_writer(spark, data_dir, base, max_records))


# Reference SQL (DuckDB dialect) for the landed lake; insert_time is the landing
# time and is left out.
CHANGES_TO_LAKE_SQL = (
    "WITH"
    + DECODED_LOG_SQL
    + """
SELECT partition, "offset", op, row_key, symbol, time, price, volume, match_type, id FROM decoded
"""
)
