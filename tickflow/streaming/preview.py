"""Preview a decoded change stream on the console, with full column text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tickflow.config import new_work_dir
from tickflow.plans.change_log import preview_changes
from tickflow.sinks.batches import read_batches, write_batch
from tickflow.sources.streams import topic_stream
from tickflow.sources.tables import table_path
from tickflow.streaming.runner import run_available

PREVIEW_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("op", StringType()),
        StructField("symbol", StringType()),
        StructField("price_text", StringType()),
    ]
)


def console_preview(stream: DataFrame, num_rows: int = 20):
    """Writer showing each micro-batch on the console, untruncated (start it to run)."""
    return stream.writeStream.format("console").option("truncate", "false").option("numRows", num_rows)


def decode_wrapped_envelopes(spark: SparkSession, data_dir: str, out_dir: str | None = None, num_rows: int = 20) -> DataFrame:
    """Preview the trade change stream (symbol, price as written, op), bare or wrapped envelopes.

    Each micro-batch is shown untruncated and also kept in a batch folder,
    which is returned as the preview's full result.
    """
    base = out_dir or new_work_dir(spark, "change_preview")
    records = topic_stream(spark, landed_path=table_path(data_dir, "cdc_records"))

    def show_and_keep(df: DataFrame, batch_id: int) -> None:
        df.show(num_rows, truncate=False)
        write_batch(df, f"{base}/rows", batch_id)

    writer = preview_changes(records).writeStream.foreachBatch(show_and_keep).option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    run_available(writer)
    return read_batches(spark, f"{base}/rows", PREVIEW_SCHEMA)
