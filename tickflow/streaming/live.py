"""Live views from streams: trade dedup, latest price per symbol, minute bars, table upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickflow.config import UPSERT_OPS, new_work_dir
from tickflow.functions.numbers import numeric_id, price_half_up
from tickflow.functions.time import epoch_nanos_to_timestamp, exchange_date
from tickflow.operators.changes import apply_changes, decode_trade_changes
from tickflow.operators.ranking import latest_per_key
from tickflow.plans.change_log import (
    APPLY_CHANGES_TO_STORE_SQL,
    CHANGE_LOG,
    DECODED_LOG_SQL,
    merge_changes,
    read_log,
    write_log,
)
from tickflow.schemas import TRADE_FEED, TRADE_STORE
from tickflow.sinks.batches import batch_path, list_batches, read_batches, read_latest_version, write_batch
from tickflow.sinks.dated import DatedTable, trading_day
from tickflow.sources.streams import parquet_stream, topic_stream
from tickflow.sources.tables import read_table, table_path
from tickflow.streaming.runner import run_available

DEDUP_SCHEMA = StructType(
    [f if f.name != "time" else StructField("time", TimestampType()) for f in TRADE_FEED.fields]
)


# ------------------------------------------------------------ trade dedup


def first_fetches(feed: DataFrame) -> DataFrame:
    """The running state of the dedup stream: per id its ``first`` fetch, and the trading days it was seen on."""
    fetch = F.struct("fetched_at", "fetch_id", *(c for c in feed.columns if c not in ("fetched_at", "fetch_id")))
    day = trading_day(epoch_nanos_to_timestamp("time"))
    return feed.groupBy("id").agg(F.min(fetch).alias("first"), F.collect_set(day).alias("days"))


def merge_first_fetches(changed: DataFrame, out_dir: str) -> None:
    """Put the ids that a micro-batch brought into the trade folder, each in place of what it had.

    Only trading days on which these ids were seen are written again, whatever the history
    holds. Merging a batch again changes nothing, so a restart may repeat it.
    """
    table = DatedTable(changed.sparkSession, out_dir, DEDUP_SCHEMA)
    rows = changed.select("first.*").withColumn("time", epoch_nanos_to_timestamp("time"))
    if not table.next_version():
        # Nothing is stored yet, so the first batch, often the whole backlog, is only written.
        table.replace(rows)
        return
    changed.persist()
    try:
        days = {r.day for r in changed.select(F.explode("days").alias("day")).distinct().collect()}
        table.replace(table.read(days).join(changed.select("id"), "id", "left_anti").unionByName(rows), days)
    finally:
        changed.unpersist()


def start_trade_dedup(feed: DataFrame, out_dir: str, checkpoint: str) -> DataStreamWriter:
    """Keep in ``out_dir`` each trade id of the streamed ``feed`` once, from its first fetch.

    Spark's state store remembers every id across batches and restarts. So an id that comes
    again costs no look at the stored trades, and an earlier fetch that comes late replaces
    the stored one.
    """
    merge = lambda changed, batch_id: merge_first_fetches(changed, out_dir)
    writer = first_fetches(feed).writeStream.outputMode("update").foreachBatch(merge)
    return writer.option("checkpointLocation", checkpoint)


def stream_trade_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Deduplicate the fetched trade feed as a stream: each id once, from its first fetch."""
    base = out_dir or new_work_dir(spark, "trade_dedup")
    feed = parquet_stream(spark, table_path(data_dir, "trade_feed"), TRADE_FEED, max_files_per_trigger)
    run_available(start_trade_dedup(feed, f"{base}/trades", f"{base}/checkpoint"))
    return DatedTable(spark, f"{base}/trades", DEDUP_SCHEMA).read()


# ------------------------------------------------------- live daily VWAP


def daily_vwap(trades: DataFrame) -> DataFrame:
    """Traded volume, number of trades and VWAP per symbol and exchange day; trades without a price are left out."""
    value = F.sum(price_half_up("price") * F.col("volume")).cast("double")
    totals = trades.where(F.col("price").isNotNull()).groupBy("symbol", exchange_date("time").alias("date"))
    return totals.agg(
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
        F.try_divide(value, F.sum("volume").cast("double")).alias("vwap"),
    )


def stream_daily_vwap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live traded volume and VWAP per symbol and exchange day from the fetched trade stream.

    Each trade id counts once (its first fetch). Prices are taken to the cent, as the
    trade table stores them.
    """
    return daily_vwap(stream_trade_dedup(spark, data_dir, out_dir or new_work_dir(spark, "daily_vwap")))


# ---------------------------------------------------- latest price per symbol

LATEST_PRICE_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("time", TimestampType()),
        StructField("price", DecimalType(18, 2)),
        StructField("id", StringType()),
    ]
)


def latest_price_state(decoded: DataFrame) -> DataFrame:
    """Running per-symbol state: the trade with the greatest time, then numeric id, then offset."""
    trades = decoded.where(
        F.col("op").isin(*UPSERT_OPS) & F.col("time").isNotNull() & F.col("price").isNotNull()
    )
    order = F.struct(F.col("time"), numeric_id("id"), F.col("offset"), F.col("partition"))
    return trades.groupBy("symbol").agg(
        F.max_by(F.struct("time", "price", "id"), order).alias("q")
    )


def stream_latest_price(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the latest traded price per symbol from the change stream in a state table."""
    base = out_dir or new_work_dir(spark, "latest_price")
    records = topic_stream(spark, landed_path=table_path(data_dir, "cdc_records"))
    state = latest_price_state(decode_trade_changes(records))
    table = f"{base}/state"

    def publish(df: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole per-symbol state: one row per symbol.
        write_batch(df.select("symbol", "q.time", "q.price", "q.id"), table, batch_id)

    writer = state.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    run_available(writer)
    latest = read_latest_version(spark, table, LATEST_PRICE_SCHEMA)
    return latest if latest is not None else spark.createDataFrame([], LATEST_PRICE_SCHEMA)


# ----------------------------------------------------------- minute bars


TRADE_VERSION = StructType(
    [
        StructField("id", StringType()),
        StructField("time", TimestampType()),
        StructField("symbol", StringType()),
        StructField("price", DecimalType(18, 2)),
        StructField("volume", LongType()),
        StructField("offset", LongType()),
    ]
)


def live_trade_versions(decoded: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """The latest version of each trade and minute so far; trades later than the watermark are dropped."""
    trades = decoded.where(
        F.col("op").isin(*UPSERT_OPS) & F.col("time").isNotNull() & F.col("price").isNotNull()
    )
    version = F.struct("time", "symbol", "price", "volume", "offset")
    latest = (
        trades.withWatermark("time", watermark)
        .groupBy("id", F.window("time", "1 minute"))
        .agg(F.max_by(version, "offset").alias("v"))
    )
    return latest.select("id", "v.*")


def minute_bars(versions: DataFrame) -> DataFrame:
    """One-minute bars in which each trade counts once, in its latest version, also if that moved it to another minute."""
    minute = F.date_trunc("minute", "time")
    trades = latest_per_key(versions, ["id"], [F.col("offset").desc()])
    order = F.struct(F.col("time"), numeric_id("id"), F.col("offset"))
    return trades.groupBy("symbol", minute.alias("time")).agg(
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close_price"),
        F.sum("volume").alias("volume"),
    )


def stream_bars_1m(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    watermark: str = "10 minutes",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Live minute bars from the trade change stream, those of the current minutes included.

    Redelivered and updated trades replace their earlier version instead of adding to it.
    """
    base = out_dir or new_work_dir(spark, "live_bars")
    records = topic_stream(
        spark, landed_path=table_path(data_dir, "cdc_records"), max_files_per_trigger=max_files_per_trigger
    )
    versions = live_trade_versions(decode_trade_changes(records), watermark)
    writer = (
        versions.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, f"{base}/versions", bid))
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    run_available(writer)
    return minute_bars(read_batches(spark, f"{base}/versions", TRADE_VERSION))


# ---------------------------------------------------------- table upserts

COMPACT_EVERY = 10


def _last_compaction(spark: SparkSession, root: str, before: int | None) -> int:
    """The newest batch (before ``before``, if given) after which the log was compacted, or -1."""
    return max((b for b in list_batches(spark, f"{root}/compacted") if before is None or b < before), default=-1)


def _logged_since(spark: SparkSession, root: str, start: int, before: int | None) -> DataFrame:
    batches = [b for b in list_batches(spark, f"{root}/changes") if b > start and (before is None or b < before)]
    return read_log(spark, f"{root}/changes", batches)


def _latest_changes(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Every change that can be a key's latest among committed batches: the newest compacted
    change state plus every change logged after it (deletes are kept as changes)."""
    start = _last_compaction(spark, root, before)
    logged = _logged_since(spark, root, start, before)
    if start < 0:
        return logged
    return spark.read.schema(CHANGE_LOG).parquet(batch_path(f"{root}/compacted", start)).unionByName(logged)


def compact_change_log(changes: DataFrame) -> DataFrame:
    """One change per key: the greatest offset decides, as the broker commits them."""
    return latest_per_key(
        changes.where(F.col("row_key").isNotNull()),
        ["row_key"],
        [F.col("offset").desc(), F.col("partition").desc()],
    )


def _recent_changes(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The latest change of every key that was changed after the newest compaction."""
    keys = _logged_since(spark, root, _last_compaction(spark, root, before), before).select("row_key")
    return compact_change_log(_latest_changes(spark, root, before).join(keys, "row_key", "left_semi"))


def upserted_table(spark: SparkSession, root: str, base_table: DataFrame) -> DataFrame:
    """The trade table as of the committed micro-batches.

    The newest written version (``base_table`` before the first one) with the changes
    logged since; per key the greatest offset decides, whatever order the batches arrived in.
    """
    table = DatedTable(spark, f"{root}/table", TRADE_STORE)
    stored = table.read() if table.next_version() else base_table
    return apply_changes(stored, _recent_changes(spark, root))


def upsert_batch(
    batch: DataFrame, batch_id: int, base_table: DataFrame, root: str, compact_every: int = COMPACT_EVERY
) -> None:
    """Log one micro-batch of decoded changes; every ``compact_every`` batches, merge them into the table.

    A micro-batch writes only its own changes, so its cost follows the batch size. A merge
    writes the trading days that changed since the last one, then compacts the log to one
    change per key. Merging the same changes again changes nothing, so a replayed batch is safe.
    """
    spark = batch.sparkSession
    write_log(batch, f"{root}/changes", batch_id)
    if (batch_id + 1) % compact_every == 0:
        recent = _recent_changes(spark, root, before=batch_id + 1)
        table = DatedTable(spark, f"{root}/table", TRADE_STORE)
        if table.next_version():
            merge_changes(table, recent)
        else:
            table.replace(apply_changes(base_table, recent))
        write_batch(compact_change_log(_latest_changes(spark, root, before=batch_id + 1)), f"{root}/compacted", batch_id)


def stream_cdc_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Apply the change stream continuously to the trade table: upserts and removals."""
    base = out_dir or new_work_dir(spark, "cdc_upsert")
    store = read_table(spark, data_dir, "trade_store")
    records = topic_stream(spark, landed_path=table_path(data_dir, "cdc_records"))
    writer = records.writeStream.foreachBatch(
        lambda df, bid: upsert_batch(df, bid, store, base, compact_every)
    ).option("checkpointLocation", f"{base}/checkpoint")
    run_available(writer)
    return upserted_table(spark, base, store)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating the
# final result of the stream jobs above; the tests compare with it.

STREAM_TRADE_DEDUP_SQL = """
SELECT fetch_id, fetched_at, symbol, timezone('UTC', make_timestamp(time // 1000)) AS time,
       price, volume, match_type, id
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) AS rn FROM trade_feed) t
WHERE rn = 1
"""

STREAM_LATEST_PRICE_SQL = (
    "WITH"
    + DECODED_LOG_SQL
    + """
SELECT symbol, q.time, q.price, q.id FROM (
  SELECT symbol, arg_max({'time': time, 'price': price, 'id': id},
                         (time, TRY_CAST(id AS DECIMAL(38,0)), "offset", partition)) AS q
  FROM decoded
  WHERE op IN ('c', 'r', 'u') AND time IS NOT NULL AND price IS NOT NULL
  GROUP BY symbol
) s
"""
)

STREAM_CDC_UPSERT_SQL = APPLY_CHANGES_TO_STORE_SQL

STREAM_DAILY_VWAP_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) AS rn FROM trade_feed) t
  WHERE rn = 1 AND price IS NOT NULL
)
SELECT symbol, CAST(make_timestamp(time // 1000) + INTERVAL 7 HOUR AS DATE) AS date,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trades,
       CAST(sum(CAST(price AS DECIMAL(18,2)) * volume) AS DOUBLE) / CAST(sum(volume) AS DOUBLE) AS vwap
FROM f GROUP BY 1, 2
"""
