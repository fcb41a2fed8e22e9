"""Stored summaries that grow with each day's trades: minute bars and daily activity.

Both keep small partial results that can be merged, so a new day costs its own trades and a
question about months of trading reads a few numbers per symbol and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampType

from tickflow.config import new_work_dir
from tickflow.functions.numbers import numeric_id, price_half_up
from tickflow.functions.time import bucket_start, epoch_nanos_to_timestamp, exchange_date
from tickflow.operators.ranking import latest_per_key
from tickflow.schemas import PRICE
from tickflow.sinks.dated import DatedTable, days_of
from tickflow.sources.tables import read_table

_TRADE_KEY = StructType(
    [StructField("time", TimestampType()), StructField("number", DecimalType(38, 0)), StructField("id", StringType())]
)
# The part of a minute's bar that one arrival of trades makes up; the first load has no arrival date.
PARTIAL_BAR = StructType(
    [
        StructField("symbol", StringType()),
        StructField("time", TimestampType()),
        StructField("arrival", DateType()),
        StructField("open_price", PRICE),
        StructField("opened_by", _TRADE_KEY),
        StructField("high", PRICE),
        StructField("low", PRICE),
        StructField("close_price", PRICE),
        StructField("closed_by", _TRADE_KEY),
        StructField("volume", LongType()),
    ]
)


def partial_bars(trades: DataFrame, arrival: dt.date | None) -> DataFrame:
    """One row per symbol and minute, which remembers the trades that opened and closed it."""
    key = F.struct("time", numeric_id("id").alias("number"), "id")
    return trades.groupBy("symbol", bucket_start("time", 1).alias("minute")).agg(
        F.min_by("price", key).alias("open_price"),
        F.min(key).alias("opened_by"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close_price"),
        F.max(key).alias("closed_by"),
        F.sum("volume").alias("volume"),
    ).withColumns({"time": F.col("minute"), "arrival": F.lit(arrival).cast("date")}).drop("minute")


def add_arrival(table: DatedTable, trades: DataFrame, arrival: dt.date | None) -> None:
    """Take the ``trades`` that came first with this arrival into the stored bars.

    Only the trading days of these trades are written again. What an arrival brought before is
    replaced, so applying it again changes nothing, and the order of arrivals does not matter.
    """
    days = days_of(trades)
    others = table.read(days).where(~F.col("arrival").eqNullSafe(F.lit(arrival).cast("date")))
    table.replace(others.unionByName(partial_bars(trades, arrival)), days)


def merged_bars(partial: DataFrame) -> DataFrame:
    """Whole bars from their parts. ``state`` tells whether arrivals left the bar as it was first stored
    ('kept'), added trades to it ('extended') or made it ('new')."""
    first = F.bool_or(F.col("arrival").isNull())
    later = F.bool_or(F.col("arrival").isNotNull())
    return partial.groupBy("symbol", "time").agg(
        F.min_by("open_price", "opened_by").alias("open_price"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close_price", "closed_by").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.when(~later, "kept").when(first, "extended").otherwise("new").alias("state"),
    )


def refresh_minute_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Minute bars of the stored trades, brought up to date with the feed's new trades day by day."""
    base = out_dir or new_work_dir(spark, "minute_bars")
    stored = read_table(spark, data_dir, "trade_store").select("symbol", "time", "price", "volume", "id")
    table = DatedTable(spark, f"{base}/bars", PARTIAL_BAR)
    add_arrival(table, stored, None)

    # A trade arrives with its first fetch; fetches after that bring nothing new.
    feed = read_table(spark, data_dir, "trade_feed").where("price IS NOT NULL")
    first = latest_per_key(feed, ["id"], [F.col("fetched_at").asc(), F.col("fetch_id").asc()])
    new = first.join(stored.select("id"), "id", "left_anti").select(
        "symbol",
        epoch_nanos_to_timestamp("time").alias("time"),
        price_half_up("price").alias("price"),
        "volume",
        "id",
        exchange_date("fetched_at").alias("arrival"),
    )
    new.write.partitionBy("arrival").parquet(f"{base}/arrivals")
    arrived = spark.read.schema(new.schema).parquet(f"{base}/arrivals")
    # One date per day of trading.
    for (arrival,) in arrived.select("arrival").distinct().orderBy("arrival").collect():
        add_arrival(table, arrived.where(F.col("arrival") == arrival), arrival)
    return merged_bars(table.read())


QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Size of the sketches; ranks are then off by about a sixth of a percent, where one percent is allowed.
SKETCH_SIZE = 2_000
FIRST_DATE, LAST_DATE = dt.date(2024, 3, 11), dt.date(2024, 4, 5)


def daily_activity(trades: DataFrame) -> DataFrame:
    """The number of trades and a sketch of their sizes for each symbol and trading day."""
    return trades.groupBy("symbol", exchange_date("time").alias("date")).agg(
        F.count("*").alias("trades"), F.kll_sketch_agg_bigint("volume", SKETCH_SIZE).alias("sizes")
    )


def activity_in(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Trades and their sizes per symbol between two dates, both included, from daily summaries alone."""
    merged = summaries.where(F.col("date").between(first, last)).groupBy("symbol")
    merged = merged.agg(F.sum("trades").alias("trades"), F.kll_merge_agg_bigint("sizes", SKETCH_SIZE).alias("sizes"))
    size_at: dict[str, Column] = {
        name: F.kll_sketch_get_quantile_bigint("sizes", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()
    }
    return merged.select("symbol", F.col("trades").cast("double").alias("distinct_trades"), *size_at.values())


def activity_between_dates(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = FIRST_DATE,
    last: dt.date = LAST_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """How often each symbol traded between two dates and in what sizes, from one stored summary per day."""
    base = out_dir or new_work_dir(spark, "activity")
    feed = read_table(spark, data_dir, "trade_feed")
    once = latest_per_key(feed, ["symbol", "id"], [F.col("fetched_at").asc(), F.col("fetch_id").asc()])
    summaries = daily_activity(once.withColumn("time", epoch_nanos_to_timestamp("time")))
    # A few files for each date: a range then opens only its own.
    summaries.hint("rebalance", F.col("date")).write.partitionBy("date").parquet(f"{base}/days")
    return activity_in(spark.read.parquet(f"{base}/days"), first, last)


# Reference SQL (DuckDB) for the refreshed bars: those of all trades together.
REFRESH_MINUTE_BARS_SQL = """
WITH n AS (
  SELECT symbol, timezone('UTC', make_timestamp(time // 1000)) AS time,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS price, volume, id, true AS is_new
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) AS rn
        FROM trade_feed WHERE price IS NOT NULL) f
  WHERE rn = 1 AND id NOT IN (SELECT id FROM trade_store)
),
t AS (SELECT symbol, time, price, volume, id, false AS is_new FROM trade_store UNION ALL SELECT * FROM n)
SELECT symbol, timezone('UTC', date_trunc('minute', timezone('UTC', time))) AS time,
       arg_min(price, (time, TRY_CAST(id AS DECIMAL(38,0)), id)) AS open_price,
       max(price) AS high, min(price) AS low,
       arg_max(price, (time, TRY_CAST(id AS DECIMAL(38,0)), id)) AS close_price,
       CAST(sum(volume) AS BIGINT) AS volume,
       CASE WHEN NOT bool_or(is_new) THEN 'kept' WHEN bool_and(is_new) THEN 'new' ELSE 'extended' END AS state
FROM t GROUP BY 1, 2
"""
