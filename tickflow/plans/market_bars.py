"""Bar jobs: OHLCV bars from stored trades, vendor bar history and bar reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickflow.config import new_work_dir
from tickflow.functions.numbers import numeric_id, price_half_up
from tickflow.functions.time import (
    bucket_start,
    epoch_nanos_to_timestamp,
    exchange_date,
    exchange_seconds_of_day,
    is_weekday,
    iso_utc_text,
)
from tickflow.operators import bars as B
from tickflow.operators.ranking import latest_per_key, top_n_per_key
from tickflow.sinks.dated import DatedTable, days_of
from tickflow.sinks.files import read_json_lines, write_json_lines
from tickflow.sources.tables import read_table

BAR_COLUMNS = ("symbol", "time", "open_price", "high", "low", "close_price", "volume")


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_store").select("symbol", "time", "price", "volume", "id")


def bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars per symbol from stored trades (all trades, in or out of session)."""
    return B.bars_from_trades(_trades(spark, data_dir), "1m").select(*BAR_COLUMNS)


def bars_intraday_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """5m, 15m, 30m and 1H bars, rolled up from one-minute bars."""
    return B.intraday_rollup(bars_1m(spark, data_dir))


def bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily (1D) bars per symbol and exchange date, with the number of trades."""
    bars = B.ohlcv(_trades(spark, data_dir), B.bucket_column("1D"), "date", count_trades=True)
    return bars.select("symbol", "date", "open_price", "high", "low", "close_price", "volume", "trades")


def bars_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (1W) bars; weeks start on Monday in exchange time."""
    bars = B.ohlcv(_trades(spark, data_dir), B.bucket_column("1W"), "week_start")
    return bars.select("symbol", "week_start", "open_price", "high", "low", "close_price", "volume")


def bars_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly (1M) bars by calendar month in exchange time."""
    bars = B.ohlcv(_trades(spark, data_dir), B.bucket_column("1M"), "month_start")
    return bars.select("symbol", "month_start", "open_price", "high", "low", "close_price", "volume")


DEFAULT_QUOTE_INSTANT = dt.datetime(2024, 4, 15, 7, 0, 0, tzinfo=dt.timezone.utc)


def latest_quote(spark: SparkSession, data_dir: str, at=DEFAULT_QUOTE_INSTANT) -> DataFrame:
    """Per symbol the most recent trade at or before instant ``at`` (ties to greater numeric id)."""
    trades = read_table(spark, data_dir, "trade_store").where(F.col("time") <= F.lit(at))
    order = F.struct(F.col("time"), numeric_id("id"), F.col("id"))
    # A map-side partial aggregate keeps one candidate per symbol per partition,
    # so a symbol holding a large share of trades never gathers in one task.
    latest = trades.groupBy("symbol").agg(
        F.max_by(F.struct("time", "price", "volume", "id"), order).alias("q")
    )
    return latest.select("symbol", "q.time", "q.price", "q.volume", "q.id")


def newest_page_per_symbol(spark: SparkSession, data_dir: str, page_size: int = 100) -> DataFrame:
    """At most ``page_size`` newest trades per symbol, position 1 the newest."""
    trades = read_table(spark, data_dir, "trade_store")
    order = [F.col("time").desc(), numeric_id("id").desc(), F.col("id").desc()]
    page = top_n_per_key(trades, ["symbol"], order, page_size, "position")
    return page.select(
        "symbol", F.col("position").cast("int").alias("position"), "id", "time", "price", "volume", "match_type"
    )


# ---------------------------------------------------------------- vendor bars


def exchange_day_start_nanos(d: dt.date) -> int:
    """Epoch nanoseconds of exchange-local midnight starting date ``d``."""
    return ((d - dt.date(1970, 1, 1)).days * 86_400 - 7 * 3600) * 1_000_000_000


def bar_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bar deliveries with the minute start as a timestamp and a ``closed`` flag."""
    return with_bar_time(read_table(spark, data_dir, "bar_feed"))


def with_bar_time(feed: DataFrame) -> DataFrame:
    t = epoch_nanos_to_timestamp("time")
    return feed.withColumn("time", t).withColumn(
        "closed", F.col("fetched_at") >= F.col("time") + F.expr("INTERVAL 1 MINUTE")
    )


def _latest_delivery(deliveries: DataFrame) -> DataFrame:
    return latest_per_key(
        deliveries, ["symbol", "time"], [F.col("fetched_at").desc(), F.col("fetch_id").desc()]
    )


def bar_history_range(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "FJD",
    start: dt.date = dt.date(2024, 3, 11),
    end: dt.date = dt.date(2024, 3, 15),
) -> DataFrame:
    """One symbol's minute bars between two exchange dates (inclusive), latest delivery each."""
    # The date range becomes a range on the raw nanosecond column, so the
    # filter reaches the Parquet scan; times are truncated to microseconds
    # afterwards, which keeps every bar on the same side of a day boundary.
    lo = exchange_day_start_nanos(start)
    hi = exchange_day_start_nanos(end + dt.timedelta(days=1))
    feed = read_table(spark, data_dir, "bar_feed").where(
        (F.col("symbol") == F.lit(symbol)) & (F.col("time") >= lo) & (F.col("time") < hi)
    )
    d = with_bar_time(feed)
    return _latest_delivery(d).select("time", "open", "high", "low", "close", "volume")


def bars_as_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vendor's current minute bars as JSON documents (latest delivery per bar).

    The documents are written as JSON lines (one bar per line, with symbol and
    time beside ``doc``) and the folder is read back as the result.
    """
    cur = _latest_delivery(bar_deliveries(spark, data_dir))
    doc = F.to_json(
        F.struct(
            iso_utc_text("time").alias("time"),
            "open",
            "high",
            "low",
            "close",
            "volume",
        )
    )
    docs = cur.select("symbol", "time", doc.alias("doc"))
    if out_dir is None:
        out_dir = new_work_dir(spark, "bars_json")
    write_json_lines(docs, out_dir)
    return read_json_lines(spark, out_dir)


UPSERTED_BARS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("time", TimestampType()),
        StructField("open_price", DecimalType(18, 2)),
        StructField("high", DecimalType(18, 2)),
        StructField("low", DecimalType(18, 2)),
        StructField("close_price", DecimalType(18, 2)),
        StructField("volume", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("closed", BooleanType()),
        StructField("fetch_id", LongType()),
    ]
)
UPSERTED_BAR_COLUMNS = UPSERTED_BARS.fieldNames()[:-1]


def merge_bar_deliveries(spark: SparkSession, table_dir: str, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into the bar history at ``table_dir``; returns the new version.

    Per (symbol, time) the delivery fetched last wins. Only the trading days that were
    delivered are read and written. Merging the same deliveries again changes no row.
    """
    rows = deliveries.select(
        "symbol",
        "time",
        price_half_up("open").alias("open_price"),
        price_half_up("high").alias("high"),
        price_half_up("low").alias("low"),
        price_half_up("close").alias("close_price"),
        "volume",
        "fetched_at",
        "closed",
        "fetch_id",
    )
    table = DatedTable(spark, table_dir, UPSERTED_BARS)
    if table.next_version():
        rows = table.read(days_of(rows)).unionByName(rows)
    table.replace(_latest_delivery(rows))
    return table.read()


def upsert_bar_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bar history where every delivery upserts its (symbol, time): the latest fetched wins."""
    table_dir = table_dir or new_work_dir(spark, "bar_history_upserts")
    merged = merge_bar_deliveries(spark, table_dir, bar_deliveries(spark, data_dir))
    return merged.select(*UPSERTED_BAR_COLUMNS)


def bar_trade_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes where the vendor's closed bars and bars built from fetched trades disagree."""
    deliveries = bar_deliveries(spark, data_dir)
    vendor = _latest_delivery(deliveries.where("closed")).select(
        "symbol",
        "time",
        F.col("open").alias("v_open"),
        F.col("high").alias("v_high"),
        F.col("low").alias("v_low"),
        F.col("close").alias("v_close"),
        F.col("volume").alias("v_volume"),
    )
    bar_symbols = deliveries.select("symbol").distinct()
    feed = read_table(spark, data_dir, "trade_feed").where(F.col("price").isNotNull())
    feed = feed.join(bar_symbols, "symbol", "left_semi")
    first = latest_per_key(
        feed, ["symbol", "id"], [F.col("fetched_at").asc(), F.col("fetch_id").asc()]
    ).withColumn("time", epoch_nanos_to_timestamp("time"))
    traded = B.ohlcv(first, bucket_start("time", 1), "time").select(
        "symbol",
        "time",
        F.col("open_price").alias("t_open"),
        F.col("high").alias("t_high"),
        F.col("low").alias("t_low"),
        F.col("close_price").alias("t_close"),
        F.col("volume").alias("t_volume"),
    )
    j = vendor.join(traded, ["symbol", "time"], "full_outer")
    differs = ~(
        F.col("v_open").eqNullSafe(F.col("t_open"))
        & F.col("v_high").eqNullSafe(F.col("t_high"))
        & F.col("v_low").eqNullSafe(F.col("t_low"))
        & F.col("v_close").eqNullSafe(F.col("t_close"))
        & F.col("v_volume").eqNullSafe(F.col("t_volume"))
    )
    status = (
        F.when(F.col("t_volume").isNull() & F.col("t_open").isNull(), F.lit("vendor_only"))
        .when(F.col("v_volume").isNull() & F.col("v_open").isNull(), F.lit("trades_only"))
        .when(differs, F.lit("differs"))
    )
    return (
        j.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            "symbol",
            "time",
            "status",
            F.col("v_volume").alias("vendor_volume"),
            F.col("t_volume").alias("trade_volume"),
        )
    )


SESSION_MINUTES_PER_DAY = 270


def session_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading-session minutes per symbol and weekday for which no vendor bar arrived."""
    d = bar_deliveries(spark, data_dir).select("symbol", "time")
    d = d.withColumn("date", exchange_date("time")).where(is_weekday("date"))
    sod = exchange_seconds_of_day("time")
    in_session = ((sod >= 9 * 3600) & (sod < 11 * 3600 + 1800)) | (
        (sod >= 13 * 3600) & (sod < 15 * 3600)
    )
    out = d.groupBy("symbol", "date").agg(
        F.count_distinct(F.when(in_session, F.col("time"))).alias("bars_in_session")
    )
    return out.withColumn(
        "missing_minutes", F.lit(SESSION_MINUTES_PER_DAY) - F.col("bars_in_session")
    ).select("symbol", "date", "bars_in_session", "missing_minutes")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating the
# result of each job above with default parameters; the tests compare with it.

BARS_1M_SQL = """
SELECT symbol,
       timezone('UTC', date_trunc('minute', timezone('UTC', time))) AS time,
       arg_min(price, (time, TRY_CAST(id AS DECIMAL(38,0)), id)) AS open_price,
       max(price) AS high, min(price) AS low,
       arg_max(price, (time, TRY_CAST(id AS DECIMAL(38,0)), id)) AS close_price,
       CAST(sum(volume) AS BIGINT) AS volume
FROM trade_store
GROUP BY 1, 2
"""

BARS_INTRADAY_ROLLUP_SQL = """
WITH iv(interval, minutes) AS (VALUES ('5m', 5), ('15m', 15), ('30m', 30), ('1H', 60)),
t AS (
  SELECT *, epoch_us(time) + 25200000000 AS local_us FROM trade_store
)
SELECT iv.interval, symbol,
       timezone('UTC', make_timestamp(local_us - (local_us % (minutes * CAST(60000000 AS BIGINT))) - 25200000000)) AS time,
       arg_min(price, (time, TRY_CAST(id AS DECIMAL(38,0)), id)) AS open_price,
       max(price) AS high, min(price) AS low,
       arg_max(price, (time, TRY_CAST(id AS DECIMAL(38,0)), id)) AS close_price,
       CAST(sum(volume) AS BIGINT) AS volume
FROM t, iv
GROUP BY 1, 2, 3
"""

_CALENDAR_BARS_SQL = """
SELECT symbol, {bucket} AS {name},
       arg_min(price, (time, TRY_CAST(id AS DECIMAL(38,0)), id)) AS open_price,
       max(price) AS high, min(price) AS low,
       arg_max(price, (time, TRY_CAST(id AS DECIMAL(38,0)), id)) AS close_price,
       CAST(sum(volume) AS BIGINT) AS volume{extra}
FROM (SELECT *, CAST(timezone('UTC', time) + INTERVAL 7 HOUR AS DATE) AS xdate FROM trade_store) t
GROUP BY 1, 2
"""

BARS_DAILY_SQL = _CALENDAR_BARS_SQL.format(
    bucket="xdate", name="date", extra=",\n       count(*) AS trades"
)
BARS_WEEKLY_SQL = _CALENDAR_BARS_SQL.format(
    bucket="CAST(date_trunc('week', xdate) AS DATE)", name="week_start", extra=""
)
BARS_MONTHLY_SQL = _CALENDAR_BARS_SQL.format(
    bucket="CAST(date_trunc('month', xdate) AS DATE)", name="month_start", extra=""
)

LATEST_QUOTE_SQL = """
SELECT symbol, q.time, q.price, q.volume, q.id
FROM (
  SELECT symbol,
         arg_max({'time': time, 'price': price, 'volume': volume, 'id': id},
                 (time, TRY_CAST(id AS DECIMAL(38,0)), id)) AS q
  FROM trade_store
  WHERE time <= TIMESTAMPTZ '2024-04-15 07:00:00+00'
  GROUP BY symbol
) s
"""

NEWEST_PAGE_PER_SYMBOL_SQL = """
SELECT symbol, CAST(position AS INTEGER) AS position, id, time, price, volume, match_type
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol
                               ORDER BY time DESC, TRY_CAST(id AS DECIMAL(38,0)) DESC, id DESC) AS position
  FROM trade_store
) t
WHERE position <= 100
"""

_DELIVERIES_SQL = """
deliveries AS (
  SELECT *, timezone('UTC', make_timestamp(time // 1000)) AS bar_time,
         fetched_at >= timezone('UTC', make_timestamp(time // 1000)) + INTERVAL 1 MINUTE AS closed
  FROM bar_feed
)"""

BAR_HISTORY_RANGE_SQL = (
    "WITH"
    + _DELIVERIES_SQL
    + """
SELECT bar_time AS time, open, high, low, close, volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM deliveries
  WHERE symbol = 'FJD'
    AND CAST(timezone('UTC', bar_time) + INTERVAL 7 HOUR AS DATE) BETWEEN DATE '2024-03-11' AND DATE '2024-03-15'
) t
WHERE rn = 1
"""
)

UPSERT_BAR_HISTORY_SQL = (
    "WITH"
    + _DELIVERIES_SQL
    + """
SELECT symbol, bar_time AS time,
       CAST(open AS DECIMAL(18,2)) AS open_price, CAST(high AS DECIMAL(18,2)) AS high,
       CAST(low AS DECIMAL(18,2)) AS low, CAST(close AS DECIMAL(18,2)) AS close_price,
       volume, fetched_at, closed
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM deliveries
) t
WHERE rn = 1
"""
)

BAR_TRADE_RECONCILIATION_SQL = (
    "WITH"
    + _DELIVERIES_SQL
    + """,
vendor AS (
  SELECT symbol, bar_time AS time, open AS v_open, high AS v_high, low AS v_low, close AS v_close, volume AS v_volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM deliveries WHERE closed) d
  WHERE rn = 1
),
first_fetch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, id ORDER BY fetched_at, fetch_id) AS rn
    FROM trade_feed
    WHERE price IS NOT NULL AND symbol IN (SELECT DISTINCT symbol FROM bar_feed)
  ) f WHERE rn = 1
),
trades AS (
  SELECT symbol, timezone('UTC', date_trunc('minute', make_timestamp(time // 1000))) AS time,
         arg_min(price, (time // 1000, TRY_CAST(id AS DECIMAL(38,0)), id)) AS t_open,
         max(price) AS t_high, min(price) AS t_low,
         arg_max(price, (time // 1000, TRY_CAST(id AS DECIMAL(38,0)), id)) AS t_close,
         CAST(sum(volume) AS BIGINT) AS t_volume
  FROM first_fetch GROUP BY 1, 2
)
SELECT symbol, time,
       CASE WHEN t.t_volume IS NULL AND t.t_open IS NULL THEN 'vendor_only'
            WHEN v.v_volume IS NULL AND v.v_open IS NULL THEN 'trades_only'
            ELSE 'differs' END AS status,
       v_volume AS vendor_volume, t_volume AS trade_volume
FROM vendor v FULL OUTER JOIN trades t USING (symbol, time)
WHERE v.v_open IS DISTINCT FROM t.t_open OR v.v_high IS DISTINCT FROM t.t_high
   OR v.v_low IS DISTINCT FROM t.t_low OR v.v_close IS DISTINCT FROM t.t_close
   OR v.v_volume IS DISTINCT FROM t.t_volume
"""
)

SESSION_COVERAGE_GAPS_SQL = """
WITH b AS (
  SELECT symbol, time // 1000 AS us,
         CAST(make_timestamp(time // 1000) + INTERVAL 7 HOUR AS DATE) AS date,
         ((time // 1000 + 25200000000) % 86400000000) // 1000000 AS sod
  FROM bar_feed
)
SELECT symbol, date,
       count(DISTINCT CASE WHEN (sod >= 9 * 3600 AND sod < 11 * 3600 + 1800)
                             OR (sod >= 13 * 3600 AND sod < 15 * 3600) THEN us END) AS bars_in_session,
       270 - count(DISTINCT CASE WHEN (sod >= 9 * 3600 AND sod < 11 * 3600 + 1800)
                                  OR (sod >= 13 * 3600 AND sod < 15 * 3600) THEN us END) AS missing_minutes
FROM b
WHERE isodow(date) <= 5
GROUP BY 1, 2
"""
