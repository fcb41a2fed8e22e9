"""Analytics over stored and fetched trades: returns, trends, signals, flow and turnover."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.config import INDEX_VN100, MICROS_PER_DAY, new_work_dir
from tickflow.functions.numbers import numeric_id
from tickflow.functions.time import (
    epoch_nanos_to_timestamp,
    exchange_date,
    exchange_seconds_of_day,
    integral_div,
    is_weekday,
)
from tickflow.operators.ranking import global_row_number, latest_per_key, top_n_per_key
from tickflow.schemas import TRADE_STORE_COLUMNS, TURNOVER
from tickflow.sources.tables import read_table

_OFFSET_NS = 7 * 3600 * 1_000_000_000


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_store")


def daily_closes(trades: DataFrame) -> DataFrame:
    """Close per (symbol, exchange date): the latest trade's price, ties to the greater numeric id."""
    order = F.struct(F.col("time"), numeric_id("id"), F.col("id"))
    return trades.groupBy("symbol", exchange_date("time").alias("date")).agg(
        F.max_by("price", order).alias("close_price")
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close returns per symbol over the dates it traded."""
    closes = daily_closes(_store(spark, data_dir))
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("close_price").over(w)
    return closes.select(
        "symbol",
        "date",
        "close_price",
        prev.alias("prev_close"),
        (F.try_divide(F.col("close_price").cast("double"), prev.cast("double")) - F.lit(1.0)).alias("daily_return"),
    )


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of daily close on calendar day number, per symbol."""
    closes = daily_closes(_store(spark, data_dir))
    x = F.unix_date("date").cast("double")
    y = F.col("close_price").cast("double")
    return closes.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.regr_slope(y, x).alias("slope"),
    )


def moving_average_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy/sell indications from the moving averages of stored trades' daily closes."""
    return crossing_signals(daily_closes(_store(spark, data_dir)))


def crossing_signals(closes: DataFrame) -> DataFrame:
    """Buy/sell indications where the 5-day average of closes crosses the 20-day average."""
    w = Window.partitionBy("symbol").orderBy("date")

    def total(n: int):
        frame = w.rowsBetween(-(n - 1), Window.currentRow)
        return F.when(F.count(F.lit(1)).over(frame) >= n, F.sum("close_price").over(frame))

    # Averages are compared as exact sums: 5-day above 20-day means four 5-day sums above one 20-day sum.
    s = closes.withColumns({"sum_5": total(5), "sum_20": total(20)})
    s = s.withColumn("ahead", F.signum(F.col("sum_5") * 4 - F.col("sum_20")))
    before = F.lag("ahead").over(w)
    signal = F.when((before <= 0) & (F.col("ahead") > 0), "buy").when((before >= 0) & (F.col("ahead") < 0), "sell")
    mean = lambda n: (F.col(f"sum_{n}").cast("double") / n).alias(f"sma_{n}")
    return s.select("symbol", "date", "close_price", mean(5), mean(20), signal.alias("signal"))


EMA_SPAN = 10


EMA_BLOCK = 256


def with_ema(df: DataFrame, value: str, order: str, key: str, alpha: float, name: str) -> DataFrame:
    """Add the moving average of the recurrence e[0] = v[0], e[i] = alpha * v[i] + (1 - alpha) * e[i - 1].

    Each key's rows are cut into blocks. Inside a block the average is a weighted running
    sum, and the value at the end of each block is carried into the next, so every value of
    the history counts and a row costs the same however long the history is.
    """
    keep = 1.0 - alpha
    w = Window.partitionBy(key).orderBy(order)
    numbered = df.withColumn("__i", F.row_number().over(w) - 1).withColumns(
        {"__block": F.floor(F.col("__i") / EMA_BLOCK), "__k": F.col("__i") % EMA_BLOCK}
    )
    share = F.when(F.col("__i") == 0, 1.0).otherwise(alpha)
    weighted = share * F.col(value).cast("double") * F.pow(F.lit(keep), -F.col("__k"))
    inside = F.pow(F.lit(keep), F.col("__k")) * F.sum(weighted).over(Window.partitionBy(key, "__block").orderBy(order))
    ends = F.collect_list(F.when(F.col("__k") == EMA_BLOCK - 1, F.col("__inside"))).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = F.aggregate(ends, F.lit(0.0), lambda before, end: end + before * keep**EMA_BLOCK)
    return (
        numbered.withColumn("__inside", inside)
        .withColumn("__carried", carried)
        .withColumn(name, F.col("__inside") + F.pow(F.lit(keep), F.col("__k") + 1) * F.col("__carried"))
        .drop("__i", "__block", "__k", "__inside", "__carried")
    )


def ema_trend(spark: SparkSession, data_dir: str, span: int = EMA_SPAN) -> DataFrame:
    """Exponential moving average of daily closes by its recurrence, a = 2 / (span + 1)."""
    alpha = 2.0 / (span + 1)
    closes = daily_closes(_store(spark, data_dir))
    averaged = with_ema(closes, "close_price", "date", "symbol", alpha, "ema_10")
    return averaged.select("symbol", "date", "close_price", "ema_10")


def live_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running volume and VWAP per symbol through each exchange day, one row per trade.

    Trades are windowed per (symbol, date, minute) so one busy symbol-day is
    split over many tasks; each minute's running sums are then offset by the
    totals of the earlier minutes of the same day, computed on a per-minute
    table (at most 1,440 rows per symbol and day).
    """
    t = _store(spark, data_dir).select("id", "symbol", "time", "price", "volume")
    t = t.withColumns(
        {
            "date": exchange_date("time"),
            "chunk": integral_div(exchange_seconds_of_day("time"), 60).cast("int"),
            "value": F.col("price") * F.col("volume"),
        }
    )
    order = [F.col("time"), numeric_id("id"), F.col("id")]
    running = Window.partitionBy("symbol", "date", "chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = t.withColumns(
        {"cv": F.sum("volume").over(running), "cval": F.sum("value").over(running)}
    )
    per_chunk = t.groupBy("symbol", "date", "chunk").agg(
        F.sum("volume").alias("cv_total"), F.sum("value").alias("cval_total")
    )
    before = Window.partitionBy("symbol", "date").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_chunk.select(
        "symbol",
        "date",
        "chunk",
        F.coalesce(F.sum("cv_total").over(before), F.lit(0)).alias("ov"),
        F.coalesce(F.sum("cval_total").over(before), F.lit(0)).alias("oval"),
    )
    j = within.join(offsets, ["symbol", "date", "chunk"])
    cum_volume = (F.col("cv") + F.col("ov")).cast("bigint")
    cum_value = F.col("cval") + F.col("oval")
    return j.select(
        "id",
        "symbol",
        "time",
        cum_volume.alias("cum_volume"),
        F.try_divide(cum_value.cast("double"), cum_volume.cast("double")).alias("vwap"),
    )


def buy_sell_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy, sell and other volume per symbol and exchange date with order-flow imbalance."""
    t = _store(spark, data_dir)
    mt = F.col("match_type")
    agg = t.groupBy("symbol", exchange_date("time").alias("date")).agg(
        F.sum(F.when(mt == "Buy", F.col("volume")).otherwise(0)).cast("bigint").alias("buy_volume"),
        F.sum(F.when(mt == "Sell", F.col("volume")).otherwise(0)).cast("bigint").alias("sell_volume"),
        F.sum(F.when(mt.isin("Buy", "Sell"), 0).otherwise(F.col("volume"))).cast("bigint").alias("other_volume"),
    )
    b, s = F.col("buy_volume").cast("double"), F.col("sell_volume").cast("double")
    return agg.withColumn("imbalance", F.when((b + s) != 0, (b - s) / (b + s)))


def index_turnover(spark: SparkSession, data_dir: str, group: str = INDEX_VN100) -> DataFrame:
    """Daily traded value of an index's members under the membership in force each day.

    Trades are reduced once, map-side first, to one row per (date, symbol);
    the membership lookup and the per-date totals then work on that table.
    """
    trades = _store(spark, data_dir)
    per = trades.groupBy(exchange_date("time").alias("date"), "symbol").agg(
        F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("turnover"),
    )
    members = read_table(spark, data_dir, "group_members").where(F.col("group_symbol") == group)
    # Membership in force on each trading date: an as-of lookup done as one
    # ordered pass over a table with one row per date (trading or snapshot),
    # where a snapshot taken on a date sorts before that date's trades.
    snaps = members.select(F.col("as_of").alias("date"), F.col("as_of"), F.lit(0).alias("__k")).distinct()
    dates = per.select("date").distinct().select(
        "date", F.lit(None).cast("date").alias("as_of"), F.lit(1).alias("__k")
    )
    upto = Window.orderBy("date", "__k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = (
        snaps.unionByName(dates)
        .withColumn("as_of", F.last("as_of", ignorenulls=True).over(upto))
        .where((F.col("__k") == 1) & F.col("as_of").isNotNull())
        .select("date", "as_of")
    )
    day_members = in_force.join(members.select("as_of", "symbol").distinct(), "as_of").select(
        "date", "symbol"
    )
    traded = per.join(day_members, ["date", "symbol"])
    agg = traded.groupBy("date").agg(
        F.count(F.lit(1)).alias("members_traded"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").cast(TURNOVER).alias("turnover"),
    )
    out = in_force.select("date").join(agg, "date", "left")
    return out.select(
        "date",
        F.coalesce("members_traded", F.lit(0)).cast("bigint").alias("members_traded"),
        F.coalesce("volume", F.lit(0)).cast("bigint").alias("volume"),
        F.coalesce("turnover", F.lit(0)).cast(TURNOVER).alias("turnover"),
    )


def top_turnover_symbols(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the greatest traded value on each exchange date."""
    t = _store(spark, data_dir)
    per = t.groupBy(exchange_date("time").alias("date"), "symbol").agg(
        F.sum(F.col("price") * F.col("volume")).cast(TURNOVER).alias("turnover")
    )
    top = top_n_per_key(per, ["date"], [F.col("turnover").desc(), F.col("symbol").asc()], k, "rank")
    return top.select("date", F.col("rank").cast("int").alias("rank"), "symbol", "turnover")


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 trade volume per symbol (rank error ~ 1 / accuracy)."""
    t = _store(spark, data_dir)
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    agg = t.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_trades"), q.alias("q"))
    return agg.select(
        "symbol",
        "n_trades",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def in_session(ts_col: str = "time", end_inclusive: bool = False):
    """Weekday and within [09:00, 11:30) or [13:00, 15:00) exchange time (15:00 too for bars)."""
    sod = exchange_seconds_of_day(ts_col)
    close = (sod <= 15 * 3600) if end_inclusive else (sod < 15 * 3600)
    return is_weekday(exchange_date(ts_col)) & (
        ((sod >= 9 * 3600) & (sod < 11 * 3600 + 1800)) | ((sod >= 13 * 3600) & close)
    )


def session_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades made during trading hours (weekdays 09:00-11:30 and 13:00-15:00)."""
    return _store(spark, data_dir).where(in_session("time")).select(*TRADE_STORE_COLUMNS)


DEFAULT_RANGE = (
    dt.datetime(2024, 3, 11, 2, 0, tzinfo=dt.timezone.utc),
    dt.datetime(2024, 3, 20, 8, 0, tzinfo=dt.timezone.utc),
)


def newest_first(trades: DataFrame) -> DataFrame:
    """Trades numbered from the newest, without symbol."""
    order = [F.col("time").desc(), numeric_id("id").desc(), F.col("id").desc()]
    return global_row_number(trades, F.date_trunc("minute", "time"), order).select(
        "position",
        "id",
        "time",
        "price",
        "volume",
        "match_type",
    )


def symbol_trades_in_range(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "FJD",
    start: dt.datetime = DEFAULT_RANGE[0],
    end: dt.datetime = DEFAULT_RANGE[1],
) -> DataFrame:
    """One symbol's trades with start <= time < end, position 1 the newest."""
    t = _store(spark, data_dir).where(
        (F.col("symbol") == symbol) & (F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end))
    )
    return newest_first(t)


# ------------------------------------------------------------------ trade feed


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_feed")


def first_fetch(feed: DataFrame, keys=("id",)) -> DataFrame:
    """Per key the row fetched first: earliest fetched_at, then smaller fetch_id."""
    return latest_per_key(feed, list(keys), [F.col("fetched_at").asc(), F.col("fetch_id").asc()])


def approx_distinct_trades(
    spark: SparkSession, data_dir: str, method: str = "exact", rsd: float = 0.01
) -> DataFrame:
    """Distinct trade ids per symbol and exchange date in the repeating feed.

    Every count must be within 5% of the truth. HyperLogLog (``method="hll"``)
    only bounds the standard error, so single groups can miss that bound; the
    default counts exactly in two phases: distinct (symbol, date, id) keys,
    de-duplicated map-side and shuffled by a key that includes the id (no hot
    group), then a count per (symbol, date).
    """
    f = _feed(spark, data_dir).withColumn("date", exchange_date(epoch_nanos_to_timestamp("time")))
    if method == "hll":
        counted = f.groupBy("symbol", "date").agg(F.approx_count_distinct("id", rsd).alias("n"))
    elif method == "exact":
        keys = f.select("symbol", "date", "id").distinct()
        counted = keys.groupBy("symbol", "date").agg(F.count("id").alias("n"))
    else:
        raise ValueError(f"method must be 'exact' or 'hll', not {method!r}")
    return counted.select("symbol", "date", F.col("n").cast("double").alias("distinct_ids"))


def duplicate_trade_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ids delivered with more than one content version (e.g. under two symbols)."""
    f = _feed(spark, data_dir)
    versions = f.groupBy("id", "symbol", "time", "price", "volume", "match_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = versions.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.array_sort(F.collect_set("symbol")).alias("symbols"),
    )
    return per_id.where(F.col("n_versions") > 1)


def trades_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched trades strictly newer than their symbol's latest stored trade time."""
    cursors = _store(spark, data_dir).groupBy("symbol").agg(F.max("time").alias("cursor"))
    f = _feed(spark, data_dir).withColumn("time", epoch_nanos_to_timestamp("time"))
    f = f.join(cursors, "symbol", "left")
    newer = f.where(F.col("cursor").isNull() | (F.col("time") > F.col("cursor")))
    return first_fetch(newer, ("symbol", "id")).select(
        "symbol", "id", "time", "price", "volume", "match_type"
    )


def _exchange_day_nanos(d: dt.date) -> tuple[int, int]:
    start = (d - dt.date(1970, 1, 1)).days * MICROS_PER_DAY * 1000 - _OFFSET_NS
    return start, start + MICROS_PER_DAY * 1000


def intraday_trades(
    spark: SparkSession, data_dir: str, symbol: str = "FJD", day: dt.date = dt.date(2024, 3, 12)
) -> DataFrame:
    """One symbol's trades for one exchange day, complete however many pages, one per id.

    The day becomes a range on the raw nanosecond column so the filter reaches
    the Parquet scan.
    """
    lo, hi = _exchange_day_nanos(day)
    f = _feed(spark, data_dir).where(
        (F.col("symbol") == symbol) & (F.col("time") >= lo) & (F.col("time") < hi)
    )
    # Time is truncated to microseconds; keep the same boundary as the conversion.
    first = first_fetch(f, ("id",)).withColumn("time", epoch_nanos_to_timestamp("time"))
    return first.select("time", "price", "volume", "match_type", "id")


def validate_trade_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag fetched trades a load must not trust; flagged rows go to a quarantine folder."""
    f = _feed(spark, data_dir)
    known = read_table(spark, data_dir, "company_store").select("symbol").distinct()
    known = known.withColumn("known", F.lit(True))
    # Ids seen under more than one symbol: a partial aggregate per id, so the
    # many copies of a repeatedly fetched id never gather in one task.
    conflicts = (
        f.groupBy("id")
        .agg((F.min("symbol") != F.max("symbol")).alias("conflict"))
        .where("conflict")
    )
    f = f.select("fetch_id", "id", "symbol", F.col("price").isNull().alias("unpriced"))
    f = f.join(known, "symbol", "left").join(conflicts, "id", "left")
    reasons = F.array_sort(
        F.array_compact(
            F.array(
                F.when(F.col("unpriced"), F.lit("null_price")),
                F.when(F.col("known").isNull(), F.lit("unknown_symbol")),
                F.when(F.col("conflict"), F.lit("id_conflict")),
            )
        )
    )
    flagged = f.select("fetch_id", "id", "symbol", reasons.alias("reasons")).where(F.size("reasons") > 0)
    # Copies of a row are equal, so only flagged ones are looked through for them. Dealing these out
    # by both keys leaves the join free to split an id with very many rows.
    flagged = flagged.repartition("fetch_id", "id").dropDuplicates(["fetch_id", "id"])
    if out_dir is None:
        out_dir = new_work_dir(spark, "trade_feed_quarantine")
    flagged.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating the
# result of each job above with default parameters; the tests compare with it.

_CLOSES_SQL = """
closes AS (
  SELECT symbol, CAST(timezone('UTC', time) + INTERVAL 7 HOUR AS DATE) AS date,
         arg_max(price, (time, TRY_CAST(id AS DECIMAL(38,0)), id)) AS close_price
  FROM trade_store GROUP BY 1, 2
)"""

DAILY_RETURNS_SQL = (
    "WITH"
    + _CLOSES_SQL
    + """
SELECT symbol, date, close_price,
       lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
       CAST(close_price AS DOUBLE) / CAST(lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) - 1
         AS daily_return
FROM closes
"""
)

TREND_SLOPE_SQL = (
    "WITH"
    + _CLOSES_SQL
    + """
SELECT symbol, count(*) AS n_days,
       CASE WHEN count(*) >= 2 THEN regr_slope(CAST(close_price AS DOUBLE), CAST(date - DATE '1970-01-01' AS DOUBLE)) END
         AS slope
FROM closes GROUP BY symbol
"""
)

MOVING_AVERAGE_SIGNALS_SQL = (
    "WITH"
    + _CLOSES_SQL
    + """,
s AS (
  SELECT *,
    CASE WHEN count(*) OVER w5 >= 5 THEN sum(close_price) OVER w5 END AS s5,
    CASE WHEN count(*) OVER w20 >= 20 THEN sum(close_price) OVER w20 END AS s20
  FROM closes
  WINDOW w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
p AS (
  SELECT *, lag(s5) OVER (PARTITION BY symbol ORDER BY date) AS p5,
            lag(s20) OVER (PARTITION BY symbol ORDER BY date) AS p20
  FROM s
)
SELECT symbol, date, close_price, CAST(s5 AS DOUBLE) / 5 AS sma_5, CAST(s20 AS DOUBLE) / 20 AS sma_20,
       CASE WHEN 4 * p5 <= p20 AND 4 * s5 > s20 THEN 'buy'
            WHEN 4 * p5 >= p20 AND 4 * s5 < s20 THEN 'sell' END AS signal
FROM p
"""
)

EMA_TREND_SQL = (
    "WITH RECURSIVE"
    + _CLOSES_SQL
    + """,
n AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS k FROM closes),
e AS (
  SELECT symbol, date, close_price, k, CAST(close_price AS DOUBLE) AS ema_10 FROM n WHERE k = 1
  UNION ALL
  SELECT n.symbol, n.date, n.close_price, n.k,
         (2.0 / 11) * CAST(n.close_price AS DOUBLE) + (1 - 2.0 / 11) * e.ema_10
  FROM e JOIN n ON n.symbol = e.symbol AND n.k = e.k + 1
)
SELECT symbol, date, close_price, ema_10 FROM e
"""
)

LIVE_VWAP_SQL = """
SELECT id, symbol, time,
       CAST(sum(volume) OVER w AS BIGINT) AS cum_volume,
       CAST(sum(price * volume) OVER w AS DOUBLE) / CAST(sum(volume) OVER w AS DOUBLE) AS vwap
FROM trade_store
WINDOW w AS (PARTITION BY symbol, CAST(timezone('UTC', time) + INTERVAL 7 HOUR AS DATE)
             ORDER BY time, TRY_CAST(id AS DECIMAL(38,0)), id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

BUY_SELL_IMBALANCE_SQL = """
SELECT symbol, date, buy_volume, sell_volume, other_volume,
       CASE WHEN buy_volume + sell_volume <> 0
            THEN CAST(buy_volume - sell_volume AS DOUBLE) / (buy_volume + sell_volume) END AS imbalance
FROM (
  SELECT symbol, CAST(timezone('UTC', time) + INTERVAL 7 HOUR AS DATE) AS date,
         CAST(sum(CASE WHEN match_type = 'Buy' THEN volume ELSE 0 END) AS BIGINT) AS buy_volume,
         CAST(sum(CASE WHEN match_type = 'Sell' THEN volume ELSE 0 END) AS BIGINT) AS sell_volume,
         CAST(sum(CASE WHEN match_type IN ('Buy', 'Sell') THEN 0 ELSE volume END) AS BIGINT) AS other_volume
  FROM trade_store GROUP BY 1, 2
) t
"""

INDEX_TURNOVER_SQL = """
WITH t AS (SELECT *, CAST(timezone('UTC', time) + INTERVAL 7 HOUR AS DATE) AS date FROM trade_store),
m AS (SELECT DISTINCT as_of, symbol FROM group_members WHERE group_symbol = 'VN100'),
d AS (
  SELECT date, (SELECT max(as_of) FROM m WHERE m.as_of <= dd.date) AS as_of
  FROM (SELECT DISTINCT date FROM t) dd
)
SELECT d.date,
       count(DISTINCT t.symbol) AS members_traded,
       CAST(coalesce(sum(t.volume), 0) AS BIGINT) AS volume,
       CAST(coalesce(sum(t.price * t.volume), 0) AS DECIMAL(38,2)) AS turnover
FROM d
LEFT JOIN t ON t.date = d.date AND t.symbol IN (SELECT symbol FROM m WHERE m.as_of = d.as_of)
WHERE d.as_of IS NOT NULL
GROUP BY d.date
"""

TOP_TURNOVER_SYMBOLS_SQL = """
SELECT date, CAST(rank AS INTEGER) AS rank, symbol, turnover FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY turnover DESC, symbol) AS rank
  FROM (
    SELECT CAST(timezone('UTC', time) + INTERVAL 7 HOUR AS DATE) AS date, symbol,
           CAST(sum(price * volume) AS DECIMAL(38,2)) AS turnover
    FROM trade_store GROUP BY 1, 2
  ) a
) r WHERE rank <= 10
"""

SESSION_TRADES_SQL = """
SELECT id, time, price, volume, match_type, symbol, last_modified FROM (
  SELECT *, timezone('UTC', time) + INTERVAL 7 HOUR AS lt FROM trade_store
) t
WHERE isodow(lt) <= 5
  AND ((CAST(lt AS TIME) >= TIME '09:00:00' AND CAST(lt AS TIME) < TIME '11:30:00')
    OR (CAST(lt AS TIME) >= TIME '13:00:00' AND CAST(lt AS TIME) < TIME '15:00:00'))
"""

SYMBOL_TRADES_IN_RANGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY time DESC, TRY_CAST(id AS DECIMAL(38,0)) DESC, id DESC) AS INTEGER) AS position,
       id, time, price, volume, match_type
FROM trade_store
WHERE symbol = 'FJD' AND time >= TIMESTAMPTZ '2024-03-11 02:00:00+00' AND time < TIMESTAMPTZ '2024-03-20 08:00:00+00'
"""

DUPLICATE_TRADE_CONFLICTS_SQL = """
SELECT id, sum(n) AS n_rows, count(*) AS n_versions, list_sort(list(DISTINCT symbol)) AS symbols
FROM (SELECT id, symbol, time, price, volume, match_type, count(*) AS n
      FROM trade_feed GROUP BY ALL) v
GROUP BY id
HAVING count(*) > 1
"""

TRADES_AFTER_CURSOR_SQL = """
WITH c AS (SELECT symbol, max(time) AS cursor FROM trade_store GROUP BY symbol),
f AS (
  SELECT f.*, timezone('UTC', make_timestamp(f.time // 1000)) AS ts
  FROM trade_feed f LEFT JOIN c USING (symbol)
  WHERE c.cursor IS NULL OR timezone('UTC', make_timestamp(f.time // 1000)) > c.cursor
)
SELECT symbol, id, ts AS time, price, volume, match_type FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, id ORDER BY fetched_at, fetch_id) AS rn FROM f
) t WHERE rn = 1
"""

INTRADAY_TRADES_SQL = """
SELECT timezone('UTC', make_timestamp(time // 1000)) AS time, price, volume, match_type, id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) AS rn
  FROM trade_feed
  WHERE symbol = 'FJD' AND CAST(make_timestamp(time // 1000) + INTERVAL 7 HOUR AS DATE) = DATE '2024-03-12'
) t WHERE rn = 1
"""

VALIDATE_TRADE_FEED_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id, id) * FROM trade_feed),
ids AS (SELECT id FROM trade_feed GROUP BY id HAVING count(DISTINCT symbol) > 1),
r AS (
  SELECT fetch_id, id, symbol,
         list_sort(list_filter([
           CASE WHEN price IS NULL THEN 'null_price' END,
           CASE WHEN symbol NOT IN (SELECT symbol FROM company_store) THEN 'unknown_symbol' END,
           CASE WHEN id IN (SELECT id FROM ids) THEN 'id_conflict' END], lambda x: x IS NOT NULL)) AS reasons
  FROM f
)
SELECT * FROM r WHERE len(reasons) > 0
"""

APPROX_DISTINCT_TRADES_EXACT_SQL = """
SELECT symbol, CAST(make_timestamp(time // 1000) + INTERVAL 7 HOUR AS DATE) AS date,
       CAST(count(DISTINCT id) AS DOUBLE) AS distinct_ids
FROM trade_feed GROUP BY 1, 2
"""

APPROX_TRADE_SIZE_COUNTS_SQL = """
SELECT symbol, count(*) AS n_trades FROM trade_store GROUP BY symbol
"""
