"""Open-high-low-close-volume bars.

Interval tokens follow the vendor: ``1m 5m 15m 30m 1H`` are exchange-clock
buckets, ``1D`` the exchange date, ``1W`` the week from Monday and ``1M`` the
calendar month. Tokens are case-sensitive: ``1m`` is a minute, ``1M`` a month.

Trades are aggregated once, at one minute, with a map-side partial aggregate;
coarser intraday bars roll up from those minute bars, whose time keys are
unique, so the roll-up stays a plain hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numbers import numeric_id
from tickflow.functions.time import bucket_start, exchange_date, month_start, week_start

INTRADAY_MINUTES = {"1m": 1, "5m": 5, "15m": 15, "30m": 30, "1H": 60}
CALENDAR_INTERVALS = ("1D", "1W", "1M")
INTERVALS = tuple(INTRADAY_MINUTES) + CALENDAR_INTERVALS

BAR_VALUE_COLUMNS = ("open_price", "high", "low", "close_price", "volume")


def trade_order(time: str = "time", trade_id: str = "id") -> Column:
    """Total order of trades: time, then id read as a number, then id text."""
    return F.struct(F.col(time), numeric_id(trade_id), F.col(trade_id))


def bucket_column(interval: str, time: str = "time") -> Column:
    """Bucket key of a trade time for an interval token."""
    if interval in INTRADAY_MINUTES:
        return bucket_start(F.col(time), INTRADAY_MINUTES[interval])
    d = exchange_date(F.col(time))
    if interval == "1D":
        return d
    if interval == "1W":
        return week_start(d)
    if interval == "1M":
        return month_start(d)
    raise ValueError(f"unknown interval {interval!r}; expected one of {INTERVALS}")


def ohlcv(
    trades: DataFrame,
    bucket: Column,
    bucket_name: str = "time",
    keys: tuple[str, ...] = ("symbol",),
    price: str = "price",
    volume: str = "volume",
    time: str = "time",
    trade_id: str = "id",
    count_trades: bool = False,
) -> DataFrame:
    """One bar per key and bucket with at least one trade.

    Open is the earliest trade's price, close the latest's (ties by numeric id:
    smaller opens, greater closes); volume is an exact integer sum.
    """
    order = trade_order(time, trade_id)
    aggs = [
        F.min_by(F.col(price), order).alias("open_price"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(F.col(price), order).alias("close_price"),
        F.sum(F.col(volume).cast("bigint")).alias("volume"),
    ]
    if count_trades:
        aggs.append(F.count(F.lit(1)).alias("trades"))
    return trades.groupBy(*keys, bucket.alias(bucket_name)).agg(*aggs)


def bars_from_trades(trades: DataFrame, interval: str = "1D", **kw) -> DataFrame:
    return ohlcv(trades, bucket_column(interval, kw.get("time", "time")), **kw)


def rollup_bars(bars: DataFrame, minutes: int, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Roll finer bars (unique ``time`` per key) up to ``minutes`` exchange-clock buckets."""
    t = F.col("time")
    return bars.groupBy(*keys, bucket_start(t, minutes).alias("time")).agg(
        F.min_by("open_price", t).alias("open_price"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close_price", t).alias("close_price"),
        F.sum("volume").alias("volume"),
    )


def intraday_rollup(bars_1m: DataFrame, intervals=("5m", "15m", "30m", "1H")) -> DataFrame:
    """Bars at several intraday intervals from one-minute bars, tagged by interval token.

    Each minute bar is fanned out once per interval and all intervals share one
    aggregation, so the minute bars are shuffled a single time.
    """
    spec = F.array(
        *[
            F.struct(F.lit(i).alias("interval"), F.lit(INTRADAY_MINUTES[i]).alias("minutes"))
            for i in intervals
        ]
    )
    fanned = bars_1m.withColumn("iv", F.explode(spec))
    t = F.col("time")
    bucket = bucket_start(t, F.col("iv.minutes"))
    return (
        fanned.groupBy(F.col("iv.interval").alias("interval"), "symbol", bucket.alias("time"))
        .agg(
            F.min_by("open_price", t).alias("open_price"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close_price", t).alias("close_price"),
            F.sum("volume").alias("volume"),
        )
        .select("interval", "symbol", "time", *BAR_VALUE_COLUMNS)
    )
