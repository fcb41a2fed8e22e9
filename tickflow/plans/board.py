"""Price-board statistics: quoted spreads and price-limit hits per symbol and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.time import exchange_date
from tickflow.sources.tables import read_table


def _board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board snapshots with rows landed twice collapsed."""
    return read_table(spark, data_dir, "board_snapshots").distinct()


def board_spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted bid-ask spread in basis points per symbol and exchange date."""
    b = _board(spark, data_dir)
    bid, ask = F.col("bid_ask.bid_1_price"), F.col("bid_ask.ask_1_price")
    quoted = bid.isNotNull() & ask.isNotNull()
    spread = F.try_divide(ask - bid, (ask + bid) / F.lit(2.0)) * F.lit(10_000.0)
    return b.groupBy(
        F.col("listing.symbol").alias("symbol"), exchange_date("fetched_at").alias("date")
    ).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count(F.when(quoted, 1)).alias("n_quoted"),
        F.avg(F.when(quoted, spread)).alias("avg_spread_bps"),
    )


def price_limit_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the last matched price sat at the daily ceiling or floor, per symbol and date."""
    b = _board(spark, data_dir).where(F.col("match").isNotNull() & F.col("match.price").isNotNull())
    p = F.col("match.price")
    return b.groupBy(
        F.col("listing.symbol").alias("symbol"), exchange_date("fetched_at").alias("date")
    ).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count(F.when(p >= F.col("listing.ceiling"), 1)).alias("at_ceiling"),
        F.count(F.when(p <= F.col("listing.floor"), 1)).alias("at_floor"),
    )


def foreign_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign investors' buy, sell and net volume and remaining room per symbol and day.

    The board's foreign counters accumulate through the day, so the day's
    figures are those of its last snapshot carrying them (greatest fetched_at,
    then greater fetch_id, then the larger counters, which only grow during a
    day); one partial aggregate per (symbol, date) finds it.
    """
    b = _board(spark, data_dir).where(F.col("foreign").isNotNull())
    order = F.struct(
        F.col("fetched_at"),
        F.col("fetch_id"),
        *[F.coalesce(F.col(f"foreign.{c}"), F.lit(-1)) for c in ("buy_volume", "sell_volume", "room")],
    )
    day = b.groupBy(
        F.col("listing.symbol").alias("symbol"), exchange_date("fetched_at").alias("date")
    ).agg(F.max_by(F.col("foreign"), order).alias("f"), F.count(F.lit(1)).alias("n_snapshots"))
    return day.select(
        "symbol",
        "date",
        F.col("f.buy_volume").alias("foreign_buy_volume"),
        F.col("f.sell_volume").alias("foreign_sell_volume"),
        (F.col("f.buy_volume") - F.col("f.sell_volume")).alias("foreign_net_volume"),
        F.col("f.room").alias("foreign_room"),
        "n_snapshots",
    )


def book_depth_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted depth over the three best levels and its bid/ask imbalance, per symbol and day.

    For snapshots with all six level volumes present: bid_depth and ask_depth
    are the summed volumes; imbalance is (bid - ask) / (bid + ask). Averages
    are over those snapshots.
    """
    b = _board(spark, data_dir)
    bids = [F.col(f"bid_ask.bid_{i}_volume") for i in (1, 2, 3)]
    asks = [F.col(f"bid_ask.ask_{i}_volume") for i in (1, 2, 3)]
    complete = F.lit(True)
    for c in bids + asks:
        complete = complete & c.isNotNull()
    bid_depth = (bids[0] + bids[1] + bids[2]).cast("double")
    ask_depth = (asks[0] + asks[1] + asks[2]).cast("double")
    full = b.where(F.col("bid_ask").isNotNull() & complete)
    return full.groupBy(
        F.col("listing.symbol").alias("symbol"), exchange_date("fetched_at").alias("date")
    ).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.avg(bid_depth).alias("avg_bid_depth"),
        F.avg(ask_depth).alias("avg_ask_depth"),
        F.avg(F.try_divide(bid_depth - ask_depth, bid_depth + ask_depth)).alias("avg_imbalance"),
    )


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating the
# result of each job above; the tests compare with it.

BOARD_SPREAD_STATS_SQL = """
WITH b AS (SELECT DISTINCT * FROM board_snapshots)
SELECT listing.symbol AS symbol, CAST(timezone('UTC', fetched_at) + INTERVAL 7 HOUR AS DATE) AS date,
       count(*) AS n_snapshots,
       count(*) FILTER (WHERE bid_ask.bid_1_price IS NOT NULL AND bid_ask.ask_1_price IS NOT NULL) AS n_quoted,
       avg((bid_ask.ask_1_price - bid_ask.bid_1_price) / ((bid_ask.ask_1_price + bid_ask.bid_1_price) / 2) * 10000)
         FILTER (WHERE bid_ask.bid_1_price IS NOT NULL AND bid_ask.ask_1_price IS NOT NULL) AS avg_spread_bps
FROM b GROUP BY 1, 2
"""

PRICE_LIMIT_HITS_SQL = """
WITH b AS (SELECT DISTINCT * FROM board_snapshots)
SELECT listing.symbol AS symbol, CAST(timezone('UTC', fetched_at) + INTERVAL 7 HOUR AS DATE) AS date,
       count(*) AS n_snapshots,
       count(*) FILTER (WHERE match.price >= listing.ceiling) AS at_ceiling,
       count(*) FILTER (WHERE match.price <= listing.floor) AS at_floor
FROM b WHERE match IS NOT NULL AND match.price IS NOT NULL
GROUP BY 1, 2
"""


FOREIGN_FLOW_DAILY_SQL = """
WITH b AS (SELECT DISTINCT * FROM board_snapshots WHERE "foreign" IS NOT NULL),
d AS (
  SELECT listing.symbol AS symbol, CAST(timezone('UTC', fetched_at) + INTERVAL 7 HOUR AS DATE) AS date,
         arg_max("foreign", (fetched_at, fetch_id, coalesce("foreign".buy_volume, -1),
                                     coalesce("foreign".sell_volume, -1), coalesce("foreign".room, -1))) AS f, count(*) AS n_snapshots
  FROM b GROUP BY 1, 2
)
SELECT symbol, date, f.buy_volume AS foreign_buy_volume, f.sell_volume AS foreign_sell_volume,
       f.buy_volume - f.sell_volume AS foreign_net_volume, f.room AS foreign_room, n_snapshots
FROM d
"""

BOOK_DEPTH_IMBALANCE_SQL = """
WITH b AS (
  SELECT DISTINCT * FROM board_snapshots
  WHERE bid_ask IS NOT NULL
    AND bid_ask.bid_1_volume IS NOT NULL AND bid_ask.bid_2_volume IS NOT NULL AND bid_ask.bid_3_volume IS NOT NULL
    AND bid_ask.ask_1_volume IS NOT NULL AND bid_ask.ask_2_volume IS NOT NULL AND bid_ask.ask_3_volume IS NOT NULL
),
v AS (
  SELECT listing.symbol AS symbol, CAST(timezone('UTC', fetched_at) + INTERVAL 7 HOUR AS DATE) AS date,
         CAST(bid_ask.bid_1_volume + bid_ask.bid_2_volume + bid_ask.bid_3_volume AS DOUBLE) AS bid_depth,
         CAST(bid_ask.ask_1_volume + bid_ask.ask_2_volume + bid_ask.ask_3_volume AS DOUBLE) AS ask_depth
  FROM b
)
SELECT symbol, date, count(*) AS n_snapshots, avg(bid_depth) AS avg_bid_depth, avg(ask_depth) AS avg_ask_depth,
       avg(CASE WHEN bid_depth + ask_depth <> 0 THEN (bid_depth - ask_depth) / (bid_depth + ask_depth) END)
         AS avg_imbalance
FROM v GROUP BY 1, 2
"""
