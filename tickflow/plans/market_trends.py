"""What the market did and what acting on it would have brought: quotes, signals, breadth and an index."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.config import INDEX_VN100
from tickflow.functions.numbers import price_half_up
from tickflow.functions.time import epoch_nanos_to_timestamp, exchange_date
from tickflow.operators.asof import join_as_of
from tickflow.operators.ranking import latest_per_key
from tickflow.plans.trade_analytics import crossing_signals, daily_closes
from tickflow.schemas import TURNOVER
from tickflow.sources.tables import read_table

UNKNOWN_EXCHANGE = "UNKNOWN"


def first_fetches(feed: DataFrame) -> DataFrame:
    """Each trade of the feed once, by symbol and id, from its first fetch; time and price typed as stored trades."""
    first = latest_per_key(feed, ["symbol", "id"], [F.col("fetched_at").asc(), F.col("fetch_id").asc()])
    return first.withColumns({"time": epoch_nanos_to_timestamp("time"), "price": price_half_up("price")})


def priced_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_fetches(read_table(spark, data_dir, "trade_feed").where("price IS NOT NULL"))


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored trade beside the quote in force on its day, and what it cost against the middle price.

    ``effective_spread_bps`` is twice the distance from the middle price, in hundredths of a percent of it."""
    trades = read_table(spark, data_dir, "trade_store").select("id", "symbol", "time", "price")
    board = read_table(spark, data_dir, "board_snapshots")
    quote = F.struct(
        F.col("fetched_at").alias("quoted_at"),
        "fetch_id",
        F.col("bid_ask.bid_1_price").alias("bid"),
        F.col("bid_ask.ask_1_price").alias("ask"),
    )
    quotes = board.select(F.col("listing.symbol").alias("symbol"), quote.alias("quote"))
    quotes = quotes.where("quote.bid IS NOT NULL AND quote.ask IS NOT NULL")
    joined = join_as_of(
        trades.withColumn("date", exchange_date("time")),
        quotes.withColumn("date", exchange_date("quote.quoted_at")),
        ["symbol", "date"],
        state="quote",
    )
    middle = (F.col("quote.bid") + F.col("quote.ask")) / 2
    spread = 2 * F.abs(F.col("price").cast("double") - middle)
    return joined.select(
        "id",
        "symbol",
        "time",
        "price",
        "quote.quoted_at",
        "quote.bid",
        "quote.ask",
        (F.try_divide(spread, middle) * 10_000).alias("effective_spread_bps"),
    )


def positions(signals: DataFrame) -> DataFrame:
    """The positions that following buy and sell signals gives, one row each.

    A position is open from a 'buy' to the next 'sell'. Of several equal signals in a row only
    the first does something, so what is left alternates, and each buy's exit is the row after it.
    """
    ordered = Window.partitionBy("symbol").orderBy("date")
    given = signals.where("signal IS NOT NULL").withColumn("before", F.lag("signal").over(ordered))
    acted = given.where("before IS NULL OR before <> signal").withColumns(
        {"exit_date": F.lead("date").over(ordered), "exit_price": F.lead("close_price").over(ordered)}
    )
    gain = F.try_divide(F.col("exit_price").cast("double"), F.col("close_price").cast("double")) - 1
    return acted.where("signal = 'buy'").select(
        "symbol",
        F.col("date").alias("entry_date"),
        F.col("close_price").alias("entry_price"),
        "exit_date",
        "exit_price",
        gain.alias("position_return"),
    )


def backtest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position that the moving-average signals would have opened, with its return."""
    return positions(crossing_signals(daily_closes(priced_trades(spark, data_dir))))


def in_force(dates: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each ``date`` with the latest snapshot date ``as_of`` on or before it, or null.

    Both tables have one row per date, so one ordered pass over them is short."""
    upto = Window.orderBy("date", F.col("as_of").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    listed = snapshots.select(F.col("as_of").alias("date"), "as_of", F.lit(False).alias("asked")).distinct()
    asked = dates.select("date", F.lit(None).cast("date").alias("as_of"), F.lit(True).alias("asked")).distinct()
    passed = listed.unionByName(asked).withColumn("as_of", F.last("as_of", ignorenulls=True).over(upto))
    return passed.where("asked").select("date", "as_of")


def with_returns(closes: DataFrame) -> DataFrame:
    """Add each close's change since the symbol's previous date with a trade."""
    before = F.lag("close_price").over(Window.partitionBy("symbol").orderBy("date"))
    change = F.try_divide(F.col("close_price").cast("double"), before.cast("double")) - 1
    return closes.withColumns({"previous_close": before, "day_return": change})


def market_index(spark: SparkSession, data_dir: str, group: str = INDEX_VN100) -> DataFrame:
    """Level of an equally weighted index per trading day, starting from 100.

    A day's members are those of the latest membership snapshot; members without a return do not count."""
    returns = with_returns(daily_closes(priced_trades(spark, data_dir)))
    members = read_table(spark, data_dir, "group_members").where(F.col("group_symbol") == group).distinct()
    days = in_force(returns.select("date"), members).where("as_of IS NOT NULL")
    listed = days.join(members.select("as_of", "symbol"), "as_of").select("date", "symbol")
    by_day = returns.join(listed, ["date", "symbol"]).groupBy("date")
    by_day = by_day.agg(F.count("day_return").alias("members"), F.avg("day_return").alias("index_return"))
    indexed = days.select("date").join(by_day, "date", "left")
    # One row per trading day: the calendar bounds what this window holds.
    so_far = F.collect_list("index_return").over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    level = F.aggregate(so_far, F.lit(100.0), lambda level, change: level * (1 + change))
    return indexed.select("date", F.coalesce("members", F.lit(0)).alias("members"), "index_return", level.alias("level"))


def symbol_blocks(returns: DataFrame, tasks: int) -> tuple[DataFrame, DataFrame]:
    """The returns as left and right side of a comparison of all symbols, dealt out to about ``tasks`` tasks.

    Symbols fall into blocks. Each ``cell`` compares one block with another, or itself, on all dates, in
    a task of its own. So the tasks have like shares of the pairs, and each pair is added up in one place.
    For that, each return is sent once per block to either side, which is little beside the pairs."""
    blocks = math.ceil(math.sqrt(tasks))
    own = F.pmod(F.hash("symbol"), F.lit(blocks))
    met = returns.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    cells = {"a": F.col("own") * blocks + F.col("other"), "b": F.col("other") * blocks + F.col("own")}
    a, b = (
        met.select(cell.alias("cell"), "date", F.col("symbol").alias(f"symbol_{x}"), F.col("day_return").alias(x))
        for x, cell in cells.items()
    )
    return a.repartitionById(blocks**2, "cell"), b.repartitionById(blocks**2, "cell")


def comoving_symbols(spark: SparkSession, data_dir: str, least_dates: int = 20) -> DataFrame:
    """How closely the daily returns of every two symbols go together, from -1 to 1.

    Pairs meet on the dates that both have a return on, at least ``least_dates``. The work grows with
    the square of the listed symbols, as the result does, but only linearly with the dates."""
    returns = with_returns(daily_closes(priced_trades(spark, data_dir))).where("day_return IS NOT NULL")
    a, b = symbol_blocks(returns, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pairs = a.join(b, ["cell", "date"]).where("symbol_a < symbol_b").groupBy("cell", "symbol_a", "symbol_b")
    sums = pairs.agg(
        F.count("*").alias("shared_dates"),
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("together"),
        *[f(x).alias(f"{f.__name__}_{x}") for x in ("a", "b") for f in (F.min, F.max)],
    )
    moving = F.expr("min_a < max_a AND min_b < max_b")
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("together")))
    return sums.where(F.col("shared_dates") >= least_dates).select(
        "symbol_a", "symbol_b", "shared_dates", F.when(moving, bounded).alias("correlation")
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many symbols rose, fell or held on each exchange and day, and the traded value."""
    trades = read_table(spark, data_dir, "trade_store")
    turnover = trades.groupBy("symbol", exchange_date("time").alias("date")).agg(
        F.sum(F.col("price") * F.col("volume")).alias("turnover")
    )
    days = with_returns(daily_closes(trades)).join(turnover, ["symbol", "date"])
    listings = read_table(spark, data_dir, "listing_feed").select(
        F.col("snapshot_date").alias("as_of"), "symbol", "exchange"
    )
    listings = listings.dropDuplicates(["as_of", "symbol"])
    known = days.join(in_force(days.select("date"), listings), "date").join(listings, ["as_of", "symbol"], "left")
    change = F.col("close_price") - F.col("previous_close")
    return known.groupBy("date", F.coalesce("exchange", F.lit(UNKNOWN_EXCHANGE)).alias("exchange")).agg(
        F.count("*").alias("traded"),
        F.count_if(change > 0).alias("rising"),
        F.count_if(change < 0).alias("falling"),
        F.count_if(change == 0).alias("unchanged"),
        F.sum("turnover").cast(TURNOVER).alias("turnover"),
    )


# Reference SQL (DuckDB) that states the results above; the tests compare with it.

TRADES_WITH_QUOTES_SQL = """
WITH q AS (
  SELECT listing.symbol AS symbol, CAST(fetched_at AS TIMESTAMPTZ) AS quoted_at,
         max({'f': fetch_id, 'bid': bid_ask.bid_1_price, 'ask': bid_ask.ask_1_price}) AS q
  FROM board_snapshots
  WHERE bid_ask.bid_1_price IS NOT NULL AND bid_ask.ask_1_price IS NOT NULL
  GROUP BY ALL
),
day AS (SELECT *, (epoch_us(quoted_at) + 25200000000) // 86400000000 AS d FROM q),
t AS (SELECT *, (epoch_us(time) + 25200000000) // 86400000000 AS d FROM trade_store),
j AS (
  SELECT t.id, t.symbol, t.time, t.price, quoted_at, q.bid AS bid, q.ask AS ask, (q.bid + q.ask) / 2 AS mid
  FROM t ASOF LEFT JOIN day ON t.symbol = day.symbol AND t.d = day.d AND t.time >= day.quoted_at
)
SELECT id, symbol, time, price, quoted_at, bid, ask,
       CASE WHEN mid <> 0 THEN 2 * abs(CAST(price AS DOUBLE) - mid) / mid * 10000 END AS effective_spread_bps
FROM j
"""

_PRICED_TRADES_SQL = """
t AS (
  SELECT symbol, id, time, CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS price,
         CAST(make_timestamp(time // 1000 + 25200000000) AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, id ORDER BY fetched_at, fetch_id) AS rn
        FROM trade_feed WHERE price IS NOT NULL) f
  WHERE rn = 1
),
closes AS (
  SELECT symbol, date, arg_max(price, (time // 1000, TRY_CAST(id AS DECIMAL(38,0)), id)) AS close_price
  FROM t GROUP BY 1, 2
),
returns AS (
  SELECT *, CAST(close_price AS DOUBLE) / nullif(CAST(lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE), 0)
            - 1 AS day_return
  FROM closes
)
"""

MARKET_INDEX_SQL = (
    "WITH RECURSIVE"
    + _PRICED_TRADES_SQL
    + """,
m AS (SELECT DISTINCT as_of, symbol FROM group_members WHERE group_symbol = 'VN100'),
d AS (SELECT date, (SELECT max(as_of) FROM m WHERE as_of <= date) AS as_of FROM (SELECT DISTINCT date FROM closes)),
i AS (
  SELECT d.date, count(day_return) AS members, avg(day_return) AS index_return, row_number() OVER (ORDER BY d.date) AS k
  FROM d LEFT JOIN m USING (as_of) LEFT JOIN returns r ON r.date = d.date AND r.symbol = m.symbol
  WHERE d.as_of IS NOT NULL
  GROUP BY d.date
),
l AS (
  SELECT *, 100 * (1 + coalesce(index_return, 0)) AS level FROM i WHERE k = 1
  UNION ALL
  SELECT i.*, l.level * (1 + coalesce(i.index_return, 0)) FROM l JOIN i ON i.k = l.k + 1
)
SELECT date, members, index_return, level FROM l
"""
)

COMOVING_SYMBOLS_SQL = (
    "WITH"
    + _PRICED_TRADES_SQL
    + """
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_dates,
       CASE WHEN min(a.day_return) < max(a.day_return) AND min(b.day_return) < max(b.day_return)
            THEN corr(a.day_return, b.day_return) END AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND a.symbol < b.symbol
WHERE a.day_return IS NOT NULL AND b.day_return IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 20
"""
)

MARKET_BREADTH_SQL = """
WITH c AS (
  SELECT symbol, CAST(make_timestamp(epoch_us(time) + 25200000000) AS DATE) AS date,
         arg_max(price, (time, TRY_CAST(id AS DECIMAL(38,0)), id)) AS price, sum(price * volume) AS turnover
  FROM trade_store GROUP BY 1, 2
),
p AS (SELECT *, price - lag(price) OVER (PARTITION BY symbol ORDER BY date) AS change FROM c),
e AS (
  SELECT p.*, coalesce((SELECT max(exchange) FROM listing_feed l WHERE l.symbol = p.symbol AND l.snapshot_date =
         (SELECT max(snapshot_date) FROM listing_feed WHERE snapshot_date <= p.date)), 'UNKNOWN') AS exchange
  FROM p
)
SELECT date, exchange, count(*) AS traded, count(*) FILTER (change > 0) AS rising,
       count(*) FILTER (change < 0) AS falling, count(*) FILTER (change = 0) AS unchanged,
       CAST(sum(turnover) AS DECIMAL(38,2)) AS turnover
FROM e GROUP BY 1, 2
"""
