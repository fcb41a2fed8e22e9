"""Find and fill gaps in what was loaded: missing volume, missing bars, trades that the lake lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.functions.numbers import price_half_up
from tickflow.functions.time import epoch_nanos_to_timestamp, exchange_date
from tickflow.operators.bars import BAR_VALUE_COLUMNS, bars_from_trades
from tickflow.operators.ranking import latest_per_key
from tickflow.plans.market_trends import first_fetches, priced_trades
from tickflow.plans.trade_lake import COMPACT_LAKE_SQL, compact
from tickflow.schemas import PRICE
from tickflow.sinks.files import write_new_version
from tickflow.sources.tables import read_table, table_path


def find_missing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols and days whose fetched trades fall short of the exchange's own volume counter.

    The day's last counter on the price board is compared with the trades up to that moment."""
    board = read_table(spark, data_dir, "board_snapshots").select(
        F.col("listing.symbol").alias("symbol"),
        exchange_date("fetched_at").alias("date"),
        F.struct(F.col("fetched_at").alias("at"), F.col("match.accumulated_volume").alias("volume")).alias("counter"),
    )
    board = board.where("symbol IS NOT NULL AND counter.volume IS NOT NULL")
    counters = board.groupBy("symbol", "date").agg(F.max("counter").alias("counter"))
    trades = first_fetches(read_table(spark, data_dir, "trade_feed")).withColumn("date", exchange_date("time"))
    counted = F.when(F.col("time") <= F.col("counter.at"), F.col("volume"))
    compared = counters.join(trades, ["symbol", "date"], "left").groupBy("symbol", "date", "counter")
    compared = compared.agg(F.coalesce(F.sum(counted), F.lit(0)).alias("fetched_volume"))
    missing = F.col("counter.volume") - F.col("fetched_volume")
    return compared.where(missing > 0).select(
        "symbol",
        "date",
        F.col("counter.at").alias("counted_at"),
        F.col("counter.volume").alias("board_volume"),
        "fetched_volume",
        missing.alias("missing_volume"),
    )


def fill_bar_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Minute bars without holes: the vendor's closed bars, and bars of fetched trades where it delivered none."""
    feed = read_table(spark, data_dir, "bar_feed").withColumn("time", epoch_nanos_to_timestamp("time"))
    closed = feed.where(F.col("fetched_at") >= F.col("time") + F.expr("INTERVAL 1 MINUTE"))
    newest = latest_per_key(closed, ["symbol", "time"], [F.desc("fetched_at"), F.desc("fetch_id")])
    price = lambda name: price_half_up(name).alias(name if name in ("high", "low") else f"{name}_price")
    vendor = newest.select("symbol", "time", *map(price, ("open", "high", "low", "close")), "volume")
    polled = priced_trades(spark, data_dir).join(feed.select("symbol").distinct(), "symbol", "left_semi")
    traded = bars_from_trades(polled, "1m").select("symbol", "time", *BAR_VALUE_COLUMNS)
    both = vendor.withColumn("source", F.lit("vendor")).unionByName(traded.withColumn("source", F.lit("trades")))
    path = out_dir or new_work_dir(spark, "filled_bars")
    write_new_version(latest_per_key(both, ["symbol", "time"], [F.desc("source")]), path)
    return spark.read.parquet(path)


def repair_lake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The compacted lake with the prices and trades that it lost, taken from the trade table, as a new version.

    ``repair`` says what was done to a row. Trades after the lake's last one are not lost."""
    lake = compact(read_table(spark, data_dir, "trade_lake"))
    end = lake.agg(F.max("time").alias("end"))
    stored = read_table(spark, data_dir, "trade_store").select("id", F.struct("*").alias("stored"))
    kept = lake.select("id", F.struct("*").alias("lake"))
    both = kept.join(stored, "id", "full").join(F.broadcast(end))
    both = both.where(F.col("lake").isNotNull() | (F.col("stored.time") <= F.col("end")))
    # Text keeps a single-precision price at the digits it was written with.
    price = F.col("lake.price").cast("string").cast(PRICE)
    added, restored = F.col("lake").isNull(), F.col("lake.price").isNull() & F.col("stored.price").isNotNull()
    own = lambda name: F.when(added, F.col(f"stored.{name}")).otherwise(F.col(f"lake.{name}")).alias(name)
    repaired = both.select(
        "id",
        own("symbol"),
        own("time"),
        F.when(added | restored, F.col("stored.price")).otherwise(price).alias("price"),
        F.when(added, F.col("stored.volume")).otherwise(F.col("lake.volume").cast("long")).alias("volume"),
        own("match_type"),
        F.when(added, "added").when(restored, "price_restored").otherwise("kept").alias("repair"),
    )
    path = out_dir or new_work_dir(spark, "repaired_lake")
    write_new_version(repaired, path, inputs=(table_path(data_dir, "trade_lake"),))
    return spark.read.parquet(path)


# Reference SQL (DuckDB) that states the results above; the tests compare with it.

FIND_MISSING_VOLUME_SQL = """
WITH c AS (
  SELECT listing.symbol AS symbol, CAST(make_timestamp(epoch_us(fetched_at) + 25200000000) AS DATE) AS date,
         max({'at': CAST(fetched_at AS TIMESTAMPTZ), 'v': match.accumulated_volume}) AS c
  FROM board_snapshots WHERE listing.symbol IS NOT NULL AND match.accumulated_volume IS NOT NULL GROUP BY 1, 2
),
t AS (
  SELECT symbol, volume, time // 1000 AS us FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, id ORDER BY fetched_at, fetch_id) AS rn FROM trade_feed) f
  WHERE rn = 1
),
j AS (
  SELECT c.symbol, c.date, c.c.at AS counted_at, c.c.v AS board_volume,
         CAST(coalesce(sum(t.volume) FILTER (t.us <= epoch_us(c.c.at)), 0) AS BIGINT) AS fetched_volume
  FROM c LEFT JOIN t ON t.symbol = c.symbol AND CAST(make_timestamp(t.us + 25200000000) AS DATE) = c.date
  GROUP BY ALL
)
SELECT *, board_volume - fetched_volume AS missing_volume FROM j WHERE board_volume > fetched_volume
"""

FILL_BAR_HISTORY_SQL = """
WITH v AS (
  SELECT symbol, time // 1000 AS us, CAST(CAST(open AS VARCHAR) AS DECIMAL(18,2)) AS open_price,
         CAST(CAST(high AS VARCHAR) AS DECIMAL(18,2)) AS high, CAST(CAST(low AS VARCHAR) AS DECIMAL(18,2)) AS low,
         CAST(CAST(close AS VARCHAR) AS DECIMAL(18,2)) AS close_price, volume, 'vendor' AS source
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, time ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM bar_feed WHERE epoch_us(fetched_at) >= time // 1000 + 60000000) b
  WHERE rn = 1
),
f AS (
  SELECT symbol, id, time // 1000 AS us, CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS price, volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, id ORDER BY fetched_at, fetch_id) AS rn
        FROM trade_feed WHERE price IS NOT NULL AND symbol IN (SELECT symbol FROM bar_feed)) t
  WHERE rn = 1
),
m AS (
  SELECT symbol, f.us - f.us % 60000000 AS us, arg_min(price, (f.us, TRY_CAST(id AS DECIMAL(38,0)), id)) AS open_price,
         max(price) AS high, min(price) AS low, arg_max(price, (f.us, TRY_CAST(id AS DECIMAL(38,0)), id)) AS close_price,
         CAST(sum(volume) AS BIGINT) AS volume, 'trades' AS source
  FROM f GROUP BY symbol, f.us - f.us % 60000000
)
SELECT symbol, timezone('UTC', make_timestamp(us)) AS time, open_price, high, low, close_price, volume, source
FROM (SELECT * FROM v UNION ALL SELECT * FROM m ANTI JOIN v USING (symbol, us)) x
"""

REPAIR_LAKE_SQL = (
    "WITH l AS ("
    + COMPACT_LAKE_SQL
    + """)
SELECT l.id, l.symbol, l.time, coalesce(CAST(CAST(l.price AS VARCHAR) AS DECIMAL(18,2)), s.price) AS price,
       CAST(l.volume AS BIGINT) AS volume, l.match_type,
       CASE WHEN l.price IS NULL AND s.price IS NOT NULL THEN 'price_restored' ELSE 'kept' END AS repair
FROM l LEFT JOIN trade_store s ON s.id = l.id
UNION ALL
SELECT id, symbol, time, price, volume, match_type, 'added' FROM trade_store
WHERE id NOT IN (SELECT id FROM l) AND time <= (SELECT max(time) FROM l)
"""
)
