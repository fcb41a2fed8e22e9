"""Loaders into the operational tables: trades, bars and quote boards.

Each load restricts the feed to its symbol universe, converts vendor types
exactly (epoch nanoseconds by whole microseconds, prices to decimal half up),
keeps the first delivery per key, inserts only absent keys and writes the
table as a new version, so rerunning a load adds and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import INDEX_VN100, new_work_dir
from tickflow.functions.numbers import price_half_up
from tickflow.functions.time import epoch_nanos_to_timestamp
from tickflow.operators import universe as U
from tickflow.operators.flatten import conform_to_target, flatten_columns
from tickflow.operators.loads import insert_if_absent, insert_into_table
from tickflow.schemas import BAR_HISTORY, PRICE_BOARD_TABLE_COLUMNS, TRADE_STORE, TRADE_STORE_COLUMNS
from tickflow.sinks.bucketed import BucketedTable
from tickflow.sinks.files import append_parquet
from tickflow.sources.tables import read_table

BAR_HISTORY_COLUMNS = tuple(f.name for f in BAR_HISTORY.fields)


def first_fetch_order() -> list[Column]:
    """Earliest fetched_at first, then the smaller fetch_id."""
    return [F.col("fetched_at").asc(), F.col("fetch_id").asc()]


def load_clock(now: dt.datetime | None = None) -> Column:
    """The load's clock: a fixed instant when given (replays, tests), else the query time."""
    return F.lit(now) if now is not None else F.current_timestamp()


def trade_candidates(feed: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Fetched trades in the trade table's types, stamped with the load clock."""
    return feed.select(
        "id",
        epoch_nanos_to_timestamp("time").alias("time"),
        price_half_up("price").alias("price"),
        "volume",
        "match_type",
        "symbol",
        load_clock(now).alias("last_modified"),
        "fetched_at",
        "fetch_id",
    )


def load_trade_batch(store: DataFrame, candidates: DataFrame, keys=("id",)) -> DataFrame:
    """The trade table after inserting candidates whose key it lacks (first fetch wins)."""
    target = store.select(*TRADE_STORE_COLUMNS).withColumns(
        {"fetched_at": F.lit(None).cast("timestamp"), "fetch_id": F.lit(None).cast("bigint")}
    )
    _, table = insert_if_absent(target, candidates, list(keys), first_fetch_order())
    return table.select(*TRADE_STORE_COLUMNS)


def _table_folder(spark: SparkSession, initial: DataFrame, name: str, table_dir: str | None) -> str:
    """The table folder to load into: ``table_dir`` if given, else a new folder holding ``initial``."""
    if table_dir is not None:
        return table_dir
    path = new_work_dir(spark, name)
    initial.write.parquet(path)
    return path


def load_trades(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Load fetched trades of active symbols, inserting only unseen ids; returns the table.

    With ``table_dir`` the trade table is that Parquet folder and only new rows
    are appended to it; otherwise a new table folder starts from trade_store.
    """
    company = read_table(spark, data_dir, "company_store")
    feed = U.restrict_to_universe(read_table(spark, data_dir, "trade_feed"), U.active_symbols(company))
    path = _table_folder(spark, read_table(spark, data_dir, "trade_store"), "trade_table", table_dir)
    insert_into_table(path, trade_candidates(feed, now), ["id"], first_fetch_order(), TRADE_STORE)
    return spark.read.schema(TRADE_STORE).parquet(path)


TRADE_BUCKETS = 16


def load_trades_into_buckets(
    spark: SparkSession, data_dir: str, now: dt.datetime | None = None, table_dir: str | None = None
) -> DataFrame:
    """The same load as ``load_trades`` into a table kept in buckets by trade id, for loads every minute.

    ``table_dir`` is such a table; without it a new one starts from trade_store."""
    table = BucketedTable(spark, table_dir or new_work_dir(spark, "trade_buckets"), TRADE_STORE, "id", TRADE_BUCKETS)
    if table_dir is None:
        read_table(spark, data_dir, "trade_store").select(*table.columns).write.insertInto(table.name)
    active = U.active_symbols(read_table(spark, data_dir, "company_store"))
    feed = U.restrict_to_universe(read_table(spark, data_dir, "trade_feed"), active)
    table.insert_absent(trade_candidates(feed, now), first_fetch_order())
    return table.read()


def insert_if_absent_by_symbol_id(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Load fetched trades keyed by (symbol, id): one id under two symbols makes two trades."""
    feed = read_table(spark, data_dir, "trade_feed")
    path = _table_folder(spark, read_table(spark, data_dir, "trade_store"), "trade_table", table_dir)
    insert_into_table(path, trade_candidates(feed, now), ["symbol", "id"], first_fetch_order(), TRADE_STORE)
    return spark.read.schema(TRADE_STORE).parquet(path)


def closed_bar_candidates(bar_feed: DataFrame) -> DataFrame:
    """Closed vendor bars (fetched at least a minute after their start) in bar-history types."""
    t = epoch_nanos_to_timestamp("time")
    bars = bar_feed.withColumn("time", t).where(
        F.col("fetched_at") >= F.col("time") + F.expr("INTERVAL 1 MINUTE")
    )
    return bars.select(
        "symbol",
        "time",
        price_half_up("open").alias("open_price"),
        price_half_up("high").alias("high"),
        price_half_up("low").alias("low"),
        price_half_up("close").alias("close_price"),
        "volume",
        "fetched_at",
        "fetch_id",
    )


def load_bar_batch(history: DataFrame, candidates: DataFrame) -> DataFrame:
    target = history.select(*BAR_HISTORY_COLUMNS).withColumns(
        {"fetched_at": F.lit(None).cast("timestamp"), "fetch_id": F.lit(None).cast("bigint")}
    )
    _, table = insert_if_absent(target, candidates, ["symbol", "time"], first_fetch_order())
    return table.select(*BAR_HISTORY_COLUMNS)


def load_bars(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load closed minute bars of active VN100 companies into bar history without duplicates."""
    company = read_table(spark, data_dir, "company_store")
    universe = U.active_index_symbols(company, INDEX_VN100)
    feed = U.restrict_to_universe(read_table(spark, data_dir, "bar_feed"), universe)
    path = _table_folder(spark, spark.createDataFrame([], BAR_HISTORY), "bar_history", table_dir)
    insert_into_table(path, closed_bar_candidates(feed), ["symbol", "time"], first_fetch_order(), BAR_HISTORY)
    return spark.read.schema(BAR_HISTORY).parquet(path)


def flatten_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote board snapshots with multi-level columns flattened to ``<level>_<field>``."""
    return flatten_columns(read_table(spark, data_dir, "board_snapshots"))


def load_price_board(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append board snapshots of active symbols, flattened and cut to the table's columns."""
    company = read_table(spark, data_dir, "company_store")
    board = read_table(spark, data_dir, "board_snapshots").withColumn("__symbol", F.col("listing.symbol"))
    board = U.restrict_to_universe(board, U.active_symbols(company), on="__symbol").drop("__symbol")
    rows = conform_to_target(flatten_columns(board), PRICE_BOARD_TABLE_COLUMNS)
    path = out_dir or new_work_dir(spark, "price_board")
    append_parquet(rows, path)
    return spark.read.parquet(path).select(*rows.columns)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating the
# result of each job above; last_modified of newly loaded trades is the load's
# clock, so the trade-load SQL leaves it out.

_TRADE_LOAD_SQL = """
WITH cand AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY fetched_at, fetch_id) AS rn
    FROM trade_feed {where}
  ) t WHERE rn = 1
)
SELECT id, time, price, volume, match_type, symbol FROM trade_store
UNION ALL
SELECT id, timezone('UTC', make_timestamp(time // 1000)) AS time, CAST(price AS DECIMAL(18,2)) AS price,
       volume, match_type, symbol
FROM cand WHERE ({keys}) NOT IN (SELECT ({keys}) FROM trade_store)
"""

LOAD_TRADES_SQL = _TRADE_LOAD_SQL.format(
    keys="id",
    where="WHERE symbol IN (SELECT symbol FROM company_store WHERE exchange IS NOT NULL AND exchange <> 'DELISTED')",
)

INSERT_IF_ABSENT_BY_SYMBOL_ID_SQL = _TRADE_LOAD_SQL.format(keys="symbol, id", where="")

LOAD_BARS_SQL = """
WITH u AS (SELECT symbol FROM company_store
           WHERE group_symbol = 'VN100' AND exchange IS NOT NULL AND exchange <> 'DELISTED'),
b AS (
  SELECT *, timezone('UTC', make_timestamp(time // 1000)) AS bar_time FROM bar_feed
  WHERE symbol IN (SELECT symbol FROM u)
),
c AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at, fetch_id) AS rn
  FROM b WHERE fetched_at >= bar_time + INTERVAL 1 MINUTE
)
SELECT symbol, bar_time AS time, CAST(open AS DECIMAL(18,2)) AS open_price, CAST(high AS DECIMAL(18,2)) AS high,
       CAST(low AS DECIMAL(18,2)) AS low, CAST(close AS DECIMAL(18,2)) AS close_price, volume
FROM c WHERE rn = 1
"""

FLATTEN_BOARD_SQL = """
SELECT fetch_id, fetched_at,
  listing.symbol AS listing_symbol, listing.exchange AS listing_exchange, listing.ceiling AS listing_ceiling,
  listing.floor AS listing_floor, listing.ref_price AS listing_ref_price, listing.status AS listing_status,
  match.price AS match_price, match.volume AS match_volume, match.accumulated_volume AS match_accumulated_volume,
  match.accumulated_value AS match_accumulated_value, match.high AS match_high, match.low AS match_low,
  match.time AS match_time,
  bid_ask.bid_1_price AS bid_ask_bid_1_price, bid_ask.bid_1_volume AS bid_ask_bid_1_volume,
  bid_ask.bid_2_price AS bid_ask_bid_2_price, bid_ask.bid_2_volume AS bid_ask_bid_2_volume,
  bid_ask.bid_3_price AS bid_ask_bid_3_price, bid_ask.bid_3_volume AS bid_ask_bid_3_volume,
  bid_ask.ask_1_price AS bid_ask_ask_1_price, bid_ask.ask_1_volume AS bid_ask_ask_1_volume,
  bid_ask.ask_2_price AS bid_ask_ask_2_price, bid_ask.ask_2_volume AS bid_ask_ask_2_volume,
  bid_ask.ask_3_price AS bid_ask_ask_3_price, bid_ask.ask_3_volume AS bid_ask_ask_3_volume,
  "foreign".buy_volume AS foreign_buy_volume, "foreign".sell_volume AS foreign_sell_volume,
  "foreign".room AS foreign_room
FROM board_snapshots
"""

LOAD_PRICE_BOARD_SQL = """
SELECT fetched_at, listing.symbol AS listing_symbol, listing.ceiling AS listing_ceiling,
       listing.floor AS listing_floor, listing.ref_price AS listing_ref_price, match.price AS match_price,
       match.volume AS match_volume, match.accumulated_volume AS match_accumulated_volume,
       match.time AS match_time, bid_ask.bid_1_price AS bid_ask_bid_1_price,
       bid_ask.ask_1_price AS bid_ask_ask_1_price
FROM board_snapshots
WHERE listing.symbol IN (SELECT symbol FROM company_store WHERE exchange IS NOT NULL AND exchange <> 'DELISTED')
"""
