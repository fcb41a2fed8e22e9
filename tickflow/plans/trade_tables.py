"""The trade table checked against its change log, compared between versions, and laid out for range reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.operators.changes import decode_trade_changes
from tickflow.operators.digests import changes_by_part
from tickflow.operators.ranking import latest_per_key
from tickflow.plans.change_log import APPLY_CHANGES_TO_STORE_SQL, DECODED_LOG_SQL, apply_changes_to_store
from tickflow.plans.trade_analytics import DEFAULT_RANGE, newest_first
from tickflow.schemas import TRADE_STORE
from tickflow.sinks.clustered import ClusteredTable
from tickflow.sinks.dated import trading_day
from tickflow.sources.tables import read_table

# What a trade consists of, apart from its id and the time of its last change.
TRADE_CONTENT = ("match_type", "price", "symbol", "time", "volume")


def compare_with_log(trades: DataFrame, decoded: DataFrame) -> DataFrame:
    """Trades of which the table and the last logged change disagree: ``id``, ``finding``, ``differs``.

    A deleted trade that is still there is 'not_deleted', a logged one that is not there 'missing',
    and one with other content 'different', with the columns' names. Trades without a logged change
    are not judged, as the log may have begun after them."""
    order = [F.col("offset").desc(), F.col("partition").desc()]
    last = latest_per_key(decoded.where("row_key IS NOT NULL"), ["row_key"], order)
    logged = last.select(F.col("row_key").alias("id"), (F.col("op") == "d").alias("deleted"), F.struct(*TRADE_CONTENT).alias("log"))
    stored = trades.select("id", F.struct(*TRADE_CONTENT).alias("row"))
    unequal = [F.when(~F.col(f"log.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in TRADE_CONTENT]
    finding = (
        F.when(F.col("deleted"), F.when(F.col("row").isNotNull(), "not_deleted"))
        .when(F.col("row").isNull(), "missing")
        .when(F.size("unequal") > 0, "different")
    )
    judged = logged.join(stored, "id", "left").withColumn("unequal", F.array_compact(F.array(*unequal)))
    judged = judged.withColumn("finding", finding).where("finding IS NOT NULL")
    return judged.select("id", "finding", F.when(F.col("finding") == "different", F.col("unequal")).alias("differs"))


def reconcile_trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that the trade table lost, failed to delete or holds with other content than its change log."""
    decoded = decode_trade_changes(read_table(spark, data_dir, "cdc_records"))
    return compare_with_log(read_table(spark, data_dir, "trade_store"), decoded)


def changes_of_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the change log changes in the trade table, one row per trade, for those who follow the table.

    Only trading days whose digests differ between the two versions are compared row by row."""
    before, after = read_table(spark, data_dir, "trade_store"), apply_changes_to_store(spark, data_dir)
    return changes_by_part(before, after, ["id"], TRADE_CONTENT, trading_day()).drop("envelope")


def trades_from_clusters(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "FJD",
    start: dt.datetime = DEFAULT_RANGE[0],
    end: dt.datetime = DEFAULT_RANGE[1],
    table_dir: str | None = None,
) -> DataFrame:
    """One symbol's trades in a time range, newest first, from a table laid out by symbol and time.

    ``table_dir`` is such a table; without it one is written from trade_store."""
    table = ClusteredTable(spark, table_dir or new_work_dir(spark, "clustered_trades"), TRADE_STORE)
    if table_dir is None:
        table.replace(read_table(spark, data_dir, "trade_store"))
    return newest_first(table.read(symbol, start, end))


# Reference SQL (DuckDB) that states the results above; the tests compare with it.

RECONCILE_TRADE_TABLE_SQL = (
    "WITH"
    + DECODED_LOG_SQL
    + """,
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY "offset" DESC, partition DESC) AS rn
    FROM decoded WHERE row_key IS NOT NULL
  ) t WHERE rn = 1
),
j AS (
  SELECT l.row_key AS id, l.op, s.id AS stored, list_filter([
    CASE WHEN l.match_type IS DISTINCT FROM s.match_type THEN 'match_type' END,
    CASE WHEN l.price IS DISTINCT FROM s.price THEN 'price' END,
    CASE WHEN l.symbol IS DISTINCT FROM s.symbol THEN 'symbol' END,
    CASE WHEN l.time IS DISTINCT FROM s.time THEN 'time' END,
    CASE WHEN l.volume IS DISTINCT FROM s.volume THEN 'volume' END], lambda x: x IS NOT NULL) AS unequal
  FROM last l LEFT JOIN trade_store s ON s.id = l.row_key
)
SELECT id, 'not_deleted' AS finding, NULL AS differs FROM j WHERE op = 'd' AND stored IS NOT NULL
UNION ALL SELECT id, 'missing', NULL FROM j WHERE op <> 'd' AND stored IS NULL
UNION ALL SELECT id, 'different', unequal FROM j WHERE op <> 'd' AND stored IS NOT NULL AND len(unequal) > 0
"""
)

CHANGES_OF_MERGE_SQL = f"""
WITH a AS ({APPLY_CHANGES_TO_STORE_SQL})
SELECT coalesce(a.id, b.id) AS id, CASE WHEN b.id IS NULL THEN 'c' WHEN a.id IS NULL THEN 'd' ELSE 'u' END AS op,
       a.match_type AS new_match_type, a.price AS new_price, a.symbol AS new_symbol, a.time AS new_time,
       a.volume AS new_volume, b.match_type AS old_match_type, b.price AS old_price, b.symbol AS old_symbol,
       b.time AS old_time, b.volume AS old_volume
FROM a FULL JOIN trade_store b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL
   OR (a.match_type, a.price, a.symbol, a.time, a.volume) IS DISTINCT FROM (b.match_type, b.price, b.symbol, b.time, b.volume)
"""
