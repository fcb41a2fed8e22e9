"""Change-capture jobs over broker records: decode, quarantine, compact, apply, audit, route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickflow.config import CAPTURED_TABLES, TOPIC_PREFIX, TOPIC_SCHEMA, TRADE_TOPIC, new_work_dir
from tickflow.functions.envelope import DECODED_COLUMNS
from tickflow.functions.time import exchange_date
from tickflow.operators import changes as C
from tickflow.operators.ranking import global_row_number
from tickflow.schemas import TRADE_STORE
from tickflow.sinks.batches import batch_path
from tickflow.sinks.dated import DatedTable, days_of
from tickflow.sources.tables import read_table

TRADE_COLUMNS = ("symbol", "time", "price", "volume", "match_type", "id")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdc_records")


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trade changes, one row per decodable record, redeliveries included."""
    return C.decode_trade_changes(_records(spark, data_dir)).select(*DECODED_COLUMNS)


# A numeric after.price literal exactly as written in the message text. The
# after object of a trade change is flat, so no nested braces can intervene.
_AFTER_PRICE_LITERAL = r'"after"\s*:\s*\{[^{}]*?"price"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def preview_changes(records: DataFrame, topic: str = TRADE_TOPIC) -> DataFrame:
    """Symbol, raw price text and op of each decodable change (bare or wrapped envelope)."""
    parsed = C.parse_records(records, topic).where(F.col("valid"))
    literal = F.regexp_extract(F.col("raw"), _AFTER_PRICE_LITERAL, 1)
    after = F.col("env.after")
    price_text = F.when(after["price"].isNull(), F.lit(None)).when(literal != "", literal).otherwise(
        after["price"]
    )
    return parsed.select(
        "partition",
        "offset",
        F.col("env.op").alias("op"),
        after["symbol"].alias("symbol"),
        price_text.alias("price_text"),
    )


def decode_wrapped_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of the trade change log: symbol, price as written, and op."""
    return preview_changes(_records(spark, data_dir))


def quarantine_envelopes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trade-topic records that cannot be decoded, written to a quarantine folder."""
    bad = C.quarantine_records(_records(spark, data_dir))
    out_dir = out_dir or new_work_dir(spark, "cdc_quarantine")
    bad.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per trade id from the change log; deletes are not applied."""
    decoded = C.decode_trade_changes(_records(spark, data_dir))
    return C.compact_changes(decoded).select(*TRADE_COLUMNS)


def current_trade_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade table state according to the change log, deletes applied."""
    decoded = C.decode_trade_changes(_records(spark, data_dir))
    return C.current_state(decoded).select(*TRADE_COLUMNS)


CHANGE_LOG = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("op", StringType()),
        StructField("row_key", StringType()),
        StructField("symbol", StringType()),
        StructField("time", TimestampType()),
        StructField("price", DecimalType(18, 2)),
        StructField("volume", LongType()),
        StructField("match_type", StringType()),
        StructField("id", StringType()),
        StructField("last_modified", TimestampType()),
    ]
)
_LOG_FILES = StructType([*CHANGE_LOG.fields, StructField("raw", StringType()), StructField("valid", BooleanType())])


def write_log(records: DataFrame, root: str, batch_id: int) -> None:
    """Parse one batch of trade records into the change log at ``root``.

    Records that cannot be decoded are kept under ``valid=false``, with their raw text.
    """
    raw = F.when(~F.col("valid"), F.col("raw")).alias("raw")
    log = C.decode_parsed(C.parse_records(records)).select(*CHANGE_LOG.fieldNames(), raw, "valid")
    log.write.mode("overwrite").partitionBy("valid").parquet(batch_path(root, batch_id))


def read_log(spark: SparkSession, root: str, batches: list[int]) -> DataFrame:
    """Decoded changes of some batches of the change log at ``root``."""
    if not batches:
        return spark.createDataFrame([], CHANGE_LOG)
    paths = [batch_path(root, b) for b in batches]
    log = spark.read.schema(_LOG_FILES).option("basePath", root).parquet(*paths)
    return log.where("valid").select(*CHANGE_LOG.fieldNames())


def merge_changes(table: DatedTable, changes: DataFrame) -> None:
    """Apply decoded changes to a trade table; only trading days with a changed row are written.

    A deleted or moved trade is found by its id, for which the table's ids and times are read.
    """
    keys = changes.select(F.col("row_key").alias("id"))
    before = table.read().select("id", "time").join(keys, "id", "left_semi").select("time")
    after = changes.where(F.col("op") != "d").select("time")
    days = days_of(before.unionByName(after))
    table.replace(C.apply_changes(table.read(days), changes), days)


def apply_changes_to_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change log into the trade table; returns its new version.

    The first merge into ``out_dir`` starts from the stored trades, later ones from the
    version there. Undecodable records are kept beside it. Applying the same log again
    changes nothing.
    """
    base = out_dir or new_work_dir(spark, "trade_table_merge")
    table = DatedTable(spark, f"{base}/table", TRADE_STORE)
    version = table.next_version()
    write_log(_records(spark, data_dir), f"{base}/log", version)
    changes = read_log(spark, f"{base}/log", [version])
    if version:
        merge_changes(table, changes)
    else:
        table.replace(C.apply_changes(read_table(spark, data_dir, "trade_store"), changes))
    return table.read()


def recent_trades_from_log(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most recent trades from the raw change log (decode, drop deletes, compact)."""
    decoded = C.decode_trade_changes(_records(spark, data_dir))
    compacted = C.compact_changes(decoded).select(*TRADE_COLUMNS)
    return C.recent_by_time(compacted, n).select("rank", *TRADE_COLUMNS)


def audit_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete events of the trade change log, position 1 the latest."""
    parsed = C.parse_records(_records(spark, data_dir)).where(
        F.col("valid") & (F.col("env.op") == F.lit("d"))
    )
    deletes = parsed.select(
        F.coalesce(F.col("env.before.id"), F.col("key_id")).alias("row_key"),
        "partition",
        "offset",
        "timestamp",
    )
    order = [F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()]
    return global_row_number(deletes, F.date_trunc("minute", "timestamp"), order).select(
        "row_key", "partition", "offset", "timestamp", "position"
    )


LATE_AFTER_SECONDS = 3600


def change_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late trade inserts reach the change log, per exchange date of the trade."""
    decoded = C.decode_trade_changes(_records(spark, data_dir))
    inserts = decoded.where((F.col("op") == "c") & F.col("time").isNotNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("time")).cast("double") / F.lit(1_000_000.0)
    return (
        inserts.withColumn("lag", lag)
        .groupBy(exchange_date("time").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, 1)).alias("late_records"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def captured_topics(prefix: str = TOPIC_PREFIX, schema: str = TOPIC_SCHEMA, tables=CAPTURED_TABLES):
    return [f"{prefix}.{schema}.{t}" for t in tables]


def route_records(records: DataFrame, topics: list[str]) -> DataFrame:
    """Records of the captured topics tagged with their table (the topic's last part)."""
    kept = records.where(F.col("topic").isin(*topics))
    return kept.select(
        F.element_at(F.split(F.col("topic"), r"\."), -1).alias("table"),
        "partition",
        "offset",
        "key",
        "value",
        "timestamp",
    )


def route_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route captured tables' records into one folder per table, dropping other topics."""
    routed = route_records(_records(spark, data_dir), captured_topics())
    out_dir = out_dir or new_work_dir(spark, "routed_changes")
    routed.write.partitionBy("table").parquet(out_dir)
    back = spark.read.schema(routed.schema).parquet(out_dir)
    return back.select("table", "partition", "offset", "key", "value", "timestamp")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating the
# result of each job above; the tests compare with it.

_PARSED_SQL = """
rec AS (
  SELECT partition, "offset", timestamp, key, decode(value) AS raw
  FROM cdc_records
  WHERE topic = 'stock.public.matching_trans' AND value IS NOT NULL
),
parsed AS (
  SELECT *,
    CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN
      CASE WHEN json_type(raw, '$.payload') = 'OBJECT' THEN json_extract(raw, '$.payload') ELSE CAST(raw AS JSON) END
    END AS env
  FROM rec
),
checked AS (
  SELECT *, json_extract_string(env, '$.op') AS op,
         coalesce(json_extract_string(env, '$.op') IN ('c', 'r', 'u', 'd'), false) AS valid
  FROM parsed
)"""

DECODED_LOG_SQL = (
    _PARSED_SQL
    + """,
typed AS (
  SELECT *,
    json_type(env, '$.after.time') AS time_type, json_extract_string(env, '$.after.time') AS time_text,
    json_type(env, '$.after.price') AS price_type, json_extract_string(env, '$.after.price') AS price_text,
    TRY(from_base64(json_extract_string(env, '$.after.price'))) AS price_bytes
  FROM checked WHERE valid
),
decoded AS (
  SELECT partition, "offset", timestamp, op,
    coalesce(json_extract_string(env, '$.after.id'), json_extract_string(env, '$.before.id'),
             json_extract_string(decode(key), '$.id')) AS row_key,
    json_extract_string(env, '$.after.symbol') AS symbol,
    CASE WHEN time_type = 'VARCHAR' THEN TRY_CAST(time_text AS TIMESTAMPTZ)
         WHEN time_type IN ('UBIGINT', 'BIGINT') THEN timezone('UTC', make_timestamp(CAST(time_text AS BIGINT)))
    END AS time,
    CASE WHEN price_type IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(price_text AS DECIMAL(18,2))
         WHEN price_type = 'VARCHAR' THEN coalesce(
           TRY_CAST(price_text AS DECIMAL(18,2)),
           CASE WHEN octet_length(price_bytes) BETWEEN 1 AND 8 THEN CAST(
             CAST(CAST('0x' || hex(price_bytes) AS HUGEINT)
                  - CASE WHEN substr(hex(price_bytes), 1, 1) >= '8'
                         THEN CAST(1 AS HUGEINT) << (8 * octet_length(price_bytes)) ELSE 0 END
                  AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END)
    END AS price,
    CAST(json_extract_string(env, '$.after.volume') AS BIGINT) AS volume,
    json_extract_string(env, '$.after.match_type') AS match_type,
    json_extract_string(env, '$.after.id') AS id,
    timezone('UTC', make_timestamp(CAST(json_extract_string(env, '$.after.last_modified') AS BIGINT)))
      AS last_modified
  FROM typed
)"""
)

DECODE_ENVELOPES_SQL = (
    "WITH"
    + DECODED_LOG_SQL
    + """
SELECT partition, "offset", timestamp, op, row_key, symbol, time, price, volume, match_type, id FROM decoded
"""
)

DECODE_WRAPPED_ENVELOPES_SQL = (
    "WITH"
    + _PARSED_SQL
    + """
SELECT partition, "offset", op, json_extract_string(env, '$.after.symbol') AS symbol,
       CASE WHEN json_type(env, '$.after.price') = 'VARCHAR' THEN json_extract_string(env, '$.after.price')
            WHEN json_type(env, '$.after.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
            THEN regexp_extract(raw, '"after"\\s*:\\s*\\{[^{}]*?"price"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)
       END AS price_text
FROM checked WHERE valid
"""
)

QUARANTINE_ENVELOPES_SQL = (
    "WITH"
    + _PARSED_SQL
    + """
SELECT partition, "offset", timestamp, raw FROM checked WHERE NOT valid
"""
)

LATEST_PER_KEY_SQL = (
    "WITH"
    + DECODED_LOG_SQL
    + """
SELECT symbol, time, price, volume, match_type, id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY time DESC NULLS LAST, "offset" DESC, partition DESC) AS rn
  FROM decoded WHERE op IN ('c', 'r', 'u') AND id IS NOT NULL
) t WHERE rn = 1
"""
)

CURRENT_TRADE_STATE_SQL = (
    "WITH"
    + DECODED_LOG_SQL
    + """
SELECT symbol, time, price, volume, match_type, id FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY "offset" DESC, partition DESC) AS rn
  FROM decoded WHERE row_key IS NOT NULL
) t WHERE rn = 1 AND op <> 'd'
"""
)

APPLY_CHANGES_TO_STORE_SQL = (
    "WITH"
    + DECODED_LOG_SQL
    + """,
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY "offset" DESC, partition DESC) AS rn
    FROM decoded WHERE row_key IS NOT NULL
  ) t WHERE rn = 1
)
SELECT id, time, price, volume, match_type, symbol, last_modified
FROM trade_store WHERE id NOT IN (SELECT row_key FROM last)
UNION ALL
SELECT row_key AS id, time, price, volume, match_type, symbol, last_modified FROM last WHERE op <> 'd'
"""
)

RECENT_TRADES_FROM_LOG_SQL = (
    "WITH"
    + DECODED_LOG_SQL
    + """,
compacted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY time DESC NULLS LAST, "offset" DESC, partition DESC) AS rn
    FROM decoded WHERE op IN ('c', 'r', 'u') AND id IS NOT NULL
  ) t WHERE rn = 1
)
SELECT CAST(rank AS INTEGER) AS rank, symbol, time, price, volume, match_type, id FROM (
  SELECT *, row_number() OVER (ORDER BY time DESC NULLS LAST, TRY_CAST(id AS DECIMAL(38,0)) DESC NULLS LAST, id DESC)
    AS rank FROM compacted
) r WHERE rank <= 20
"""
)

AUDIT_DELETES_SQL = (
    "WITH"
    + _PARSED_SQL
    + """
SELECT coalesce(json_extract_string(env, '$.before.id'), json_extract_string(decode(key), '$.id')) AS row_key,
       partition, "offset", timestamp,
       CAST(row_number() OVER (ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS INTEGER) AS position
FROM checked WHERE valid AND op = 'd'
"""
)

CHANGE_LAG_REPORT_SQL = (
    "WITH"
    + DECODED_LOG_SQL
    + """
SELECT CAST(timezone('UTC', time) + INTERVAL 7 HOUR AS DATE) AS date,
       count(*) AS n_records,
       count(*) FILTER (WHERE (epoch_us(timestamp) - epoch_us(time)) / 1e6 > 3600) AS late_records,
       max((epoch_us(timestamp) - epoch_us(time)) / 1e6) AS max_lag_seconds
FROM decoded WHERE op = 'c' AND time IS NOT NULL
GROUP BY 1
"""
)

ROUTE_CHANGES_SQL = """
SELECT split_part(topic, '.', 3) AS "table", partition, "offset", key, value, timestamp
FROM cdc_records
WHERE topic IN ('stock.public.matching_trans', 'stock.public.ohlcvt_history', 'stock.public.price_board')
"""
