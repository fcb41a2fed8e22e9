"""Change-capture envelope decoding (JSON `{"before", "after", "source", "op", "ts_ms"}`).

A record value is either the bare envelope or a converter wrapper
`{"schema": ..., "payload": envelope}`. Every leaf is read as text so that one
schema accepts numbers, quoted numbers and base64 decimals alike; the typed
columns are then derived with JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickflow.config import ALL_OPS
from tickflow.functions.numbers import coerce_long, coerce_price
from tickflow.functions.time import epoch_micros_to_timestamp, parse_trade_time

TRADE_ROW_FIELDS = ("time", "price", "volume", "match_type", "id", "symbol", "last_modified")

_ROW = StructType([StructField(n, StringType(), True) for n in TRADE_ROW_FIELDS])
_ENVELOPE_FIELDS = [
    StructField("before", _ROW, True),
    StructField("after", _ROW, True),
    StructField("op", StringType(), True),
]
ENVELOPE_SCHEMA = StructType(_ENVELOPE_FIELDS)
# One schema covers both shapes: a bare envelope and one wrapped under "payload".
RECORD_SCHEMA = StructType(_ENVELOPE_FIELDS + [StructField("payload", ENVELOPE_SCHEMA, True)])
KEY_SCHEMA = StructType([StructField("id", StringType(), True)])

# Decoded trade change columns, in output order.
DECODED_COLUMNS = (
    "partition",
    "offset",
    "timestamp",
    "op",
    "row_key",
    "symbol",
    "time",
    "price",
    "volume",
    "match_type",
    "id",
)


def envelope_of(rec: Column) -> Column:
    """The change envelope of a parsed record: its "payload" object when present, else itself."""
    return F.when(rec["payload"].isNotNull(), rec["payload"]).otherwise(
        F.struct(rec["before"].alias("before"), rec["after"].alias("after"), rec["op"].alias("op"))
    )


def is_valid_envelope(env: Column) -> Column:
    """A record decodes when it is a JSON object whose envelope carries a known op."""
    return env["op"].isNotNull() & env["op"].isin(*ALL_OPS)


def with_envelope(records: DataFrame) -> DataFrame:
    """Add ``raw`` (value as UTF-8 text), ``env`` (parsed envelope) and ``key_id``.

    The JSON is parsed exactly once per record: the parse happens inside a
    one-element ``inline`` generator, which later filters on the parsed
    columns cannot be pushed beneath, so the optimizer never copies the
    parser into a filter or into several projections.
    """
    raw = F.col("value").cast("string")
    parsed = F.struct(
        raw.alias("raw"),
        F.from_json(raw, RECORD_SCHEMA).alias("rec"),
        F.from_json(F.col("key").cast("string"), KEY_SCHEMA)["id"].alias("key_id"),
    )
    others = [c for c in records.columns if c not in ("raw", "rec", "key_id", "env")]
    out = records.select(*others, F.inline(F.array(parsed)))
    return out.withColumn("env", envelope_of(F.col("rec"))).drop("rec")


def decoded_trade_columns(env: Column, key_id: Column) -> dict[str, Column]:
    """Typed trade columns from a parsed envelope; deletes give null after-columns."""
    after = env["after"]
    return {
        "op": env["op"],
        "row_key": F.coalesce(after["id"], env["before"]["id"], key_id),
        "symbol": after["symbol"],
        "time": parse_trade_time(after["time"]),
        "price": coerce_price(after["price"]),
        "volume": coerce_long(after["volume"]),
        "match_type": after["match_type"],
        "id": after["id"],
        "last_modified": epoch_micros_to_timestamp(coerce_long(after["last_modified"])),
    }
