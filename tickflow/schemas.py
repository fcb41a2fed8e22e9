"""Declared schemas of every dataset the jobs read or write, bound by name."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(18, 2)
TURNOVER = DecimalType(38, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Weekly vendor listing snapshot (one file per Monday).
LISTING_FEED = _struct(
    ("symbol", StringType()),
    ("exchange", StringType()),
    ("type", StringType()),
    ("organ_short_name", StringType()),
    ("organ_name", StringType()),
    ("snapshot_date", DateType()),
)

LISTING_ATTRIBUTES = ("exchange", "type", "organ_short_name", "organ_name")

# Operational company table.
COMPANY = _struct(
    ("symbol", StringType()),
    ("exchange", StringType()),
    ("type", StringType()),
    ("organ_short_name", StringType()),
    ("organ_name", StringType()),
    ("group_symbol", StringType()),
)

GROUP_MEMBERS = _struct(
    ("group_symbol", StringType()),
    ("symbol", StringType()),
    ("as_of", DateType()),
)

# Trades as fetched: time is epoch nanoseconds, id is digits as text.
TRADE_FEED = _struct(
    ("fetch_id", LongType()),
    ("fetched_at", TimestampType()),
    ("symbol", StringType()),
    ("time", LongType()),
    ("price", DoubleType()),
    ("volume", LongType()),
    ("match_type", StringType()),
    ("id", StringType()),
)

# Operational trade table (matching_trans).
TRADE_STORE = _struct(
    ("id", StringType()),
    ("time", TimestampType()),
    ("price", PRICE),
    ("volume", LongType()),
    ("match_type", StringType()),
    ("symbol", StringType()),
    ("last_modified", TimestampType()),
)

TRADE_STORE_COLUMNS = tuple(f.name for f in TRADE_STORE.fields)

# Broker records, in the schema Spark's Kafka source produces.
BROKER_RECORD = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# Parquet lake written by the first landing stream (version 2 adds insert_time).
TRADE_LAKE = _struct(
    ("symbol", StringType()),
    ("time", StringType()),
    ("price", FloatType()),
    ("match_type", StringType()),
    ("id", StringType()),
    ("volume", FloatType()),
    ("op", StringType()),
    ("insert_time", TimestampType()),
)

# Compacted lake: the same columns with time typed.
COMPACTED_LAKE = _struct(
    ("symbol", StringType()),
    ("time", TimestampType()),
    ("price", FloatType()),
    ("match_type", StringType()),
    ("id", StringType()),
    ("volume", FloatType()),
    ("op", StringType()),
    ("insert_time", TimestampType()),
)

# Vendor one-minute bars as fetched: time is the minute start in epoch nanoseconds.
BAR_FEED = _struct(
    ("fetch_id", LongType()),
    ("fetched_at", TimestampType()),
    ("symbol", StringType()),
    ("time", LongType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
)

# Bar history table (ohlcvt_history).
BAR_HISTORY = _struct(
    ("symbol", StringType()),
    ("time", TimestampType()),
    ("open_price", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close_price", PRICE),
    ("volume", LongType()),
)

BOARD_SNAPSHOTS = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField(
            "listing",
            _struct(
                ("symbol", StringType()),
                ("exchange", StringType()),
                ("ceiling", DoubleType()),
                ("floor", DoubleType()),
                ("ref_price", DoubleType()),
                ("status", StringType()),
            ),
        ),
        StructField(
            "match",
            _struct(
                ("price", DoubleType()),
                ("volume", LongType()),
                ("accumulated_volume", LongType()),
                ("accumulated_value", DoubleType()),
                ("high", DoubleType()),
                ("low", DoubleType()),
                ("time", TimestampType()),
            ),
        ),
        StructField(
            "bid_ask",
            _struct(
                *[
                    (f"{side}_{level}_{kind}", DoubleType() if kind == "price" else LongType())
                    for side in ("bid", "ask")
                    for level in (1, 2, 3)
                    for kind in ("price", "volume")
                ]
            ),
        ),
        StructField(
            "foreign",
            _struct(("buy_volume", LongType()), ("sell_volume", LongType()), ("room", LongType())),
        ),
    ]
)

# Columns of the price_board table the board load appends to. trading_session
# is filled by the table itself, so the feed never supplies it.
PRICE_BOARD_TABLE_COLUMNS = (
    "fetched_at",
    "listing_symbol",
    "listing_ceiling",
    "listing_floor",
    "listing_ref_price",
    "match_price",
    "match_volume",
    "match_accumulated_volume",
    "match_time",
    "bid_ask_bid_1_price",
    "bid_ask_ask_1_price",
    "trading_session",
)

# Warehouse trade table the lake delivery writes.
WAREHOUSE_TRADES = _struct(
    ("symbol", StringType()),
    ("time", TimestampType()),
    ("price", FloatType()),
    ("volume", FloatType()),
    ("id", StringType()),
    ("last_modified", TimestampType()),
)

BOOLEAN = BooleanType()
