"""Change-log operators: decode broker records, quarantine bad ones, compact and apply.

The change order of a key is its broker offset: a key always lands in the same
partition and offsets follow commit order within a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.config import TRADE_TOPIC, UPSERT_OPS
from tickflow.functions.envelope import (
    DECODED_COLUMNS,
    decoded_trade_columns,
    is_valid_envelope,
    with_envelope,
)
from tickflow.functions.numbers import numeric_id
from tickflow.operators.ranking import latest_per_key, top_k
from tickflow.schemas import TRADE_STORE_COLUMNS


def topic_records(records: DataFrame, topic: str = TRADE_TOPIC) -> DataFrame:
    """Records of one topic with a value (tombstones carry none and are skipped)."""
    return records.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())


def parse_records(records: DataFrame, topic: str = TRADE_TOPIC) -> DataFrame:
    """Topic records with ``raw`` text, parsed ``env`` and a ``valid`` flag."""
    parsed = with_envelope(topic_records(records, topic))
    return parsed.withColumn("valid", F.coalesce(is_valid_envelope(F.col("env")), F.lit(False)))


def decode_trade_changes(
    records: DataFrame, topic: str = TRADE_TOPIC, with_last_modified: bool = False
) -> DataFrame:
    """Decoded trade changes, one row per valid record (redeliveries included)."""
    names = list(DECODED_COLUMNS) + (["last_modified"] if with_last_modified else [])
    return decode_parsed(parse_records(records, topic).where(F.col("valid"))).select(*names)


def decode_parsed(parsed: DataFrame) -> DataFrame:
    """Parsed records with the columns of a decoded trade change; null where a record is not valid."""
    return parsed.withColumns(decoded_trade_columns(F.col("env"), F.col("key_id")))


def quarantine_records(records: DataFrame, topic: str = TRADE_TOPIC) -> DataFrame:
    """Records that cannot be decoded, with their raw text for inspection."""
    return (
        parse_records(records, topic)
        .where(~F.col("valid"))
        .select("partition", "offset", "timestamp", "raw")
    )


def compact_changes(decoded: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Latest version per key as the lake compaction keeps it: deletes are not applied.

    Upsert ops only; the greatest trade time wins, then the greatest offset
    (then the greater partition, so the choice never depends on the plan).
    """
    upserts = decoded.where(F.col("op").isin(*UPSERT_OPS) & F.col("id").isNotNull())
    return latest_per_key(
        upserts,
        list(keys),
        [F.col("time").desc_nulls_last(), F.col("offset").desc(), F.col("partition").desc()],
    )


def current_state(decoded: DataFrame) -> DataFrame:
    """Table state after the log, deletes applied: per row_key the greatest offset decides."""
    last = latest_per_key(
        decoded.where(F.col("row_key").isNotNull()),
        ["row_key"],
        [F.col("offset").desc(), F.col("partition").desc()],
    )
    return last.where(F.col("op") != F.lit("d"))


def apply_changes(store: DataFrame, decoded: DataFrame) -> DataFrame:
    """Merge a decoded change log into the trade table keyed by id.

    Per key the last change decides: a delete removes the stored row, an upsert
    replaces or inserts it with the change's after-values. Keys without changes
    keep their stored row, so applying the same log twice changes nothing.
    ``decoded`` must carry ``last_modified``.
    """
    last = latest_per_key(
        decoded.where(F.col("row_key").isNotNull()),
        ["row_key"],
        [F.col("offset").desc(), F.col("partition").desc()],
    )
    upserts = last.where(F.col("op") != F.lit("d")).select(
        F.col("row_key").alias("id"),
        "time",
        "price",
        "volume",
        "match_type",
        "symbol",
        "last_modified",
    )
    touched = last.select(F.col("row_key").alias("id"))
    kept = store.join(touched, on="id", how="left_anti")
    return kept.select(*TRADE_STORE_COLUMNS).unionByName(upserts.select(*TRADE_STORE_COLUMNS))


def recent_by_time(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest rows by time, ties by numeric id, with rank 1 for the newest."""
    order = [F.col("time").desc_nulls_last(), numeric_id("id").desc_nulls_last(), F.col("id").desc()]
    return top_k(df, order, n, "rank")
