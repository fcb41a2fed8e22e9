"""Readers for the landed Parquet tables, each bound to its declared schema by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas

TABLE_SCHEMAS = {
    "listing_feed": schemas.LISTING_FEED,
    "company_store": schemas.COMPANY,
    "group_members": schemas.GROUP_MEMBERS,
    "trade_feed": schemas.TRADE_FEED,
    "trade_store": schemas.TRADE_STORE,
    "cdc_records": schemas.BROKER_RECORD,
    "trade_lake": schemas.TRADE_LAKE,
    "bar_feed": schemas.BAR_FEED,
    "board_snapshots": schemas.BOARD_SNAPSHOTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table. Known tables are read with their declared schema, so
    a drifted file fails loudly instead of changing column types downstream."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema=None, merge_schema: bool = False) -> DataFrame:
    """Read a Parquet folder (a lake version), optionally merging evolved schemas."""
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
