"""Column-level conveniences the loaders compose: renames, constants, delete filtering, SQL views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vendor bar columns renamed to the bar-history table's names.
BAR_RENAMES = {"open": "open_price", "close": "close_price"}


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = BAR_RENAMES) -> DataFrame:
    """Rename columns by name; names the frame lacks are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def attach_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add request parameters (e.g. the symbol a page was fetched for) as constant columns."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def attach_symbol(df: DataFrame, symbol: str) -> DataFrame:
    return attach_constants(df, {"symbol": symbol})


def drop_delete_events(log: DataFrame, op_col: str = "op") -> DataFrame:
    """Keep events whose op is not 'd'; a null op is dropped too, as SQL comparison does."""
    return log.where(F.col(op_col) != F.lit("d"))


def delete_events_newest_first(log: DataFrame, time_col: str = "time") -> DataFrame:
    """Delete events of a change log, latest time first."""
    return log.where(F.col("op") == F.lit("d")).orderBy(F.col(time_col).desc_nulls_last())


def sort_by_id_desc(df: DataFrame) -> DataFrame:
    """Sort by the text id descending, so '9' precedes '10' as in a string sort."""
    return df.orderBy(F.col("id").desc())


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view ``name`` and run ``sql`` against it."""
    if not name.isidentifier():
        raise ValueError(f"not a plain identifier: {name!r}")
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
