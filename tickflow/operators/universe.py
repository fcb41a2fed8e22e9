"""Symbol universes selected from the company table, and joins that restrict feeds to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.config import DELISTED, INDEX_VN100

def filter_exchange(company: DataFrame, exchange: str) -> DataFrame:
    """Companies listed on one exchange (exact match; null never matches)."""
    return company.where(F.col("exchange") == F.lit(exchange))


def is_active(exchange_col="exchange"):
    """Exchange present and not DELISTED."""
    c = F.col(exchange_col)
    return c.isNotNull() & (c != F.lit(DELISTED))


def active_symbols(company: DataFrame) -> DataFrame:
    """Symbols still traded: exchange present and not DELISTED."""
    return company.where(is_active()).select("symbol").distinct()


def active_index_symbols(
    company: DataFrame, group: str = INDEX_VN100, include_untagged: bool = False
) -> DataFrame:
    """Active symbols tagged with ``group``; optionally also untagged active symbols."""
    tagged = F.col("group_symbol") == F.lit(group)
    if include_untagged:
        tagged = tagged | F.col("group_symbol").isNull()
    return company.where(is_active() & tagged).select("symbol").distinct()


def untagged_companies(company: DataFrame) -> DataFrame:
    """Companies without an index tag (an empty string counts as a tag)."""
    return company.where(F.col("group_symbol").isNull()).select("symbol", "exchange")


def tagged_companies(company: DataFrame) -> DataFrame:
    """Companies with an index tag (an empty string counts as a tag)."""
    return company.where(F.col("group_symbol").isNotNull()).select("symbol", "exchange")


def restrict_to_universe(feed: DataFrame, symbols: DataFrame, on: str = "symbol") -> DataFrame:
    """Rows of ``feed`` whose symbol is in ``symbols`` (a semi-join)."""
    universe = symbols.select(F.col("symbol").alias(on)).distinct()
    return feed.join(universe, on=on, how="left_semi")
