"""JDBC reads: a table or subquery, optionally split over partitions of a numeric column."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def checked_identifier(name: str) -> str:
    """A table name safe to place in SQL: letters, digits and underscores, optionally schema-qualified."""
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain table identifier: {name!r}")
    return name


def jdbc_options(
    url: str,
    table: str,
    credentials: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Reader options for one table. Credentials come from the caller, never from code."""
    opts = {"url": url, "dbtable": checked_identifier(table), "fetchsize": str(fetch_size)}
    opts.update(dict(credentials or {}))
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        opts.update(
            {
                "partitionColumn": checked_identifier(partition_column),
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
                "numPartitions": str(num_partitions),
            }
        )
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str, **kw) -> DataFrame:
    """Read a database table. Filters written with ``where`` reach the database as
    pushed predicates; ``partition_column`` splits the read over parallel queries."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, **kw)).load()
