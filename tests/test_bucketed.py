"""The trade table in buckets: the same rows as the plain load, and stored rows that stay in place."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, rows_of_duck, rows_of_spark
from tickflow.plans import loads
from tickflow.schemas import TRADE_STORE
from tickflow.sinks.bucketed import BucketedTable


def test_load_into_buckets_equals_its_reference_sql(spark, sf_dir, duck):
    found = loads.load_trades_into_buckets(spark, sf_dir)
    columns = [c for c in found.columns if c != "last_modified"]
    assert_same_rows(rows_of_spark(found, columns), rows_of_duck(duck, loads.LOAD_TRADES_SQL, columns), "buckets")


def test_loads_leave_stored_rows_in_place_and_add_nothing_twice(spark, sf_dir, workdir):
    feed = loads.trade_candidates(spark.read.parquet(f"{sf_dir}/trade_feed.parquet"))
    half, order = feed.where(F.crc32("id") % 2 == 0), loads.first_fetch_order()
    table = BucketedTable(spark, f"{workdir}/trades", TRADE_STORE, "id", 4)
    table.insert_absent(half, order)
    plan = table.absent(feed, order)._jdf.queryExecution().executedPlan().toString()
    batch_side, stored_side = re.split(r"\n {6}\+- ", plan)
    assert "SortMergeJoin" in batch_side and batch_side.count("Exchange") == 1
    assert "Bucketed: true" in stored_side and "Exchange" not in stored_side
    # Another session would open the folder under a name of its own.
    again = BucketedTable(spark, f"{workdir}/trades", TRADE_STORE, "id", 4)
    for batch in (half, feed, feed):
        again.insert_absent(batch, order)
    assert again.read().count() == feed.select("id").distinct().count() == again.read().select("id").distinct().count()
