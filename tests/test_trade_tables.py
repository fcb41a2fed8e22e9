"""The trade table against its log, between versions and laid out for ranges."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tickflow.operators import digests
from tickflow.operators.changes import apply_changes, decode_trade_changes
from tickflow.operators.snapshots import capture_changes
from tickflow.plans import trade_tables as T
from tickflow.schemas import TRADE_STORE
from tickflow.sinks.clustered import ClusteredTable


def test_a_merged_table_agrees_with_its_log(spark, sf_dir):
    decoded = decode_trade_changes(spark.read.parquet(f"{sf_dir}/cdc_records.parquet"), with_last_modified=True)
    merged = apply_changes(spark.read.parquet(f"{sf_dir}/trade_store.parquet"), decoded)
    assert T.compare_with_log(merged, decoded).count() == 0


def test_changes_by_part_equal_those_of_the_whole_table(spark):
    rng = random.Random(3)
    old = {k: (k // 50, rng.choice(["a", None]), rng.choice(["a", None])) for k in range(1000)}
    new = dict(old)
    new[5] = (0, None, "a") if old[5][1:] == ("a", None) else (0, "a", None)  # the same values in other columns
    new[7] = (19, *old[7][1:])  # moves to another part
    new[2000] = (None, None, None)
    del new[130]
    frame = lambda rows: spark.createDataFrame([(k, *v) for k, v in rows.items()], "id long, p int, x string, y string")
    before, after, columns = frame(old), frame(new), ["p", "x", "y"]
    found = digests.changes_by_part(before, after, ["id"], columns, F.col("p"))
    whole = capture_changes(before, after, ["id"], columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))
    assert {r.id for r in found.collect()} >= {7, 130, 2000}
    # Parts 0, 2, 19 and the one of nulls; all others stay out of the comparison.
    assert digests.differing_parts(before, after, ["id", *columns], F.col("p")).count() == 4
    assert digests.changes_by_part(before, before, ["id"], columns, F.col("p")).count() == 0


def test_digests_tell_nulls_in_different_columns_apart(spark):
    one = spark.createDataFrame([(1, "a", None)], "id long, x string, y string")
    other = spark.createDataFrame([(1, None, "a")], "id long, x string, y string")
    assert digests.differing_parts(one, other, ["id", "x", "y"], F.lit(0)).count() == 1


def test_ranges_of_a_clustered_table_open_few_files(spark, workdir):
    start = dt.datetime(2024, 3, 4, 2, tzinfo=dt.timezone.utc)
    number = F.col("id")
    # Half of the trades belong to one symbol, over 64 days.
    symbol = F.when(number % 2 == 0, "HOT").otherwise(F.concat(F.lit("S"), (F.xxhash64("id") % 40 + 40).cast("string")))
    rows = spark.range(64_000).select(
        number.cast("string").alias("id"),
        F.timestamp_seconds(F.lit(int(start.timestamp())) + number % 64 * 86_400 + number % 7_000).alias("time"),
        F.lit(1).cast("decimal(18,2)").alias("price"),
        F.lit(1).cast("long").alias("volume"),
        F.lit(None).cast("string").alias("match_type"),
        symbol.alias("symbol"),
        F.lit(start).alias("last_modified"),
    )
    odd = spark.createDataFrame([("x", None, None, None, None, None, None), ("y", None, None, None, None, "S1", None)], TRADE_STORE)
    table = ClusteredTable(spark, f"{workdir}/trades", TRADE_STORE)
    assert table.files() == [] and table.read("HOT").count() == 0
    table.replace(rows.unionByName(odd), rows_per_file=1_000)
    files, later, end = len(table.files()), start + dt.timedelta(days=20), start + dt.timedelta(days=24)
    assert files > 40 and table.read().count() == 64_002
    for name in ("HOT", "S7"):
        expected = rows.where((F.col("symbol") == name) & (F.col("time") >= later) & (F.col("time") < end))
        found = table.read(name, later, end)
        assert sorted(found.collect()) == sorted(expected.collect())
        assert len(table.files(name, later, end)) <= files / 8
    # One symbol over all days, and all symbols over few days, both leave most files closed.
    assert len(table.files("S7")) <= files / 3 and len(table.files(None, later, end)) <= files / 3
    table.replace(odd)
    assert table.read().count() == 2
