"""Tables kept up to date in parts: minute bars, daily activity and merged lake files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import assert_same_rows, rows_of_duck, rows_of_spark
from tickflow.plans import kept_summaries as K
from tickflow.schemas import TRADE_LAKE
from tickflow.sinks import merged
from tickflow.sinks.dated import DatedTable


def test_refreshed_bars_equal_those_of_all_trades(spark, small_dir):
    from tests.conftest import duck_for

    found = K.refresh_minute_bars(spark, small_dir)
    expected = rows_of_duck(duck_for(small_dir), K.REFRESH_MINUTE_BARS_SQL, found.columns)
    assert_same_rows(rows_of_spark(found, found.columns), expected, "refresh_minute_bars")
    assert {"kept", "new"} <= {r[-1] for r in expected}


def test_arrivals_in_any_order_and_number_give_the_same_bars_and_leave_other_days(spark, workdir):
    at = lambda day, second: dt.datetime(2024, 3, day, 3, 0, second)
    trades = lambda *rows: spark.createDataFrame(
        rows, "symbol string, time timestamp, price decimal(18,2), volume long, id string"
    ).withColumn("price", F.col("price"))
    from decimal import Decimal as D

    stored = trades(("a", at(4, 5), D(10), 1, "5"), ("a", at(5, 5), D(20), 1, "6"), ("b", at(6, 1), D(3), 1, "7"))
    one = trades(("a", at(4, 5), D(12), 2, "10"), ("a", at(4, 9), D(8), 2, "11"))
    two = trades(("a", at(4, 1), D(9), 4, "12"), ("b", at(5, 1), D(7), 4, "13"))
    results = []
    for name, order in {"x": [1, 2], "y": [2, 1, 2, 1]}.items():
        table = DatedTable(spark, f"{workdir}/{name}", K.PARTIAL_BAR)
        K.add_arrival(table, stored, None)
        before = table.folders()
        for number in order:
            K.add_arrival(table, (one, two)[number - 1], dt.date(2024, 3, 10 + number))
        after = table.folders()
        assert after["2024-03-06"] == before["2024-03-06"] and after["2024-03-04"] != before["2024-03-04"]
        results.append(sorted(map(tuple, K.merged_bars(table.read()).collect())))
    assert results[0] == results[1] and len(results[0]) == 4
    assert [x[2:] for x in results[0] if x[0] == "a" and x[1].day == 4] == [(D(9), D(12), D(8), D(8), 9, "extended")]


@pytest.mark.parametrize("days", [(K.FIRST_DATE, K.LAST_DATE), (dt.date(2024, 3, 12),) * 2, (dt.date(2020, 1, 1), dt.date(2030, 1, 1))])
def test_activity_of_any_range_keeps_its_bounds(spark, sf_dir, duck, days):
    found = {r["symbol"]: r for r in K.activity_between_dates(spark, sf_dir, *days).collect()}
    exact = duck.execute(
        """SELECT symbol, list(volume) FROM (
             SELECT DISTINCT ON (symbol, id) symbol, id, volume,
                    CAST(make_timestamp(time // 1000 + 25200000000) AS DATE) AS date
             FROM trade_feed ORDER BY symbol, id, fetched_at, fetch_id) t
           WHERE date BETWEEN ? AND ? GROUP BY symbol""",
        list(days),
    ).fetchall()
    assert len(exact) == len(found) > 0
    for symbol, volumes in exact:
        row, n = found[symbol], len(volumes)
        assert row["distinct_trades"] == n
        for name, rank in K.QUANTILES.items():
            assert sum(v < row[name] for v in volumes) <= (rank + 0.01) * n
            assert sum(v <= row[name] for v in volumes) >= (rank - 0.01) * n


def test_readers_see_every_lake_row_once_whatever_becomes_of_a_merge(spark, small_dir, workdir, monkeypatch):
    rows = spark.read.schema(TRADE_LAKE).parquet(f"{small_dir}/trade_lake.parquet")
    lake = merged.MergedLake(spark, f"{workdir}/lake", TRADE_LAKE)
    counted = lambda table, times=1: Counter({row: n * times for row, n in Counter(map(tuple, table.collect())).items()})
    rows.repartition(12).write.parquet(lake.landed)
    assert counted(lake.read()) == counted(rows)

    # A merge that breaks off before its list is finished changes nothing.
    def broken(*_):
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(merged, "write_batch", broken)
        lake.merge()
    assert counted(lake.read()) == counted(rows) and len(lake.files()) == 12

    # Files that land during a merge stay part of the lake.
    finish = merged.write_batch

    def land_first(*arguments):
        rows.write.mode("append").parquet(lake.landed)
        finish(*arguments)

    with monkeypatch.context() as patch:
        patch.setattr(merged, "write_batch", land_first)
        assert lake.merge() == 12
    assert counted(lake.read()) == counted(rows, 2) and len(lake.files()) == 2
    assert lake.merge() == 2 and len(lake.files()) == 1 and lake.merge() == 0
    assert counted(lake.read()) == counted(rows, 2)


def test_replacing_days_lists_them_without_reading_the_written_rows(spark, workdir, monkeypatch):
    table = DatedTable(spark, workdir, T.StructType([T.StructField("time", T.TimestampType()), T.StructField("n", T.LongType())]))
    rows = lambda *pairs: spark.createDataFrame(pairs, table.schema)
    opened, parquet = [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **o: opened.extend(paths) or parquet(self, *paths, **o))
    table.replace(rows((dt.datetime(2024, 3, 4, 3), 1), (dt.datetime(2024, 3, 4, 20), 2), (None, 3)))
    assert table.folders().keys() == {"2024-03-04", "2024-03-05", "none"}
    table.replace(rows(), ["2024-03-04"])
    assert table.folders().keys() == {"2024-03-05", "none"}
    assert opened and not any("/rows-" in path for path in opened)
    assert {r.n for r in table.read().collect()} == {2, 3}
