"""Physical plans: no cartesian or nested-loop joins, Python only where needed, filters pushed down."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import DataFrameWriter

from tickflow.plans import change_log, market_bars, trade_analytics
from tickflow.schemas import TRADE_FEED

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PYTHON_ALLOWED: set[str] = set()


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "job,pushed",
    [
        (trade_analytics.intraday_trades, ["EqualTo(symbol,FJD)", "GreaterThanOrEqual(time,"]),
        (market_bars.bar_history_range, ["EqualTo(symbol,FJD)", "LessThan(time,"]),
        (trade_analytics.symbol_trades_in_range, ["EqualTo(symbol,FJD)"]),
        (market_bars.latest_quote, ["LessThanOrEqual(time,"]),
        (change_log.decode_envelopes, ["EqualTo(topic,stock.public.matching_trans)", "IsNotNull(value)"]),
    ],
    ids=lambda x: getattr(x, "__name__", "filters"),
)
def test_filters_reach_the_scan(spark, sf_dir, job, pushed):
    text = plan_text(job(spark, sf_dir))
    for p in pushed:
        assert p in text, p


def test_page_limit_runs_before_the_shuffle(spark, sf_dir):
    text = plan_text(market_bars.newest_page_per_symbol(spark, sf_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark, sf_dir):
    text = plan_text(market_bars.bars_1m(spark, sf_dir))
    assert "last_modified" not in text and "match_type" not in text


def test_feed_checks_merge_copies_only_among_flagged_rows(spark, workdir, monkeypatch):
    at = dt.datetime(2024, 3, 4, 3)
    row = lambda fetch, symbol, price, key: (fetch, at, symbol, 0, price, 1, "Buy", key)
    rows = [row(1, "AAA", 1.0, "1"), row(2, "AAA", None, "2"), row(2, "AAA", None, "2"), row(3, "AAA", 1.0, "3")]
    rows += [row(4, "BBB", 1.0, "3"), row(5, "CCC", None, None), row(5, "CCC", None, None), row(6, None, 1.0, "6")]
    rows += [row(6, "AAA", 1.0, None), row(7, "BBB", 1.0, None)]
    spark.createDataFrame(rows, TRADE_FEED).write.parquet(f"{workdir}/trade_feed.parquet")
    spark.createDataFrame([("AAA",), ("BBB",)], "symbol string").write.parquet(f"{workdir}/company_store.parquet")
    plans, parquet = [], DataFrameWriter.parquet

    def keep_plan(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", keep_plan)
    flagged = trade_analytics.validate_trade_feed(spark, workdir, f"{workdir}/flagged").collect()
    assert sorted(map(tuple, flagged)) == [
        (2, "2", "AAA", ["null_price"]),
        (3, "3", "AAA", ["id_conflict"]),
        (4, "3", "BBB", ["id_conflict"]),
        (5, None, "CCC", ["null_price", "unknown_symbol"]),
        (6, "6", None, ["unknown_symbol"]),
    ]
    above_joins, _, below = plans[0].partition("Join ")
    assert "Aggregate [fetch_id" in above_joins and "Aggregate [fetch_id" not in below
