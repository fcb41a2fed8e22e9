"""Quotes as of a trade, positions from signals, breadth and the index, against SQL and plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.oracle import assert_same_rows, rows_of_duck, rows_of_spark
from tickflow.operators.asof import join_as_of
from tickflow.plans import market_trends as M


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (M.trades_with_quotes, M.TRADES_WITH_QUOTES_SQL),
        (M.market_index, M.MARKET_INDEX_SQL),
        (M.market_breadth, M.MARKET_BREADTH_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_results_equal_their_reference_sql(spark, sf_dir, duck, job, sql):
    found = job(spark, sf_dir)
    assert_same_rows(rows_of_spark(found, found.columns), rows_of_duck(duck, sql, found.columns), job.__name__)


def test_as_of_join_equals_a_loop_over_all_states(spark):
    rng = random.Random(1)
    instant = lambda: dt.datetime(2024, 3, 4, 2) + dt.timedelta(minutes=rng.randrange(300))
    events = [(rng.choice("abc"), instant(), i) for i in range(300)] + [(None, instant(), 900), ("a", None, 901)]
    states = [(rng.choice("ab"), (instant(), rng.randrange(3))) for _ in range(40)] * 2 + [("a", (None, 9))]
    joined = join_as_of(
        spark.createDataFrame(events, "key string, time timestamp, state_id long"),
        spark.createDataFrame(states, "key string, state struct<since: timestamp, value: long>"),
        ["key"],
        chunk_minutes=10,
    )
    assert joined.columns == ["key", "time", "state_id", "state"]
    assert "BroadcastNestedLoopJoin" not in joined._jdf.queryExecution().toString()
    found = {r["state_id"]: r["state"] and tuple(r["state"]) for r in joined.collect()}
    for key, time, number in events:
        begun = [s for k, s in states if k == key and s[0] and time and s[0] <= time]
        assert found.pop(number) == max(begun, default=None)
    assert not found


def test_positions_equal_a_walk_through_the_days(spark):
    rng, day = random.Random(2), lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)
    rows = [
        (symbol, day(k), rng.randrange(4), rng.choice(["buy", "sell", None, None]))
        for symbol in ("a", "b", "c", "d")
        for k in range(rng.randrange(60))
    ]
    table = spark.createDataFrame(rows, "symbol string, date date, close_price int, signal string")
    expected, entry = [], {}
    for symbol, date, price, signal in rows:
        if signal == "buy" and symbol not in entry:
            entry[symbol] = (date, price)
        if signal == "sell" and symbol in entry:
            start, paid = entry.pop(symbol)
            expected.append((symbol, start, paid, date, price, price / paid - 1 if paid else None))
    expected += [(symbol, *bought, None, None, None) for symbol, bought in entry.items()]
    found = M.positions(table.withColumn("close_price", table["close_price"].cast("decimal(18,2)")))
    assert sorted(map(str, (tuple(float(x) if hasattr(x, "as_tuple") else x for x in r) for r in found.collect()))) == sorted(
        str(tuple(float(x) if k in (2, 4) and x is not None else x for k, x in enumerate(r))) for r in expected
    )


def test_backtest_runs_on_the_fetched_trades(spark, sf_dir):
    found = M.backtest_signals(spark, sf_dir)
    assert found.columns == ["symbol", "entry_date", "entry_price", "exit_date", "exit_price", "position_return"]
    assert found.count() == found.select("symbol", "entry_date").distinct().count() > 0


def test_comoving_symbols_add_up_each_pair_in_one_task(spark, sf_dir):
    from tests.test_plans import plan_text

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with returns too large to broadcast
    try:
        after_join = plan_text(M.comoving_symbols(spark, sf_dir)).partition("Join ")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert after_join.count("HashAggregate") == 2 and "Exchange" not in after_join


@pytest.mark.parametrize("tasks", [1, 8, 30])
def test_symbol_blocks_bring_every_pair_together_once_in_like_shares(spark, tasks):
    symbols = [f"S{k:03}" for k in range(300)]
    rows = [(symbol, dt.date(2024, 3, day), float(day)) for symbol in symbols for day in (4, 5)]
    a, b = M.symbol_blocks(spark.createDataFrame(rows, "symbol string, date date, day_return double"), tasks)
    pairs = a.join(b, ["cell", "date"]).where("symbol_a < symbol_b")
    assert pairs.count() == pairs.select("date", "symbol_a", "symbol_b").distinct().count() == 2 * 300 * 299 // 2
    shares = sorted(r["count"] for r in pairs.groupBy("cell").count().collect())
    assert tasks <= len(shares) == a.rdd.getNumPartitions() == b.rdd.getNumPartitions()
    assert shares[-1] < 2.5 * shares[len(shares) // 2]
