"""Properties over generated inputs: exact round trips and equalities that must always hold."""

from __future__ import annotations

import base64
import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickflow.functions.numbers import coerce_price
from tickflow.operators import bars as B
from tickflow.operators import snapshots as S
from tickflow.operators.loads import insert_if_absent

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def scaled_base64(unscaled: int) -> str:
    """Big-endian two's-complement bytes of ``unscaled``, minimal length, base64-encoded."""
    n = max(1, (unscaled.bit_length() + 8) // 8)
    return base64.b64encode(unscaled.to_bytes(n, "big", signed=True)).decode()


@SETTINGS
@given(st.lists(st.integers(min_value=-(10**17), max_value=10**17), min_size=1, max_size=30))
def test_base64_prices_round_trip(spark, values):
    rows = [(scaled_base64(v),) for v in values]
    got = [r[0] for r in spark.createDataFrame(rows, "p string").select(coerce_price("p")).collect()]
    assert got == [Decimal(v).scaleb(-2) for v in values]


@SETTINGS
@given(
    st.dictionaries(st.sampled_from("ABCDEFGH"), st.tuples(st.sampled_from(["HSX", "HNX", None]), st.sampled_from(["x", "y"]))),
    st.dictionaries(st.sampled_from("ABCDEFGH"), st.tuples(st.sampled_from(["HSX", "HNX", None]), st.sampled_from(["x", "y"]))),
)
def test_applying_captured_changes_rebuilds_the_new_snapshot(spark, old, new):
    schema = "symbol string, exchange string, name string"
    o = spark.createDataFrame([(k, *v) for k, v in old.items()], schema)
    n = spark.createDataFrame([(k, *v) for k, v in new.items()], schema)
    changes = S.capture_changes(o, n, ["symbol"], ["exchange", "name"])
    rebuilt = S.apply_snapshot_changes(o, changes, ["symbol"], ["exchange", "name"])
    assert sorted(rebuilt.collect()) == sorted(n.collect())
    unchanged = {k for k in old if k in new and old[k] == new[k]}
    assert not unchanged & {r.symbol for r in changes.collect()}


trade = st.tuples(
    st.sampled_from(["AAA", "BBB"]),
    st.integers(min_value=0, max_value=3 * 3600),
    st.integers(min_value=100, max_value=999),
    st.integers(min_value=1, max_value=5000),
)


@SETTINGS
@given(st.lists(trade, min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1])))
def test_rollups_from_minute_bars_equal_bars_from_trades(spark, trades):
    start = dt.datetime(2024, 3, 4, 2, 0, tzinfo=dt.timezone.utc)
    rows = [
        (sym, start + dt.timedelta(seconds=sec), Decimal(p).scaleb(-2), vol, str(i))
        for i, (sym, sec, p, vol) in enumerate(trades)
    ]
    df = spark.createDataFrame(rows, "symbol string, time timestamp, price decimal(18,2), volume bigint, id string")
    minute = B.bars_from_trades(df, "1m")
    rolled = B.intraday_rollup(minute, ["5m", "1H"])
    for iv in ("5m", "1H"):
        direct = B.bars_from_trades(df, iv).select(*B.BAR_VALUE_COLUMNS, "symbol", "time")
        mine = rolled.where(F.col("interval") == iv).select(*B.BAR_VALUE_COLUMNS, "symbol", "time")
        assert sorted(direct.collect()) == sorted(mine.collect())
    total = df.agg(F.sum("volume")).first()[0]
    assert minute.agg(F.sum("volume")).first()[0] == total


@SETTINGS
@given(
    st.lists(st.integers(min_value=1, max_value=20), max_size=10),
    st.lists(st.tuples(st.integers(min_value=1, max_value=20), st.integers(min_value=0, max_value=5)), max_size=25),
)
def test_insert_if_absent_is_idempotent_and_first_write_wins(spark, stored, batch):
    target = spark.createDataFrame([(str(k), -1) for k in set(stored)], "id string, fetch int")
    b = spark.createDataFrame([(str(k), f) for k, f in batch], "id string, fetch int")
    order = [F.col("fetch").asc()]
    fresh, once = insert_if_absent(target, b, ["id"], order)
    _, twice = insert_if_absent(once, b, ["id"], order)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.id: r.fetch for r in once.collect()}
    for k in {k for k, _ in batch} - set(stored):
        assert got[str(k)] == min(f for kk, f in batch if kk == k)
    assert all(got[str(k)] == -1 for k in stored)
