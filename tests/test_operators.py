"""Operators checked against brute-force Python or exact round trips on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickflow.functions.time import trading_date_text
from tickflow.operators import columns as X
from tickflow.operators import snapshots as S
from tickflow.operators.ranking import global_row_number
from tickflow.plans import trend_model as TM
from tickflow.sources.jdbc import checked_identifier, jdbc_options

ATTRS = ["exchange", "name"]


def test_capture_then_apply_gives_new_snapshot(spark):
    old = spark.createDataFrame(
        [("A", "HSX", "a"), ("B", "HNX", "b"), ("C", None, "c")], "symbol string, exchange string, name string"
    )
    new = spark.createDataFrame(
        [("A", "HSX", "a"), ("B", "HSX", "b"), ("C", None, "c"), ("D", "UPCOM", "d")],
        "symbol string, exchange string, name string",
    )
    changes = S.capture_changes(old, new, ["symbol"], ATTRS)
    ops = {r.symbol: r.op for r in changes.collect()}
    assert ops == {"B": "u", "D": "c"}
    rebuilt = S.apply_snapshot_changes(old, changes, ["symbol"], ATTRS)
    assert sorted(rebuilt.collect()) == sorted(new.collect())
    gone = S.capture_changes(new, old, ["symbol"], ATTRS)
    assert {r.symbol: r.op for r in gone.collect()} == {"B": "u", "D": "d"}
    env = {r.symbol: r.envelope for r in gone.collect()}
    assert '"after":null' in env["D"] and '"op":"d"' in env["D"]


def test_row_numbers_of_a_million_wide_rows_follow_their_order(spark):
    df = spark.range(0, 1_000_000).select(
        ((F.col("id") * 7919) % 1_000_003).alias("k"), F.repeat(F.lit("x"), 100).alias("wide")
    )
    got = global_row_number(df.repartition(7), F.floor(F.col("k") / 5000), [F.col("k").desc()], "pos")
    after = F.lag("k").over(Window.partitionBy(F.floor(F.col("pos") / 1000)).orderBy("pos"))
    checked = got.withColumn("falls", F.coalesce(F.col("k") < after, F.lit(True)))
    row = checked.agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos"), F.bool_and("falls")).first()
    assert tuple(row) == (1_000_000, 1_000_000, 1, 1_000_000, True)


def test_column_helpers(spark):
    bars = spark.createDataFrame([(1.0, 2.0, 3)], "open double, close double, volume bigint")
    assert X.rename_columns(bars).columns == ["open_price", "close_price", "volume"]
    assert X.attach_symbol(bars, "AAA").first().symbol == "AAA"
    log = spark.createDataFrame([("1", "c"), ("2", "d"), ("3", None)], "id string, op string")
    assert [r.id for r in X.drop_delete_events(log).collect()] == ["1"]
    ids = spark.createDataFrame([("9",), ("10",), ("100",)], "id string")
    assert [r.id for r in X.sort_by_id_desc(ids).collect()] == ["9", "100", "10"]
    out = X.sql_over_view(ids, "trade_ids", "SELECT count(*) AS n FROM trade_ids")
    assert out.first().n == 3


def test_trading_date_text_is_exchange_date(spark):
    late = dt.datetime(2024, 1, 2, 18, 30, tzinfo=dt.timezone.utc)  # 01:30 next day on the exchange
    df = spark.createDataFrame([(late,)], "t timestamp")
    assert df.select(trading_date_text("t")).first()[0] == "2024-01-03"


def test_jdbc_options_validate_identifiers():
    opts = jdbc_options("jdbc:x", "public.company", {"user": "u"}, "id", 0, 100, 4)
    assert opts["dbtable"] == "public.company" and opts["numPartitions"] == "4"
    for bad in ("company; drop table x", "a b", "x'--"):
        try:
            checked_identifier(bad)
        except ValueError:
            continue
        raise AssertionError(f"accepted {bad!r}")


def test_trend_model_labels_and_held_out_accuracy(spark, sf_dir):
    preds = TM.trend_direction_model(spark, sf_dir).cache()
    rows = preds.select("symbol", "date", "close_price", "label", "prob_up", "split").collect()
    by_symbol: dict[str, list] = {}
    for r in rows:
        by_symbol.setdefault(r.symbol, []).append(r)
    # Brute force: the label is whether the next trading date's close is higher.
    closes = {
        (r.symbol, r.date): r.close_price
        for r in TM.daily_features(spark.read.parquet(f"{sf_dir}/trade_store.parquet")).collect()
    }
    for sym, rs in by_symbol.items():
        dates = sorted(d for (s, d) in closes if s == sym)
        nxt = dict(zip(dates, dates[1:]))
        for r in rs:
            want = None if r.date not in nxt else float(closes[(sym, nxt[r.date])] > r.close_price)
            assert r.label == want
            assert 0.0 <= r.prob_up <= 1.0
    train_max = max(r.date for r in rows if r.split == "train")
    assert all(r.date > train_max for r in rows if r.split == "test")
    acc = TM.held_out_accuracy(preds).first()
    assert acc.n > 100 and acc.accuracy >= 0.45


def test_distinct_trade_counts_within_bound(spark, sf_dir, duck):
    from tickflow.plans import trade_analytics as T

    exact = {
        (s, d): n for s, d, n in duck.execute(T.APPROX_DISTINCT_TRADES_EXACT_SQL).fetchall()
    }
    for method in ("exact", "hll"):
        got = {(r.symbol, r.date): r.distinct_ids for r in T.approx_distinct_trades(spark, sf_dir, method).collect()}
        assert set(got) == set(exact)
        worst = max(abs(got[k] / exact[k] - 1) for k in exact)
        assert worst <= (0.0 if method == "exact" else 0.2)


def test_trade_size_quantiles_meet_rank_bound(spark, sf_dir):
    from tickflow.plans import trade_analytics as T

    vols: dict[str, list[int]] = {}
    for r in spark.read.parquet(f"{sf_dir}/trade_store.parquet").select("symbol", "volume").collect():
        vols.setdefault(r.symbol, []).append(r.volume)
    for r in T.approx_trade_size_quantiles(spark, sf_dir).collect():
        v = vols[r.symbol]
        assert r.n_trades == len(v)
        for q, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            smaller = sum(1 for x in v if x < val)
            not_greater = sum(1 for x in v if x <= val)
            assert smaller <= (q + 0.01) * len(v) and not_greater >= (q - 0.01) * len(v)


def test_moving_average_equals_the_recurrence_on_long_series(spark):
    import random

    from tickflow.plans.trade_analytics import with_ema

    alpha = 2.0 / 11
    random.seed(7)
    rows = []
    for sym, n in (("LONG", 1500), ("SHORT", 3)):
        price = 100.0
        for d in range(n):
            price *= 1 + random.uniform(-0.05, 0.05)
            rows.append((sym, d, round(price, 2)))
    df = spark.createDataFrame(rows, "symbol string, d int, close double")
    got = {
        (r.symbol, r.d): r.e
        for r in with_ema(df, "close", "d", "symbol", alpha, "e").collect()
    }
    for sym in ("LONG", "SHORT"):
        prev = None
        for s, d, c in sorted(r for r in rows if r[0] == sym):
            prev = c if prev is None else alpha * c + (1 - alpha) * prev
            assert abs(got[(s, d)] / prev - 1) < 1e-12


def test_equal_averages_before_a_crossing_give_a_signal(spark, workdir):
    """Twenty equal closes of 0.1 make both averages equal; the next close decides."""
    from tickflow.plans.trade_analytics import moving_average_signals

    closes = ["0.10"] * 20 + ["0.20"]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(closes)], "day int, close string").selectExpr(
        "string(day) AS id",
        "timestamp'2024-01-01 05:00:00' + make_interval(0, 0, 0, day) AS time",
        "CAST(close AS decimal(18,2)) AS price",
        "100L AS volume",
        "'Buy' AS match_type",
        "'AAA' AS symbol",
        "timestamp'2024-03-01 00:00:00' AS last_modified",
    )
    rows.write.parquet(f"{workdir}/trade_store.parquet")
    signals = [r["signal"] for r in moving_average_signals(spark, workdir).orderBy("date").collect()]
    assert signals == [None] * 20 + ["buy"]
