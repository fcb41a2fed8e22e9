"""Hand-built inputs for the edge cases each operator must handle."""

from __future__ import annotations

import base64
import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tickflow.operators import bars as B
from tickflow.operators import changes as C
from tickflow.operators import universe as U
from tickflow.operators.fetch import fetch_per_symbol, paged
from tickflow.operators.flatten import conform_to_target, flatten_columns
from tickflow.plans import companies as K
from tickflow.plans import loads as D
from tickflow.plans.trade_analytics import in_session
from tickflow.schemas import BROKER_RECORD, COMPANY, TRADE_FEED, TRADE_STORE

UTC = dt.timezone.utc
TOPIC = "stock.public.matching_trans"


def records(spark, values):
    """Broker records on the trade topic, one per value (None is a tombstone)."""
    rows = []
    for i, v in enumerate(values):
        rows.append(
            (
                b'{"id":"k%d"}' % i,
                None if v is None else v.encode("utf-8"),
                TOPIC,
                0,
                i,
                dt.datetime(2024, 1, 2, 3, 0, i, tzinfo=UTC),
                0,
            )
        )
    return spark.createDataFrame(rows, BROKER_RECORD)


ENVELOPES = [
    '{"after":{"id":"1","time":"2024-01-02T09:15:00Z","price":25.5},"op":"c"}',
    '{"after":{"id":2,"time":1704186900000000,"price":25.5},"op":"r"}',
    '{"before":{"id":"1"},"after":null,"op":"d"}',
    None,
    "{oops",
    '{"payload":{"after":{"id":"3"},"op":"c"}}',
    '{"after":{"id":"4","price":"CeI="},"op":"c"}',
    '{"after":{"id":"5","price":"25.3","volume":16777217},"op":"c"}',
    '{"after":{"id":"6","price":"9h4="},"op":"u"}',
    '{"after":{"id":"7","time":"2024-01-02T16:15:00+07:00"},"op":"x"}',
]


def test_envelope_cases(spark):
    recs = records(spark, ENVELOPES)
    got = {r.offset: r for r in C.decode_trade_changes(recs).collect()}
    assert set(got) == {0, 1, 2, 5, 6, 7, 8}
    assert got[0].id == "1" and got[0].price == Decimal("25.50") and got[0].op == "c"
    assert got[0].time == dt.datetime(2024, 1, 2, 9, 15)
    assert got[1].id == "2" and got[1].time == dt.datetime(2024, 1, 2, 9, 15)
    assert got[2].row_key == "1" and got[2].id is None and got[2].op == "d"
    assert got[5].id == "3" and got[5].op == "c"
    assert got[6].price == Decimal("25.30")
    assert got[7].price == Decimal("25.30") and got[7].volume == 16_777_217
    assert got[8].price == Decimal("-25.30")
    bad = {r.offset: r.raw for r in C.quarantine_records(recs).collect()}
    assert bad == {4: "{oops", 9: ENVELOPES[9]}


def test_wrapped_preview_keeps_price_literal(spark):
    from tickflow.plans.change_log import preview_changes

    recs = records(
        spark,
        [
            '{"payload":{"after":{"symbol":"A","price":13.00},"op":"c"}}',
            '{"after":{"symbol":"B","price":"DgY="},"op":"u"}',
            '{"before":{"id":"9"},"after":null,"op":"d"}',
        ],
    )
    got = {r.offset: (r.symbol, r.price_text, r.op) for r in preview_changes(recs).collect()}
    assert got == {0: ("A", "13.00", "c"), 1: ("B", "DgY=", "u"), 2: (None, None, "d")}


def test_compaction_ignores_deletes_and_is_idempotent(spark):
    recs = records(
        spark,
        [
            '{"after":{"id":"1","time":1,"price":1,"symbol":"A"},"op":"c"}',
            '{"after":{"id":"1","time":1,"price":2,"symbol":"A"},"op":"u"}',
            '{"before":{"id":"1"},"after":null,"op":"d"}',
        ],
    )
    decoded = C.decode_trade_changes(recs)
    once = C.compact_changes(decoded)
    assert [(r.id, r.price) for r in once.collect()] == [("1", Decimal("2.00"))]
    assert C.current_state(decoded).count() == 0
    again = C.compact_changes(once)
    assert sorted(once.collect()) == sorted(again.collect())


def trade_feed(spark, rows):
    return spark.createDataFrame(rows, TRADE_FEED)


def _t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_insert_if_absent_first_write_wins_and_rerun_adds_nothing(spark):
    store = spark.createDataFrame(
        [("1", _t("2024-01-02 02:00:00"), Decimal("1.00"), 100, "Buy", "AAA", _t("2024-01-02 02:00:01"))],
        TRADE_STORE,
    )
    ns = 1704160800 * 10**9
    feed = trade_feed(
        spark,
        [
            (1, _t("2024-01-02 02:00:05"), "AAA", ns, 9.0, 100, "Buy", "1"),
            (2, _t("2024-01-02 02:00:05"), "AAA", ns, 2.0, 200, "Buy", "2"),
            (3, _t("2024-01-02 02:01:05"), "AAA", ns, 2.5, 200, "Buy", "2"),
            (4, _t("2024-01-02 02:01:05"), "AAA", ns + 10**9, 3.0, 300, "Sell", "3"),
        ],
    )
    now = dt.datetime(2024, 1, 3, tzinfo=UTC)
    table = D.load_trade_batch(store, D.trade_candidates(feed, now))
    got = {r.id: r for r in table.collect()}
    assert set(got) == {"1", "2", "3"}
    assert got["1"].price == Decimal("1.00")
    assert got["2"].price == Decimal("2.00")
    again = D.load_trade_batch(table, D.trade_candidates(feed, now))
    assert sorted(again.collect()) == sorted(table.collect())


def test_one_id_under_two_symbols(spark):
    store = spark.createDataFrame([], TRADE_STORE)
    ns = 1704160800 * 10**9
    feed = trade_feed(
        spark,
        [
            (1, _t("2024-01-02 02:00:05"), "AAA", ns, 2.0, 100, "Buy", "7"),
            (2, _t("2024-01-02 02:00:06"), "BBB", ns, 3.0, 100, "Buy", "7"),
        ],
    )
    cands = D.trade_candidates(feed)
    assert D.load_trade_batch(store, cands).count() == 1
    assert D.load_trade_batch(store, cands, ("symbol", "id")).count() == 2


def company(spark, rows):
    return spark.createDataFrame(rows, COMPANY)


def test_tagging_keeps_or_clears_leavers(spark):
    comp = company(
        spark,
        [
            ("OLD", "HSX", "STOCK", "o", "Old", "VN100"),
            ("NEW", "HSX", "STOCK", "n", "New", None),
            ("OTH", "HNX", "STOCK", "x", "Other", "HNX30"),
        ],
    )
    members = spark.createDataFrame([Row(symbol="NEW"), Row(symbol="GHOST")])
    keep = {r.symbol: r.group_symbol for r in K.tag_members(comp, members, "VN100", False).collect()}
    clear = {r.symbol: r.group_symbol for r in K.tag_members(comp, members, "VN100", True).collect()}
    assert keep == {"OLD": "VN100", "NEW": "VN100", "OTH": "HNX30"}
    assert clear == {"OLD": None, "NEW": "VN100", "OTH": "HNX30"}


def test_active_symbols_drop_delisted_and_null(spark):
    comp = company(
        spark,
        [
            ("A", "HSX", "STOCK", None, None, None),
            ("B", "DELISTED", "STOCK", None, None, None),
            ("C", None, "STOCK", None, None, None),
        ],
    )
    assert [r.symbol for r in U.active_symbols(comp).collect()] == ["A"]


def test_flatten_names_and_collisions(spark):
    df = spark.createDataFrame(
        [Row(match=Row(price=1.0), symbol=Row(nan="AAA"))],
        "match struct<price double>, symbol struct<nan string>",
    )
    assert flatten_columns(df).columns == ["match_price", "symbol"]
    clash = spark.createDataFrame([Row(a_b=Row(c=1), a=Row(b_c=2))], "a_b struct<c int>, a struct<b_c int>")
    with pytest.raises(ValueError):
        flatten_columns(clash)
    assert conform_to_target(flatten_columns(df), ["symbol", "missing"]).columns == ["symbol"]


def test_session_boundaries(spark):
    # Wednesday 2024-01-03, exchange clock UTC+07:00.
    local = ["08:59:59", "09:00:00", "11:29:59", "11:30:00", "12:00:01", "13:00:00", "14:59:59", "15:00:00"]
    rows = [(_t(f"2024-01-03 {h}") - dt.timedelta(hours=7),) for h in local]
    df = spark.createDataFrame(rows, "time timestamp")
    trades = [r[0] for r in df.select(in_session("time")).collect()]
    bars = [r[0] for r in df.select(in_session("time", end_inclusive=True)).collect()]
    assert trades == [False, True, True, False, False, True, True, False]
    assert bars == trades[:-1] + [True]
    saturday = spark.createDataFrame([(_t("2024-01-06 03:00:00"),)], "time timestamp")
    assert saturday.select(in_session("time")).first()[0] is False


def test_open_close_ties_by_numeric_id_and_weekly_bucket(spark):
    t = _t("2024-01-03 03:00:00")
    trades = spark.createDataFrame(
        [("AAA", t, Decimal("1.00"), 100, "9"), ("AAA", t, Decimal("2.00"), 200, "10")],
        "symbol string, time timestamp, price decimal(18,2), volume bigint, id string",
    )
    bar = B.bars_from_trades(trades, "1m").first()
    assert (bar.open_price, bar.close_price, bar.volume) == (Decimal("1.00"), Decimal("2.00"), 300)
    week = B.ohlcv(trades, B.bucket_column("1W"), "week_start").first()
    assert week.week_start == dt.date(2024, 1, 1)
    month = B.ohlcv(trades, B.bucket_column("1M"), "month_start").first()
    assert month.month_start == dt.date(2024, 1, 1)
    with pytest.raises(ValueError):
        B.bucket_column("2m")


def test_rollup_from_minute_bars_equals_bars_from_trades(spark, sf_dir):
    from tickflow.plans.market_bars import bars_1m

    rolled = B.intraday_rollup(bars_1m(spark, sf_dir), ["5m"]).drop("interval")
    trades = spark.read.parquet(f"{sf_dir}/trade_store.parquet")
    direct = B.bars_from_trades(trades, "5m").select(*rolled.columns)
    assert rolled.exceptAll(direct).count() == 0 and direct.exceptAll(rolled).count() == 0


def test_csv_keeps_text_and_nulls(spark, workdir):
    # Made-up company rows exercising CSV quoting.
    comp = company(
        spark,
        [
            ("A", None, "STOCK", "", 'Ngân hàng, "A"', None),
            ("B", "HSX", "STOCK", "  padded  ", "x", "VN100"),
        ],
    )
    K.write_company_csv(comp, f"{workdir}/csv")
    back = {r.symbol: r for r in spark.read.option("header", "true").csv(f"{workdir}/csv").collect()}
    assert back["A"].exchange is None and back["A"].organ_short_name is None
    assert back["A"].organ_name == 'Ngân hàng, "A"'
    assert back["B"].organ_short_name == "  padded  "


def test_paged_fetch_reads_every_page():
    data = pd.DataFrame({"id": [str(i) for i in range(15_000)]})
    calls = []

    def read_page(symbol, page, size):
        calls.append(page)
        return data.iloc[page * size : (page + 1) * size]

    got = [len(page) for page in paged(read_page, 10_000)("AAA")]
    assert got == [10_000, 5_000] and calls == [0, 1]


def test_failing_symbol_yields_error_row(spark):
    symbols = spark.createDataFrame([("AAA",), ("BAD",), ("CCC",)], "symbol string")

    def fetch(symbol):
        if symbol == "BAD":
            raise RuntimeError("vendor refused")
        return pd.DataFrame({"id": [f"{symbol}-1", f"{symbol}-2"]})

    out = fetch_per_symbol(symbols, fetch, spark.createDataFrame([], "id string").schema, partitions=2)
    rows = out.collect()
    assert sorted(r.symbol for r in rows if r.error is None) == ["AAA", "AAA", "CCC", "CCC"]
    errors = [r for r in rows if r.error is not None]
    assert len(errors) == 1 and errors[0].symbol == "BAD" and "vendor refused" in errors[0].error


def test_table_loads_append_only_new_rows_and_rerun_adds_nothing(spark, sf_dir, workdir):
    import os

    now = dt.datetime(2024, 5, 1, tzinfo=UTC)
    first = D.load_trades(spark, sf_dir, now=now)
    path = first.inputFiles()[0].rsplit("/", 1)[0]
    n = first.count()
    files = len(os.listdir(path.replace("file:", "")))
    again = D.load_trades(spark, sf_dir, now=dt.datetime(2024, 5, 2, tzinfo=UTC), table_dir=path)
    assert again.count() == n
    assert again.where(F.col("last_modified") > F.lit(now)).count() == 0
    assert len(os.listdir(path.replace("file:", ""))) >= files
    bars = D.load_bars(spark, sf_dir)
    bar_path = bars.inputFiles()[0].rsplit("/", 1)[0]
    assert D.load_bars(spark, sf_dir, table_dir=bar_path).count() == bars.count()


def test_new_versions_refuse_inputs_and_stream_sinks(spark, workdir):
    import os

    from tickflow.sinks.files import write_new_version

    df = spark.range(3)
    with pytest.raises(ValueError):
        write_new_version(df, f"{workdir}/in", inputs=(f"{workdir}/in",))
    os.makedirs(f"{workdir}/stream/_spark_metadata")
    with pytest.raises(ValueError):
        write_new_version(df, f"{workdir}/stream")
    write_new_version(df.withColumn("d", F.lit("x")), f"{workdir}/ok", partition_by=["d"])
    assert os.path.isdir(f"{workdir}/ok/d=x")


def test_company_load_rerun_adds_nothing(spark, sf_dir):
    first = K.load_companies(spark, sf_dir)
    path = first.inputFiles()[0].rsplit("/", 1)[0]
    n = first.count()
    again = K.load_companies(spark, sf_dir, table_dir=path)
    assert again.count() == n
    assert again.select("symbol").distinct().count() == n


def test_bar_upserts_merge_into_versions_and_reapply_changes_nothing(spark, sf_dir, workdir):
    from tickflow.plans import market_bars as M

    table = f"{workdir}/bars"
    deliveries = M.bar_deliveries(spark, sf_dir)
    first = M.merge_bar_deliveries(spark, table, deliveries)
    second = M.merge_bar_deliveries(spark, table, deliveries)
    assert sorted(first.collect()) == sorted(second.collect())
    early = deliveries.where(F.col("fetch_id") % 2 == 0)
    late = deliveries.where(F.col("fetch_id") % 2 == 1)
    other = f"{workdir}/bars2"
    M.merge_bar_deliveries(spark, other, late)
    split = M.merge_bar_deliveries(spark, other, early)
    assert sorted(split.collect()) == sorted(first.collect())


def test_applying_the_change_log_twice_changes_nothing(spark, sf_dir):
    from tickflow.operators.changes import apply_changes, decode_trade_changes
    from tickflow.plans import change_log as CL

    once = CL.apply_changes_to_store(spark, sf_dir)
    decoded = decode_trade_changes(spark.read.parquet(f"{sf_dir}/cdc_records.parquet"), with_last_modified=True)
    twice = apply_changes(once, decoded)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_upserts_leave_files_of_other_days_untouched(spark, sf_dir, workdir):
    from tickflow.plans import market_bars as M
    from tickflow.sinks.dated import DatedTable, days_of

    deliveries = M.bar_deliveries(spark, sf_dir)
    M.merge_bar_deliveries(spark, workdir, deliveries)
    table = DatedTable(spark, workdir, M.UPSERTED_BARS)
    before = table.folders()
    one_day = deliveries.where("time >= '2024-03-12' AND time < '2024-03-12 10:00'")
    later = one_day.withColumn("fetched_at", F.expr("fetched_at + INTERVAL 90 DAYS")).withColumn("volume", F.lit(7))
    merged = M.merge_bar_deliveries(spark, workdir, later.withColumn("volume", F.col("volume").cast("long")))
    after = table.folders()
    assert before.keys() == after.keys()
    assert {day for day in before if before[day] != after[day]} == {"2024-03-12"} == days_of(one_day)
    assert merged.where("volume = 7 AND fetched_at > '2024-06-01'").count() == one_day.select("symbol", "time").distinct().count()


def test_merged_changes_move_delete_and_insert_trades(spark, workdir):
    from tickflow.plans.change_log import CHANGE_LOG, merge_changes
    from tickflow.sinks.dated import NO_DAY, DatedTable

    def at(day):
        return dt.datetime(2024, 3, day, 3) if day else None

    def stored(key, day):
        return (key, at(day), Decimal("1.00"), 1, "Buy", "AAA", at(day))

    def change(offset, op, key, day=None):
        return (0, offset, at(20), op, key, "AAA", at(day), Decimal("2.00"), 2, "Sell", key, at(20))

    table = DatedTable(spark, workdir, TRADE_STORE)
    assert table.read().count() == 0
    rows = [stored("gone", 4), stored("moves", 5), stored("stays", 5), stored("other", 6), stored("undated", None)]
    table.replace(spark.createDataFrame(rows, TRADE_STORE))
    before = table.folders()
    log = [change(1, "u", "gone", 4), change(2, "d", "gone"), change(3, "u", "moves", 7), change(4, "c", "new", 7)]
    for _ in range(2):
        merge_changes(table, spark.createDataFrame(log, CHANGE_LOG))
        got = {r.id: (r.time, r.volume) for r in table.read().collect()}
        assert got == {
            "moves": (at(7), 2), "stays": (at(5), 1), "other": (at(6), 1), "new": (at(7), 2), "undated": (None, 1)
        }
        after = table.folders()
        assert after.keys() == {"2024-03-05", "2024-03-06", "2024-03-07", NO_DAY}
        assert all(before[day] == after[day] for day in ("2024-03-06", NO_DAY))


def test_csv_keeps_line_breaks_inside_values(spark, workdir):
    from tickflow.sinks.files import read_csv

    names = ["two\nlines", "plain"]
    spark.createDataFrame([(n,) for n in names], "name string").write.option("header", "true").csv(f"{workdir}/csv")
    assert sorted(r["name"] for r in read_csv(spark, f"{workdir}/csv").collect()) == sorted(names)


def test_times_without_seconds_and_padded_prices_are_read(spark):
    from tickflow.functions.numbers import decode_scaled_base64
    from tickflow.functions.time import parse_iso_instant

    texts = spark.createDataFrame([("2024-03-04T09:15+07:00",), ("2024-03-04T02:15Z",)], "t string")
    assert {str(r[0]) for r in texts.select(parse_iso_instant("t").cast("string")).collect()} == {"2024-03-04 02:15:00"}
    for value in (2530, -2530, 0, -1, 127, 128, -128, -129):
        for size in (3, 9, 12):
            coded = base64.b64encode(value.to_bytes(size, "big", signed=True)).decode()
            got = spark.range(1).select(decode_scaled_base64(F.lit(coded))).first()[0]
            assert got * 100 == value, (value, size)
