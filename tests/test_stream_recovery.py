"""Streams survive failures: a restart from the checkpoint loses and doubles nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, rows_of_duck, rows_of_spark
from tickflow.schemas import BROKER_RECORD, TRADE_FEED, TRADE_LAKE, WAREHOUSE_TRADES
from tickflow.sinks.batches import read_batches
from tickflow.sources.streams import topic_stream
from tickflow.streaming import delivery, landing
from tickflow.streaming.runner import run_available


def _split(spark, src: str, dst: str, schema, parts: int) -> None:
    """Copy a table into ``parts`` files so a file stream sees several micro-batches."""
    spark.read.schema(schema).parquet(src).repartition(parts).write.parquet(dst)


def test_delivery_restart_after_sink_failure(spark, small_dir, workdir):
    lake = f"{workdir}/lake"
    _split(spark, f"{small_dir}/trade_lake.parquet", lake, TRADE_LAKE, 4)
    table, ck = f"{workdir}/table", f"{workdir}/ck"
    failed = []

    def fail_once(batch_id):
        if batch_id == 2 and not failed:
            failed.append(batch_id)
            raise RuntimeError("warehouse unavailable")

    with pytest.raises(Exception):
        delivery.deliver_stream(spark, lake, table, ck, max_files_per_trigger=1, fail=fail_once)
    assert failed == [2]
    counts = []
    delivery.deliver_stream(spark, lake, table, ck, max_files_per_trigger=1, on_rows=lambda b, n: counts.append(b))
    assert counts and counts[0] == 2  # the failed batch is replayed first
    got = delivery.FolderTable(table).read(spark)
    batch = delivery.warehouse_rows(spark.read.schema(TRADE_LAKE).parquet(lake)).dropDuplicates(
        list(delivery.DELIVERED_KEY)
    )
    cols = list(delivery.DELIVERED_KEY)
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(batch, cols), "warehouse")


def test_landing_equals_batch_pass_across_restarts(spark, small_dir, workdir):
    src = f"{workdir}/records"
    _split(spark, f"{small_dir}/cdc_records.parquet", src, BROKER_RECORD, 3)
    lake, quarantine, ck = f"{workdir}/lake", f"{workdir}/quarantine", f"{workdir}/ck"
    from tickflow.streaming.runner import run_available

    # First run takes one file only, then stops; the second resumes from the checkpoint.
    first = topic_stream(spark, landed_path=src, max_files_per_trigger=1)
    q = (
        landing.start_landing(first, lake, quarantine, ck)
        .trigger(once=True)
        .start()
    )
    q.awaitTermination()
    second = topic_stream(spark, landed_path=src, max_files_per_trigger=1)
    run_available(landing.start_landing(second, lake, quarantine, ck))
    got = read_batches(spark, lake, landing.LAKE_SCHEMA).drop("insert_time")
    from tickflow.operators.changes import decode_trade_changes

    expect = decode_trade_changes(spark.read.schema(BROKER_RECORD).parquet(src)).drop("timestamp")
    cols = got.columns
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(expect.select(*cols), cols), "lake")


def test_upsert_stream_compacts_and_matches_batch_merge(spark, small_dir, workdir):
    from tickflow.operators.changes import apply_changes, decode_trade_changes
    from tickflow.streaming import live
    from tickflow.streaming.runner import run_available

    src = f"{workdir}/records"
    _split(spark, f"{small_dir}/cdc_records.parquet", src, BROKER_RECORD, 5)
    store = spark.read.parquet(f"{small_dir}/trade_store.parquet")
    root = f"{workdir}/upsert"
    stream = topic_stream(spark, landed_path=src, max_files_per_trigger=1)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: live.upsert_batch(df, bid, store, root, compact_every=2)
    ).option("checkpointLocation", f"{workdir}/ck")
    run_available(writer)
    from tickflow.sinks.batches import list_batches

    assert list_batches(spark, f"{root}/compacted") == [1, 3]
    got = live.upserted_table(spark, root, store)
    expect = apply_changes(store, decode_trade_changes(spark.read.parquet(src), with_last_modified=True))
    cols = got.columns
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(expect.select(*cols), cols), "upsert")


def _shuffled_feed(spark, small_dir: str, target: str) -> None:
    """The feed in files that do not follow the order of fetching."""
    feed = spark.read.schema(TRADE_FEED).parquet(f"{small_dir}/trade_feed.parquet")
    feed.repartition(4, F.xxhash64("fetch_id", "id")).write.parquet(target)


def test_trade_dedup_keeps_first_fetches_of_shuffled_files_across_a_restart(spark, small_dir, workdir):
    from tickflow.sinks.dated import DatedTable
    from tickflow.sources.streams import parquet_stream
    from tickflow.streaming import live

    src, out = f"{workdir}/feed", f"{workdir}/dedup"
    _shuffled_feed(spark, small_dir, src)

    def writer():
        feed = parquet_stream(spark, src, TRADE_FEED, 1)
        return live.start_trade_dedup(feed, out, f"{workdir}/ck")

    writer().trigger(once=True).start().awaitTermination()
    stored = lambda: DatedTable(spark, out, live.DEDUP_SCHEMA).read()
    half = stored()
    assert half.count() == half.select("id").distinct().count() > 0
    run_available(writer())
    duck = duckdb.connect()
    duck.execute("SET TimeZone = 'UTC'")
    duck.execute(f"CREATE VIEW trade_feed AS SELECT * FROM read_parquet('{src}/*.parquet')")
    got, cols = stored(), live.DEDUP_SCHEMA.fieldNames()
    assert_same_rows(rows_of_spark(got, cols), rows_of_duck(duck, live.STREAM_TRADE_DEDUP_SQL, cols), "dedup")


def test_first_dedup_batch_is_written_without_a_search_among_stored_trades(spark, small_dir, workdir, monkeypatch):
    from tickflow.sinks.dated import DatedTable
    from tickflow.streaming import live

    plans, replace = [], DatedTable.replace

    def keep_plan(table, rows, days=()):
        plans.append(rows._jdf.queryExecution().withCachedData().toString())
        replace(table, rows, days)

    monkeypatch.setattr(DatedTable, "replace", keep_plan)
    changed = live.first_fetches(spark.read.schema(TRADE_FEED).parquet(f"{small_dir}/trade_feed.parquet"))
    results = []
    for _ in range(2):
        live.merge_first_fetches(changed, workdir)
        results.append(rows_of_spark(DatedTable(spark, workdir, live.DEDUP_SCHEMA).read(), live.DEDUP_SCHEMA.fieldNames()))
    assert "Join" not in plans[0] and "InMemoryRelation" not in plans[0]
    assert "Join" in plans[1] and "InMemoryRelation" in plans[1]
    assert len(results[0]) == changed.count() > 0
    assert_same_rows(*results, "a repeated batch")


def test_minute_bars_count_each_trade_once_over_several_files(spark, sf_dir, workdir):
    from tickflow.operators.changes import decode_trade_changes
    from tickflow.operators.ranking import latest_per_key
    from tickflow.streaming import live

    records = spark.read.schema(BROKER_RECORD).parquet(f"{sf_dir}/cdc_records.parquet")
    records.repartition(3, "offset").write.parquet(f"{workdir}/cdc_records.parquet")
    bars = live.stream_bars_1m(spark, workdir, watermark="1000 days", max_files_per_trigger=1)
    trades = decode_trade_changes(records).where("op IN ('c', 'r', 'u') AND time IS NOT NULL AND price IS NOT NULL")
    once = latest_per_key(trades, ["id"], [F.col("offset").desc()])
    order = F.struct("time", F.col("id").try_cast("decimal(38,0)"))
    expect = once.groupBy("symbol", F.date_trunc("minute", "time").alias("time")).agg(
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close_price"),
        F.sum("volume").alias("volume"),
    )
    assert bars.count() == expect.count() > 1000
    assert bars.exceptAll(expect).count() == 0


def test_a_trade_moved_to_another_minute_counts_only_there(spark):
    from tickflow.streaming import live

    at = lambda minute: dt.datetime(2024, 3, 4, 3, minute)
    rows = [("1", at(1), "a", Decimal(5), 10, 1), ("2", at(1), "a", Decimal(6), 20, 2), ("1", at(2), "a", Decimal(7), 10, 3)]
    bars = live.minute_bars(spark.createDataFrame(rows, live.TRADE_VERSION)).sort("time").collect()
    assert [(r["time"], r["close_price"], r["volume"]) for r in bars] == [(at(1), Decimal(6), 20), (at(2), Decimal(7), 10)]


def test_progress_reports_more_batches_than_a_query_remembers(spark, small_dir):
    from tickflow.streaming import landing

    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
    try:
        progress = landing.stream_progress(spark, small_dir, max_records=200).collect()
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    assert len(progress) > 3 and max(r["input_rows"] for r in progress) <= 200
    assert sum(r["input_rows"] for r in progress) == spark.read.parquet(f"{small_dir}/cdc_records.parquet").count()


def test_landing_batches_are_spread_over_all_cores(spark, small_dir, workdir, monkeypatch):
    seen = []
    monkeypatch.setattr(landing, "land_batch", lambda df, *_: seen.append((df.rdd.getNumPartitions(), df.count())))
    run_available(landing.landing_writer(spark, small_dir, workdir, max_records=200))
    records = spark.read.parquet(f"{small_dir}/cdc_records.parquet").count()
    assert seen[0] == (spark.sparkContext.defaultParallelism, 200)
    assert max(rows for _, rows in seen) <= 200 and sum(rows for _, rows in seen) == records


def test_landing_decodes_records_once_and_apart_from_the_landing_time(spark, small_dir, workdir, monkeypatch):
    plans = []

    def keep_plan(df, *_):
        plans.append(df._jdf.queryExecution().withCachedData().toString())

    monkeypatch.setattr(landing, "write_batch", keep_plan)
    landing.land_batch(spark.read.schema(BROKER_RECORD).parquet(f"{small_dir}/cdc_records.parquet"), "", "", 0)
    assert len(plans) == 2
    for plan in plans:
        after_decoding, kept, _ = plan.partition("InMemoryRelation")
        assert kept and "RLIKE" not in after_decoding and "env" not in after_decoding


def test_byte_cap_splits_landed_records_into_batches(spark, small_dir, workdir):
    src = f"{workdir}/records"
    _split(spark, f"{small_dir}/cdc_records.parquet", src, BROKER_RECORD, 4)
    stream = topic_stream(spark, landed_path=src, max_bytes_per_trigger=1)
    q = stream.writeStream.format("noop").option("checkpointLocation", f"{workdir}/ck").trigger(
        availableNow=True
    ).start()
    q.awaitTermination()
    sizes = [p.numInputRows for p in q.recentProgress if p.numInputRows]
    assert len(sizes) == 4 and sum(sizes) == spark.read.parquet(src).count()
