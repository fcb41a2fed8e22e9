"""Jobs without reference SQL, checked by round trips or brute force on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tickflow.functions.time import epoch_nanos_to_timestamp
from tickflow.operators import bars as B
from tickflow.operators.changes import decode_trade_changes
from tickflow.plans import loads as D
from tickflow.plans import market_bars as M
from tickflow.streaming import landing, live


def test_bar_json_documents_round_trip(spark, sf_dir, duck):
    docs = M.bars_as_json(spark, sf_dir).collect()
    latest = {
        (r.symbol, r.time): r
        for r in M.upsert_bar_history(spark, sf_dir).select("symbol", "time", "fetched_at").collect()
    }
    feed = {
        (r.symbol, r.fetched_at, r.t): r
        for r in M.bar_deliveries(spark, sf_dir).select(
            "symbol", "fetched_at", F.col("time").alias("t"), "open", "high", "low", "close", "volume"
        ).collect()
    }
    assert len(docs) == len(latest)
    for d in docs:
        doc = json.loads(d.doc)
        assert set(doc) == {"time", "open", "high", "low", "close", "volume"}
        assert dt.datetime.fromisoformat(doc["time"].replace("Z", "+00:00")).replace(tzinfo=None) == d.time
        bar = feed[(d.symbol, latest[(d.symbol, d.time)].fetched_at, d.time)]
        assert (doc["open"], doc["high"], doc["low"], doc["close"]) == (bar.open, bar.high, bar.low, bar.close)
        assert doc["volume"] == bar.volume and isinstance(doc["volume"], int)


def test_progress_counts_every_record(spark, sf_dir):
    prog = landing.stream_progress(spark, sf_dir)
    total = spark.read.parquet(f"{sf_dir}/cdc_records.parquet").count()
    assert prog.agg(F.sum("input_rows")).first()[0] == total


def test_minute_bars_from_trades_use_whole_microseconds(spark):
    ns = 1709517599_999_999_999  # 01:59:59.999999999 UTC: stays in the 01:59 minute
    df = spark.createDataFrame([(ns,)], "t bigint").select(epoch_nanos_to_timestamp("t").alias("time"))
    bucket = df.select(B.bucket_column("1m")).first()[0]
    assert bucket == dt.datetime(2024, 3, 4, 1, 59)
