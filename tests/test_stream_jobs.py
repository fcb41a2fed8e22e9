"""Stream jobs run to completion against reference SQL of their final result."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, rows_of_duck, rows_of_spark
from tickflow.plans.change_log import DECODE_WRAPPED_ENVELOPES_SQL
from tickflow.streaming import delivery, landing, live, preview

CASES = [
    (landing.changes_to_lake, landing.CHANGES_TO_LAKE_SQL, ("insert_time",)),
    (delivery.lake_to_warehouse, delivery.LAKE_TO_WAREHOUSE_SQL, ("last_modified",)),
    (live.stream_trade_dedup, live.STREAM_TRADE_DEDUP_SQL, ()),
    (live.stream_latest_price, live.STREAM_LATEST_PRICE_SQL, ()),
    (live.stream_cdc_upsert, live.STREAM_CDC_UPSERT_SQL, ()),
    (preview.decode_wrapped_envelopes, DECODE_WRAPPED_ENVELOPES_SQL, ()),
    (live.stream_daily_vwap, live.STREAM_DAILY_VWAP_SQL, ()),
]


@pytest.mark.parametrize("job,sql,open_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_result_matches_reference_sql(spark, sf_dir, duck, job, sql, open_cols):
    df = job(spark, sf_dir)
    cols = [c for c in df.columns if c not in open_cols]
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck, sql, cols), job.__name__)


def test_stamps_are_set(spark, sf_dir):
    lake = landing.changes_to_lake(spark, sf_dir)
    assert lake.where("insert_time IS NULL").count() == 0
    wh = delivery.lake_to_warehouse(spark, sf_dir)
    assert wh.where("last_modified IS NULL").count() == 0


def test_progress_reports_batches(spark, sf_dir):
    prog = landing.stream_progress(spark, sf_dir).collect()
    assert prog and sum(r.input_rows for r in prog) > 0
    assert all(r.batch_id is not None for r in prog)
