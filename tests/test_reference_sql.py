"""Each job against reference SQL that states its result, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, rows_of_duck, rows_of_spark
from tickflow.plans import loads as D
from tickflow.plans import trade_analytics as T
from tickflow.plans import trade_tables as A

# Jobs whose stamp column is the load's clock: compared on every other column.
STAMPED = [
    (D.load_trades, D.LOAD_TRADES_SQL, "last_modified"),
    (D.insert_if_absent_by_symbol_id, D.INSERT_IF_ABSENT_BY_SYMBOL_ID_SQL, "last_modified"),
]


@pytest.mark.parametrize("job,sql,stamp", STAMPED, ids=[c[0].__name__ for c in STAMPED])
def test_stamped_jobs_match_reference_sql(spark, sf_dir, duck, job, sql, stamp):
    df = job(spark, sf_dir)
    cols = [c for c in df.columns if c != stamp]
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck, sql, cols), job.__name__)
