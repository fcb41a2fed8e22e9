"""Missing volume, filled bars and the repaired lake against SQL that states them."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, rows_of_duck, rows_of_spark
from tickflow.plans import repairs as R


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (R.find_missing_volume, R.FIND_MISSING_VOLUME_SQL),
        (R.fill_bar_history, R.FILL_BAR_HISTORY_SQL),
        (R.repair_lake, R.REPAIR_LAKE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_results_equal_their_reference_sql(spark, sf_dir, duck, job, sql):
    found = job(spark, sf_dir)
    expected = rows_of_duck(duck, sql, found.columns)
    assert_same_rows(rows_of_spark(found, found.columns), expected, job.__name__)
    assert expected
