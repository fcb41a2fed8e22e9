"""The same reference comparisons on a small copy of the tables with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root, duck_for
from tests.oracle import assert_same_rows, rows_of_duck, rows_of_spark
from tests.test_reference_sql import STAMPED

ODD = os.path.join(data_root(), "odd")

pytestmark = pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables beside the scales")


@pytest.fixture(scope="module")
def odd_duck():
    con = duck_for(ODD)
    yield con
    con.close()


@pytest.mark.parametrize("job,sql,stamp", STAMPED, ids=[c[0].__name__ for c in STAMPED])
def test_odd_tables_stamped_jobs(spark, odd_duck, job, sql, stamp):
    df = job(spark, ODD)
    cols = [c for c in df.columns if c != stamp]
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(odd_duck, sql, cols), job.__name__)
