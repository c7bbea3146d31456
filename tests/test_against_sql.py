"""Each job with a SQL statement of its result must return the same rows as that SQL in DuckDB.

Run over a scale folder and over the small folder of odd rows (nulls, repeats, repeated keys).
"""

import os

import pytest

from perkflow import jobs
from perkflow.oracle_sql import ORACLE_SQL
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    assert_same(df, ORACLE_SQL[name], sf_dir)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder")
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, ORACLE_SQL[name], odd)
