"""Each job against its independent DuckDB formulation, on the tables with odd rows."""

import os

import pytest
from compare import diff, duck, rows_of_duck, rows_of_spark

from auditkit import jobs
from auditkit.oracles import ORACLE_SQL


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, con, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    got = rows_of_spark(df)
    want = rows_of_duck(con, ORACLE_SQL[name], df.columns)
    assert got == want, diff(got, want)
