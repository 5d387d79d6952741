"""The core metrics against their DuckDB restatement over the sf0.01 extracts."""

import duckdb
import pytest

from lendlake import jobs
from lendlake.plans.sql_checks import CHECKS


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ["customers", "loan_applications", "disbursements", "installments"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_metric_matches_sql(spark, duck, sf001, name):
    expected = duck.sql(CHECKS[name]).fetchall()
    got = getattr(jobs, name)(spark, sf001).collect()
    exp = {(r[0], r[1]): tuple(r[2:]) for r in expected}
    act = {(r[0], r[1]): tuple(r[2:]) for r in got}
    assert exp == act
