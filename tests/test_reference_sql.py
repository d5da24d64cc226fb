"""Every job with reference SQL returns the rows DuckDB computes from that SQL."""

import os

import duckdb
import pytest

from ledgerscope import jobs
from ledgerscope.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(folder, f)}'")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, duck, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    expected = duck.sql(REFERENCE_SQL[name]).fetchall()
    assert_same_rows(got, expected)
