"""Published views match the operators; the month-end close is repeatable; CSV round trips."""

import os

import pytest

from ledgerscope import jobs
from ledgerscope.operators.rollups import VIEW_SQL
from ledgerscope.plans import close
from ledgerscope.sources.tables import load_ledger
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def test_month_end_close_rerun_gives_the_same_cells(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("close"))

    def run():
        return close.month_end_close_run(
            spark, load_ledger(spark, folder), os.path.join(folder, "fact_actuals.parquet"),
            spark.read.parquet(os.path.join(folder, "actuals_landing.parquet")),
            spark.read.parquet(os.path.join(folder, "budget_landing.parquet")), root)

    first = run().collect()
    assert_same_rows(run().collect(), first)
    published = spark.table("reporting.monthly_budget_vs_actual").collect()
    assert_same_rows(published, first)


def test_a_close_without_uploads_publishes_the_stored_facts(spark, folder, tmp_path_factory):
    ledger = load_ledger(spark, folder)
    cells = close.month_end_close_run(
        spark, ledger, os.path.join(folder, "fact_actuals.parquet"),
        spark.read.parquet(os.path.join(folder, "actuals_landing.parquet")).limit(0),
        spark.read.parquet(os.path.join(folder, "budget_landing.parquet")).limit(0), str(tmp_path_factory.mktemp("quiet")))
    assert_same_rows(cells.collect(), jobs.monthly_budget_vs_actual(spark, folder).collect())
    assert spark.table("reporting.fact_actuals").count() == ledger.actuals.count()
    assert spark.table("reporting.fact_budget").count() == ledger.budget.count()
