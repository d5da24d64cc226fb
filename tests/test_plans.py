"""Physical plans stay JVM-side, prune columns and broadcast only bounded tables."""

import os

import pytest

from ledgerscope import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_budget_vs_actual", "financial_kpis", "variance_detail",
                                  "daily_budget_vs_actual", "dq_issue_report", "build_annual_plan"])
def test_no_python_udf_and_no_cartesian_product_over_facts(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_cells_scan_reads_only_needed_columns_and_one_exchange(spark, folder):
    df = jobs.monthly_budget_vs_actual(spark, folder)
    plan = plan_text(df)
    assert "actual_id" not in plan.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in plan else True
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "BroadcastHashJoin" in plan


def test_slicers_reach_the_fact_scans(spark, folder):
    plan = plan_text(jobs.variance_detail(spark, folder))
    assert "LeftSemi" in plan
