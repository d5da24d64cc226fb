"""Steps that keep nearly every row in memory share it among many tasks, however few files the rows come from."""

from pyspark.sql import functions as F

from ledgerscope.operators.planning import daily_budget_vs_actual
from ledgerscope.operators.postings import stored_once
from ledgerscope.operators.repair import repaired_facts
from tests.ledger_fixture import edge_ledger


def transactions(spark):
    return spark.range(1000).selectExpr("id AS actual_id", "DATE '2024-01-01' AS date", "1L AS department_id", "1L AS category_id", "1L AS region_id",
                                        "'Expense' AS account_type", "CAST(1.5 AS DECIMAL(18,2)) AS actual_amount").coalesce(1)


def tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_copies_are_looked_for_by_many_tasks(spark):
    m = edge_ledger(spark)
    assert tasks(stored_once(transactions(spark))) == 8
    assert tasks(repaired_facts(transactions(spark), "actual_id", "date", "actual_amount", m.calendar, m.departments, m.categories, m.regions)) == 8


def test_budgets_are_dealt_out_before_they_become_days(spark):
    m = edge_ledger(spark)
    plan = daily_budget_vs_actual(m.budget, m.actuals, m.calendar)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2
