"""Storing a repaired ledger next to the original one."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.reconcile import reconcile_cells
from ledgerscope.operators.repair import repaired_facts
from ledgerscope.sources.tables import ACTUAL_COLUMNS, BUDGET_COLUMNS, Ledger


def reconcile_repaired_ledger(spark: SparkSession, ledger: Ledger, root: str) -> DataFrame:
    """Store repaired copies of both facts and the rows set aside with their reason; return the cells of the copies.

    Each run writes to a folder of its own below ``root``; the original facts stay as they are.
    """
    folder = os.path.join(root, f"run={uuid.uuid4().hex}")
    dims = ledger.calendar, ledger.departments, ledger.categories, ledger.regions
    budget = ledger.budget.withColumn("month_start_date", F.trunc("month_start_date", "month"))
    stored = []
    for name, facts, columns in [("fact_actuals", ledger.actuals, ACTUAL_COLUMNS), ("fact_budget", budget, BUDGET_COLUMNS)]:
        path = os.path.join(folder, f"{name}_checked")
        repaired_facts(facts, columns[0], columns[1], columns[-1], *dims).write.parquet(path)
        checked = spark.read.parquet(path)
        usable = checked.filter("reason IS NULL")
        usable.withColumn(columns[1], F.col("dated")).select(columns).write.parquet(
            os.path.join(folder, name))
        checked.filter("reason IS NOT NULL").select(columns[0], "reason").write.parquet(os.path.join(folder, f"{name}_quarantine"))
        stored.append(usable)
    return reconcile_cells(*stored)


# Reference SQL for the repaired cells, over the model tables.
RECONCILE_REPAIRED_LEDGER_SQL = """
WITH a AS (
  SELECT d.month_start_date, x.department_id, x.category_id, x.region_id, SUM(x.actual_amount) AS a
  FROM (SELECT DISTINCT ON (actual_id) * FROM fact_actuals) x
  JOIN dim_date d USING (date) JOIN dim_department USING (department_id) JOIN dim_region USING (region_id) GROUP BY ALL),
b AS (
  SELECT d.date AS month_start_date, x.department_id, x.category_id, x.region_id, SUM(x.budget_amount) AS b
  FROM (SELECT DISTINCT ON (budget_id) * FROM fact_budget) x JOIN dim_date d ON d.date = date_trunc('month', x.month_start_date)
  JOIN dim_department USING (department_id) JOIN dim_region USING (region_id) GROUP BY ALL),
j AS (
  SELECT month_start_date, department_id, category_id, region_id, c.account_type, COALESCE(a, 0) AS a, COALESCE(b, 0) AS b
  FROM a FULL JOIN b USING (month_start_date, department_id, category_id, region_id) JOIN dim_category c USING (category_id))
SELECT *, a - b, CASE WHEN b <> 0 THEN 100.0 * CAST(a - b AS DOUBLE) / CAST(b AS DOUBLE) END,
       CASE WHEN account_type NOT IN ('Revenue', 'Expense') THEN 'Check'
            WHEN a = b OR (a > b) = (account_type = 'Revenue') THEN 'Favorable' ELSE 'Unfavorable' END
FROM j
"""
