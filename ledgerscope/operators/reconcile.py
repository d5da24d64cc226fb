"""Reconciliation of actuals with budgets into variance cells.

A *cell* is one row at the grain KEY = month start, department, category,
region and account type. Actual transactions are mapped to their month
through the calendar (which also drops transactions dated outside it) and
summed; budget rows are summed as stored. Cells found on either side are kept,
a missing side counts as 0, and a key that holds a NULL never matches the
other side.

Plan: both facts are projected to KEY plus one amount, unioned, and summed in
a single hash aggregate (partial aggregation runs before the only shuffle, so
a department that books a third of all rows is absorbed map-side). Rows with a
NULL key carry the side they came from as an extra grouping value, which keeps
them one-sided exactly as a full outer join on KEY would. The calendar is a
day table whose size is bounded by its span, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


KEY = ["month_start_date", "department_id", "category_id", "region_id", "account_type"]
TOTALS = ["total_actual", "total_budget", "variance_amount", "variance_pct"]
CELL_COLUMNS = KEY + TOTALS + ["variance_status"]


def any_null_sql(cols: list[str]) -> str:
    return " OR ".join(f"{c} IS NULL" for c in cols)


def month_of_actuals(actuals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Actual rows with their calendar month; rows dated outside the calendar drop."""
    days = F.broadcast(calendar.select("date", "month_start_date"))
    return actuals.join(days, "date", "inner")


# Variance, percentage and status of a row holding total_actual and total_budget, as SQL expressions
# (parsed once by Spark; the same rules as functions.money).
VARIANCE_EXPRS = [
    "CAST(total_actual - total_budget AS DECIMAL(38,2)) AS variance_amount",
    "CASE WHEN total_budget <> 0 THEN 100.0D * CAST(total_actual - total_budget AS DOUBLE)"
    " / CAST(total_budget AS DOUBLE) END AS variance_pct",
]
STATUS_EXPR = (
    "CASE WHEN account_type = 'Revenue' THEN IF(variance_amount >= 0, 'Favorable', 'Unfavorable')"
    " WHEN account_type = 'Expense' THEN IF(variance_amount <= 0, 'Favorable', 'Unfavorable')"
    " ELSE 'Check' END AS variance_status"
)


def add_variance(totals: DataFrame) -> DataFrame:
    """Derive variance_amount and variance_pct from total_actual and total_budget."""
    return totals.selectExpr("*", *VARIANCE_EXPRS)


def reconcile_cells(actual_rows: DataFrame, budget_rows: DataFrame) -> DataFrame:
    """Cells from actual rows already carrying month_start_date and from budget rows.

    ``actual_rows`` needs KEY and ``actual_amount``; ``budget_rows`` needs KEY
    and ``budget_amount``.
    """
    nulls = any_null_sql(KEY)
    a = actual_rows.selectExpr(*KEY, "CAST(actual_amount AS DECIMAL(38,2)) AS a", "CAST(NULL AS DECIMAL(38,2)) AS b",
                               f"CASE WHEN {nulls} THEN 'actual' END AS side")
    b = budget_rows.selectExpr(*KEY, "CAST(NULL AS DECIMAL(38,2)) AS a", "CAST(budget_amount AS DECIMAL(38,2)) AS b",
                               f"CASE WHEN {nulls} THEN 'budget' END AS side")
    sums = a.unionByName(b).groupBy(*KEY, "side").agg(
        F.expr("CAST(COALESCE(SUM(a), 0) AS DECIMAL(38,2))").alias("total_actual"),
        F.expr("CAST(COALESCE(SUM(b), 0) AS DECIMAL(38,2))").alias("total_budget"),
    )
    return sums.selectExpr(*KEY, "total_actual", "total_budget", *VARIANCE_EXPRS).selectExpr("*", STATUS_EXPR)


def monthly_budget_vs_actual(actuals: DataFrame, budget: DataFrame, calendar: DataFrame) -> DataFrame:
    """The reconciled cells: KEY, totals, variance, percentage and status."""
    actual_rows = month_of_actuals(actuals.select("date", *KEY[1:], "actual_amount"), calendar)
    budget_rows = budget.select(*KEY, "budget_amount")
    return reconcile_cells(actual_rows, budget_rows)


# Reference SQL for the cells, written as a full outer join of the two sums.
MONTHLY_BUDGET_VS_ACTUAL_SQL = """
WITH a AS (
  SELECT d.month_start_date, f.department_id, f.category_id, f.region_id, f.account_type,
         SUM(f.actual_amount) AS total_actual
  FROM fact_actuals f JOIN dim_date d ON f.date = d.date
  GROUP BY ALL
), b AS (
  SELECT month_start_date, department_id, category_id, region_id, account_type,
         SUM(budget_amount) AS total_budget
  FROM fact_budget GROUP BY ALL
), j AS (
  SELECT COALESCE(a.month_start_date, b.month_start_date) AS month_start_date,
         COALESCE(a.department_id, b.department_id) AS department_id,
         COALESCE(a.category_id, b.category_id) AS category_id,
         COALESCE(a.region_id, b.region_id) AS region_id,
         COALESCE(a.account_type, b.account_type) AS account_type,
         CAST(COALESCE(a.total_actual, 0) AS DECIMAL(38,2)) AS total_actual,
         CAST(COALESCE(b.total_budget, 0) AS DECIMAL(38,2)) AS total_budget
  FROM a FULL OUTER JOIN b
    ON a.month_start_date = b.month_start_date AND a.department_id = b.department_id
   AND a.category_id = b.category_id AND a.region_id = b.region_id AND a.account_type = b.account_type
)
SELECT *, CAST(total_actual - total_budget AS DECIMAL(38,2)) AS variance_amount,
       CASE WHEN total_budget <> 0
            THEN 100.0 * CAST(total_actual - total_budget AS DOUBLE) / CAST(total_budget AS DOUBLE) END
         AS variance_pct,
       CASE WHEN account_type = 'Revenue' THEN CASE WHEN total_actual - total_budget >= 0
                 THEN 'Favorable' ELSE 'Unfavorable' END
            WHEN account_type = 'Expense' THEN CASE WHEN total_actual - total_budget <= 0
                 THEN 'Favorable' ELSE 'Unfavorable' END
            ELSE 'Check' END AS variance_status
FROM j
"""


def over_cells(body: str) -> str:
    """A statement that runs ``body`` over a relation ``cells`` built by the reference cell SQL."""
    return f"WITH cells AS ({MONTHLY_BUDGET_VS_ACTUAL_SQL}) {body}"
