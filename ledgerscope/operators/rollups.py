"""Reporting views: the cells rolled up by department, category, region and month.

Each roll-up sums the cells' exact totals and recomputes variance and
percentage from the sums (percentages are ratios of sums, never averages).
Dimension joins are inner joins, so cells whose key is NULL or unknown to the
dimension drop out of that view. The calendar, category and region tables
have a size fixed by their domain and are broadcast; departments grow with
the business and are left to the optimizer's size estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.calendar import CAL_LABELS
from ledgerscope.functions.money import EXPENSE, REVENUE, TOTAL, percent, sum_where
from ledgerscope.operators.reconcile import TOTALS, add_variance

MONTH_LABELS = ["month_start_date"] + CAL_LABELS


def sum_totals(df: DataFrame, by: list[str]) -> DataFrame:
    """Group by ``by`` and return ``by`` plus TOTALS recomputed from the summed cells."""
    sums = df.groupBy(*by).agg(F.expr("CAST(SUM(total_actual) AS DECIMAL(38,2))").alias("total_actual"),
                               F.expr("CAST(SUM(total_budget) AS DECIMAL(38,2))").alias("total_budget"))
    return add_variance(sums)


def months_of_cells(cells: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cells with the calendar labels of their month; months outside the calendar drop."""
    cal = F.broadcast(calendar.select(F.col("date").alias("month_start_date"), *CAL_LABELS))
    return cells.join(cal, "month_start_date", "inner")


def department_variance(cells: DataFrame, departments: DataFrame) -> DataFrame:
    """Totals by department name, department group and the cell's account type."""
    d = departments.select("department_id", "department_name", "department_group")
    return sum_totals(cells.join(d, "department_id", "inner"), ["department_name", "department_group", "account_type"])


def category_variance(cells: DataFrame, categories: DataFrame) -> DataFrame:
    """Totals by category name, group and the category's own account type."""
    c = F.broadcast(categories.select("category_id", "category_name", "category_group", "account_type"))
    return sum_totals(cells.drop("account_type").join(c, "category_id", "inner"),
                      ["category_name", "category_group", "account_type"])


def region_variance(cells: DataFrame, regions: DataFrame) -> DataFrame:
    """Totals by region name and the cell's account type."""
    r = F.broadcast(regions.select("region_id", "region_name"))
    return sum_totals(cells.join(r, "region_id", "inner"), ["region_name", "account_type"])


def monthly_summary(cells: DataFrame, calendar: DataFrame) -> DataFrame:
    """Totals per calendar month and account type, with calendar labels."""
    return sum_totals(months_of_cells(cells, calendar), MONTH_LABELS + ["account_type"])


def monthly_pnl(cells: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue, expense and net result per month for actual and budget, and the net variance."""
    t = F.col("account_type")
    sums = months_of_cells(cells, calendar).groupBy(*MONTH_LABELS).agg(
        sum_where(t == REVENUE, "total_actual").alias("actual_revenue"),
        sum_where(t == REVENUE, "total_budget").alias("budget_revenue"),
        sum_where(t == EXPENSE, "total_actual").alias("actual_expense"),
        sum_where(t == EXPENSE, "total_budget").alias("budget_expense"),
    )
    return sums.select(
        *MONTH_LABELS, "actual_revenue", "budget_revenue", "actual_expense", "budget_expense",
        (F.col("actual_revenue") - F.col("actual_expense")).cast(TOTAL).alias("actual_net_result"),
        (F.col("budget_revenue") - F.col("budget_expense")).cast(TOTAL).alias("budget_net_result"),
    ).withColumn("net_result_variance", (F.col("actual_net_result") - F.col("budget_net_result")).cast(TOTAL))


def labelled_cells(cells: DataFrame, calendar: DataFrame, departments: DataFrame, categories: DataFrame,
                   regions: DataFrame) -> DataFrame:
    """Cells joined to all four dimensions; cells with a NULL or unknown key drop."""
    d = departments.select("department_id", "department_name", "department_group")
    c = F.broadcast(categories.select("category_id", "category_name", "category_group"))
    r = F.broadcast(regions.select("region_id", "region_name"))
    return months_of_cells(cells, calendar).join(d, "department_id").join(c, "category_id").join(r, "region_id")


def unfavorable_variances(cells: DataFrame, calendar: DataFrame, departments: DataFrame, categories: DataFrame,
                          regions: DataFrame) -> DataFrame:
    """Every labelled unfavorable cell with its absolute variance."""
    bad = cells.filter(F.col("variance_status") == "Unfavorable")
    return labelled_cells(bad, calendar, departments, categories, regions).select(
        *MONTH_LABELS, "department_name", "department_group", "category_name", "category_group", "region_name",
        "account_type", *TOTALS, F.abs("variance_amount").cast(TOTAL).alias("abs_variance_amount"),
        "variance_status",
    )


def budget_utilization(cells: DataFrame, calendar: DataFrame, departments: DataFrame, categories: DataFrame,
                       regions: DataFrame) -> DataFrame:
    """Every labelled cell with 100 x actual / budget (NULL when the budget is 0)."""
    return labelled_cells(cells, calendar, departments, categories, regions).select(
        *MONTH_LABELS, "department_name", "category_name", "category_group", "region_name", "account_type",
        "total_actual", "total_budget", percent("total_actual", "total_budget").alias("budget_utilization_pct"),
        "variance_amount", "variance_pct", "variance_status",
    )


def ytd_budget_vs_actual(summary: DataFrame) -> DataFrame:
    """Running totals of the monthly summary within each calendar year and account type.

    The window runs over the monthly roll-up (months x account types), never
    over fact rows, and one window specification serves all three sums.
    """
    w = (Window.partitionBy("year", "account_type").orderBy("month_start_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return summary.select(
        "month_start_date", "year", "month_number", "month_name", "year_month", "account_type",
        F.sum("total_actual").over(w).cast(TOTAL).alias("actual_ytd"),
        F.sum("total_budget").over(w).cast(TOTAL).alias("budget_ytd"),
        F.sum("variance_amount").over(w).cast(TOTAL).alias("variance_ytd"),
    )


# Reference SQL for the reporting views, over a relation named ``cells`` (the reconciled
# cells) and the dimension tables. The same text serves as the published SQL views and as
# a check of the DataFrame operators in another engine.

def _totals_sql(keys: str, source: str, group: str) -> str:
    return f"""
SELECT {keys}, total_actual, total_budget,
       CAST(total_actual - total_budget AS DECIMAL(38,2)) AS variance_amount,
       CASE WHEN total_budget <> 0
            THEN 100.0 * CAST(total_actual - total_budget AS DOUBLE) / CAST(total_budget AS DOUBLE) END
         AS variance_pct
FROM (SELECT {group}, CAST(SUM(x.total_actual) AS DECIMAL(38,2)) AS total_actual,
             CAST(SUM(x.total_budget) AS DECIMAL(38,2)) AS total_budget
      FROM {source} GROUP BY {group}) t
"""


DEPARTMENT_VARIANCE_SQL = _totals_sql(
    "department_name, department_group, account_type",
    "cells x JOIN dim_department d ON x.department_id = d.department_id",
    "d.department_name, d.department_group, x.account_type")

CATEGORY_VARIANCE_SQL = _totals_sql(
    "category_name, category_group, account_type",
    "cells x JOIN dim_category c ON x.category_id = c.category_id",
    "c.category_name, c.category_group, c.account_type")

REGION_VARIANCE_SQL = _totals_sql(
    "region_name, account_type",
    "cells x JOIN dim_region r ON x.region_id = r.region_id",
    "r.region_name, x.account_type")

MONTHLY_SUMMARY_SQL = _totals_sql(
    "month_start_date, year, quarter, month_number, month_name, year_month, account_type",
    "cells x JOIN dim_date d ON x.month_start_date = d.date",
    "x.month_start_date, d.year, d.quarter, d.month_number, d.month_name, d.year_month, x.account_type")

MONTHLY_PNL_SQL = """
SELECT month_start_date, year, quarter, month_number, month_name, year_month,
       actual_revenue, budget_revenue, actual_expense, budget_expense,
       CAST(actual_revenue - actual_expense AS DECIMAL(38,2)) AS actual_net_result,
       CAST(budget_revenue - budget_expense AS DECIMAL(38,2)) AS budget_net_result,
       CAST((actual_revenue - actual_expense) - (budget_revenue - budget_expense) AS DECIMAL(38,2))
         AS net_result_variance
FROM (SELECT x.month_start_date, d.year, d.quarter, d.month_number, d.month_name, d.year_month,
        CAST(SUM(CASE WHEN x.account_type = 'Revenue' THEN x.total_actual ELSE 0 END) AS DECIMAL(38,2))
          AS actual_revenue,
        CAST(SUM(CASE WHEN x.account_type = 'Revenue' THEN x.total_budget ELSE 0 END) AS DECIMAL(38,2))
          AS budget_revenue,
        CAST(SUM(CASE WHEN x.account_type = 'Expense' THEN x.total_actual ELSE 0 END) AS DECIMAL(38,2))
          AS actual_expense,
        CAST(SUM(CASE WHEN x.account_type = 'Expense' THEN x.total_budget ELSE 0 END) AS DECIMAL(38,2))
          AS budget_expense
      FROM cells x JOIN dim_date d ON x.month_start_date = d.date
      GROUP BY x.month_start_date, d.year, d.quarter, d.month_number, d.month_name, d.year_month) t
"""

_LABELLED_FROM = """
FROM cells x
JOIN dim_date d ON x.month_start_date = d.date
JOIN dim_department dp ON x.department_id = dp.department_id
JOIN dim_category c ON x.category_id = c.category_id
JOIN dim_region r ON x.region_id = r.region_id
"""

UNFAVORABLE_VARIANCES_SQL = f"""
SELECT x.month_start_date, d.year, d.quarter, d.month_number, d.month_name, d.year_month,
       dp.department_name, dp.department_group, c.category_name, c.category_group, r.region_name,
       x.account_type, x.total_actual, x.total_budget, x.variance_amount, x.variance_pct,
       CAST(ABS(x.variance_amount) AS DECIMAL(38,2)) AS abs_variance_amount, x.variance_status
{_LABELLED_FROM}
WHERE x.variance_status = 'Unfavorable'
"""

BUDGET_UTILIZATION_SQL = f"""
SELECT x.month_start_date, d.year, d.quarter, d.month_number, d.month_name, d.year_month,
       dp.department_name, c.category_name, c.category_group, r.region_name, x.account_type,
       x.total_actual, x.total_budget,
       CASE WHEN x.total_budget <> 0
            THEN 100.0 * CAST(x.total_actual AS DOUBLE) / CAST(x.total_budget AS DOUBLE) END
         AS budget_utilization_pct,
       x.variance_amount, x.variance_pct, x.variance_status
{_LABELLED_FROM}
"""

YTD_BUDGET_VS_ACTUAL_SQL = f"""
SELECT month_start_date, year, month_number, month_name, year_month, account_type,
       CAST(SUM(total_actual) OVER w AS DECIMAL(38,2)) AS actual_ytd,
       CAST(SUM(total_budget) OVER w AS DECIMAL(38,2)) AS budget_ytd,
       CAST(SUM(variance_amount) OVER w AS DECIMAL(38,2)) AS variance_ytd
FROM ({MONTHLY_SUMMARY_SQL}) s
WINDOW w AS (PARTITION BY year, account_type ORDER BY month_start_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# The reporting views by name, each over ``cells`` and the dimension tables.
VIEW_SQL = {
    "department_variance": DEPARTMENT_VARIANCE_SQL,
    "category_variance": CATEGORY_VARIANCE_SQL,
    "monthly_summary": MONTHLY_SUMMARY_SQL,
    "monthly_pnl": MONTHLY_PNL_SQL,
    "unfavorable_variances": UNFAVORABLE_VARIANCES_SQL,
    "budget_utilization": BUDGET_UTILIZATION_SQL,
    "ytd_budget_vs_actual": YTD_BUDGET_VS_ACTUAL_SQL,
}
