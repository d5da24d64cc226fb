"""Ordered reads and top-k reports.

Each report sorts on its measure and breaks ties on the remaining key columns
with an explicit NULL order, so the cut-off is deterministic. ``orderBy`` plus
``limit`` plans as a single TakeOrderedAndProject: every task keeps only its
own best n rows, and the final merge sees n rows per task, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.reconcile import KEY


def _asc(cols: list[str]):
    return [F.col(c).asc_nulls_first() for c in cols]


def first_cells(cells: DataFrame, n: int = 20) -> DataFrame:
    """The first n cells by month, department, category, region and account type."""
    return cells.orderBy(*_asc(KEY)).limit(n)


def ordered_monthly_summary(summary: DataFrame) -> DataFrame:
    """The whole monthly summary by month and account type."""
    return summary.orderBy(*_asc(["month_start_date", "account_type"]))


def top_department_variances(department_totals: DataFrame, n: int = 10) -> DataFrame:
    """Department roll-up rows with the largest absolute variance."""
    return department_totals.orderBy(
        F.abs("variance_amount").desc(), *_asc(["department_name", "department_group", "account_type"])
    ).limit(n)


def top_category_variances(category_totals: DataFrame, n: int = 10) -> DataFrame:
    """Category roll-up rows with the largest absolute variance."""
    return category_totals.orderBy(
        F.abs("variance_amount").desc(), *_asc(["category_name", "category_group", "account_type"])
    ).limit(n)


def first_pnl_months(pnl: DataFrame, n: int = 20) -> DataFrame:
    """The earliest months of the monthly profit and loss."""
    return pnl.orderBy(F.col("month_start_date").asc()).limit(n)


LABEL_ORDER = ["month_start_date", "department_name", "category_name", "region_name", "account_type"]


def top_unfavorable_variances(unfavorable: DataFrame, n: int = 20) -> DataFrame:
    """The worst unfavorable cells by absolute variance."""
    return unfavorable.orderBy(F.col("abs_variance_amount").desc(), *_asc(LABEL_ORDER)).limit(n)


def top_budget_utilization(utilization: DataFrame, n: int = 20) -> DataFrame:
    """The cells that used the largest share of their budget; NULL shares sort last."""
    return utilization.orderBy(F.col("budget_utilization_pct").desc_nulls_last(), *_asc(LABEL_ORDER)).limit(n)


def first_ytd_rows(ytd: DataFrame, n: int = 20) -> DataFrame:
    """The earliest year-to-date rows."""
    return ytd.orderBy(*_asc(["month_start_date", "account_type"])).limit(n)


def first_calendar_days(calendar: DataFrame, n: int = 50) -> DataFrame:
    """The earliest calendar rows."""
    return calendar.orderBy("date").limit(n)


# Reference SQL for the ordered reads, over the relations they sort.

FIRST_CELLS_BODY = """SELECT * FROM cells ORDER BY month_start_date NULLS FIRST, department_id NULLS FIRST,
  category_id NULLS FIRST, region_id NULLS FIRST, account_type NULLS FIRST LIMIT 20"""
ORDERED_MONTHLY_SUMMARY_BODY = "SELECT * FROM s ORDER BY month_start_date NULLS FIRST, account_type NULLS FIRST"
TOP_DEPARTMENT_VARIANCES_BODY = """SELECT * FROM s ORDER BY ABS(variance_amount) DESC, department_name NULLS FIRST,
  department_group NULLS FIRST, account_type NULLS FIRST LIMIT 10"""
TOP_CATEGORY_VARIANCES_BODY = """SELECT * FROM s ORDER BY ABS(variance_amount) DESC, category_name NULLS FIRST,
  category_group NULLS FIRST, account_type NULLS FIRST LIMIT 10"""
FIRST_PNL_MONTHS_BODY = "SELECT * FROM s ORDER BY month_start_date LIMIT 20"
_LABEL_ORDER_SQL = ("month_start_date NULLS FIRST, department_name NULLS FIRST, category_name NULLS FIRST, "
                    "region_name NULLS FIRST, account_type NULLS FIRST")
TOP_UNFAVORABLE_VARIANCES_BODY = f"SELECT * FROM s ORDER BY abs_variance_amount DESC, {_LABEL_ORDER_SQL} LIMIT 20"
TOP_BUDGET_UTILIZATION_BODY = (f"SELECT * FROM s ORDER BY budget_utilization_pct DESC NULLS LAST, {_LABEL_ORDER_SQL} "
                               "LIMIT 20")
FIRST_YTD_ROWS_BODY = "SELECT * FROM s ORDER BY month_start_date NULLS FIRST, account_type NULLS FIRST LIMIT 20"
FIRST_CALENDAR_DAYS_SQL = "SELECT * FROM dim_date ORDER BY date LIMIT 50"
