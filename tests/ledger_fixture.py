"""A small hand-built ledger covering the reconciliation edge cases.

Amounts, departments, categories and regions are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from ledgerscope.sources.dimensions import build_calendar
from ledgerscope.sources.tables import Ledger

BUDGET_SCHEMA = ("budget_id bigint, month_start_date date, department_id bigint, category_id bigint, "
                 "region_id bigint, account_type string, budget_amount decimal(18,2)")
ACTUAL_SCHEMA = ("actual_id bigint, date date, department_id bigint, category_id bigint, region_id bigint, "
                 "account_type string, actual_amount decimal(18,2)")


DEPARTMENTS = [(1, "Harbor", "Trade"), (2, "Signage", "Trade"), (3, "Workshop", "Yard"), (4, "Ledgers", "Office"),
               (5, "Crew Desk", "Office"), (6, "Radio Room", "Office")]
CATEGORIES = [(101, "Berth Fees", "Revenue", "Fees"), (103, "Season Passes", "Revenue", "Fees"), (201, "Wages", "Expense", "Crew"),
              (202, "Radios", "Expense", "Gear"), (204, "Posters", "Expense", "Outreach"), (205, "Fuel", "Expense", "Gear"),
              (208, "Surveyors", "Expense", "Advice")]
REGIONS = [(1, "Inner Bay", D("1.10")), (2, "Outer Bay", D("0.90")), (3, "East Pier", D("1.00")), (4, "West Pier", D("1.00"))]


def d(s):
    return dt.date.fromisoformat(s)


BUDGET = [
    (1, d("2023-12-01"), 1, 101, 1, "Revenue", D("1000")),
    (2, d("2024-01-01"), 1, 101, 1, "Revenue", D("1000")),
    (3, d("2024-01-01"), 2, 204, 4, "Expense", D("400")),
    (4, d("2024-01-01"), 5, 201, 1, "Expense", D("200")),
    (5, d("2024-02-01"), 1, 101, 1, "Revenue", D("500")),
    (6, d("2024-02-01"), 1, 103, 1, "Revenue", D("300")),
    (7, d("2024-02-01"), 3, 205, 3, "Expense", D("0")),
    (8, d("2024-02-01"), 6, 202, 2, "Expense", D("100")),
    (8, d("2024-02-01"), 6, 202, 2, "Expense", D("100")),
]

ACTUALS = [
    (1, d("2023-12-31"), 1, 101, 1, "Revenue", D("1100")),
    (2, d("2024-01-01"), 1, 101, 1, "Revenue", D("600")),
    (3, d("2024-01-31"), 1, 101, 1, "Revenue", D("300")),
    (4, d("2024-01-15"), 2, 204, 4, "Expense", D("550")),
    (5, d("2024-01-16"), 2, 204, 4, "Expense", D("-50")),
    (6, d("2024-01-25"), 5, 201, 1, "Expense", D("200")),
    (7, d("2024-02-12"), None, 202, 2, "Expense", D("40")),
    (8, d("2024-02-14"), 1, 103, 1, "Revenue", D("300")),
    (9, d("2024-02-10"), 3, 205, 3, "Expense", D("80")),
    (10, d("2024-02-13"), 4, 208, 9, "Other", D("10")),
    (11, d("2024-02-11"), 5, 101, 1, "Revenue", D("60")),
    (12, d("2024-02-29"), 6, 202, 2, "Expense", D("150")),
    (13, d("2026-01-01"), 1, 101, 1, "Revenue", D("999")),
]


def calendar(spark, start="2023-01-01", end="2025-12-31"):
    return build_calendar(spark, start, end)


def edge_ledger(spark, budget=BUDGET, actuals=ACTUALS) -> Ledger:
    return Ledger(
        actuals=spark.createDataFrame(actuals, ACTUAL_SCHEMA),
        budget=spark.createDataFrame(budget, BUDGET_SCHEMA),
        calendar=calendar(spark),
        departments=spark.createDataFrame(DEPARTMENTS, "department_id bigint, department_name string, department_group string"),
        categories=spark.createDataFrame(CATEGORIES, "category_id bigint, category_name string, account_type string, category_group string"),
        regions=spark.createDataFrame(REGIONS, "region_id bigint, region_name string, region_weight decimal(4,2)"),
    )
