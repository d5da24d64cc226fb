"""Reconciliation, views and checks on the hand-built edge-case ledger."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import measures, quality, rollups
from ledgerscope.operators.reconcile import monthly_budget_vs_actual
from tests.ledger_fixture import BUDGET_SCHEMA, d, edge_ledger


@pytest.fixture(scope="module")
def ledger(spark):
    return edge_ledger(spark)


@pytest.fixture(scope="module")
def cells(ledger):
    return monthly_budget_vs_actual(ledger.actuals, ledger.budget, ledger.calendar).cache()


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_cells_keep_both_sides_and_drop_out_of_calendar_rows(cells):
    assert cells.count() == 11
    assert _total(cells, "total_actual") == D("3340.00")
    assert _total(cells, "total_budget") == D("3600.00")


def test_cell_status_and_percentages(cells):
    rows = {(r.month_start_date, r.department_id, r.category_id): r for r in cells.collect()}
    assert rows[(d("2023-12-01"), 1, 101)].variance_status == "Favorable"
    assert rows[(d("2023-12-01"), 1, 101)].variance_pct == pytest.approx(10.0)
    assert rows[(d("2024-01-01"), 2, 204)].variance_status == "Unfavorable"
    assert rows[(d("2024-01-01"), 5, 201)].variance_status == "Favorable"
    assert rows[(d("2024-02-01"), 1, 101)].variance_pct == pytest.approx(-100.0)
    assert rows[(d("2024-02-01"), 3, 205)].variance_pct is None
    assert rows[(d("2024-02-01"), 4, 208)].variance_status == "Check"
    assert rows[(d("2024-02-01"), 5, 101)].variance_status == "Favorable"
    assert rows[(d("2024-02-01"), 6, 202)].variance_amount == D("-50.00")
    assert rows[(d("2024-02-01"), None, 202)].variance_status == "Unfavorable"


def test_department_view_loses_null_department(cells, ledger):
    v = rollups.department_variance(cells, ledger.departments)
    assert _total(v, "total_actual") == D("3300.00")


def test_category_view_uses_the_category_type(cells, ledger):
    v = rollups.category_variance(cells, ledger.categories)
    assert _total(v, "total_actual") == D("3340.00")
    consulting = v.filter(F.col("category_name") == "Surveyors").collect()
    assert [(r.account_type, r.total_actual) for r in consulting] == [("Expense", D("10.00"))]


def test_monthly_pnl_net_variance(cells, ledger):
    pnl = rollups.monthly_pnl(cells, ledger.calendar).orderBy("month_start_date").collect()
    assert [r.net_result_variance for r in pnl] == [D("100.00"), D("-200.00"), D("-510.00")]


def test_labelled_views_drop_unknown_keys(cells, ledger):
    dims = (ledger.calendar, ledger.departments, ledger.categories, ledger.regions)
    assert rollups.unfavorable_variances(cells, *dims).count() == 4
    assert rollups.budget_utilization(cells, *dims).count() == 9


def test_ytd_resets_each_year(cells, ledger):
    ytd = rollups.ytd_budget_vs_actual(rollups.monthly_summary(cells, ledger.calendar))
    feb = {r.account_type: (r.actual_ytd, r.budget_ytd, r.variance_ytd)
           for r in ytd.filter(F.col("month_start_date") == d("2024-02-01")).collect()}
    assert feb["Revenue"] == (D("1260.00"), D("1800.00"), D("-540.00"))
    assert feb["Expense"] == (D("970.00"), D("800.00"), D("170.00"))


def test_checks_fire_on_each_defect(cells, ledger):
    a, b = ledger.actuals, ledger.budget
    assert quality.actuals_without_department(a, ledger.departments).first()[0] == 1
    assert quality.actuals_without_category(a, ledger.categories).first()[0] == 0
    assert quality.actuals_without_region(a, ledger.regions).first()[0] == 1
    assert quality.duplicate_budget_grain(b).count() == 1
    assert quality.nonpositive_budgets(b).count() == 1
    assert quality.negative_actuals(a).count() == 1
    assert quality.missing_department_keys(a).count() == 1
    assert quality.unbudgeted_actuals(cells).count() == 4


def test_control_totals_expose_money_lost_to_the_calendar(cells, ledger):
    totals = {r.account_type: r for r in
              quality.reconcile_control_totals(ledger.actuals, ledger.budget, cells, ledger.departments).collect()}
    assert totals["Revenue"].actual_lost == D("999.00")
    assert totals["Expense"].actual_lost == D("40.00")


def test_null_key_on_both_sides_gives_two_cells(spark, ledger):
    budget = spark.createDataFrame([(1, d("2024-03-01"), None, 201, 1, "Expense", D("5"))], BUDGET_SCHEMA)
    actuals = spark.createDataFrame([(1, d("2024-03-05"), None, 201, 1, "Expense", D("7"))],
                                    ledger.actuals.schema)
    cells = monthly_budget_vs_actual(actuals, budget, ledger.calendar).collect()
    assert sorted((r.total_actual, r.total_budget) for r in cells) == [(D("0.00"), D("5.00")),
                                                                      (D("7.00"), D("0.00"))]


def test_mid_month_and_out_of_calendar_budgets(spark, ledger):
    budget = spark.createDataFrame(
        [(1, d("2024-03-15"), 1, 101, 1, "Revenue", D("5")), (2, d("2026-02-01"), 1, 101, 1, "Revenue", D("9")),
         (3, d("2024-03-01"), 1, 101, 1, "Revenue", D("-4"))], BUDGET_SCHEMA)
    actuals = spark.createDataFrame([(1, d("2024-03-05"), 1, 101, 1, "Revenue", D("7"))], ledger.actuals.schema)
    cells = monthly_budget_vs_actual(actuals, budget, ledger.calendar)
    assert cells.count() == 3
    summary = rollups.monthly_summary(cells, ledger.calendar)
    months = sorted(r.month_start_date for r in summary.collect())
    assert months == [d("2024-03-01"), d("2024-03-15")]


def test_empty_inputs(spark, ledger):
    empty_b = spark.createDataFrame([], BUDGET_SCHEMA)
    empty_a = spark.createDataFrame([], ledger.actuals.schema)
    cells = monthly_budget_vs_actual(empty_a, empty_b, ledger.calendar)
    assert cells.count() == 0
    detail = measures.variance_detail(cells, ledger.calendar, ledger.departments, ledger.categories, ledger.regions)
    kpi = measures.financial_kpis(detail).first()
    assert kpi.actual_revenue == D("0.00") and kpi.utilization_pct is None
    assert measures.unfavorable_variance_total(detail).first()[0] == D("0.00")


def test_net_variance_agrees_between_measures_and_pnl(cells, ledger):
    detail = measures.variance_detail(cells, ledger.calendar, ledger.departments, ledger.categories, ledger.regions)
    kpi = measures.financial_kpis(detail).first()
    assert kpi.net_variance == kpi.revenue_variance + kpi.expense_variance


def test_calendar_attributes(spark):
    from ledgerscope.sources.dimensions import build_calendar

    rows = build_calendar(spark, "2023-01-01", "2023-01-07").orderBy("date").collect()
    first = rows[0]
    assert (first.date_key, first.year, first.quarter, first.month_number, first.month_name, first.year_month,
            first.month_start_date, first.day_of_month, first.day_name, first.is_weekend) == \
        (20230101, 2023, "Q1", 1, "Jan", "2023-01", d("2023-01-01"), 1, "Sunday", 1)
    assert [r.is_weekend for r in rows] == [1, 0, 0, 0, 0, 0, 1]


def test_slicers_and_grouped_kpis(cells, ledger):
    dims = (ledger.calendar, ledger.departments, ledger.categories, ledger.regions)
    feb = measures.variance_detail(cells, *dims, months_in=[d("2024-02-01")], regions_in=["Inner Bay"])
    assert {(r.month_start_date, r.region_name) for r in feb.collect()} == {(d("2024-02-01"), "Inner Bay")}
    both = measures.variance_detail(cells, *dims, departments_in=["Harbor", "Crew Desk"])
    assert {r.department_name for r in both.collect()} == {"Harbor", "Crew Desk"}
    by_month = measures.financial_kpis(measures.variance_detail(cells, *dims), by=["month_start_date"])
    assert by_month.count() == 3 and "month_start_date" in by_month.columns


def test_matrix_has_one_column_per_listed_member(cells, ledger):
    detail = measures.variance_detail(cells, ledger.calendar, ledger.departments, ledger.categories, ledger.regions)
    m = measures.department_region_matrix(detail, ["Inner Bay", "Outer Bay", "Nowhere"])
    assert m.columns == ["department_name", "Inner Bay", "Outer Bay", "Nowhere"]
    harbor = m.filter("department_name = 'Harbor'").first()
    assert harbor["Inner Bay"] == D("-500.00") and harbor.Nowhere is None
