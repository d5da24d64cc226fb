"""Reports, measures and checks of the edge-case ledger against rows worked out by hand, in the order reports return them."""

from decimal import Decimal

import pytest

from ledgerscope.operators import measures, planning, quality, ranking, rollups
from ledgerscope.operators.reconcile import monthly_budget_vs_actual
from tests.ledger_fixture import d, edge_ledger

DEC, JAN, FEB = d("2023-12-01"), d("2024-01-01"), d("2024-02-01")


@pytest.fixture(scope="module")
def ledger(spark):
    return edge_ledger(spark)


@pytest.fixture(scope="module")
def cells(ledger):
    return monthly_budget_vs_actual(ledger.actuals, ledger.budget, ledger.calendar).cache()


@pytest.fixture(scope="module")
def detail(cells, ledger):
    return measures.variance_detail(cells, ledger.calendar, ledger.departments, ledger.categories, ledger.regions).cache()


def rows(df, *columns):
    """The rows as tuples, in order, with money as whole numbers and shares rounded."""
    plain = lambda v: int(v) if isinstance(v, Decimal) else round(v, 2) if isinstance(v, float) else v
    return [tuple(plain(v) for v in r) for r in (df.select(*columns) if columns else df).collect()]


def test_ordered_reads(cells, ledger):
    assert rows(ranking.first_cells(cells, 5), "month_start_date", "department_id", "category_id") == [
        (DEC, 1, 101), (JAN, 1, 101), (JAN, 2, 204), (JAN, 5, 201), (FEB, None, 202)]
    summary = rollups.monthly_summary(cells, ledger.calendar)
    months = [(DEC, "Revenue"), (JAN, "Expense"), (JAN, "Revenue"), (FEB, "Expense"), (FEB, "Other"), (FEB, "Revenue")]
    assert rows(ranking.ordered_monthly_summary(summary), "month_start_date", "account_type") == months
    assert rows(ranking.first_ytd_rows(rollups.ytd_budget_vs_actual(summary), 3), "month_start_date", "account_type", "actual_ytd") == [
        (DEC, "Revenue", 1100), (JAN, "Expense", 700), (JAN, "Revenue", 900)]
    assert rows(ranking.first_pnl_months(rollups.monthly_pnl(cells, ledger.calendar), 2), "month_start_date", "net_result_variance") == [
        (DEC, 100), (JAN, -200)]
    assert rows(ranking.first_calendar_days(ledger.calendar, 2), "date") == [(d("2023-01-01"),), (d("2023-01-02"),)]


def test_top_variances_break_ties_by_name(cells, ledger):
    assert rows(ranking.top_department_variances(rollups.department_variance(cells, ledger.departments), 4), "department_name", "variance_amount") == [
        ("Harbor", -500), ("Signage", 100), ("Workshop", 80), ("Crew Desk", 60)]
    assert rows(ranking.top_category_variances(rollups.category_variance(cells, ledger.categories), 5), "category_name", "variance_amount") == [
        ("Berth Fees", -440), ("Posters", 100), ("Fuel", 80), ("Radios", -10), ("Surveyors", 10)]


def test_top_cells_put_missing_shares_last(cells, ledger):
    dims = (ledger.calendar, ledger.departments, ledger.categories, ledger.regions)
    assert rows(ranking.top_unfavorable_variances(rollups.unfavorable_variances(cells, *dims)), "department_name", "abs_variance_amount") == [
        ("Harbor", 500), ("Harbor", 100), ("Signage", 100), ("Workshop", 80)]
    assert rows(ranking.top_budget_utilization(rollups.budget_utilization(cells, *dims)), "department_name", "budget_utilization_pct") == [
        ("Signage", 125), ("Harbor", 110), ("Crew Desk", 100), ("Harbor", 100), ("Harbor", 90), ("Radio Room", 75), ("Harbor", 0),
        ("Crew Desk", None), ("Workshop", None)]


def test_company_figures(detail):
    assert rows(measures.financial_line_matrix(measures.financial_kpis(detail))) == [
        (1, "Revenue", 2360, 2800, -440), (2, "Expense", 930, 800, -130), (3, "Net Result", 1430, 2000, -570)]
    assert rows(measures.monthly_variance_trend(detail).orderBy("month_start_date")) == [
        (DEC, 1100, 1000, 100, 110), (JAN, 1600, 1600, -200, 100), (FEB, 590, 1000, -470, 59)]


def test_department_figures(detail):
    performance = measures.department_performance(detail)
    assert rows(performance.orderBy("department_name")) == [
        ("Crew Desk", 200, 200, 60, 0, 60), ("Harbor", 0, 0, -500, 0, -500), ("Radio Room", 150, 200, 0, 50, 50),
        ("Signage", 500, 400, 0, -100, -100), ("Workshop", 80, 0, 0, -80, -80)]
    assert rows(measures.department_variance_extremes(performance)) == [("smallest", "Radio Room", 50), ("largest", "Harbor", -500)]
    assert rows(measures.departments_over_budget(performance)) == [(2,)]
    assert rows(measures.department_utilization_gap(detail).orderBy("department_name")) == [
        ("Crew Desk", 30, 0), ("Harbor", -17.86, None), ("Radio Room", -25, -25), ("Signage", 25, 25), ("Workshop", None, None)]
    assert rows(measures.department_variance_drivers(detail, 2).orderBy("variance_rank")) == [("Harbor", -500, 500, 1), ("Signage", -100, 100, 2)]


def test_category_and_region_figures(detail):
    assert rows(measures.category_variance_drivers(detail, 3).orderBy("variance_rank")) == [
        ("Berth Fees", -440, 440, 1), ("Posters", -100, 100, 2), ("Fuel", -80, 80, 3)]
    gross = measures.gross_unfavorable_by_category(detail)
    assert rows(gross.filter("gross_unfavorable < 0").orderBy("gross_unfavorable")) == [("Berth Fees", -600), ("Posters", -100), ("Fuel", -80)]
    assert rows(measures.largest_variance_driver(gross)) == [("Berth Fees", -600)]
    assert rows(measures.unfavorable_category_drivers(detail).orderBy("department_name")) == [
        ("Harbor", "Berth Fees", -500, 1), ("Signage", "Posters", -100, 1), ("Workshop", "Fuel", -80, 1)]
    regions = measures.region_performance(detail)
    assert rows(regions.filter("region_name = 'Inner Bay'")) == [("Inner Bay", 2360, 2800, 200, 200, -440, 0, -440)]
    assert rows(measures.worst_region(regions)) == [("Inner Bay", -440)]
    assert rows(measures.worst_department_region(detail)) == [("Harbor - Inner Bay", -500)]
    assert rows(measures.recurring_overruns(detail).orderBy("category_name")) == [
        ("Fuel", 1, 1, 1), ("Posters", 1, 1, 1), ("Radios", 1, 0, 0), ("Wages", 1, 0, 0)]


def test_matrices(detail):
    by_region = measures.category_region_matrix(detail, ["Inner Bay", "Outer Bay"]).orderBy("category_name")
    assert rows(by_region.filter("category_name IN ('Berth Fees', 'Radios')")) == [("Berth Fees", -440, None), ("Radios", None, 50)]
    by_category = measures.department_category_matrix(detail, ["Berth Fees", "Season Passes"])
    assert rows(by_category.filter("department_name = 'Harbor'")) == [("Harbor", -500, 0)]


def test_load_checks(ledger):
    assert rows(quality.actuals_date_range(ledger.actuals)) == [(d("2023-12-31"), d("2026-01-01"))]
    assert rows(quality.budget_month_range(ledger.budget)) == [(DEC, FEB)]
    assert {(r[0], r[-1]) for r in rows(quality.budget_by_account_type(ledger.budget))} == {("Revenue", 2800), ("Expense", 800)}
    assert {(r[0], r[-1]) for r in rows(quality.actuals_by_account_type(ledger.actuals))} == {("Revenue", 3359), ("Expense", 970), ("Other", 10)}


def test_region_variance_keeps_transactions_without_department(cells, ledger):
    found = rollups.region_variance(cells, ledger.regions).orderBy("region_name", "account_type")
    assert rows(found, "region_name", "account_type", "total_budget", "total_actual") == [
        ("East Pier", "Expense", 0, 80), ("Inner Bay", "Expense", 200, 200), ("Inner Bay", "Revenue", 2800, 2360),
        ("Outer Bay", "Expense", 200, 190), ("West Pier", "Expense", 400, 500)]


def test_table_and_calendar_profiles(ledger):
    assert rows(quality.table_row_counts({"fact_actuals": ledger.actuals, "fact_budget": ledger.budget})) == [("fact_actuals", 13), ("fact_budget", 9)]
    assert rows(quality.calendar_profile(ledger.calendar)) == [(d("2023-01-01"), d("2025-12-31"), 1096, 36)]
    months = rows(quality.calendar_months(ledger.calendar))
    assert len(months) == 36 and months[13] == ("2024-02", 2, "Feb", FEB)
    wrong = ledger.calendar.replace(20230102, 20230201, "date_key")
    assert rows(quality.date_key_check(wrong, 2)) == [(d("2023-01-01"), 20230101, 20230101), (d("2023-01-02"), 20230201, 20230102)]


def test_defect_report(ledger, cells):
    found = {r.issue_type: r.rows_affected for r in quality.dq_issue_report(ledger.actuals, ledger.budget, cells).collect()}
    assert found == {"Duplicate budget rows": 1, "Zero budget amount": 1, "Negative actual amount": 1, "Missing department_id in actuals": 1,
                     "Actuals with no matching budget combination": 4}


def test_scenario_factors_have_a_floor(spark, ledger):
    drivers = spark.createDataFrame([(101, Decimal("0.2")), (204, Decimal("1.25"))], "category_id bigint, scenario_factor decimal(6,4)")
    found = planning.apply_scenario(ledger.budget.filter("month_start_date = '2024-01-01'"), drivers)
    assert rows(found.orderBy("budget_id"), "budget_id", "scenario_amount") == [(2, 350), (3, 500), (4, 200)]
