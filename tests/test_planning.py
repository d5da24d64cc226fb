"""Daily shares with uneven weights, plan ids over many departments, and calibrated drivers."""

from decimal import Decimal as D

from ledgerscope.operators import planning
from tests.ledger_fixture import ACTUAL_SCHEMA, BUDGET_SCHEMA, calendar, d


def test_one_cent_goes_to_the_day_the_weights_give_it(spark):
    budget = spark.createDataFrame([(1, d("2024-02-01"), 1, 101, 1, "Revenue", D("0.01")), (2, d("2024-02-01"), 1, 101, 1, "Revenue", D("-0.01"))],
                                   BUDGET_SCHEMA)
    weights = spark.createDataFrame([(d("2024-02-01"), 2_999_999), (d("2024-02-29"), 1)], "date date, weight bigint")
    shares = planning.allocate_to_days(budget, calendar(spark), weights).filter("daily_amount <> 0").collect()
    assert {(r.budget_id, r.date, r.daily_amount) for r in shares} == {(1, d("2024-02-29"), D("0.01")), (2, d("2024-02-01"), D("-0.01"))}


def _drivers(spark):
    drivers = spark.createDataFrame([(101, D("1000"), D("0.1"), 2024, D("1"))],
                                    "category_id bigint, monthly_base decimal(18,2), annual_growth decimal(6,4), base_year int, scenario_factor decimal(6,4)")
    seasons = spark.createDataFrame([(101, 2, D("1.5"))], "category_id bigint, month_number int, factor decimal(4,2)")
    pairs = spark.createDataFrame([(key, 101, D("2"), None) for key in (7, 1500, 999, 40_000)],
                                  "department_id bigint, category_id bigint, department_weight decimal(4,2), region_weight_override decimal(4,2)")
    regions = spark.createDataFrame([(1, "A", D("1")), (5, "B", D("0.5"))], "region_id bigint, region_name string, region_weight decimal(4,2)")
    categories = spark.createDataFrame([(101, "C", "Revenue", "G")], "category_id bigint, category_name string, account_type string, category_group string")
    return drivers, seasons, pairs, regions, categories


def test_plan_ids_follow_month_department_and_region(spark):
    drivers, seasons, pairs, regions, categories = _drivers(spark)
    plan = planning.build_annual_plan(calendar(spark, "2024-01-01", "2025-12-31"), drivers, seasons, pairs, regions, categories).collect()
    keys = [(r.month_start_date, r.department_id, r.category_id, r.region_id) for r in sorted(plan, key=lambda r: r.budget_id)]
    assert keys == sorted(keys) and [r.budget_id for r in sorted(plan, key=lambda r: r.budget_id)] == list(range(1, 24 * 4 * 2 + 1))
    amounts = {(r.month_start_date, r.region_id): r.budget_amount for r in plan}
    assert amounts[d("2024-01-01"), 1] == D("2000.00") and amounts[d("2025-02-01"), 5] == D("1650.00")


def test_calibration_recovers_the_drivers_behind_the_actuals(spark):
    drivers, _, pairs, regions, categories = _drivers(spark)
    days = calendar(spark, "2024-01-01", "2025-12-31")
    flat = planning.plan_budget(days, drivers, spark.createDataFrame([], "category_id bigint, month_number int, factor decimal(4,2)"),
                                pairs, regions, categories)
    actuals = spark.createDataFrame([(i, r.month_start_date, r.department_id, 101, r.region_id, "Revenue", r.budget_amount)
                                     for i, r in enumerate(flat.collect())], ACTUAL_SCHEMA)
    found = planning.calibrate_plan_drivers(actuals, days, regions, pairs).collect()
    assert len(found) == 12
    assert all(round(r.monthly_base, 6) == 1000 and round(r.annual_growth, 6) == 0.1 and round(r.factor, 6) == 1 for r in found)
    stored, seasons = planning.driver_tables(planning.calibrate_plan_drivers(actuals, days, regions, pairs))
    assert planning.plan_budget(days, stored, seasons, pairs, regions, categories).exceptAll(flat).isEmpty()
