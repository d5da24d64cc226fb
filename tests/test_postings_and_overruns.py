"""Matching, grouping and splitting against plain Python over small made-up ledgers."""

import datetime as dt
import os
import random
from collections import Counter, deque
from decimal import Decimal as D
from itertools import combinations

import pytest

from ledgerscope.operators import attribution, overruns, planning, postings
from ledgerscope.plans.activity import active_account_pairs
from tests.ledger_fixture import ACTUAL_SCHEMA, calendar, d, edge_ledger

DETAIL = ("month_start_date date, year int, department_id bigint, department_name string, department_group string, category_id bigint, region_id bigint, "
          "account_type string, total_actual decimal(38,2), total_budget decimal(38,2), impact decimal(38,2)")


def made_up_ledger(count=800, seed=3, days=60):
    """Few lines and sizes, so that many postings look alike; some ids are stored twice."""
    rng = random.Random(seed)
    rows = [(i, d("2024-01-01") + dt.timedelta(rng.randrange(days)), rng.choice([1, 2, None]), rng.choice([1, None]), 1, rng.choice(["Expense", None]),
             D(rng.choice(["5", "5", "7", "-5", "-7", "0", "-9"]))) for i in rng.sample(range(10_000), count)]
    return rows + rows[:20]


def line(r):
    return r[2], r[3], r[4], abs(r[6])


def test_refunds_take_the_earliest_posting_left(spark):
    rows, waiting, expected = made_up_ledger(), {}, {}
    for r in sorted(set(rows), key=lambda r: (r[1], r[0])):
        queue = waiting.setdefault(line(r), deque())
        if r[6] > 0:
            queue.append(r)
        elif r[6] < 0:
            taken = queue.popleft() if queue else None
            expected[r[0]] = (taken and taken[0], taken and (r[1] - taken[1]).days)
    found = postings.match_refunds(spark.createDataFrame(rows, ACTUAL_SCHEMA)).collect()
    assert len(found) == len(expected) and {r.actual_id: (r.matched_actual_id, r.days_between) for r in found} == expected


def test_refunds_of_rows_with_missing_values(spark):
    day = d("2024-01-05")
    rows = [(1, None, None, 1, 1, None, D("5")), (2, None, None, 1, 1, None, D("-5")), (3, day, None, 1, 1, None, D("-5")), (4, day, 1, 1, 1, None, None),
            (5, day, 1, None, 1, None, D("5")), (None, day, 1, None, 1, None, D("-5")), (None, day, 1, None, 1, None, D("-5")), (6, day, 1, None, None, None, D("5"))]
    refunds = lambda rows: sorted((tuple(r) for r in postings.match_refunds(spark.createDataFrame(rows, ACTUAL_SCHEMA)).collect()), key=str)
    assert refunds(rows) == [(2, None, D("-5"), 1, None), (3, day, D("-5"), None, None), (None, day, D("-5"), None, None)]
    assert refunds(rows[:1]) == refunds([]) == []


def test_only_lines_with_refunds_are_dealt_out_by_id(spark):
    plan = postings.match_refunds(spark.createDataFrame(made_up_ledger(), ACTUAL_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RepartitionByExpression") < plan.index("Join LeftSemi")


def test_double_postings_are_chains_of_close_neighbours(spark):
    rows, groups = made_up_ledger(150, 8, 400), []
    for r in sorted({r for r in rows if r[6]}, key=lambda r: (str(r[2:5]), r[6], r[1])):
        last = groups[-1][-1] if groups else None
        if last and last[2:5] == r[2:5] and last[6] == r[6] and (r[1] - last[1]).days <= 3:
            groups[-1].append(r)
        else:
            groups.append([r])
    expected = {r[0]: (min(x[0] for x in g), len(g)) for g in groups if len(g) > 1 for r in g}
    found = postings.suspected_double_postings(spark.createDataFrame(rows, ACTUAL_SCHEMA), 3).collect()
    assert expected and {r.actual_id: (r.group_id, r.group_size) for r in found} == expected and len(found) == len(expected)


def test_double_postings_are_found_around_any_day(spark):
    first = d("1969-11-20")
    rows = [(2 * i + k, first + dt.timedelta(i + k * gap), i, 1, 1, None, D("5")) for i in range(200) for gap in [3 + i % 2] for k in (0, 1)]
    found = postings.suspected_double_postings(spark.createDataFrame(rows, ACTUAL_SCHEMA)).collect()
    assert sorted((r.actual_id, r.group_id, r.group_size) for r in found) == [(2 * i + k, 2 * i, 2) for i in range(0, 200, 2) for k in (0, 1)]
    same_day = [(i, first + dt.timedelta(i // 2 + i // 3), 1, 1, 1, None, D("5")) for i in range(4)]
    assert sorted(r.actual_id for r in postings.suspected_double_postings(spark.createDataFrame(same_day, ACTUAL_SCHEMA), 0).collect()) == [0, 1]


def test_double_postings_of_rows_with_missing_values(spark):
    day = d("2024-01-05")
    rows = [(1, None, 1, 1, 1, None, D("5")), (2, None, 1, 1, 1, None, D("5")), (3, day, 1, 1, 1, None, D("5")), (4, day, None, 1, None, "Expense", D("5")),
            (5, day, None, 1, None, None, D("5")), (5, day, None, 1, None, None, D("5")), (6, day, 2, 1, 1, None, None), (7, day, 2, 1, 1, None, None), (8, None, 2, 1, 1, None, D("5"))]
    groups = lambda rows: sorted((r.actual_id, r.group_id, r.group_size) for r in postings.suspected_double_postings(spark.createDataFrame(rows, ACTUAL_SCHEMA)).collect())
    assert groups(rows) == [(1, 1, 2), (2, 1, 2), (4, 4, 2), (5, 4, 2)]
    assert groups(rows[4:6]) == groups([]) == []


def test_only_close_transactions_are_dealt_out_by_id(spark):
    plan = postings.suspected_double_postings(spark.createDataFrame(made_up_ledger(), ACTUAL_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("RepartitionByExpression") < plan.rindex("Window")


def detail(spark, rows):
    """Expense rows of (month, department, category, actual, budget)."""
    return spark.createDataFrame([(d(m), d(m).year, dep, f"D{dep}", "Trade", cat, 1, "Expense", D(a), D(b), D(b) - D(a)) for m, dep, cat, a, b in rows], DETAIL)


def test_a_missing_month_ends_a_streak(spark):
    months = ["2023-11-01", "2023-12-01", "2024-01-01", "2024-03-01", "2024-04-01", "2024-05-01", "2024-06-01"]
    rows = [(m, 1, 5, 12, 10) for m in months] + [("2024-04-01", 1, 6, 1, 9), ("2024-01-01", 2, 5, 10, 10)]
    found = [tuple(r) for r in overruns.longest_overrun_streaks(detail(spark, rows)).collect()]
    # The April overrun is made up for by another category, so the first run is the longest.
    assert found == [("D1", d("2023-11-01"), d("2024-01-01"), 3, D(6))]


def test_sets_of_overruns_equal_counting(spark):
    rng = random.Random(2)
    cases = [{c for c in range(8, 13) if rng.random() < 0.5} for _ in range(60)]
    rows = [(f"20{10 + i // 12}-{i % 12 + 1:02}-01", 1, c, 2, 1) for i, case in enumerate(cases) for c in case]
    cases = [c for c in cases if c]
    single = Counter(c for case in cases for c in case)
    expected = {}
    for size in range(2, 6):
        for s in combinations(range(8, 13), size):
            if (n := sum(set(s) <= case for case in cases)) >= 0.1 * len(cases):
                chance = 1.0
                for c in s:
                    chance *= single[c] / len(cases)
                expected[",".join(map(str, s))] = (size, n, pytest.approx(n / len(cases)), pytest.approx(n / len(cases) / chance))
    found = {r[0]: tuple(r)[1:] for r in overruns.overruns_occurring_together(detail(spark, rows), 0.1).collect()}
    assert expected and found == expected


def test_level_shifts_are_found_and_flat_series_left_alone(spark):
    days = calendar(spark, "2023-01-01", "2024-12-31")
    categories = spark.createDataFrame([(1, "Fuel", "Expense", "Gear")], "category_id bigint, category_name string, account_type string, category_group string")
    month = lambda k: dt.date(2023 + k // 12, k % 12 + 1, 5)
    rows = [(k, month(k), 1, 1, 1, "Expense", D(100 if k < 15 else 300)) for k in range(24)]
    rows += [(100 + k, month(k), 2, 1, 1, "Expense", D(70)) for k in range(24)]
    (r,) = overruns.spending_level_shifts(spark.createDataFrame(rows, ACTUAL_SCHEMA), days, categories).collect()
    assert (r.department_id, r.shift_month, r.mean_before, r.mean_after, r.share_explained) == (1, d("2024-04-01"), 100, 300, pytest.approx(1))


def test_shared_costs_add_up_to_the_pool(spark):
    row = lambda dep, group, kind, amount: (d("2024-01-01"), 2024, dep, f"D{dep}", group, 1, 1, kind, D(amount), D(0), D(0))
    rows = [row(1, "Corporate", "Expense", "100.00"), *[row(k, "Trade", "Revenue", "1") for k in (2, 3, 4)], row(5, "Trade", "Expense", "8")]
    found = attribution.department_results_after_shared_costs(spark.createDataFrame(rows, DETAIL)).orderBy("department_id").collect()
    assert [(r.department_id, r.own_result, r.shared_cost) for r in found] == [(2, D(1), D("33.33")), (3, D(1), D("33.33")), (4, D(1), D("33.34")), (5, D(-8), D(0))]


def test_estimates_of_active_pairs_are_close_for_every_period(spark, workdir):
    rng = random.Random(6)
    rows = [(i, dt.date(2023 + i % 2, rng.randrange(1, 13), 3), rng.choice([None, *range(90)]), rng.randrange(60), 1, None, D(1)) for i in range(20_000)]
    exact = {}
    for _, day, dep, cat, *_ in rows:
        for period in (f"{day:%Y-%m}", f"{day.year}-Q{(day.month + 2) // 3}", str(day.year), "all"):
            exact.setdefault(period, set()).update([(dep, cat)] if dep is not None else [])
    days = calendar(spark, "2023-01-01", "2024-12-31")
    found = {r.period: r.active_pairs for r in active_account_pairs(spark, spark.createDataFrame(rows, ACTUAL_SCHEMA), days, workdir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[p] - len(pairs)) <= max(1, 0.05 * len(pairs)) for p, pairs in exact.items())


def test_drivers_with_missing_or_negative_values_are_refused(spark):
    drivers = spark.createDataFrame([(1, D(5), D("0.1"), 2022), (2, D(5), D("-0.1"), 2022), (3, D(-1), D("0.1"), 2022), (4, None, D("0.1"), 2022)],
                                    "category_id bigint, monthly_base decimal(18,2), annual_growth decimal(6,4), base_year int")
    seasonality = spark.createDataFrame([(5, 1, D("-1"))], "category_id bigint, month_number int, factor decimal(4,2)")
    assignment = spark.createDataFrame([(None, 6, D(1), None)], "department_id bigint, category_id bigint, department_weight decimal(4,2), region_weight_override decimal(4,2)")
    refused = lambda **more: {r.category_id for r in planning.invalid_drivers(drivers, seasonality, assignment, **more).collect()}
    assert refused() == {2, 3, 4, 5, 6} and refused(shrinking=True) == {3, 4, 5, 6}


def test_a_plan_can_be_built_from_calibrated_drivers(spark):
    m = edge_ledger(spark)
    assignment = spark.createDataFrame([(1, 101, D(1), None)], "department_id bigint, category_id bigint, department_weight decimal(4,2), region_weight_override decimal(4,2)")
    calibrated = planning.calibrate_plan_drivers(m.actuals, m.calendar, m.regions, assignment)
    drivers, seasonality = planning.driver_tables(calibrated)
    assert drivers.first().annual_growth < 0 and planning.invalid_drivers(drivers, seasonality, assignment, shrinking=True).isEmpty()
    assert planning.build_annual_plan(m.calendar, drivers, seasonality, assignment, m.regions, m.categories).count() == 36 * 4
