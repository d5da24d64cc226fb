"""Laws the results must satisfy on real tables, checked against brute force where exact."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerscope import jobs
from ledgerscope.operators import distribution, measures, planning, sampling
from tests.conftest import data_root
from tests.ledger_fixture import calendar


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_allocation_adds_back_to_the_cent(spark, folder):
    budget = spark.read.parquet(os.path.join(folder, "fact_budget.parquet"))
    cal = spark.read.parquet(os.path.join(folder, "dim_date.parquet"))
    days = planning.allocate_to_days(budget, cal).groupBy("budget_id").agg(F.sum("daily_amount").alias("s"))
    starts = cal.filter(F.col("day_of_month") == 1).select(F.col("date").alias("month_start_date"))
    source = (budget.join(starts, "month_start_date", "left_semi").groupBy("budget_id")
              .agg(F.sum("budget_amount").alias("b")))
    diff = days.join(source, "budget_id", "full").filter(~F.col("s").eqNullSafe(F.col("b")))
    assert diff.count() == 0


@settings(max_examples=15, deadline=None)
@given(cents=st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=6))
def test_allocation_shares_are_exact_for_any_amount(spark, cents):
    rows = [(i, "2024-02-01", Decimal(c) / 100) for i, c in enumerate(cents)]
    budget = spark.createDataFrame(rows, "budget_id bigint, month_start_date string, budget_amount decimal(18,2)") \
        .withColumn("month_start_date", F.col("month_start_date").cast("date"))
    got = {r.budget_id: r for r in planning.allocate_to_days(budget, calendar(spark, "2024-02-01", "2024-02-29"))
           .groupBy("budget_id").agg(F.sum("daily_amount").alias("s"), F.count(F.lit(1)).alias("n"),
                                     (F.max("daily_amount") - F.min("daily_amount")).alias("spread")).collect()}
    for i, c in enumerate(cents):
        assert got[i].s == Decimal(c) / 100 and got[i].n == 29 and got[i].spread <= Decimal("0.01")


def test_sample_does_not_depend_on_partitioning(spark, folder):
    actuals = spark.read.parquet(os.path.join(folder, "fact_actuals.parquet"))
    one = sampling.sample_exact(actuals.repartition(1), 15, "actual_id", 42).collect()
    many = sampling.sample_exact(actuals.repartition(7, "category_id"), 15, "actual_id", 42).collect()
    assert one == many and [r.sample_rank for r in one] == list(range(1, 16))


def test_sample_takes_the_exact_path_when_copies_crowd_the_head(spark):
    # Every id stored 10 times, so the first top-k pass holds too few distinct ids.
    ids = spark.range(50).select(F.col("id").alias("actual_id")).crossJoin(spark.range(10)).drop("id")
    got = sampling.sample_exact(ids, 20, "actual_id", 7).collect()
    assert len(got) == 20 and len({r.actual_id for r in got}) == 20


def test_quantiles_are_amounts_near_their_rank(spark, folder):
    actuals = spark.read.parquet(os.path.join(folder, "fact_actuals.parquet"))
    got = distribution.approx_transaction_amount_quantiles(actuals).collect()
    amounts = defaultdict(list)
    for r in actuals.select("category_id", "actual_amount").collect():
        amounts[r.category_id].append(r.actual_amount)
    for r in got:
        values = sorted(amounts[r.category_id])
        n = len(values)
        assert r.row_count == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo, hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(lo <= p <= hi for p in positions), (r.category_id, q, v)


def test_year_to_date_ends_at_the_annual_sum(spark, folder):
    ytd = jobs.ytd_budget_vs_actual(spark, folder)
    summary = jobs.monthly_summary(spark, folder)
    last = ytd.groupBy("year", "account_type").agg(F.max_by("actual_ytd", "month_start_date").alias("y"))
    annual = summary.groupBy("year", "account_type").agg(F.sum("total_actual").alias("a"))
    cond = (last.year == annual.year) & last.account_type.eqNullSafe(annual.account_type)
    diff = last.join(annual, cond, "full").filter(~F.col("y").eqNullSafe(F.col("a")))
    assert diff.count() == 0


def test_drilldown_subtotals_equal_their_children(spark, folder):
    d = jobs.variance_drilldown(spark, folder)
    level = {lv: d.filter(F.col("level") == lv) for lv in range(4)}
    keys = ["department_group", "department_name", "category_name"]
    for lv in (1, 2, 3):
        parent = level[lv - 1]
        children = level[lv].groupBy(*keys[:lv - 1]).agg(F.sum("net_variance").alias("c")) if lv > 1 else \
            level[lv].agg(F.sum("net_variance").alias("c"))
        joined = parent.join(children, keys[:lv - 1]) if lv > 1 else parent.crossJoin(children)
        assert joined.filter(F.col("net_variance") != F.col("c")).count() == 0


def test_net_variance_matches_monthly_pnl(spark, folder):
    kpi = jobs.financial_kpis(spark, folder).first()
    assert kpi.net_variance == kpi.revenue_variance + kpi.expense_variance
    detail = measures.variance_detail(jobs.monthly_budget_vs_actual(spark, folder),
                                      *[spark.read.parquet(os.path.join(folder, f"{n}.parquet"))
                                        for n in ["dim_date", "dim_department", "dim_category", "dim_region"]])
    assert detail.agg(F.sum("impact")).first()[0] == kpi.net_variance


def test_unfavorable_total_bounds(spark, folder):
    total = jobs.unfavorable_variance_total(spark, folder).first()[0]
    net = jobs.financial_kpis(spark, folder).first().net_variance
    assert total <= 0 and (net >= 0 or total <= net)


def test_built_calendar_equals_the_stored_calendar(spark, folder):
    built = jobs.build_calendar(spark, folder)
    stored = spark.read.parquet(os.path.join(folder, "dim_date.parquet"))
    lo, hi = stored.agg(F.min("date"), F.max("date")).first()
    window = built.filter(F.col("date").between(lo, hi))
    assert window.exceptAll(stored).count() == 0 and stored.exceptAll(window).count() == 0
    span = built.agg(F.min("date"), F.max("date")).first()
    budget = spark.read.parquet(os.path.join(folder, "fact_budget.parquet")).agg(
        F.min("month_start_date"), F.max("month_start_date")).first()
    assert (span[0].year, span[0].month, span[0].day) == (budget[0].year, 1, 1)
    assert (span[1].year, span[1].month, span[1].day) == (budget[1].year, 12, 31)


def test_ranking_shares_ranks_on_ties(spark):
    from ledgerscope.operators.measures import _ranked_by_size

    net = spark.createDataFrame([("a", Decimal("5")), ("b", Decimal("-5")), ("c", Decimal("3")),
                                 ("d", Decimal("-3")), ("e", Decimal("1"))],
                                "category_name string, net_variance decimal(38,2)")
    two = {r.category_name: r.variance_rank for r in _ranked_by_size(net, "category_name", 2).collect()}
    three = {r.category_name: r.variance_rank for r in _ranked_by_size(net, "category_name", 3).collect()}
    assert two == {"a": 1, "b": 1}
    assert three == {"a": 1, "b": 1, "c": 3, "d": 3}


def test_weighted_allocation_matches_brute_force(spark):
    cal = calendar(spark, "2024-03-01", "2024-03-31")
    # Weekdays weigh 2, Saturdays 1, Sundays nothing.
    weights = cal.select("date", F.when(F.col("day_name") == "Sunday", 0)
                         .when(F.col("day_name") == "Saturday", 1).otherwise(2).alias("weight"))
    budget = spark.createDataFrame([(1, "2024-03-01", Decimal("1000.01")), (2, "2024-03-01", Decimal("-77.77"))],
                                   "budget_id bigint, month_start_date string, budget_amount decimal(18,2)") \
        .withColumn("month_start_date", F.col("month_start_date").cast("date"))
    got = {(r.budget_id, r.date): r.daily_amount for r in planning.allocate_to_days(budget, cal, weights).collect()}
    w = [(r.date, r.weight) for r in weights.orderBy("date").collect()]
    total = sum(x for _, x in w)
    for bid, amount in [(1, Decimal("1000.01")), (2, Decimal("-77.77"))]:
        c, cum = int(amount * 100), 0
        for day, x in w:
            share = (c * (cum + x)) // total - (c * cum) // total
            cum += x
            assert got[(bid, day)] == Decimal(share) / 100
        assert sum(v for (b, _), v in got.items() if b == bid) == amount
