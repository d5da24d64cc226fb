"""Overruns over time and in combination, and lasting changes in spending."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.money import EXPENSE, TOTAL, total
from ledgerscope.sources.workspace import checkpointed


def longest_overrun_streaks(detail: DataFrame) -> DataFrame:
    """Per department name, the longest run of consecutive months over its expense budget; of equal ones, the latest.

    A month without rows ends a run. The windows see a department's months only.
    """
    months = detail.filter(F.col("account_type") == EXPENSE).groupBy("department_name", "month_start_date").agg(
        total("total_actual").alias("a"), total("total_budget").alias("b")).filter("a > b")
    # Within a run, the month's number and the row's number rise together.
    number = F.expr("year(month_start_date) * 12 + month(month_start_date)")
    run = number - F.row_number().over(Window.partitionBy("department_name").orderBy("month_start_date"))
    runs = months.withColumn("run", run).groupBy("department_name", "run").agg(
        F.min("month_start_date").alias("first_month"), F.max("month_start_date").alias("last_month"), F.count("*").cast("int").alias("months"),
        F.sum(F.col("a") - F.col("b")).cast(TOTAL).alias("overrun_amount"))
    longest = F.max_by(F.struct("first_month", "last_month", "months", "overrun_amount"), F.struct("months", "last_month"))
    return runs.groupBy("department_name").agg(longest.alias("r")).select("department_name", "r.*")


def overruns_occurring_together(detail: DataFrame, least_support: float = 0.01) -> DataFrame:
    """Sets of expense categories that are over budget together in at least ``least_support`` of all cases.

    A case is a department and month with a category over budget. ``lift`` compares a
    set's share of the cases with the product of its categories' own shares.
    """
    over = detail.filter(F.col("account_type") == EXPENSE).groupBy("department_id", "month_start_date", "category_id").agg(
        total("total_actual").alias("a"), total("total_budget").alias("b")).filter("a > b")
    cases = checkpointed(over.groupBy("department_id", "month_start_date").agg(F.collect_set("category_id").alias("items")))
    count = cases.count()
    found = FPGrowth(itemsCol="items", minSupport=least_support).fit(cases).freqItemsets
    single = F.broadcast(found.filter("size(items) = 1").select(F.col("items")[0].alias("item"), (F.col("freq") / count).alias("share")))
    sets = found.filter("size(items) > 1").select(F.sort_array("items").alias("items"), "freq")
    expected = sets.select("items", "freq", F.explode("items").alias("item")).join(single, "item").groupBy("items", "freq").agg(F.product("share").alias("expected"))
    support = F.col("freq") / F.lit(count)
    return expected.select(F.array_join(F.col("items").cast("array<string>"), ",").alias("category_ids"), F.size("items").alias("set_size"),
                           F.col("freq").alias("cases_together"), support.alias("support"), (support / F.col("expected")).alias("lift"))


def spending_level_shifts(actuals: DataFrame, calendar: DataFrame, categories: DataFrame, least_months: int = 6, least_share: float = 0.5) -> DataFrame:
    """Series of monthly spending that moved to a new level, the month it did, and the mean on either side.

    A series is a department and expense category over all months of the calendar. It is
    split where that explains most of its squared deviations from the mean, with
    ``least_months`` on either side; it counts if that share is at least ``least_share``.
    With n months, n1 before and n2 after, and their sums S1 and S2, the share is
    (n2 S1 - n1 S2)^2 / (n1 n2 (n sum(y^2) - sum(y)^2)): exact in whole cents up to the division.
    """
    expenses = F.broadcast(categories.filter(F.col("account_type") == EXPENSE).select("category_id"))
    days = F.broadcast(calendar.select("date", "month_start_date"))
    booked = actuals.filter("department_id IS NOT NULL").join(expenses, "category_id", "left_semi").join(days, "date").groupBy(
        "department_id", "category_id", "month_start_date").agg(F.expr("CAST(SUM(actual_amount) * 100 AS DECIMAL(18,0))").alias("y"))
    series = ["department_id", "category_id"]
    all_months = booked.select(*series).distinct().crossJoin(F.broadcast(calendar.select("month_start_date").distinct()))
    filled = all_months.join(booked, [*series, "month_start_date"], "left").na.fill(0, ["y"])
    before = Window.partitionBy(*series).orderBy("month_start_date").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*series)
    splits = filled.select(*series, "month_start_date", F.count("*").over(before).alias("n1"), F.sum("y").over(before).alias("s1"),
                           F.count("*").over(whole).alias("n"), F.sum("y").over(whole).alias("s"), F.sum(F.expr("CAST(y * y AS DECIMAL(36,0))")).over(whole).alias("ss"))
    splits = splits.withColumn("n2", F.expr("n - n1")).filter(f"n1 >= {least_months} AND n2 >= {least_months}").withColumn("s2", F.expr("s - s1"))
    gap = "CAST(n2 * s1 - n1 * s2 AS DOUBLE)"
    spread = "CAST(n * ss - CAST(s AS DECIMAL(19,0)) * CAST(s AS DECIMAL(19,0)) AS DOUBLE)"
    shares = splits.withColumn("spread", F.expr(spread)).filter("spread > 0").withColumn("share_explained", F.expr(f"{gap} * {gap} / (n1 * n2) / spread"))
    found = shares.select(*series, "share_explained", F.struct(
        F.col("month_start_date").alias("shift_month"), F.expr("CAST(s1 AS DOUBLE) / n1 / 100").alias("mean_before"),
        F.expr("CAST(s2 AS DOUBLE) / n2 / 100").alias("mean_after"), "share_explained").alias("split"))
    # Of equal shares the earliest month wins.
    best = F.max_by("split", F.struct("share_explained", (-F.unix_date("split.shift_month")).alias("early")))
    return found.groupBy(*series).agg(best.alias("b")).select(*series, "b.*").filter(F.col("share_explained") >= least_share)


# Reference SQL over a relation ``detail``, and over the tables.
LONGEST_OVERRUN_STREAKS_BODY = """
, m AS (SELECT department_name, month_start_date AS month, SUM(total_actual) - SUM(total_budget) AS over_by FROM detail
        WHERE account_type = 'Expense' GROUP BY ALL HAVING SUM(total_actual) > SUM(total_budget)),
r AS (SELECT a.department_name, a.month AS first_month, b.month AS last_month, datediff('month', a.month, b.month) + 1 AS months
      FROM m a JOIN m b ON a.department_name = b.department_name AND b.month >= a.month
      WHERE (SELECT COUNT(*) FROM m x WHERE x.department_name = a.department_name AND x.month BETWEEN a.month AND b.month)
            = datediff('month', a.month, b.month) + 1)
SELECT department_name, first_month, last_month, months,
       (SELECT SUM(over_by) FROM m WHERE m.department_name = r.department_name AND m.month BETWEEN first_month AND last_month)
FROM r QUALIFY ROW_NUMBER() OVER (PARTITION BY department_name ORDER BY months DESC, last_month DESC) = 1
"""

SPENDING_LEVEL_SHIFTS_SQL = """
WITH b AS (SELECT f.department_id, f.category_id, d.month_start_date AS m, SUM(f.actual_amount) AS y FROM fact_actuals f
           JOIN dim_date d ON f.date = d.date JOIN dim_category c ON f.category_id = c.category_id AND c.account_type = 'Expense'
           WHERE f.department_id IS NOT NULL GROUP BY ALL),
f AS (SELECT s.department_id, s.category_id, d.m, CAST(COALESCE(b.y, 0) AS DOUBLE) AS y
      FROM (SELECT DISTINCT department_id, category_id FROM b) s CROSS JOIN (SELECT DISTINCT month_start_date AS m FROM dim_date) d
      LEFT JOIN b ON b.department_id = s.department_id AND b.category_id = s.category_id AND b.m = d.m),
w AS (SELECT department_id, category_id, m, COUNT(*) OVER p AS n1, AVG(y) OVER p AS mean1, VAR_POP(y) OVER p AS v1,
             COUNT(*) OVER q AS n2, AVG(y) OVER q AS mean2, VAR_POP(y) OVER q AS v2, COUNT(*) OVER a * VAR_POP(y) OVER a AS ss
      FROM f WINDOW p AS (PARTITION BY department_id, category_id ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    q AS (PARTITION BY department_id, category_id ORDER BY m ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
                    a AS (PARTITION BY department_id, category_id))
SELECT department_id, category_id, m, mean1, mean2, 1 - (n1 * v1 + n2 * v2) / ss FROM w WHERE n1 >= 6 AND n2 >= 6 AND ss > 1e-6
QUALIFY ROW_NUMBER() OVER (PARTITION BY department_id, category_id ORDER BY n1 * v1 + n2 * v2, m) = 1 AND 1 - (n1 * v1 + n2 * v2) / ss >= 0.5
"""
