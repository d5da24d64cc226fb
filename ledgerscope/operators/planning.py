"""Driver-based planning, what-if scenarios and daily allocation of budgets.

Planning multiplies a small set of drivers (a monthly base per category,
linear growth per year, seasonality, region and department weights) over the
months of the calendar. All driver tables are small and bounded by the chart
of accounts, the calendar and the planned department-category pairs; the
plan's size is months x pairs x regions and is produced by joins, never by
driver-side loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.money import MONEY
from ledgerscope.operators.spread import dealt_out
from ledgerscope.sources.tables import BUDGET_COLUMNS

PLAN_KEY = ["month_start_date", "department_id", "category_id", "region_id"]


class DriverError(ValueError):
    """Planning drivers with NULL or negative values."""


def invalid_drivers(drivers: DataFrame, seasonality: DataFrame, assignment: DataFrame, shrinking: bool = False) -> DataFrame:
    """Driver rows that must not enter a plan: a NULL or negative value in a used column.

    ``shrinking`` allows negative growth, as calibrated drivers of declining categories have it.
    """
    bad_driver = drivers.filter(
        F.col("category_id").isNull() | F.col("monthly_base").isNull() | (F.col("monthly_base") < 0)
        | F.col("annual_growth").isNull() | (F.lit(not shrinking) & (F.col("annual_growth") < 0)) | F.col("base_year").isNull()
    ).select(F.lit("plan_driver").alias("table_name"), F.col("category_id").alias("category_id"))
    bad_season = seasonality.filter(
        F.col("category_id").isNull() | F.col("month_number").isNull() | F.col("factor").isNull()
        | (F.col("factor") < 0)
    ).select(F.lit("plan_seasonality").alias("table_name"), "category_id")
    bad_assign = assignment.filter(
        F.col("department_id").isNull() | F.col("category_id").isNull() | F.col("department_weight").isNull()
        | (F.col("department_weight") < 0) | (F.col("region_weight_override") < 0)
    ).select(F.lit("plan_assignment").alias("table_name"), "category_id")
    return bad_driver.unionByName(bad_season).unionByName(bad_assign)


def planned_pairs(drivers: DataFrame, assignment: DataFrame, categories: DataFrame) -> DataFrame:
    """The department-category pairs that have drivers, with those drivers and the category's account type."""
    return (assignment.select("department_id", "category_id", "department_weight", "region_weight_override")
            .dropDuplicates(["department_id", "category_id"])
            .join(F.broadcast(drivers.select("category_id", "monthly_base", "annual_growth", "base_year")),
                  "category_id")
            .join(F.broadcast(categories.select("category_id", "account_type")), "category_id"))


def months_and_regions(calendar: DataFrame, regions: DataFrame) -> DataFrame:
    """Every calendar month in every region, numbered from 1; bounded by the calendar span and the region list."""
    months = (calendar.select("month_start_date").distinct()
              .select("month_start_date", F.year("month_start_date").alias("year"),
                      F.month("month_start_date").alias("month_number"))
              .withColumn("month_index", F.row_number().over(Window.orderBy("month_start_date"))))
    regions = regions.select("region_id", "region_weight", F.count("*").over(Window.partitionBy()).alias("region_count"),
                             F.row_number().over(Window.orderBy("region_id")).alias("region_index"))
    return months.crossJoin(F.broadcast(regions))


def priced_plan(pairs: DataFrame, grid: DataFrame, seasonality: DataFrame) -> DataFrame:
    """``pairs`` in every month and region of ``grid`` with their ``budget_amount``."""
    plan = pairs.crossJoin(F.broadcast(grid)).join(
        F.broadcast(seasonality.select("category_id", "month_number", "factor")), ["category_id", "month_number"],
        "left")
    # Narrow decimal factors keep the five-way product exact within 38 digits (12 decimals), so the
    # single half-up rounding to cents below is the only rounding.
    weight = F.coalesce(F.col("region_weight_override"), F.col("region_weight")).cast("decimal(4,2)")
    season = F.coalesce(F.col("factor"), F.lit(1)).cast("decimal(4,2)")
    growth = (F.lit(1) + F.col("annual_growth") * (F.col("year") - F.col("base_year"))).cast("decimal(8,4)")
    amount = (F.col("monthly_base").cast("decimal(14,2)") * weight * F.col("department_weight").cast("decimal(4,2)")
              * season * growth)
    return plan.withColumn("budget_amount", F.greatest(F.round(amount, 2), F.lit(0)).cast(MONEY))


def plan_budget(calendar: DataFrame, drivers: DataFrame, seasonality: DataFrame, assignment: DataFrame,
                regions: DataFrame, categories: DataFrame) -> DataFrame:
    """The monthly budget of every planned department-category pair in every region.

    amount = base x region weight x department weight x seasonality x
    (1 + growth x (year - base year)), rounded half up to cents, then floored
    at 0. A Corporate-style override replaces the region weight when present.
    """
    plan = priced_plan(planned_pairs(drivers, assignment, categories), months_and_regions(calendar, regions), seasonality)
    return plan.select(*PLAN_KEY, "account_type", "budget_amount")


def assign_surrogate_keys(df: DataFrame, order_by: list[str], id_col: str, start: int = 1) -> DataFrame:
    """Consecutive ids in ``order_by`` order without moving all rows into one task.

    Rows are numbered within each value of the first order column, which must not
    be NULL, and that value's offset is the running count of the earlier values,
    computed over the small table of counts.
    """
    first, rest = order_by[0], order_by[1:]
    counts = df.groupBy(first).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        first, (F.sum("_n").over(Window.orderBy(first).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    within = F.row_number().over(Window.partitionBy(first).orderBy(*rest))
    return (df.withColumn("_rn", within).join(F.broadcast(offsets), first)
            .withColumn(id_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn") + F.lit(start - 1))
                        .cast("bigint"))
            .drop("_rn", "_off"))


def plan_revenue_budget(calendar: DataFrame, drivers: DataFrame, seasonality: DataFrame, assignment: DataFrame,
                        regions: DataFrame, categories: DataFrame) -> DataFrame:
    """The revenue lines of the driver-based plan (departments without a revenue assignment get none)."""
    plan = plan_budget(calendar, drivers, seasonality, assignment, regions, categories)
    return plan.filter(F.col("account_type") == "Revenue")


def plan_expense_budget(calendar: DataFrame, drivers: DataFrame, seasonality: DataFrame, assignment: DataFrame,
                        regions: DataFrame, categories: DataFrame) -> DataFrame:
    """The expense lines of the driver-based plan, with region-weight overrides applied."""
    plan = plan_budget(calendar, drivers, seasonality, assignment, regions, categories)
    return plan.filter(F.col("account_type") == "Expense")


# Departments numbered together in one task when planned pairs get their numbers.
DEPARTMENTS_PER_BLOCK = 1000


def build_annual_plan(calendar: DataFrame, drivers: DataFrame, seasonality: DataFrame, assignment: DataFrame,
                      regions: DataFrame, categories: DataFrame) -> DataFrame:
    """The driver-based budget table with budget ids 1, 2, 3... in month, department, category, region order.

    Every pair has a row in every month and region, so an id follows from the
    numbers of its month, pair and region; only the pairs are sorted, never the plan.
    """
    blocks = planned_pairs(drivers, assignment, categories).withColumn(
        "block", F.expr(f"department_id div {DEPARTMENTS_PER_BLOCK}"))
    pairs = assign_surrogate_keys(blocks, ["block", "department_id", "category_id"], "pair_index")
    pair_count = F.broadcast(blocks.agg(F.count("*").alias("pair_count")))
    plan = priced_plan(pairs.crossJoin(pair_count), months_and_regions(calendar, regions), seasonality)
    budget_id = F.expr("((month_index - 1) * pair_count + pair_index - 1) * region_count + region_index")
    return plan.withColumn("budget_id", budget_id.cast("bigint")).select(*BUDGET_COLUMNS)


def calibrate_plan_drivers(actuals: DataFrame, calendar: DataFrame, regions: DataFrame, assignment: DataFrame) -> DataFrame:
    """Planning drivers that follow the ledger: twelve rows per assigned category.

    A least-squares line through the average month of each calendar year gives
    the base (its value in the first year, per unit of planned weight) and the
    linear growth; a month's factor is its share of all actuals, times twelve.
    Categories whose weight, base or actuals are not above 0 are left out.
    """
    years = calendar.select(F.year("date").alias("year")).distinct()
    first = F.broadcast(years.agg(F.min("year").alias("base_year")))
    spans = years.crossJoin(first).groupBy("base_year").agg(
        F.count("*").alias("n"), F.sum(F.expr("year - base_year")).alias("st"),
        F.sum(F.expr("(year - base_year) * (year - base_year)")).alias("stt"))
    days = F.broadcast(calendar.select("date").crossJoin(first))
    month_sums = ", ".join(f"COALESCE(SUM(CASE WHEN month(date) = {m} THEN actual_amount END), 0)" for m in range(1, 13))
    booked = actuals.select("date", "category_id", "actual_amount").join(days, "date").groupBy("category_id").agg(
        F.sum("actual_amount").cast("double").alias("total"),
        F.sum(F.expr("actual_amount * (year(date) - base_year)")).cast("double").alias("weighted"),
        F.expr(f"array({month_sums})").alias("by_month"))
    region_sums = F.broadcast(regions.agg(F.sum("region_weight").alias("region_weights"), F.count("*").alias("region_count")))
    weights = assignment.crossJoin(region_sums).groupBy("category_id").agg(F.sum(F.expr(
        "department_weight * COALESCE(region_weight_override * region_count, region_weights)")).cast("double").alias("weight"))
    slope = "CASE WHEN n > 1 THEN (n * weighted - st * total) / 12 / (n * stt - st * st) ELSE 0D END"
    fitted = (weights.join(booked, "category_id").crossJoin(F.broadcast(spans)).withColumn("slope", F.expr(slope))
              .withColumn("level", F.expr("(total / 12 - slope * st) / n")).filter("weight > 0 AND level > 0 AND total > 0"))
    return fitted.select("*", F.posexplode("by_month")).selectExpr(
        "category_id", "pos + 1 AS month_number", "base_year", "level / weight AS monthly_base", "slope / level AS annual_growth",
        "12 * CAST(col AS DOUBLE) / total AS factor")


def driver_tables(calibrated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Calibrated drivers as the ``plan_driver`` and ``plan_seasonality`` tables that planning reads.

    A value too large for its column becomes NULL, which planning refuses.
    """
    drivers = calibrated.filter("month_number = 1").selectExpr(
        "category_id", "TRY_CAST(monthly_base AS DECIMAL(18,2)) AS monthly_base",
        "TRY_CAST(annual_growth AS DECIMAL(6,4)) AS annual_growth", "base_year", "CAST(1 AS DECIMAL(6,4)) AS scenario_factor")
    return drivers, calibrated.selectExpr("category_id", "month_number", "TRY_CAST(factor AS DECIMAL(4,2)) AS factor")


def plan_next_year_from_actuals(calibrated: DataFrame, calendar: DataFrame, regions: DataFrame, assignment: DataFrame, categories: DataFrame) -> DataFrame:
    """The year after the calendar's last, planned from calibrated drivers and not rounded.

    Growth may be negative; amounts end at 0. Each assigned department and category has a
    row per month and region if the category has drivers.
    """
    weights = (F.broadcast(regions.select("region_id", F.col("region_weight").alias("weight"))))
    pairs = assignment.dropDuplicates(["department_id", "category_id"]).join(F.broadcast(categories.select("category_id", "account_type")), "category_id")
    planned = F.broadcast(calendar.agg((F.max("year") + 1).alias("year")))
    monthly = F.broadcast(calibrated.crossJoin(planned).selectExpr(
        "category_id", "make_date(year, month_number, 1) AS month_start_date", "monthly_base * factor * (1 + annual_growth * (year - base_year)) AS amount"))
    amount = "greatest(amount * CAST(COALESCE(region_weight_override, weight) AS DOUBLE) * CAST(department_weight AS DOUBLE), 0D)"
    return pairs.join(monthly, "category_id").crossJoin(weights).select(*PLAN_KEY, "account_type", F.expr(amount).alias("planned_amount"))


def apply_scenario(budget: DataFrame, drivers: DataFrame, floor: float = 0.35) -> DataFrame:
    """Each budget row scaled by its category's scenario factor, floored; factor 1 without a driver row."""
    f = F.broadcast(drivers.select("category_id", F.col("scenario_factor").alias("_f")))
    factor = F.greatest(F.coalesce(F.col("_f"), F.lit(1).cast("decimal(6,4)")),
                        F.lit(str(floor)).cast("decimal(6,4)"))
    return (budget.join(f, "category_id", "left")
            .withColumn("scenario_amount", F.round(F.col("budget_amount") * factor, 2).cast(MONEY))
            .select(*BUDGET_COLUMNS, "scenario_amount"))


def day_weights(calendar: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Per calendar day: cumulative weight within its month up to and before it, and the month's total.

    ``weights`` holds ``date, weight`` (non-negative integers); days without a
    row weigh 0. Without it every day weighs 1. The windows run over the
    calendar, partitioned by month, never over fact rows.
    """
    days = calendar.select("date", "month_start_date")
    if weights is None:
        w = days.withColumn("_w", F.lit(1).cast("bigint"))
    else:
        w = days.join(weights.select("date", F.col("weight").cast("bigint").alias("_w")), "date", "left").na.fill(0, ["_w"])
    month = Window.partitionBy("month_start_date")
    upto = month.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (w.withColumn("_cum", F.sum("_w").over(upto)).withColumn("_tot", F.sum("_w").over(month))
            .select("date", "month_start_date", (F.col("_cum") - F.col("_w")).alias("_prev"), "_cum", "_tot"))


def daily_shares(budget: DataFrame, calendar: DataFrame, keep: list[str],
                 weights: DataFrame | None = None) -> DataFrame:
    """One row per allocated budget row and day of its month: ``keep`` columns, ``date`` and ``cents``.

    For c cents, a day whose month has total weight W and cumulative weight
    C (P before it) gets floor(c*C/W) - floor(c*P/W), so the shares add back
    to c for positive and negative amounts alike. With c = q*W + r that is
    q*(C - P) + floor(r*C/W) - floor(r*P/W), all in whole numbers. Only rows
    dated on a calendar month start are allocated; a month whose weights sum
    to 0 cannot be and fails the job. The month-day table is bounded by the
    calendar span and is broadcast, so the expansion needs no shuffle.
    """
    starts = calendar.filter(F.col("day_of_month") == 1).select(F.col("date").alias("month_start_date"))
    month_days = F.broadcast(day_weights(calendar, weights).join(starts, "month_start_date", "left_semi"))
    # Equal weights stay far below the range of a bigint; given ones may not.
    number = "BIGINT" if weights is None else "DECIMAL(38,0)"
    return (budget.select(*keep, "month_start_date", F.expr("CAST(budget_amount * 100 AS BIGINT)").alias("_c"))
            .join(month_days, "month_start_date")
            .selectExpr("*", "CASE WHEN _tot = 0 THEN raise_error('allocation weights of a month sum to zero') "
                             "ELSE pmod(_c, _tot) END AS _r")
            .selectExpr(*keep, "date", f"(_c - _r) div _tot * (_cum - _prev) + (CAST(_r AS {number}) * _cum) div _tot "
                                       f"- (CAST(_r AS {number}) * _prev) div _tot AS cents"))


def allocate_to_days(budget: DataFrame, calendar: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Monthly budget amounts spread over the days of their month, exact to the cent.

    Shares are equal by default or proportional to ``weights`` (``date,
    weight``). Output sums per budget id and day, so an exactly repeated row
    adds twice. Repeats are counted before the expansion and ids placed
    together, so the days themselves are never shuffled.
    """
    copies = budget.groupBy("budget_id", "month_start_date", "budget_amount").agg(F.count("*").alias("copies"))
    shares = daily_shares(copies.repartition("budget_id"), calendar, ["budget_id", "copies"], weights)
    return shares.groupBy("budget_id", "date").agg(
        F.expr("CAST(SUM(CAST(cents AS DECIMAL(20,0)) * copies) / 100 AS DECIMAL(18,2))").alias("daily_amount"))


def daily_budget_vs_actual(budget: DataFrame, actuals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each day's actuals against the day's share of the monthly budget, per department, category, region, type.

    Rows sharing a budget id are copies, so each allocated row carries its own
    keys and the daily budget needs no join back to the budget table. Both
    sides are summed in one aggregate, keys holding a NULL kept one-sided. Few
    rows share a day and its keys, so rows are dealt out before they are summed:
    no task holds the sums of a whole file, nor those of all its months' days.
    """
    keys = ["date", "department_id", "category_id", "region_id", "account_type"]
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    shares = daily_shares(dealt_out(budget, "budget_id"), calendar, keys[1:])
    in_cal = dealt_out(actuals.select(*keys, "actual_amount"), *keys).join(F.broadcast(calendar.select("date")), "date", "left_semi")
    a = in_cal.selectExpr(*keys, "CAST(actual_amount AS DECIMAL(38,2)) AS a", "CAST(NULL AS BIGINT) AS c",
                          f"CASE WHEN {nulls} THEN 'actual' END AS side")
    b = shares.selectExpr(*keys, "CAST(NULL AS DECIMAL(38,2)) AS a", "cents AS c",
                          f"CASE WHEN {nulls} THEN 'budget' END AS side")
    sums = a.unionByName(b).groupBy(*keys, "side").agg(
        F.expr("CAST(COALESCE(SUM(a), 0) AS DECIMAL(38,2))").alias("daily_actual"),
        F.expr("CAST(COALESCE(SUM(CAST(c AS DECIMAL(20,0))), 0) / 100 AS DECIMAL(38,2))").alias("daily_budget"))
    return sums.selectExpr(*keys, "daily_actual", "daily_budget",
                           "CAST(daily_actual - daily_budget AS DECIMAL(38,2)) AS variance_amount")


# Reference SQL for planning, scenarios and allocation, over the model and driver tables.

BUILD_ANNUAL_PLAN_SQL = """
WITH months AS (SELECT DISTINCT month_start_date FROM dim_date),
pairs AS (SELECT DISTINCT a.department_id, a.category_id, a.department_weight, a.region_weight_override,
                 p.monthly_base, p.annual_growth, p.base_year, c.account_type
          FROM plan_assignment a JOIN plan_driver p ON a.category_id = p.category_id
          JOIN dim_category c ON a.category_id = c.category_id),
plan AS (
  SELECT m.month_start_date, x.department_id, x.category_id, r.region_id, x.account_type,
         ROUND(CAST(x.monthly_base AS DECIMAL(14,2))
               * CAST(COALESCE(x.region_weight_override, r.region_weight) AS DECIMAL(4,2))
               * CAST(x.department_weight AS DECIMAL(4,2))
               * CAST(COALESCE(s.factor, 1) AS DECIMAL(4,2))
               * CAST(1 + x.annual_growth * (year(m.month_start_date) - x.base_year) AS DECIMAL(8,4)), 2) AS amt
  FROM pairs x CROSS JOIN months m CROSS JOIN dim_region r
  LEFT JOIN plan_seasonality s ON s.category_id = x.category_id AND s.month_number = month(m.month_start_date))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY month_start_date, department_id, category_id, region_id) AS BIGINT)
         AS budget_id,
       month_start_date, department_id, category_id, region_id, account_type,
       CAST(GREATEST(amt, 0) AS DECIMAL(18,2)) AS budget_amount
FROM plan
"""

APPLY_SCENARIO_SQL = """
SELECT b.budget_id, b.month_start_date, b.department_id, b.category_id, b.region_id, b.account_type, b.budget_amount,
       CAST(ROUND(b.budget_amount * GREATEST(COALESCE(p.scenario_factor, 1), 0.35), 2) AS DECIMAL(18,2))
         AS scenario_amount
FROM fact_budget b LEFT JOIN plan_driver p ON b.category_id = p.category_id
"""

ALLOCATE_TO_DAYS_SQL = """
WITH r AS (SELECT b.budget_id, b.month_start_date, CAST(b.budget_amount * 100 AS DOUBLE) AS c
           FROM fact_budget b JOIN dim_date d ON d.date = b.month_start_date AND d.day_of_month = 1),
days AS (SELECT date, month_start_date, day_of_month AS i,
                COUNT(*) OVER (PARTITION BY month_start_date) AS n FROM dim_date)
SELECT r.budget_id, days.date,
       CAST(SUM(floor(r.c * days.i / days.n) - floor(r.c * (days.i - 1) / days.n)) / 100 AS DECIMAL(18,2))
         AS daily_amount
FROM r JOIN days ON days.month_start_date = r.month_start_date
GROUP BY r.budget_id, days.date
"""

DAILY_BUDGET_VS_ACTUAL_SQL = f"""
WITH alloc AS ({ALLOCATE_TO_DAYS_SQL}),
lines AS (SELECT DISTINCT budget_id, department_id, category_id, region_id, account_type FROM fact_budget),
b AS (SELECT a.date, l.department_id, l.category_id, l.region_id, l.account_type, SUM(a.daily_amount) AS v
      FROM alloc a JOIN lines l ON a.budget_id = l.budget_id GROUP BY ALL),
x AS (SELECT f.date, f.department_id, f.category_id, f.region_id, f.account_type, SUM(f.actual_amount) AS v
      FROM fact_actuals f WHERE f.date IN (SELECT date FROM dim_date) GROUP BY ALL)
SELECT COALESCE(x.date, b.date) AS date, COALESCE(x.department_id, b.department_id) AS department_id,
       COALESCE(x.category_id, b.category_id) AS category_id, COALESCE(x.region_id, b.region_id) AS region_id,
       COALESCE(x.account_type, b.account_type) AS account_type,
       CAST(COALESCE(x.v, 0) AS DECIMAL(38,2)) AS daily_actual, CAST(COALESCE(b.v, 0) AS DECIMAL(38,2)) AS daily_budget,
       CAST(COALESCE(x.v, 0) - COALESCE(b.v, 0) AS DECIMAL(38,2)) AS variance_amount
FROM x FULL OUTER JOIN b ON x.date = b.date AND x.department_id = b.department_id
  AND x.category_id = b.category_id AND x.region_id = b.region_id AND x.account_type = b.account_type
"""


def planned_budget_sql(account_type: str) -> str:
    """The planned rows of one account type, without ids."""
    return f"SELECT * EXCLUDE (budget_id) FROM ({BUILD_ANNUAL_PLAN_SQL}) p WHERE account_type = '{account_type}'"


CALIBRATE_PLAN_DRIVERS_SQL = """
WITH years AS (SELECT DISTINCT year(date) AS y FROM dim_date),
x AS (SELECT f.category_id, f.date, f.actual_amount FROM fact_actuals f WHERE f.date IN (SELECT date FROM dim_date)),
w AS (SELECT a.category_id, CAST(SUM(a.department_weight * COALESCE(a.region_weight_override, r.region_weight)) AS DOUBLE) AS w
      FROM plan_assignment a CROSS JOIN dim_region r GROUP BY ALL),
v AS (SELECT w.category_id, w.w, y - (SELECT MIN(y) FROM years) AS t,
             CAST(COALESCE((SELECT SUM(actual_amount) FROM x WHERE x.category_id = w.category_id AND year(x.date) = y), 0) AS DOUBLE) / 12 AS v
      FROM w CROSS JOIN years),
line AS (SELECT category_id, w, COALESCE(regr_slope(v, t), 0) AS b, AVG(v) - COALESCE(regr_slope(v, t), 0) * AVG(t) AS a, SUM(v) * 12 AS total
         FROM v GROUP BY ALL)
SELECT l.category_id, CAST(m AS INTEGER), CAST((SELECT MIN(y) FROM years) AS INTEGER), a / w, b / a,
       12 * CAST(COALESCE((SELECT SUM(actual_amount) FROM x WHERE x.category_id = l.category_id AND month(x.date) = m), 0) AS DOUBLE) / total
FROM line l CROSS JOIN range(1, 13) months(m) WHERE w > 0 AND a > 0 AND total > 0
"""

PLAN_NEXT_YEAR_SQL = f"""
WITH k(category_id, m, base_year, base, growth, factor) AS ({CALIBRATE_PLAN_DRIVERS_SQL}), y AS (SELECT MAX(year) + 1 AS y FROM dim_date)
SELECT make_date(y, k.m, 1), a.department_id, a.category_id, r.region_id, c.account_type,
       greatest(0, k.base * CAST(COALESCE(a.region_weight_override, r.region_weight) AS DOUBLE) * CAST(a.department_weight AS DOUBLE) * k.factor * (1 + k.growth * (y - k.base_year)))
FROM (SELECT DISTINCT ON (department_id, category_id) * FROM plan_assignment) a JOIN k USING (category_id) JOIN dim_category c USING (category_id) CROSS JOIN dim_region r CROSS JOIN y
"""
