"""What a result is made of: the cells behind it, the kinds of change in it, and costs that others bear."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.money import EXPENSE, REVENUE, TOTAL, sum_where
from ledgerscope.operators.reconcile import KEY
from ledgerscope.sources.workspace import checkpointed

SHARING_GROUP = "Corporate"


def cells_behind_most_variance(detail: DataFrame, percent: int = 80) -> DataFrame:
    """The fewest cells that make up ``percent`` of all unfavorable variance, largest first.

    Cells are placed in narrow bands of size. Running sums over the bands, a few thousand at
    most, tell which bands are needed and where each begins; only those are sorted, band by band.
    """
    cells = detail.filter("impact < 0").select(*KEY, (-F.col("impact")).cast(TOTAL).alias("unfavorable_amount"))
    cells = checkpointed(cells.withColumn("band", F.floor(F.log2(F.col("unfavorable_amount").cast("double")) * 128)))
    larger = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = cells.groupBy("band").agg(F.count("*").alias("n"), F.sum("unfavorable_amount").cast(TOTAL).alias("amount"))
    bands = bands.select("band", F.coalesce(F.sum("n").over(larger), F.lit(0)).alias("cells_before"), F.coalesce(F.sum("amount").over(larger).cast(TOTAL), F.lit(0).cast(TOTAL)).alias("amount_before"),
                         F.sum("amount").over(Window.partitionBy()).cast(TOTAL).alias("total")).filter(f"amount_before * 100 < total * {percent}")
    order = Window.partitionBy("band").orderBy(F.desc("unfavorable_amount"), *KEY)
    placed = cells.join(F.broadcast(bands), "band").withColumn("position", F.row_number().over(order) + F.col("cells_before"))
    summed = placed.withColumn("reached", (F.sum("unfavorable_amount").over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("amount_before")).cast(TOTAL))
    return summed.filter(f"(reached - unfavorable_amount) * 100 < total * {percent}").select(
        F.col("position").cast("bigint").alias("position"), *KEY, "unfavorable_amount", (F.col("reached").cast("double") / F.col("total").cast("double")).alias("cumulative_share"))


def _cents(number: str, divisor: str) -> str:
    """A quotient of whole numbers as money, rounded half away from zero."""
    return f"CAST(sign({number}) * ((abs({number}) * 2 + {divisor}) div (2 * {divisor})) AS DECIMAL(38,0)) / 100"


def volume_price_mix_effects(actuals: DataFrame, categories: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """Each category's change between two years, split into three effects that add up to it exactly.

    More transactions of the old average size are volume; larger transactions within a
    department and region that booked in both years are price; what remains is a shift between those.
    """
    def of(year: int, value: str):
        return F.expr(f"COALESCE(SUM(CASE WHEN year(date) = {year} THEN {value} END), 0)")

    whole = "CAST(actual_amount * 100 AS DECIMAL(20,0))"
    lines = actuals.filter(f"date >= '{before}-01-01' AND date < '{before + 1}-01-01' OR date >= '{after}-01-01' AND date < '{after + 1}-01-01'").groupBy(
        "category_id", "department_id", "region_id").agg(of(before, "1").alias("n0"), of(after, "1").alias("n1"), of(before, whole).alias("a0"), of(after, whole).alias("a1"))
    narrow = lines.select("category_id", *[F.col(c).cast("decimal(12,0)").alias(c) for c in ("n0", "n1")], *[F.col(c).cast("decimal(20,0)").alias(c) for c in ("a0", "a1")])
    price = F.expr(f"CASE WHEN n0 > 0 AND n1 > 0 THEN {_cents('(a1 * n0 - n1 * a0)', 'n0')} END")
    sums = narrow.withColumn("price", price).groupBy("category_id").agg(
        *[F.sum(c).cast("decimal(12,0)").alias(c) for c in ("n0", "n1")], *[F.sum(c).cast("decimal(20,0)").alias(c) for c in ("a0", "a1")],
        F.coalesce(F.sum("price"), F.lit(0)).cast(TOTAL).alias("price_effect"))
    money = lambda text: F.expr(f"CAST({text} AS DECIMAL(38,2))")
    effects = sums.join(F.broadcast(categories.select("category_id", "category_name")), "category_id").select(
        "category_id", "category_name", money("a0 / 100").alias("amount_before"), money("a1 / 100").alias("amount_after"), money("(a1 - a0) / 100").alias("change_amount"),
        money(f"CASE WHEN n0 = 0 THEN (a1 - a0) / 100 ELSE {_cents('((n1 - n0) * a0)', 'n0')} END").alias("volume_effect"), "price_effect")
    return effects.withColumn("mix_effect", money("change_amount - volume_effect - price_effect"))


def department_results_after_shared_costs(detail: DataFrame) -> DataFrame:
    """Each department's yearly result less its share of the cost centres' expenses, in proportion to revenue.

    Shares are differences of running totals rounded down, so that they add up to the
    pool to the cent. Departments without revenue bear nothing.
    """
    sums = detail.groupBy("year", "department_id", "department_name", "department_group").agg(
        sum_where(F.col("account_type") == REVENUE, "total_actual").alias("revenue"), sum_where(F.col("account_type") == EXPENSE, "total_actual").alias("expense"))
    sums = checkpointed(sums)
    shared = F.col("department_group") == SHARING_GROUP
    pool = F.broadcast(sums.groupBy("year").agg(sum_where(shared, "expense").alias("pool")))
    bears = sums.filter(~shared | F.col("department_group").isNull()).withColumn("r", F.expr("CAST(greatest(revenue, 0) * 100 AS DECIMAL(18,0))"))
    year, upto = Window.partitionBy("year"), Window.partitionBy("year").orderBy("department_id")
    running = bears.join(pool, "year").select(
        "*", F.expr("CAST(pool * 100 AS DECIMAL(18,0))").alias("p"), F.sum("r").over(upto).cast("decimal(19,0)").alias("upto"), F.sum("r").over(year).cast("decimal(19,0)").alias("all"))
    floor = lambda part: f"((p * ({part}) - pmod(p * ({part}), all)) div all)"
    cost = F.expr(f"CASE WHEN r > 0 THEN CAST(({floor('upto')} - {floor('CAST(upto - r AS DECIMAL(19,0))')}) / CAST(100 AS DECIMAL(3,0)) AS DECIMAL(38,2)) ELSE CAST(0 AS DECIMAL(38,2)) END")
    return running.select("year", "department_id", "department_name", (F.col("revenue") - F.col("expense")).cast(TOTAL).alias("own_result"), cost.alias("shared_cost")).withColumn(
        "result_after_shared_costs", (F.col("own_result") - F.col("shared_cost")).cast(TOTAL))


# Reference SQL over a relation ``detail``, and over the tables.
CELLS_BEHIND_MOST_VARIANCE_BODY = """
, c AS (SELECT month_start_date, department_id, category_id, region_id, account_type, -impact AS u FROM detail WHERE impact < 0),
s AS (SELECT *, ROW_NUMBER() OVER w AS position, SUM(u) OVER w AS reached, SUM(u) OVER () AS total FROM c
      WINDOW w AS (ORDER BY u DESC, month_start_date, department_id, category_id, region_id, account_type ROWS UNBOUNDED PRECEDING))
SELECT position, month_start_date, department_id, category_id, region_id, account_type, u, CAST(reached AS DOUBLE) / CAST(total AS DOUBLE)
FROM s WHERE (reached - u) * 10 < total * 8
"""

VOLUME_PRICE_MIX_EFFECTS_SQL = """
WITH l AS (SELECT category_id, department_id, region_id, COUNT(*) FILTER (year(date) = 2024) AS n0, COUNT(*) FILTER (year(date) = 2025) AS n1,
                  COALESCE(SUM(actual_amount) FILTER (year(date) = 2024), 0) AS a0, COALESCE(SUM(actual_amount) FILTER (year(date) = 2025), 0) AS a1
           FROM fact_actuals WHERE year(date) IN (2024, 2025) GROUP BY ALL),
s AS (SELECT category_id, SUM(n0) AS n0, SUM(n1) AS n1, SUM(a0) AS a0, SUM(a1) AS a1,
             COALESCE(SUM(ROUND(CAST(a1 - CAST(n1 * a0 AS DOUBLE) / nullif(n0, 0) AS DECIMAL(30,6)), 2)) FILTER (n0 > 0 AND n1 > 0), 0) AS price FROM l GROUP BY ALL),
v AS (SELECT *, CASE WHEN n0 = 0 THEN a1 - a0 ELSE ROUND(CAST(CAST((n1 - n0) * a0 AS DOUBLE) / nullif(n0, 0) AS DECIMAL(30,6)), 2) END AS volume FROM s)
SELECT category_id, category_name, a0, a1, a1 - a0, volume, price, a1 - a0 - volume - price FROM v JOIN dim_category USING (category_id)
"""

DEPARTMENT_RESULTS_AFTER_SHARED_COSTS_BODY = """
, s AS (SELECT year, department_id, department_name, department_group = 'Corporate' AS shared,
               COALESCE(SUM(total_actual) FILTER (account_type = 'Revenue'), 0) AS revenue, COALESCE(SUM(total_actual) FILTER (account_type = 'Expense'), 0) AS expense
        FROM detail GROUP BY ALL),
p AS (SELECT year, CAST(COALESCE(SUM(expense) FILTER (shared), 0) * 100 AS HUGEINT) AS pool FROM s GROUP BY ALL),
r AS (SELECT s.*, pool, CAST(greatest(revenue, 0) * 100 AS HUGEINT) AS r FROM s JOIN p USING (year) WHERE NOT shared),
t AS (SELECT *, CAST(SUM(r) OVER (PARTITION BY year ORDER BY department_id) AS HUGEINT) AS upto, CAST(SUM(r) OVER (PARTITION BY year) AS HUGEINT) AS total FROM r),
c AS (SELECT *, CASE WHEN r > 0 THEN ((pool * upto - ((pool * upto) % total + total) % total) // total
                                      - (pool * (upto - r) - ((pool * (upto - r)) % total + total) % total) // total) ELSE 0 END AS cents FROM t),
m AS (SELECT *, CAST(CAST(cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(38,2)) AS cost FROM c)
SELECT year, department_id, department_name, revenue - expense, cost, revenue - expense - cost FROM m
"""
