"""Postings that belong together: suspected duplicates, and refunds with what they cancel.

Postings are compared within an *account line*: department, category, region and
amount, NULL being one value. A line may hold a large part of the ledger, so steps
that put its postings in order take a day or a period of it, or sums per day, never
all its postings at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.spread import dealt_out

ACCOUNT = ["department_id", "category_id", "region_id"]
LINE = [*ACCOUNT, "size"]


def same(a: str, b: str, columns: list[str]) -> Column:
    """Whether rows of the aliased tables ``a`` and ``b`` have the same values in ``columns``, NULL being one value."""
    condition = F.lit(True)
    for c in columns:
        condition &= F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return condition


def same_line(a: str, b: str, more: list[str] = ()) -> Column:
    """Whether rows of the aliased tables ``a`` and ``b`` have the same account line and the same other columns."""
    return same(a, b, [*LINE, *more])


def stored_once(actuals: DataFrame) -> DataFrame:
    """Transactions other than 0, one row for each id.

    Ids seldom repeat, so rows are dealt out by id before copies are looked for: a task
    that did so in its part of a file would keep nearly all of it in memory.
    """
    return dealt_out(actuals.filter("actual_amount != 0"), "actual_id").dropDuplicates(["actual_id"])


def maybe_close(actuals: DataFrame, days: int) -> DataFrame:
    """Every transaction with another of its line within ``days`` days, and a few more; amounts of 0 are left out.

    Stored copies count as others here. A line is looked at in periods, so that tasks share
    a large one. Transactions near an end of their period are kept unseen, as are those
    without a date. A period is 15 times as long as its two ends, so these are few.
    """
    length = 30 * max(days, 1)
    day = F.unix_date("date")
    period = Window.partitionBy(*ACCOUNT, "actual_amount", F.floor(day / length)).orderBy("date")
    gap = F.least(F.date_diff("date", F.lag("date").over(period)), F.date_diff(F.lead("date").over(period), "date"))
    at_an_end = ~F.pmod(day, F.lit(length)).between(days, length - 1 - days)
    amounts = actuals.filter("actual_amount != 0").select("actual_id", "date", *ACCOUNT, "actual_amount")
    return amounts.withColumn("gap", gap).filter(F.col("date").isNull() | at_an_end | (F.col("gap") <= days)).drop("gap")


def suspected_double_postings(actuals: DataFrame, days: int = 3) -> DataFrame:
    """Transactions of one line and amount that follow each other within ``days`` days, under different ids.

    A group goes on as long as its neighbours are that close. Stored copies of an id count
    once, amounts of 0 not at all. ``group_id`` is the group's lowest id.
    """
    # Few transactions have a close neighbour. The others are left out first, as all later steps deal rows out again.
    rows = stored_once(maybe_close(actuals, days)).withColumn("size", F.col("actual_amount"))
    per_day = rows.groupBy(*LINE, "date").agg(F.count("*").alias("n"), F.min("actual_id").alias("lowest"))
    line = Window.partitionBy(*LINE).orderBy("date")
    begins = F.coalesce(F.date_diff("date", F.lag("date").over(line)) > days, F.lit(True)).cast("int")
    numbered = per_day.withColumn("begins", begins).withColumn("part", F.sum("begins").over(line))
    part = Window.partitionBy(*LINE, "part")
    groups = numbered.select(*LINE, "date", F.min("lowest").over(part).alias("group_id"), F.sum("n").over(part).alias("group_size")).filter("group_size > 1")
    return rows.alias("r").join(groups.alias("g"), same_line("r", "g", ["date"])).select(
        "r.actual_id", "r.date", "r.department_id", "r.category_id", "r.region_id", "r.actual_amount", "g.group_id", "g.group_size")


def match_refunds(actuals: DataFrame) -> DataFrame:
    """Each refund with the posting it cancels: the earliest one before it of the same line and size that no refund took.

    Postings wait in a queue, from which refunds take the first. So the refund that is the
    n-th to find one takes the n-th posting. How many refunds found none is the largest
    lead that refunds ever had over postings; it is carried from day to day.
    """
    # Most lines have no refund. They are left out first, as all later steps deal rows out again.
    amounts = actuals.filter("actual_amount != 0").select("actual_id", "date", *ACCOUNT, "actual_amount")
    refunded = amounts.filter("actual_amount < 0").select(*ACCOUNT, F.abs("actual_amount").alias("size")).distinct()
    on_refunded_line = same("r", "l", ACCOUNT) & (F.abs("r.actual_amount") == F.col("l.size"))
    rows = stored_once(amounts.alias("r").join(refunded.alias("l"), on_refunded_line, "left_semi")).withColumns(
        {"size": F.abs("actual_amount"), "refund": (F.col("actual_amount") < 0).cast("int")})

    day = Window.partitionBy(*LINE, "date").orderBy("actual_id")
    earlier = day.rowsBetween(Window.unboundedPreceding, -1)
    counted = (rows.withColumn("refunds", F.sum("refund").over(day)).withColumn("postings", F.sum(1 - F.col("refund")).over(day))
               .withColumn("lead_before", F.max(F.col("refunds") - F.col("postings")).over(earlier)))
    per_day = counted.groupBy(*LINE, "date").agg(F.max("refunds").alias("r"), F.max("postings").alias("p"), F.max(F.col("refunds") - F.col("postings")).alias("lead"))
    before = Window.partitionBy(*LINE).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.withColumn("r0", F.coalesce(F.sum("r").over(before), F.lit(0))).withColumn("p0", F.coalesce(F.sum("p").over(before), F.lit(0)))
    carried = carried.withColumn("lead0", F.greatest(F.lit(0), F.max(F.col("r0") - F.col("p0") + F.col("lead")).over(before)))
    placed = counted.alias("c").join(carried.alias("d"), same_line("c", "d", ["date"])).select(
        "c.*", (F.col("r0") + F.col("refunds")).alias("all_refunds"), (F.col("p0") + F.col("postings")).alias("all_postings"),
        F.greatest("lead0", F.col("r0") - F.col("p0") + F.col("lead_before")).alias("unmatched"))

    found = F.when(F.col("all_refunds") - F.col("all_postings") <= F.col("unmatched"), F.col("all_refunds") - F.col("unmatched"))
    refunds = placed.filter("refund = 1").withColumn("place", found)
    postings = placed.filter("refund = 0").withColumn("place", F.col("all_postings"))
    # A refund without a place has no partner, as no posting lacks one.
    return refunds.alias("r").join(postings.alias("p"), same_line("r", "p", ["place"]), "left").select(
        "r.actual_id", "r.date", "r.actual_amount", F.col("p.actual_id").alias("matched_actual_id"), F.date_diff("r.date", "p.date").alias("days_between"))


# Reference SQL: groups by every gap between neighbours, and refunds by a queue replayed over all rows of a line.
SUSPECTED_DOUBLE_POSTINGS_SQL = """
WITH t AS (SELECT DISTINCT ON (actual_id) * FROM fact_actuals WHERE actual_amount <> 0),
g AS (SELECT *, CASE WHEN date - LAG(date) OVER w <= 3 THEN 0 ELSE 1 END AS begins FROM t
      WINDOW w AS (PARTITION BY department_id, category_id, region_id, actual_amount ORDER BY date, actual_id)),
n AS (SELECT *, SUM(begins) OVER (PARTITION BY department_id, category_id, region_id, actual_amount ORDER BY date, actual_id) AS part FROM g)
SELECT actual_id, date, department_id, category_id, region_id, actual_amount, MIN(actual_id) OVER p, COUNT(*) OVER p FROM n
WINDOW p AS (PARTITION BY department_id, category_id, region_id, actual_amount, part) QUALIFY COUNT(*) OVER p > 1
"""

MATCH_REFUNDS_SQL = """
WITH t AS (SELECT DISTINCT ON (actual_id) * FROM fact_actuals WHERE actual_amount <> 0),
c AS (SELECT *, abs(actual_amount) AS size, SUM(CASE WHEN actual_amount < 0 THEN 1 ELSE 0 END) OVER w AS r,
             SUM(CASE WHEN actual_amount > 0 THEN 1 ELSE 0 END) OVER w AS p FROM t
      WINDOW w AS (PARTITION BY department_id, category_id, region_id, abs(actual_amount) ORDER BY date, actual_id)),
u AS (SELECT *, greatest(0, COALESCE(MAX(r - p) OVER (PARTITION BY department_id, category_id, region_id, size ORDER BY date, actual_id
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS missed FROM c)
SELECT x.actual_id, x.date, x.actual_amount, y.actual_id, CAST(x.date - y.date AS INTEGER)
FROM u x LEFT JOIN u y ON y.actual_amount > 0 AND x.r - x.p <= x.missed AND y.p = x.r - x.missed AND y.size = x.size
  AND y.department_id IS NOT DISTINCT FROM x.department_id AND y.category_id IS NOT DISTINCT FROM x.category_id
  AND y.region_id IS NOT DISTINCT FROM x.region_id
WHERE x.actual_amount < 0
"""
