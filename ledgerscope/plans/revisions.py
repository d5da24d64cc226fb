"""The versions each budget line went through, with the time each was valid."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.functions.money import TOTAL
from ledgerscope.functions.text import parse_id
from ledgerscope.plans.loads import known_ids
from ledgerscope.sources.landing import (
    LANDING_META,
    TYPED_ACTUAL_UPLOADS_SQL,
    TYPED_BUDGET_UPLOADS_SQL,
    earliest_per_id,
    typed_actual_uploads,
    typed_budget_uploads,
)
from ledgerscope.sources.tables import ACTUAL_COLUMNS, BUDGET_COLUMNS
from ledgerscope.sources.workspace import read_or_empty


def budget_versions(budget: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per version of a budget id: the stored line first, then its revisions in upload order.

    ``revisions`` are typed, accepted upload rows. Versions of one id are ordered in one
    window, which spills to disk when an id has very many.
    """
    original = budget.select(*BUDGET_COLUMNS).dropDuplicates(["budget_id"])
    rows = original.unionByName(revisions.select(*LANDING_META, *BUDGET_COLUMNS), allowMissingColumns=True)
    # The stored line has no upload time; NULL sorts first.
    line = Window.partitionBy("budget_id").orderBy("loaded_at", "source_file", "line_number")
    return rows.select(
        "budget_id", F.row_number().over(line).alias("version"), *BUDGET_COLUMNS[1:],
        (F.col("budget_amount") - F.lag("budget_amount").over(line)).cast("decimal(38,2)").alias("amount_change"),
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(line).alias("valid_to"),
        F.lead("budget_id").over(line).isNull().alias("is_current"))


def budget_revision_history(spark: SparkSession, landing: DataFrame, budget: DataFrame, root: str) -> DataFrame:
    """Record the accepted revisions not recorded before and return every version of every budget line.

    A revision is known by its file and line, so applying an upload again, or again after
    a stop, adds nothing.
    """
    path = os.path.join(root, "revisions")
    accepted = typed_budget_uploads(landing).filter("reject_reason IS NULL").drop("reject_reason")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in accepted.schema.fields)
    line = ["source_file", "line_number"]
    new = accepted.join(read_or_empty(spark, path, schema).select(line), line, "left_anti")
    new.select(accepted.columns).write.mode("append").parquet(path)
    return budget_versions(budget, read_or_empty(spark, path, schema).dropDuplicates(line))


def uploads_vs_budget_in_force(uploads: DataFrame, revisions: DataFrame, actuals: DataFrame, budget: DataFrame) -> DataFrame:
    """Each new uploaded transaction with the budget of its line that was in force when it was loaded.

    A line is a month, department, category and region. Spending before counts all stored
    postings and what was loaded by then. Budget versions and spending become changes at a
    time; one running sum per line over those carries both forward to the uploads. Changes
    are added up per line and load time first, so a busy line has few rows. Uploads
    without a department have no line and no figures.
    """
    line = ["month_start_date", "department_id", "category_id", "region_id"]
    typed = typed_actual_uploads(uploads).filter("reject_reason IS NULL")
    winners = earliest_per_id(typed, "actual_id", [*ACTUAL_COLUMNS, "loaded_at"])
    new = winners.join(known_ids(winners, actuals), "actual_id", "left_anti").withColumn("month_start_date", F.trunc("date", "month"))
    accepted = typed_budget_uploads(revisions).filter("reject_reason IS NULL")
    versions = budget_versions(budget, accepted)

    def changes(rows: DataFrame, time, budgeted, spent) -> DataFrame:
        return rows.select(*line, time.cast("timestamp_ntz").alias("loaded_at"), F.lit(budgeted).cast(TOTAL).alias("budgeted"), F.lit(spent).cast(TOTAL).alias("spent"))

    stored = actuals.withColumn("month_start_date", F.trunc("date", "month"))
    # What was there before any load has no time, and NULL sorts first.
    events = (changes(stored, F.lit(None), 0, F.col("actual_amount")).union(changes(new, F.col("loaded_at"), 0, F.col("actual_amount")))
              .union(changes(versions, F.col("valid_from"), F.col("budget_amount"), 0))
              .union(changes(versions.filter("valid_to IS NOT NULL"), F.col("valid_to"), -F.col("budget_amount"), 0)))
    sums = events.filter("department_id IS NOT NULL").groupBy(*line, "loaded_at").agg(F.sum("budgeted").alias("b"), F.sum("spent").alias("s"))
    so_far = Window.partitionBy(*line).orderBy("loaded_at")
    states = sums.select(*line, "loaded_at", F.sum("b").over(so_far).cast(TOTAL).alias("budget_in_force"), F.sum("s").over(so_far).cast(TOTAL).alias("spent_by_then"))
    return new.join(states, [*line, "loaded_at"], "left").select(
        "actual_id", "loaded_at", *line, "budget_in_force", "spent_by_then", (F.col("spent_by_then") - F.col("budget_in_force")).cast(TOTAL).alias("variance_amount"))


def resent_upload_history(deliveries: DataFrame) -> DataFrame:
    """Which transactions each later delivery of an upload file gained or lost against the one before it.

    Transactions are known by their id; rows without a valid one count for none. The
    windows see the deliveries of one file, and those that hold one transaction.
    """
    sent = deliveries.select("source_file", "loaded_at").distinct()
    of_file = Window.partitionBy("source_file").orderBy("loaded_at")
    sent = sent.select("*", F.row_number().over(of_file).alias("number"), F.lead("loaded_at").over(of_file).alias("next_loaded_at"))
    held = deliveries.select("source_file", "loaded_at", parse_id("actual_id").alias("actual_id"), "line_number").filter("actual_id IS NOT NULL")
    held = held.groupBy("source_file", "loaded_at", "actual_id").agg(F.min("line_number").alias("line_number")).join(sent, ["source_file", "loaded_at"])
    of_id = Window.partitionBy("source_file", "actual_id").orderBy("number")
    beside = held.withColumn("before", F.lag("number").over(of_id)).withColumn("after", F.lead("number").over(of_id))
    gained = beside.filter("number > 1 AND (before IS NULL OR before < number - 1)").select("source_file", "loaded_at", "actual_id", F.lit("gained").alias("change"), "line_number")
    lost = beside.filter("next_loaded_at IS NOT NULL AND (after IS NULL OR after > number + 1)")
    return gained.union(lost.select("source_file", "next_loaded_at", "actual_id", F.lit("lost"), "line_number"))


# Reference SQL for the history, over the uploads and the stored budget.
BUDGET_REVISION_HISTORY_SQL = f"""
WITH u AS (
  SELECT budget_id, month_start_date, department_id, category_id, region_id, account_type, budget_amount,
         loaded_at, source_file, line_number
  FROM ({TYPED_BUDGET_UPLOADS_SQL}) t
  WHERE budget_id IS NOT NULL AND month_start_date IS NOT NULL AND day(month_start_date) = 1
    AND department_id IS NOT NULL AND category_id IS NOT NULL AND region_id IS NOT NULL AND budget_amount IS NOT NULL
  UNION ALL
  SELECT DISTINCT ON (budget_id) *, NULL, NULL, NULL FROM fact_budget)
SELECT budget_id, CAST(ROW_NUMBER() OVER line AS INTEGER), month_start_date, department_id, category_id, region_id, account_type,
       budget_amount, budget_amount - LAG(budget_amount) OVER line, loaded_at, LEAD(loaded_at) OVER line,
       LEAD(budget_id) OVER line IS NULL
FROM u WINDOW line AS (PARTITION BY budget_id ORDER BY loaded_at NULLS FIRST, source_file, line_number)
"""

UPLOADS_VS_BUDGET_IN_FORCE_SQL = f"""
WITH t AS ({TYPED_ACTUAL_UPLOADS_SQL}),
u AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS m FROM t WHERE is_valid AND actual_id NOT IN (SELECT actual_id FROM fact_actuals)
      QUALIFY ROW_NUMBER() OVER (PARTITION BY actual_id ORDER BY loaded_at, source_file, line_number) = 1),
v(budget_id, version, m, department_id, category_id, region_id, account_type, amount, change, valid_from, valid_to, is_current) AS ({BUDGET_REVISION_HISTORY_SQL}),
b AS (SELECT u.actual_id, SUM(v.amount) AS b FROM u JOIN v USING (m, department_id, category_id, region_id)
      WHERE (v.valid_from IS NULL OR v.valid_from <= u.loaded_at) AND (v.valid_to IS NULL OR v.valid_to > u.loaded_at) GROUP BY ALL),
f AS (SELECT date_trunc('month', date) AS m, department_id, category_id, region_id, SUM(actual_amount) AS s FROM fact_actuals GROUP BY ALL),
o AS (SELECT u.actual_id, SUM(x.actual_amount) AS s FROM u JOIN u x USING (m, department_id, category_id, region_id) WHERE x.loaded_at <= u.loaded_at GROUP BY ALL)
SELECT u.actual_id, u.loaded_at, u.m, u.department_id, u.category_id, u.region_id, CASE WHEN u.department_id IS NOT NULL THEN COALESCE(b, 0) END,
       o.s + COALESCE(f.s, 0), o.s + COALESCE(f.s, 0) - COALESCE(b, 0)
FROM u LEFT JOIN b USING (actual_id) LEFT JOIN o USING (actual_id) LEFT JOIN f ON f.m = u.m AND f.department_id = u.department_id
  AND f.category_id = u.category_id AND f.region_id = u.region_id
"""

RESENT_UPLOAD_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT source_file, loaded_at FROM upload_delivery),
p AS (SELECT *, LAG(loaded_at) OVER (PARTITION BY source_file ORDER BY loaded_at) AS before FROM s),
h AS (SELECT source_file, loaded_at, CAST(regexp_extract(trim(actual_id), '^[+-]?[0-9]+') AS BIGINT) AS id, MIN(line_number) AS line
      FROM upload_delivery WHERE regexp_matches(trim(actual_id), '^[+-]?[0-9]+([.]0*)?$') GROUP BY ALL)
SELECT h.source_file, h.loaded_at, h.id, 'gained', h.line FROM h JOIN p USING (source_file, loaded_at) WHERE p.before IS NOT NULL
  AND NOT EXISTS (FROM h x WHERE x.source_file = h.source_file AND x.loaded_at = p.before AND x.id = h.id)
UNION ALL
SELECT h.source_file, p.loaded_at, h.id, 'lost', h.line FROM h JOIN p ON h.source_file = p.source_file AND h.loaded_at = p.before
WHERE NOT EXISTS (FROM h x WHERE x.source_file = h.source_file AND x.loaded_at = p.loaded_at AND x.id = h.id)
"""
