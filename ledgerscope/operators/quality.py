"""Data-quality checks over the facts and dimensions.

Checks return DataFrames (counts, offending rows or one row per rule) so a
caller can gate a load on them. Counts over facts are single-pass
conditional aggregates; key checks against a dimension are anti joins, which
also count NULL keys, since a NULL never matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.money import TOTAL, total, zero
from ledgerscope.sources.tables import ACTUAL_COLUMNS, BUDGET_COLUMNS

BUDGET_GRAIN = ["month_start_date", "department_id", "category_id", "region_id"]


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def actuals_date_range(actuals: DataFrame) -> DataFrame:
    return actuals.agg(F.min("date").alias("min_actual_date"), F.max("date").alias("max_actual_date"))


def budget_month_range(budget: DataFrame) -> DataFrame:
    return budget.agg(F.min("month_start_date").alias("min_budget_month"),
                      F.max("month_start_date").alias("max_budget_month"))


def budget_by_account_type(budget: DataFrame) -> DataFrame:
    """Control total of budget per account type as stored."""
    return budget.groupBy("account_type").agg(total("budget_amount").alias("total_budget"))


def actuals_by_account_type(actuals: DataFrame) -> DataFrame:
    """Control total of actuals per account type as stored, calendar ignored."""
    return actuals.groupBy("account_type").agg(total("actual_amount").alias("total_actual"))


def count_without_key(facts: DataFrame, dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Number of fact rows whose key is NULL or absent from the dimension.

    Rows are counted per key first, so a key that holds a large part of them is one row in the join.
    """
    per_key = facts.groupBy(key).agg(F.count("*").alias("n"))
    return per_key.join(dimension.select(key), key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias(name))


def actuals_without_department(actuals: DataFrame, departments: DataFrame) -> DataFrame:
    return count_without_key(actuals, departments, "department_id", "actual_rows_without_department")


def actuals_without_category(actuals: DataFrame, categories: DataFrame) -> DataFrame:
    return count_without_key(actuals, categories, "category_id", "actual_rows_without_category")


def actuals_without_region(actuals: DataFrame, regions: DataFrame) -> DataFrame:
    return count_without_key(actuals, regions, "region_id", "actual_rows_without_region")


def duplicate_budget_grain(budget: DataFrame) -> DataFrame:
    """Budget month x department x category x region groups with more than one row."""
    return (budget.groupBy(*BUDGET_GRAIN).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def stray_fact_dates(actuals: DataFrame, budget: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows the reports silently drop: dates outside the calendar or mid-month budget dates."""
    days = F.broadcast(calendar.select("date", F.col("day_of_month").alias("_dom")))
    a = actuals.select("date", "actual_amount").join(days, "date", "left").agg(
        F.count_if(F.col("_dom").isNull()).alias("rows_outside_calendar"),
        F.lit(0).cast("bigint").alias("rows_not_month_start"),
        F.coalesce(F.sum(F.when(F.col("_dom").isNull(), F.col("actual_amount"))).cast(TOTAL), zero())
        .alias("amount_outside_calendar"),
    ).select(F.lit("fact_actuals").alias("table_name"), "*")
    b = budget.select(F.col("month_start_date").alias("date"), "budget_amount").join(days, "date", "left").agg(
        F.count_if(F.col("_dom").isNull()).alias("rows_outside_calendar"),
        F.count_if(F.col("_dom") != 1).alias("rows_not_month_start"),
        F.coalesce(F.sum(F.when(F.col("_dom").isNull(), F.col("budget_amount"))).cast(TOTAL), zero())
        .alias("amount_outside_calendar"),
    ).select(F.lit("fact_budget").alias("table_name"), "*")
    return a.unionByName(b)


def calendar_profile(calendar: DataFrame) -> DataFrame:
    return calendar.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"),
                        F.count(F.lit(1)).alias("row_count"),
                        F.count_distinct("year_month").alias("distinct_months"))


def calendar_months(calendar: DataFrame) -> DataFrame:
    return (calendar.select("year_month", "month_number", "month_name", "month_start_date").distinct()
            .orderBy("year_month"))


def date_key_check(calendar: DataFrame, n: int = 20) -> DataFrame:
    """Stored date key beside the key recomputed from the date, for the first n days."""
    return calendar.select("date", "date_key",
                           F.date_format("date", "yyyyMMdd").cast("int").alias("expected_date_key")
                           ).orderBy("date").limit(n)


def nonpositive_budgets(budget: DataFrame) -> DataFrame:
    return budget.filter(F.col("budget_amount") <= 0).select(*BUDGET_COLUMNS)


def negative_actuals(actuals: DataFrame) -> DataFrame:
    """Transactions below zero; they are flagged, not removed, as they may be refunds."""
    return actuals.filter(F.col("actual_amount") < 0).select(*ACTUAL_COLUMNS)


def missing_department_keys(actuals: DataFrame) -> DataFrame:
    return actuals.filter(F.col("department_id").isNull()).select(*ACTUAL_COLUMNS)


def unbudgeted_actuals(cells: DataFrame) -> DataFrame:
    """Cells with positive actuals and a zero budget, whether no budget row exists or it sums to 0."""
    return cells.filter((F.col("total_actual") > 0) & (F.col("total_budget") == 0))


def reconcile_control_totals(actuals: DataFrame, budget: DataFrame, cells: DataFrame,
                             departments: DataFrame) -> DataFrame:
    """Source, cell and department-view totals per account type, and the money lost between them.

    The department view keeps exactly the cells whose department id is in the
    department table, so its totals per account type are the cell totals
    restricted to those cells; one pass over the cells gives both.
    """
    known = departments.select("department_id", F.lit(True).alias("_known"))
    in_view = F.coalesce(F.col("_known"), F.lit(False))
    parts = [
        actuals.selectExpr("account_type", "CAST(actual_amount AS DECIMAL(38,2)) AS source_actual"),
        budget.selectExpr("account_type", "CAST(budget_amount AS DECIMAL(38,2)) AS source_budget"),
        cells.join(known, "department_id", "left").select(
            "account_type", F.col("total_actual").alias("cells_actual"), F.col("total_budget").alias("cells_budget"),
            F.when(in_view, F.col("total_actual")).alias("department_actual"),
            F.when(in_view, F.col("total_budget")).alias("department_budget")),
    ]
    measures = ["source_actual", "source_budget", "cells_actual", "cells_budget", "department_actual",
                "department_budget"]
    tagged = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    sums = tagged.groupBy("account_type").agg(
        *[F.expr(f"CAST(COALESCE(SUM({c}), 0) AS DECIMAL(38,2))").alias(c) for c in measures])
    return sums.selectExpr(
        "account_type", *measures,
        "CAST(source_actual - department_actual AS DECIMAL(38,2)) AS actual_lost",
        "CAST(source_budget - department_budget AS DECIMAL(38,2)) AS budget_lost",
    )


def _as_rows(counts: DataFrame, names: dict[str, str], name_col: str, count_col: str) -> DataFrame:
    """One ``name, count`` row per column of a one-row table of counts."""
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias(name_col), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(count_col))
        for c, name in names.items()])))


def detection_counts(actuals: DataFrame, budget: DataFrame, cells: DataFrame) -> DataFrame:
    """``expected_detection, detected``: the count each defect check reports, in one pass over each table."""
    grain = budget.groupBy(*BUDGET_GRAIN).agg(F.count("*").alias("n"), F.count_if(F.col("budget_amount") <= 0).alias("nonpositive"))
    counts = [
        (grain.agg(F.sum(F.col("n") - 1).alias("extra"), F.sum("nonpositive").alias("nonpositive")),
         {"extra": "duplicate_budget_grain", "nonpositive": "nonpositive_budgets"}),
        (actuals.agg(F.count_if(F.col("actual_amount") < 0).alias("negative"), F.count_if(F.col("department_id").isNull()).alias("missing")),
         {"negative": "negative_actuals", "missing": "missing_department_keys"}),
        (unbudgeted_actuals(cells).agg(F.count("*").alias("cells")), {"cells": "unbudgeted_actuals"}),
    ]
    return reduce(DataFrame.unionByName, [_as_rows(c, names, "expected_detection", "detected") for c, names in counts])


# How the issue report names what each check counts: issue, table and unit.
ISSUES = {
    "duplicate_budget_grain": ("Duplicate budget rows", "fact_budget", "rows"),
    "nonpositive_budgets": ("Zero budget amount", "fact_budget", "rows"),
    "negative_actuals": ("Negative actual amount", "fact_actuals", "rows"),
    "missing_department_keys": ("Missing department_id in actuals", "fact_actuals", "rows"),
    "unbudgeted_actuals": ("Actuals with no matching budget combination", "fact_actuals", "cells"),
}


def dq_issue_report(actuals: DataFrame, budget: DataFrame, cells: DataFrame) -> DataFrame:
    """The defect manifest computed from the data: one count per rule, with its unit."""
    def label(part: int):
        return F.element_at(F.create_map(*[F.lit(x) for check, names in ISSUES.items() for x in (check, names[part])]),
                            F.col("expected_detection"))

    return detection_counts(actuals, budget, cells).select(
        label(0).alias("issue_type"), label(1).alias("table_name"), label(2).alias("unit"), F.col("detected").alias("rows_affected"))


def validation_checks(actuals: DataFrame, budget: DataFrame, calendar: DataFrame, departments: DataFrame,
                      categories: DataFrame, regions: DataFrame, cells: DataFrame) -> DataFrame:
    """The load's checks, one row each: ``check_name, rows_affected, passed``.

    Besides the scans behind ``cells``, each fact is read once. Actuals are counted per
    department before departments are joined, so a department with many postings is one row there.
    """
    cal = F.broadcast(calendar.select("date", F.col("day_of_month").alias("_dom")))
    cat = F.broadcast(categories.select("category_id", F.lit(True).alias("_cat")))
    reg = F.broadcast(regions.select("region_id", F.lit(True).alias("_reg")))
    rules = {"actuals_without_category": "_cat IS NULL", "actuals_without_region": "_reg IS NULL",
             "negative_actuals": "actual_amount < 0", "actuals_outside_calendar": "_dom IS NULL"}
    per_department = (actuals.select("date", "department_id", "category_id", "region_id", "actual_amount")
                      .join(cat, "category_id", "left").join(reg, "region_id", "left").join(cal, "date", "left")
                      .groupBy("department_id").agg(F.count("*").alias("n"), *[F.expr(f"count_if({r})").alias(c) for c, r in rules.items()]))
    acts = per_department.join(departments.select("department_id", F.lit(True).alias("_dep")), "department_id", "left").agg(
        F.sum(F.when(F.col("_dep").isNull(), F.col("n"))).alias("actuals_without_department"), *[F.sum(c).alias(c) for c in rules])
    grain = budget.groupBy(*BUDGET_GRAIN).agg(F.count("*").alias("n"), F.count_if(F.col("budget_amount") <= 0).alias("nonpositive"))
    plans = grain.withColumnRenamed("month_start_date", "date").join(cal, "date", "left").agg(
        F.count_if(F.col("n") > 1).alias("duplicate_budget_grain"), F.sum("nonpositive").alias("nonpositive_budgets"),
        F.sum(F.when(F.col("_dom").isNull() | (F.col("_dom") != 1), F.col("n"))).alias("budget_not_calendar_month"))
    unbudgeted = unbudgeted_actuals(cells).agg(F.count("*").alias("unbudgeted_cells"))
    out = reduce(DataFrame.unionByName, [_as_rows(df, {c: c for c in df.columns}, "check_name", "rows_affected")
                                         for df in (acts, plans, unbudgeted)])
    return out.withColumn("passed", F.col("rows_affected") == 0)


# Reference SQL for the checks, over the model tables registered under their names.

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in ["dim_date", "dim_department", "dim_category", "dim_region", "fact_budget", "fact_actuals"])

ACTUALS_DATE_RANGE_SQL = "SELECT MIN(date) AS min_actual_date, MAX(date) AS max_actual_date FROM fact_actuals"

BUDGET_MONTH_RANGE_SQL = ("SELECT MIN(month_start_date) AS min_budget_month, MAX(month_start_date) AS max_budget_month "
                          "FROM fact_budget")

BUDGET_BY_ACCOUNT_TYPE_SQL = ("SELECT account_type, CAST(SUM(budget_amount) AS DECIMAL(38,2)) AS total_budget "
                              "FROM fact_budget GROUP BY account_type")

ACTUALS_BY_ACCOUNT_TYPE_SQL = ("SELECT account_type, CAST(SUM(actual_amount) AS DECIMAL(38,2)) AS total_actual "
                               "FROM fact_actuals GROUP BY account_type")


def _without_sql(dim: str, key: str, name: str) -> str:
    return (f"SELECT COUNT(*) AS {name} FROM fact_actuals f LEFT JOIN {dim} d ON f.{key} = d.{key} "
            f"WHERE d.{key} IS NULL")


ACTUALS_WITHOUT_DEPARTMENT_SQL = _without_sql("dim_department", "department_id", "actual_rows_without_department")
ACTUALS_WITHOUT_CATEGORY_SQL = _without_sql("dim_category", "category_id", "actual_rows_without_category")
ACTUALS_WITHOUT_REGION_SQL = _without_sql("dim_region", "region_id", "actual_rows_without_region")

DUPLICATE_BUDGET_GRAIN_SQL = """
SELECT month_start_date, department_id, category_id, region_id, COUNT(*) AS row_count
FROM fact_budget GROUP BY month_start_date, department_id, category_id, region_id HAVING COUNT(*) > 1
"""

STRAY_FACT_DATES_SQL = """
SELECT 'fact_actuals' AS table_name, COUNT(*) FILTER (WHERE d.date IS NULL) AS rows_outside_calendar,
       CAST(0 AS BIGINT) AS rows_not_month_start,
       CAST(COALESCE(SUM(CASE WHEN d.date IS NULL THEN f.actual_amount END), 0) AS DECIMAL(38,2))
         AS amount_outside_calendar
FROM fact_actuals f LEFT JOIN dim_date d ON f.date = d.date
UNION ALL
SELECT 'fact_budget', COUNT(*) FILTER (WHERE d.date IS NULL), COUNT(*) FILTER (WHERE d.day_of_month <> 1),
       CAST(COALESCE(SUM(CASE WHEN d.date IS NULL THEN b.budget_amount END), 0) AS DECIMAL(38,2))
FROM fact_budget b LEFT JOIN dim_date d ON b.month_start_date = d.date
"""

CALENDAR_PROFILE_SQL = """
SELECT MIN(date) AS min_date, MAX(date) AS max_date, COUNT(*) AS row_count,
       COUNT(DISTINCT year_month) AS distinct_months FROM dim_date
"""

CALENDAR_MONTHS_SQL = """
SELECT DISTINCT year_month, month_number, month_name, month_start_date FROM dim_date ORDER BY year_month
"""

DATE_KEY_CHECK_SQL = """
SELECT date, date_key, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS expected_date_key
FROM dim_date ORDER BY date LIMIT 20
"""

NONPOSITIVE_BUDGETS_SQL = "SELECT * FROM fact_budget WHERE budget_amount <= 0"
NEGATIVE_ACTUALS_SQL = "SELECT * FROM fact_actuals WHERE actual_amount < 0"
MISSING_DEPARTMENT_KEYS_SQL = "SELECT * FROM fact_actuals WHERE department_id IS NULL"

UNBUDGETED_ACTUALS_BODY = "SELECT * FROM cells WHERE total_actual > 0 AND total_budget = 0"

DQ_ISSUE_REPORT_BODY = """
SELECT 'Duplicate budget rows' AS issue_type, 'fact_budget' AS table_name, 'rows' AS unit,
       CAST(COALESCE((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM fact_budget
        GROUP BY month_start_date, department_id, category_id, region_id HAVING COUNT(*) > 1) g), 0) AS BIGINT)
         AS rows_affected
UNION ALL SELECT 'Zero budget amount', 'fact_budget', 'rows',
       (SELECT COUNT(*) FROM fact_budget WHERE budget_amount <= 0)
UNION ALL SELECT 'Negative actual amount', 'fact_actuals', 'rows',
       (SELECT COUNT(*) FROM fact_actuals WHERE actual_amount < 0)
UNION ALL SELECT 'Missing department_id in actuals', 'fact_actuals', 'rows',
       (SELECT COUNT(*) FROM fact_actuals WHERE department_id IS NULL)
UNION ALL SELECT 'Actuals with no matching budget combination', 'fact_actuals', 'cells',
       (SELECT COUNT(*) FROM cells WHERE total_actual > 0 AND total_budget = 0)
"""

RECONCILE_CONTROL_TOTALS_BODY = """
, dept AS (
  SELECT x.account_type, SUM(x.total_actual) AS a, SUM(x.total_budget) AS b
  FROM cells x JOIN dim_department d ON x.department_id = d.department_id GROUP BY x.account_type
), src_a AS (SELECT account_type, SUM(actual_amount) AS a FROM fact_actuals GROUP BY account_type),
src_b AS (SELECT account_type, SUM(budget_amount) AS b FROM fact_budget GROUP BY account_type),
cel AS (SELECT account_type, SUM(total_actual) AS a, SUM(total_budget) AS b FROM cells GROUP BY account_type),
types AS (SELECT account_type FROM src_a UNION SELECT account_type FROM src_b UNION SELECT account_type FROM cel)
SELECT t.account_type,
       CAST(COALESCE(sa.a, 0) AS DECIMAL(38,2)) AS source_actual, CAST(COALESCE(sb.b, 0) AS DECIMAL(38,2)) AS source_budget,
       CAST(COALESCE(c.a, 0) AS DECIMAL(38,2)) AS cells_actual, CAST(COALESCE(c.b, 0) AS DECIMAL(38,2)) AS cells_budget,
       CAST(COALESCE(d.a, 0) AS DECIMAL(38,2)) AS department_actual,
       CAST(COALESCE(d.b, 0) AS DECIMAL(38,2)) AS department_budget,
       CAST(COALESCE(sa.a, 0) - COALESCE(d.a, 0) AS DECIMAL(38,2)) AS actual_lost,
       CAST(COALESCE(sb.b, 0) - COALESCE(d.b, 0) AS DECIMAL(38,2)) AS budget_lost
FROM types t
LEFT JOIN src_a sa ON t.account_type IS NOT DISTINCT FROM sa.account_type
LEFT JOIN src_b sb ON t.account_type IS NOT DISTINCT FROM sb.account_type
LEFT JOIN cel c ON t.account_type IS NOT DISTINCT FROM c.account_type
LEFT JOIN dept d ON t.account_type IS NOT DISTINCT FROM d.account_type
"""

VALIDATION_CHECKS_BODY = """
SELECT check_name, rows_affected, rows_affected = 0 AS passed FROM (
  SELECT 'actuals_without_department' AS check_name, (SELECT COUNT(*) FROM fact_actuals f
     WHERE NOT EXISTS (SELECT 1 FROM dim_department d WHERE d.department_id = f.department_id)) AS rows_affected
  UNION ALL SELECT 'actuals_without_category', (SELECT COUNT(*) FROM fact_actuals f
     WHERE NOT EXISTS (SELECT 1 FROM dim_category d WHERE d.category_id = f.category_id))
  UNION ALL SELECT 'actuals_without_region', (SELECT COUNT(*) FROM fact_actuals f
     WHERE NOT EXISTS (SELECT 1 FROM dim_region d WHERE d.region_id = f.region_id))
  UNION ALL SELECT 'duplicate_budget_grain', (SELECT COUNT(*) FROM (SELECT 1 FROM fact_budget
     GROUP BY month_start_date, department_id, category_id, region_id HAVING COUNT(*) > 1) g)
  UNION ALL SELECT 'nonpositive_budgets', (SELECT COUNT(*) FROM fact_budget WHERE budget_amount <= 0)
  UNION ALL SELECT 'negative_actuals', (SELECT COUNT(*) FROM fact_actuals WHERE actual_amount < 0)
  UNION ALL SELECT 'actuals_outside_calendar', (SELECT COUNT(*) FROM fact_actuals f
     WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date = f.date))
  UNION ALL SELECT 'budget_not_calendar_month', (SELECT COUNT(*) FROM fact_budget b
     WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date = b.month_start_date AND d.day_of_month = 1))
  UNION ALL SELECT 'unbudgeted_cells', (SELECT COUNT(*) FROM cells WHERE total_actual > 0 AND total_budget = 0)
) t
"""


def seeded_defect_detection(manifest: DataFrame, clean: DataFrame, dirty: DataFrame) -> DataFrame:
    """Seeded rows beside what each check finds before and after seeding, and whether it fired.

    ``clean`` and ``dirty`` are :func:`detection_counts` of the original and the
    seeded tables. A check fires when it finds more on the dirty copy.
    """
    c = clean.withColumnRenamed("detected", "detected_clean")
    d = dirty.withColumnRenamed("detected", "detected_dirty")
    return (manifest.join(c, "expected_detection", "left").join(d, "expected_detection", "left")
            .select("issue_type", "table_name", "expected_detection", F.col("rows_affected").alias("rows_seeded"),
                    "detected_clean", "detected_dirty",
                    (F.col("detected_dirty") > F.col("detected_clean")).alias("fired")))
