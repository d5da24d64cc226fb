"""Repair of known ledger defects, with unusable rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.reconcile import KEY
from ledgerscope.operators.spread import dealt_out


def repaired_facts(facts: DataFrame, id_col: str, date_col: str, amount: str, calendar: DataFrame,
                   departments: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """Fact rows once per id with their calendar month and category's account type, and a ``reason`` to set them aside.

    ``reason`` is NULL for usable rows; others name the first key that is missing or
    unknown, or the date outside the calendar. Repeated rows share their id, so any of
    them stands for all; rows are dealt out by id first, as ids seldom repeat and a task
    that looked for copies in its part of a file would keep nearly all of it in memory. Departments are left to Spark to join, which splits a
    department that holds many rows.
    """
    rows = dealt_out(facts.select(id_col, date_col, "department_id", "category_id", "region_id", amount), id_col).dropDuplicates([id_col])
    days = F.broadcast(calendar.select(F.col("date").alias(date_col), F.col("month_start_date").alias("month")))
    marked = (rows.join(days, date_col, "left")
              .join(F.broadcast(categories.select("category_id", "account_type")), "category_id", "left")
              .join(F.broadcast(regions.select("region_id", F.lit(True).alias("in_regions"))), "region_id", "left")
              .join(departments.select("department_id", F.lit(True).alias("in_departments")), "department_id", "left"))
    reason = (F.when(F.col("in_departments").isNull(), "no known department").when(F.col("account_type").isNull(), "no known category")
              .when(F.col("in_regions").isNull(), "no known region").when(F.col("month").isNull(), "date outside the calendar"))
    return marked.select(id_col, F.col(date_col).alias("dated"), F.col("month").alias("month_start_date"), *KEY[1:], amount, reason.alias("reason"))
