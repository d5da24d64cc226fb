"""Building the calendar.

The calendar is generated on the executors from a one-row span with
``sequence``; its size is the number of days in the span, so joins may
broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.calendar import calendar_attributes


def build_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` (ISO dates, both included) with its attributes."""
    span = spark.range(1).select(F.lit(start).cast("date").alias("s"), F.lit(end).cast("date").alias("e"))
    return calendar_of_span(span)


def calendar_of_span(span: DataFrame) -> DataFrame:
    """The day calendar of each ``s``..``e`` row of ``span``."""
    return span.select(F.explode(F.sequence("s", "e")).alias("d")).select(*calendar_attributes(F.col("d")))


def calendar_for_budget(budget: DataFrame) -> DataFrame:
    """Calendar from January 1 of the first budget year to December 31 of the last."""
    span = budget.agg(
        F.make_date(F.year(F.min("month_start_date")), F.lit(1), F.lit(1)).alias("s"),
        F.make_date(F.year(F.max("month_start_date")), F.lit(12), F.lit(31)).alias("e"))
    return calendar_of_span(span)
