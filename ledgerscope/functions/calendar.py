"""Calendar attributes derived from a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_COLUMNS = [
    "date", "date_key", "year", "quarter", "month_number", "month_name",
    "year_month", "month_start_date", "day_of_month", "day_name", "is_weekend",
]

# Calendar labels carried by the monthly reports.
CAL_LABELS = ["year", "quarter", "month_number", "month_name", "year_month"]


def calendar_attributes(d: Column) -> list[Column]:
    """The ten derived attributes of a day, named as in the calendar table."""
    return [
        d.alias("date"),
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        F.year(d).alias("year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.trunc(d, "month").alias("month_start_date"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).cast("int").alias("is_weekend"),
    ]
