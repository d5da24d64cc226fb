"""Counting active accounts for any period from small stored summaries."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: log2 of a summary's counters; estimates then lie within about 1% of the truth.
PRECISION = 14


def store_month_summaries(actuals: DataFrame, calendar: DataFrame, path: str) -> None:
    """Write a distinct-count sketch of the department and category pairs active in each month.

    Sketches are built before the shuffle, so a month is one small row from each task, however many postings it has.
    """
    days = F.broadcast(calendar.select("date", "year", "quarter", "year_month"))
    pairs = actuals.filter("department_id IS NOT NULL AND category_id IS NOT NULL").join(days, "date")
    pair = F.concat_ws(":", "department_id", "category_id")
    pairs.groupBy("year", "quarter", "year_month").agg(F.hll_sketch_agg(pair, F.lit(PRECISION)).alias("pairs")).write.parquet(path)


def active_pairs(summaries: DataFrame) -> DataFrame:
    """Estimated active pairs of every month, quarter and year and of the whole time, from month summaries alone.

    A pair active in several months counts once in a longer period.
    """
    year = F.col("year").cast("string")
    periods = F.array("year_month", F.concat_ws("-", year, "quarter"), year, F.lit("all"))
    return summaries.select("pairs", F.explode(periods).alias("period")).groupBy("period").agg(F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("active_pairs"))


def active_account_pairs(spark: SparkSession, actuals: DataFrame, calendar: DataFrame, root: str) -> DataFrame:
    """Summarise each month under ``root`` in a folder of this run, and answer all periods from there."""
    path = os.path.join(root, f"run={uuid.uuid4().hex}")
    store_month_summaries(actuals, calendar, path)
    return active_pairs(spark.read.parquet(path))
