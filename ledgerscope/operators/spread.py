"""Dealing rows out to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt_out(df: DataFrame, *cols: str) -> DataFrame:
    """Rows dealt out by ``cols`` to as many tasks as the session's shuffles have.

    For rows that hardly combine or that multiply in the next step. With the number of
    tasks stated, Spark doesn't join parts that only look small before that step.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)
