"""Reading input tables and keeping intermediate ones in the shared job folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.sources.workspace import shared_dir


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder on storage that every executor shares."""
    return f"{shared_dir(spark).rstrip('/')}/ledgerscope/llm/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """``df`` written once and read back, so later steps neither recompute it nor depend on lost executors."""
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Groups with more than one in so many of all rows are looked up in every task; there can't be more of them than that.
MOST_HOT_GROUPS = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, one row per ``key``, whose column ``size`` counts its rows.

    The rows of a large group stay where they are, instead of meeting in one task.
    """
    least = (groups.agg(F.sum(size)).first()[0] or 0) // MOST_HOT_GROUPS
    hot = F.broadcast(groups.filter(F.col(size) > least))
    few, many = groups.filter(F.col(size) <= least), rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(many.join(few, key)) if least else rows.join(groups, key)
