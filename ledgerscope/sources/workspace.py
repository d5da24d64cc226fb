"""Where jobs keep the tables they write.

Stored tables, quarantines, load ledgers and streaming checkpoints live under
the shared folder the cluster names in ``spark.checkpoint.dir`` so that they
survive the loss of any executor. Only a local-mode session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one up only for a local session lacking it."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="ledgerscope-")
        sc.setCheckpointDir(base)
        return base
    raise RuntimeError("set spark.checkpoint.dir to a shared folder so jobs can store their tables")


def store_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one source folder, so reruns find their earlier state."""
    from ledgerscope import STORE_LAYOUT

    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "ledgerscope", f"layout{STORE_LAYOUT}", job, digest)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, where the loss of an executor doesn't reach it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored Parquet table, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
