"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of new
documents is reduced to one row per digest, sort-merge anti-joined with the
index, and what is new is appended. The index side of that join needs no shuffle,
however large it has grown; only its buckets are sorted, each in a task.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.tables import join_groups, stored
from ledgerscope.sources.workspace import read_or_empty


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased; NULL counts as empty."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(folded.cast("binary"), 256)


class DigestIndex:
    """The digests of all documents accepted so far, stored at ``path``.

    ``buckets`` counts for a new path; an existing index keeps the number it was made
    with, which is stored beside the digests. ``add`` may be repeated after a stop: digests that a stopped run has stored are found again
    and not stored twice.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, layout = spark, f"{path}/_layout"
        known = read_or_empty(spark, layout, "buckets int").first()
        if known is None:
            spark.createDataFrame([(buckets,)], "buckets int").write.parquet(layout)
        else:
            buckets = known.buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests (digest, keep_id; one row each) that the index lacks."""
        known = self.rows().select("digest")
        digests.join(known.hint("merge"), "digest", "left_anti").select("digest", "keep_id").write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a batch to the index and say for each document which one stays.

    Returns doc_id, keep_id, group_size (copies within this batch), kept and
    text_sha256, one row per input row. Of equal texts, the one already in the
    index stays, else the largest id of the batch; rows repeated with the same id
    all count as that document, and any id stays before a NULL one. An empty batch gives no rows.
    """
    digests = stored(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.add(groups)
    resolved = groups.drop("keep_id").join(index.rows().hint("merge"), "digest")
    resolved = stored(resolved, "digest-groups")
    return join_groups(digests, resolved, "digest", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
