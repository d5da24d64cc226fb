"""A training corpus from raw documents: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, folder), keeps the columns of ``docs`` except for
the last, and is meant to be written out before the next one reads it. Ids may be
missing or repeat, also for different texts; an empty table passes through as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import bpe, exact_dedup, mixing, quality, simhash
from ledgerscope.llm.queries import INDEX_BUCKETS, word_bpe_file
from ledgerscope.llm.tables import new_folder, read_table, stored


def row_key(docs: DataFrame) -> Column:
    """What tells rows apart where ids are missing or repeat. Only rows equal in every column share it."""
    return F.struct("doc_id", F.xxhash64(*docs.columns).alias("content"))


def one_row_per_key(docs: DataFrame, key: Column, chosen: DataFrame) -> DataFrame:
    """For each ``key`` in ``chosen`` one of the documents that have it, as ``doc``, with the other columns of ``chosen``."""
    return docs.select(key.alias("key"), F.struct("*").alias("doc")).join(chosen, "key").dropDuplicates(["key"])


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every rule. Missing ids and repeated rows make no difference."""
    return quality.reject(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text: that with the largest id, or any one of several rows with that id."""
    index = exact_dedup.DigestIndex(spark, new_folder(spark, "digest-index"), INDEX_BUCKETS)
    found = exact_dedup.deduplicate(docs, index)
    chosen = found.select(F.struct(F.col("keep_id").alias("doc_id"), F.col("text_sha256").alias("digest")).alias("key")).distinct()
    key = F.struct("doc_id", exact_dedup.text_digest(F.col("text")).alias("digest"))
    return one_row_per_key(docs, key, chosen).select("doc.*")


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id, a missing id first."""
    found = simhash.near_duplicates(docs.select(row_key(docs).alias("key"), "text"), "key")
    chosen = found.select(F.col("component_id").alias("key")).distinct()
    return one_row_per_key(docs, row_key(docs), chosen).select("doc.*")


def source_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix uses them, so repeated ones appear in several rows."""
    mixed = mixing.mix(docs.select(row_key(docs).alias("key"), "text", "source"), F.array("source"), id_col="key")
    uses = mixed.groupBy(F.col("doc_id").alias("key")).agg(F.sum("uses").cast("int").alias("uses")).filter("uses > 0")
    taken = one_row_per_key(docs, row_key(docs), uses)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "uses"))).select("doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return docs.select("doc_id", "source", bpe.BpeCodec(spark, word_bpe_file()).encode(F.col("text")).alias("token_ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("SimHash near-dedup", near_copies),
    ("mixing sources to target weights", source_weights),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, folder)
