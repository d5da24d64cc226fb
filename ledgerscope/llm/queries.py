"""Runnable jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import bpe, exact_dedup, mixing, private_data, quality, repeated_text, simhash, warc
from ledgerscope.llm.tables import new_folder, read_table, stored

INDEX_BUCKETS = 64


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document which exact copy stays, after adding all to a new digest index."""
    index = exact_dedup.DigestIndex(spark, new_folder(spark, "digest-index"), INDEX_BUCKETS)
    return exact_dedup.deduplicate(read_table(spark, folder, "documents"), index)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality.assess(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document so that sources reach their target sizes."""
    mixed = mixing.mix(read_table(spark, folder, "documents"), F.array("source"))
    return mixed.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), "taken")


def word_bpe_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    codec = bpe.BpeCodec(spark, word_bpe_file())
    both = read_table(spark, folder, "documents").select("doc_id", codec.encode_and_decode(F.col("text")).alias("both"))
    decoded = both.select("doc_id", "both.*")
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in each document."""
    found = private_data.find(read_table(spark, folder, "documents"))
    ruled = F.filter("spans", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(ruled).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as read back from archives that all pages were written to. Bytes that can't be read fail the job."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", F.col("html").alias("payload"))
    records = warc.read_archives(warc.write_archives(pages, new_folder(spark, "archives")))
    damage = F.raise_error(F.concat_ws(" ", F.lit("unreadable bytes in"), "path", F.lit("at"), "offset", "error")).cast("long")
    return records.select(F.when(F.col("error").isNotNull(), damage).otherwise(F.col("page_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the passages that earlier documents hold."""
    kept = repeated_text.remove_repeats(read_table(spark, folder, "documents"))
    return stored(kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")), "repeated-passages")
