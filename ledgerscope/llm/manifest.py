"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves of one tree per part of the dataset, and the parts' roots are leaves
of the tree above. A level is built by a slot pivot: conditional aggregates spread
the children of each parent over as many columns as the tree fans out. All columns
concatenated give the parent's digest; all but a child's own give its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.tables import stored

FANOUT = 16
NO_PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike; '-' stands for NULL."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]).cast("binary"), 256)


def siblings(path: Column) -> Column:
    """All sibling digests of a proof, level by level from the leaf to the root, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(path, digest, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]).cast("binary"), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` in their ``tree`` by ``order``, from 0, and the tree's ``size``.

    Rows are dealt out by ranges, so that a tree with most of the rows is numbered by many tasks.
    """
    ranges = stored(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "manifest-order")
    counts = ranges.groupBy("tree", "range").agg(F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tree", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return ranges.withColumn("within", within).join(counts, ["tree", "range"]).select(
        "tree", (F.col("first") + F.col("within")).alias("at"), "size", "digest", "row")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes``, each with its parents' children in columns, and the root of each tree.

    There is one level at least; the root of a tree that is complete moves up unchanged.
    """
    levels, most = [], nodes.agg(F.max("size")).first()[0] or 0
    slots = [f"slot{k}" for k in range(FANOUT)]
    while not levels or most > 1:
        child = lambda k: F.first(F.when(F.col("at") % FANOUT == k, F.struct("digest", "row")), ignorenulls=True)
        groups = nodes.groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at")).agg(
            F.max("size").alias("size"), *[child(k).alias(slot) for k, slot in enumerate(slots)])
        levels.append(stored(groups, "manifest-level"))
        joined = F.concat_ws("", *[f"{slot}.digest" for slot in slots]).cast("binary")
        nodes = levels[-1].select("tree", "at", F.ceil(F.col("size") / FANOUT).alias("size"),
                                  F.when(F.col("size") == 1, F.col("slot0.digest")).otherwise(F.sha2(joined, 256)).alias("digest"),
                                  F.lit(None).cast("boolean").alias("row"))
        most = -(-most // FANOUT)
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their proofs. ``tops`` has a row per tree: the ``path`` above its root, and columns that hold for all its leaves."""
    others = [c for c in tops.columns if c not in ("tree", "path")]
    found = tops.withColumn("at", F.lit(0).cast("long"))
    for groups in reversed(levels):
        digests = [F.col(f"slot{k}.digest") for k in range(FANOUT)]
        beside = lambda k: F.struct(F.concat_ws("", *digests[:k]).alias("before"), F.concat_ws("", *digests[k + 1:]).alias("after"))
        children = [F.struct((F.col("at") * FANOUT + k).alias("at"), F.col(f"slot{k}.digest").alias("digest"), F.col(f"slot{k}.row").alias("row"),
                             F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array(beside(k)), "path")).alias("path"))
                    for k in range(FANOUT)]
        above = found.select("tree", "at", "path", *others)
        found = groups.join(above, ["tree", "at"]).select("tree", *others, F.inline(F.array(*children))).filter("digest IS NOT NULL")
    return found


def manifest(rows: DataFrame, part_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot`` (their part's digest), ``root`` (the dataset's) and ``path``, the proof.

    ``rows`` has a ``digest`` per row, as from ``row_digest``. In a part, rows are ordered
    by id, a NULL id first and rows with the same id by digest; a NULL part comes first.
    ``fold(digest, path)`` gives the root for an unchanged row and another one
    for any other. An empty table has no rows and no root.
    """
    leaves = stored(rows.select(F.struct(F.col(part_col).alias("part")).alias("tree"), F.col(id_col).alias("id"), "digest",
                                F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), "manifest-leaves")
    levels, parts = _climb(_numbered(leaves, ["id", "digest"]))
    parts = parts.select(F.lit(0).alias("tree"), "digest", F.col("tree").alias("row"))
    upper, roots = _climb(_numbered(parts, ["row"]))
    roots = roots.select("tree", F.array().cast(NO_PATH).alias("path"), F.col("digest").alias("root"))
    tops = _descend(upper, roots).select(F.col("row").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return _descend(levels, tops).select("row.*", "subroot", "root", "path")


def check(rows: DataFrame, part_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Whether each row's ``claimed`` digest, taken from a copy of the dataset, still leads to the root.

    ``rows`` has ``digest`` and ``claimed``. Returns the id, leaf, subroot, root,
    proof_sha256 (digest of the siblings), folded_root and verified, one row per input row.
    """
    proofs = manifest(rows, part_col, id_col)
    return proofs.select(id_col, F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings(F.col("path")).cast("binary"), 256).alias("proof_sha256"),
                         fold(F.col("claimed"), F.col("path")).alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))
