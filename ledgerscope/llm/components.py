"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.tables import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(smallest, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _from_larger(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of those neighbours. Edges run from larger to smaller."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(smallest, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; root is the smallest node it can reach.

    ``links`` holds pairs of BIGINT nodes in its first two columns. Alternates two
    steps that turn each component into a star around its smallest node. The
    number of passes grows with the logarithm of the longest chain. A node with
    many neighbours is reduced to its smallest neighbour before the join.
    """
    a, b = links.columns[:2]
    ordered = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    edges, before = stored(ordered, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        edges = stored(_from_larger(_to_smallest(edges)), "links")
