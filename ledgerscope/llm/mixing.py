"""Mix documents so that sources reach target sizes.

Documents are added up by the set of sources they belong to. A minimum-cost flow
routes the words of each set to the sources' quotas; the second use of a word
costs more than the first, so repetition is spread before anything repeats. Each
set then selects its documents in a seeded order until its share is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.tables import stored

#: Parts into which each set's seeded order is cut; one part alone is sorted.
PARTS = 4096


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its source; the excess is dealt again by weight."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def route(pattern_sizes: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], most: int) -> list[int]:
    """Words each pattern supplies when quotas are met at the least cost.

    ``members[p]`` lists the sources pattern p belongs to. Use k of a pattern's
    words costs k, for k up to ``most``. Cheapest augmenting paths are added one at
    a time; the graph has a node per pattern and source only.
    """
    patterns, sources = len(pattern_sizes), len(quotas)
    start, end = patterns + sources, patterns + sources + 1
    arcs: list[list[int]] = []  # from, to, room, cost; the reverse arc follows each arc

    def arc(a: int, b: int, room: int, cost: int) -> None:
        arcs.extend(([a, b, room, cost], [b, a, 0, -cost]))

    for p, size in enumerate(pattern_sizes):
        for use in range(1, most + 1):
            arc(start, p, size, use)
        for s in members[p]:
            arc(p, patterns + s, most * size, 0)
    for s, quota in enumerate(quotas):
        arc(patterns + s, end, quota, 0)
    while True:
        cost, via = {start: 0}, {}
        changed = True
        while changed:
            changed = False
            for i, (a, b, room, price) in enumerate(arcs):
                if room and a in cost and cost[a] + price < cost.get(b, 1 << 60):
                    cost[b], via[b], changed = cost[a] + price, i, True
        if end not in via:
            break
        path, at = [], end
        while at != start:
            path.append(via[at])
            at = arcs[via[at]][0]
        room = min(arcs[i][2] for i in path)
        for i in path:
            arcs[i][2] -= room
            arcs[i ^ 1][2] += room
    return [sum(b[2] for a, b in zip(arcs[::2], arcs[1::2]) if a[0] == start and a[1] == p) for p in range(patterns)]


def _select(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Turn each pattern's quota into uses per document.

    Every document is used ``whole`` times, and once more if it comes early enough
    in the seeded order. Sizes are added up per part of that order, so that only the
    part in which the quota ends has to be sorted, whatever a pattern's size.
    """
    part = F.pmod(F.shiftrightunsigned("order", 20), F.lit(PARTS))
    docs = docs.withColumn("part", part)
    before = Window.partitionBy("pattern").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = docs.groupBy("pattern", "part").agg(F.sum("size").alias("part_size")).join(F.broadcast(plan), "pattern")
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
    parts = parts.select("pattern", "part", "whole", (F.col("extra") - F.col("before")).alias("room"), "part_size")
    rows = docs.join(parts, ["pattern", "part"])
    cut = (F.col("room") > 0) & (F.col("room") < F.col("part_size"))
    inside = Window.partitionBy("pattern", "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    sorted_ = rows.filter(cut).withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    sorted_ = sorted_.withColumn("more", (2 * (F.col("room") - F.col("ahead")) >= F.col("size")).cast("long")).drop("ahead")
    return rows.filter(~cut).withColumn("more", (F.col("room") > 0).cast("long")).union(sorted_).withColumn("uses", F.col("whole") + F.col("more"))


def mix(docs: DataFrame, sources: Column, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
        id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> DataFrame:
    """How often each document is used so that sources come near their targets.

    ``sources`` is an array column with the sources of a document. Sources in code
    point order, NULL last, take ``weights`` in turn and share ``share`` times all
    words; none gets more than ``most`` times its own words. Returns doc_id, sources,
    size, uses, taken and, per source of the document, source_sizes and targets.
    Texts without words have size 0 and are used ``whole`` times like others of their
    set. The driver holds one row per distinct set of sources, never documents.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.array_sort(F.array_distinct(sources)).alias("pattern"), words.alias("size"),
                              F.xxhash64(F.lit(seed), F.col(id_col)).alias("order")), "mix")
    sets = [(tuple(r.pattern), r.size) for r in rows.groupBy("pattern").agg(F.sum("size").alias("size")).collect()]
    sets.sort(key=lambda x: [(s is None, s or "") for s in x[0]])
    names = sorted({s for pattern, _ in sets for s in pattern}, key=lambda s: (s is None, s or ""))
    sizes = [sum(size for pattern, size in sets if s in pattern) for s in names]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(x[1] for x in sets), most)
    supplied = route([x[1] for x in sets], [[names.index(s) for s in pattern] for pattern, _ in sets], [round(t) for t in targets], most)
    plan = [(list(pattern), given // size if size else 1, given % size if size else 0,
             [sizes[names.index(s)] for s in pattern], [targets[names.index(s)] for s in pattern])
            for (pattern, size), given in zip(sets, supplied)]
    schema = "pattern array<string>, whole long, extra long, source_sizes array<long>, targets array<double>"
    plan = docs.sparkSession.createDataFrame(plan, schema)
    used = _select(rows, plan.select("pattern", "whole", "extra"))
    return used.join(F.broadcast(plan.select("pattern", "source_sizes", "targets")), "pattern").select(
        "doc_id", F.col("pattern").alias("sources"), "size", "source_sizes", "targets", "uses", (F.col("uses") * F.col("size")).alias("taken"))
