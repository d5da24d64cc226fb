"""Near-duplicates by SimHash, found through a Gray-order hierarchical index.

Fingerprints that differ in at most k of 64 bits agree in one of k + 1 pieces of
those bits. Each distinct fingerprint is sent to one group per piece. Within a
group, fingerprints sorted by Gray rank have neighbours that share many bits. An
index node holds the bits its members share beyond those of its parent, so a
search adds up differences on the way down and leaves a whole subtree once they
exceed k, or takes all of it once the rest cannot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.components import connected_components
from ledgerscope.llm.tables import stored

BITS = 64
#: Children of an index node.
FANOUT = 8
#: Search states held at once.
FRONTIER = 1 << 20
#: Fingerprints searched together; larger groups are split by further bits first.
GROUP_ROWS = 1 << 17
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit fingerprint: each bit as in most of the text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[part], ends[part])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def gray_rank(bits: Column) -> Column:
    """Position of a bit pattern in Gray order, in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _link(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i]; ``root`` maps each entry to the smallest of its set."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != (up := root[root])).any():
            root = up


class GrayIndex:
    """Index over fingerprints sorted by group and Gray rank; each group is a tree of its own."""

    def __init__(self, group: np.ndarray, bits: np.ndarray):
        first = np.arange(len(bits))
        level = {"group": group, "bits": bits, "shared": np.full(len(bits), ~np.uint64(0)), "first": first, "last": first}
        self.levels = [level]
        while len(level["group"]) > 1 and (level["group"][1:] == level["group"][:-1]).any():
            start = np.flatnonzero(np.r_[True, level["group"][1:] != level["group"][:-1]])
            offset = np.arange(len(level["group"])) - np.repeat(start, np.diff(np.r_[start, len(level["group"])]))
            cut = np.flatnonzero(offset % FANOUT == 0)
            end = np.r_[cut[1:], len(offset)] - 1
            all_on, any_on = np.bitwise_and.reduceat(level["bits"], cut), np.bitwise_or.reduceat(level["bits"], cut)
            shared = np.bitwise_and.reduceat(level["shared"], cut) & ~(all_on ^ any_on)
            level["own"] = level["shared"] & ~np.repeat(shared, end - cut + 1)
            level = {"group": level["group"][cut], "bits": all_on, "shared": shared, "child": cut, "end": end,
                     "first": level["first"][cut], "last": level["last"][end]}
            self.levels.append(level)
        level["own"] = level["shared"]

    def sets(self, max_bits: int) -> np.ndarray:
        """For each fingerprint the smallest position it is linked to by steps of at most ``max_bits`` bits."""
        bits, top = self.levels[0]["bits"], self.levels[-1]
        root = np.arange(len(bits))
        roots_of = np.repeat(np.arange(len(top["first"])), top["last"] - top["first"] + 1)
        height = len(self.levels) - 1
        waiting = [(height, root[at:at + FRONTIER // FANOUT], roots_of[at:at + FRONTIER // FANOUT], None)
                   for at in range(0, len(bits), FRONTIER // FANOUT)]
        while waiting:
            height, query, node, differing = waiting.pop()
            level = self.levels[height]
            more = np.bitwise_count((bits[query] ^ level["bits"][node]) & level["own"][node]).astype(np.int16)
            differing = more if differing is None else differing + more
            ahead = (differing <= max_bits) & (level["last"][node] > query)
            query, node, differing = query[ahead], node[ahead], differing[ahead]
            whole = differing + np.bitwise_count(~level["shared"][node]) <= max_bits
            root = _link(root, query[whole], level["first"][node[whole]])
            if height == 0:
                continue
            for n in np.unique(node[whole]):
                members = np.arange(level["first"][n], level["last"][n])
                root = _link(root, members, members + 1)
            query, node, differing = query[~whole], node[~whole], differing[~whole]
            width = level["end"][node] - level["child"][node] + 1
            for at in range(0, len(query), FRONTIER // FANOUT):
                part = slice(at, at + FRONTIER // FANOUT)
                w = width[part]
                step = np.arange(w.sum()) - np.repeat(np.cumsum(w) - w, w)
                waiting.append((height - 1, np.repeat(query[part], w), np.repeat(level["child"][node[part]], w) + step,
                                np.repeat(differing[part], w)))
        return root


def _pieces(fingerprints: DataFrame, low: int, width: int, count: int, name: str) -> DataFrame:
    """One row per piece of the ``width`` bits from bit ``low`` on."""
    edges = [low + i * width // count for i in range(count + 1)]
    piece = [F.struct(F.lit(i).alias("n"), F.shiftrightunsigned("bits", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
             for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    return fingerprints.withColumn(name, F.explode(F.array(*piece)))


def _groups(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(key, bits) so that fingerprints within ``max_bits`` bits meet under a key.

    The fingerprints of a large group are dealt anew by pieces of their other bits.
    """
    count = max_bits + 1
    rows = _pieces(fingerprints, 0, BITS, count, "piece")
    large = rows.groupBy("piece").count().filter(F.col("count") > GROUP_ROWS).select("piece", F.lit(True).alias("large"))
    rows = rows.join(large, "piece", "left")
    whole = rows.filter("large IS NULL").select(F.xxhash64("piece").alias("key"), "bits")
    split = []
    for n in range(count):
        low, high = n * BITS // count, (n + 1) * BITS // count
        turned = F.shiftrightunsigned("bits", high).bitwiseOR(F.shiftleft("bits", BITS - high)) if high < BITS else F.col("bits")
        rest = rows.filter(F.col("large") & (F.col("piece.n") == n)).withColumn("original", F.col("bits")).withColumn("bits", turned)
        split.append(_pieces(rest, 0, BITS - (high - low), count, "part").select(F.xxhash64("piece", "part").alias("key"), F.col("original").alias("bits")))
    for part in split:
        whole = whole.union(part)
    return whole


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints reachable in steps of ``max_bits`` bits.

    ``fingerprints`` has one BIGINT column ``bits`` without repeats. A group returns
    one link per member at most, not all its pairs.
    """
    def search(tables: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(tables)
        key, bits = rows["key"].to_numpy(), rows["bits"].to_numpy()
        root = GrayIndex(key, bits.view(np.uint64)).sets(max_bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": bits[linked], "b": bits[root[linked]]})

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held, size = [*held, batch], size + len(batch)
            if size >= GROUP_ROWS:
                rows = pd.concat(held)
                open_key = rows["key"].to_numpy() == rows["key"].iloc[-1]
                if not open_key.all():
                    yield search([rows[~open_key]])
                    rows = rows[open_key]
                held, size = [rows], len(rows)
        if size:
            yield search(held)

    groups = _groups(fingerprints, max_bits).repartition("key").sortWithinPartitions("key", gray_rank(F.col("bits")))
    return groups.mapInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and the component of near-duplicates it belongs to.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest id
    reachable over fingerprints that differ in at most ``max_bits`` bits. NULL,
    empty and blank texts have fingerprint zero and are linked like any other. Rows
    repeated with the same id are returned as often; an empty table gives no rows.
    """
    marked = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("bits")), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("bits"), max_bits))
    members = distinct.join(roots, distinct.bits == roots.node, "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    named = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = members.join(named, "root").select("bits", "component_id")
    return marked.join(component, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
