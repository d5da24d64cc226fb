"""Manifests against a tree built by hand in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import manifest
from tests.llm.rows import documents

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [None if row[c] is None else str(row[c]) for c in COLUMNS]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes):
    """The root above ``nodes`` and the sibling digests of each node, level by level."""
    proofs, under = ["" for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, owners = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k in range(len(run)):
                for i in under[at + k]:
                    proofs[i] += "".join(run[:k] + run[k + 1:])
            above.append(h(*run))
            owners.append(sum(under[at:at + 16], []))
        nodes, under = above, owners
    return nodes[0], proofs


def expected(rows):
    parts = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))):
        parts.setdefault(r["source"], []).append(r)
    order = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: climb([leaf(r) for r in parts[s]]) for s in order}
    root, upper = climb([subroots[s][0] for s in order])
    return sorted((str(r["doc_id"]), leaf(r), subroots[s][0], root, h(subroots[s][1][i] + upper[k]))
                  for k, s in enumerate(order) for i, r in enumerate(parts[s]))


def found(docs):
    rows = docs.withColumn("digest", manifest.row_digest(*COLUMNS)).withColumn("claimed", F.col("digest"))
    out = manifest.check(rows).collect()
    assert all(r.verified and r.folded_root == r.root for r in out)
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in out)


@pytest.mark.parametrize("count,sources", [(1, ["a"]), (16, [None]), (17, ["a"]), (300, ["a", "a", "é", None]), (40, [f"s{k}" for k in range(40)])])
def test_digests_and_proofs_equal_a_tree_built_by_hand(spark, count, sources):
    docs = documents(spark, [None if i % 7 == 3 else f"Text {i} é" for i in range(count)], sources)
    assert found(docs) == expected([r.asDict() for r in docs.collect()])


def test_rows_without_an_id_or_with_the_same_id_have_their_own_proofs(spark):
    docs = documents(spark, [f"t{i}" for i in range(40)]).withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 4))
    docs = docs.union(docs.limit(5))
    assert found(docs) == expected([r.asDict() for r in docs.collect()])


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    docs = documents(spark, ["One", "two", "Three", None])
    rows = docs.withColumn("digest", manifest.row_digest(*COLUMNS)).withColumn("text", F.lower("text"))
    out = {r.doc_id: r.verified for r in manifest.check(rows.withColumn("claimed", manifest.row_digest(*COLUMNS))).collect()}
    assert out == {0: False, 1: True, 2: False, 3: True}


def test_an_empty_table_has_no_rows(spark):
    assert manifest.check(documents(spark, []).withColumn("digest", F.lit("")).withColumn("claimed", F.lit(""))).count() == 0
