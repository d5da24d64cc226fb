import pytest
from pyspark.sql import functions as F

from ledgerscope.llm.mixing import mix, route, source_targets
from tests.llm.rows import documents, texts


def test_targets_share_by_weight_up_to_the_limit():
    assert source_targets([100, 100, 100], [5, 2, 1], 450, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert source_targets([10, 0], [5, 2], 15, 2) == [20, 0] or sum(source_targets([10, 0], [5, 2], 15, 2)) == 15


def test_flow_repeats_a_set_only_when_others_are_used_up():
    # The third set belongs to both sources and is used before any repetition.
    assert route([10, 10, 10], [[0], [1], [0, 1]], [15, 15], 2) == [10, 10, 10]
    assert route([10, 10], [[0], [1]], [20, 5], 2) == [20, 5]


def test_sources_come_near_their_targets(spark):
    made = texts(count=900)
    docs = documents(spark, made)
    out = mix(docs, F.array("source")).collect()
    assert len(out) == len(made)
    size = {i: len((t or "").replace(" ", "x").split()) for i, t in enumerate(made)}
    by = {}
    for r in out:
        assert r.taken in (0, r.size, 2 * r.size) and r.size == size[r.doc_id]
        s = by.setdefault(r.sources[0], [0, 0, r.targets[0]])
        s[0] += r.size
        s[1] += r.taken
    assert sum(t for _, _, t in by.values()) == pytest.approx(1.5 * sum(size.values()))
    for total, taken, target in by.values():
        assert abs(taken - target) <= 400 and target <= 2 * total
    assert sorted(out) == sorted(mix(docs.repartition(5), F.array("source")).collect())


def test_documents_of_several_sources(spark):
    docs = documents(spark, ["a b c d"] * 90)
    both = F.when(F.col("doc_id") % 3 == 0, F.array(F.lit("x"))).when(F.col("doc_id") % 3 == 1, F.array(F.lit("y"))).otherwise(F.array(F.lit("y"), F.lit("x")))
    out = mix(docs, both, weights=(1, 1), share=1.0).collect()
    assert sum(r.taken for r in out) == 360 and all(r.uses == 1 for r in out)


def test_an_empty_table_gives_no_rows(spark):
    assert mix(documents(spark, []), F.array("source")).count() == 0
