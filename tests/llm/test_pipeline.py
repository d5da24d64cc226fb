"""The stages on small tables whose ids are missing or repeat. All texts are made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerscope.llm.mixing import mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, doc string, uses string"


def rows(*docs):
    return [(i, text, "en", source, None, None, "x", None) for i, text, source in docs]


ODD = rows((1, "alpha beta gamma delta", "a"), (1, "one two three four five six", "a"), (2, "same text here now", "b"),
           (2, "same text here now", "b"), (3, "One two three four five SIX", None), (None, "a row without an id", "a"), (4, None, "b"), (5, "", "b"))


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "sort-merge"])
def odd(spark, request):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield spark.createDataFrame(ODD, SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def listed(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_exact_copies_leave_one_row_of_each_text(spark, odd):
    out = corpus_pipeline.exact_copies(spark, odd, "")
    assert out.columns == odd.columns
    assert listed(out) == sorted([(1, "alpha beta gamma delta"), (2, "same text here now"), (3, "One two three four five SIX"),
                                  (None, "a row without an id"), (5, "")], key=str)


def test_near_copies_leave_one_row_of_each_group(spark, odd):
    out = corpus_pipeline.near_copies(spark, odd, "")
    assert out.columns == odd.columns
    assert listed(out) == sorted([(1, "alpha beta gamma delta"), (1, "one two three four five six"), (2, "same text here now"),
                                  (None, "a row without an id"), (4, None)], key=str)


def test_source_weights_repeat_rows_as_often_as_the_mix_uses_them(spark, odd):
    out = corpus_pipeline.source_weights(spark, odd, "")
    assert out.columns == odd.columns
    taken = Counter()
    for r in out.collect():
        taken[r.source] += len((r.text or "").split())
    targets = {r.sources[0]: r.targets[0] for r in mix(odd, F.array("source")).collect()}
    assert all(abs(taken[source] - target) <= 6 for source, target in targets.items())


def test_stages_pass_an_empty_table_through(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0


def test_the_whole_run_encodes_clean_documents_once_per_use(spark, tmp_path):
    clean = [" ".join(f"w{i}x{n}" for n in range(60)) for i in range(6)]
    docs = rows(*[(i, t, "ab"[i % 2]) for i, t in enumerate(clean)], (7, clean[0].upper(), "a"), (8, "too short", "a"))
    spark.createDataFrame(docs, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} <= {1, 2, 3, 4, 5, 7}
    assert 6 <= len(out) <= 12 and all(len(r.token_ids) > 0 for r in out)
