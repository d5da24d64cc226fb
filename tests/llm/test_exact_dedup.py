import hashlib
import string

from ledgerscope.llm import tables
from ledgerscope.llm.exact_dedup import DigestIndex, deduplicate
from tests.llm.rows import documents, texts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_groups_match_a_plain_grouping(spark, workdir):
    made = texts()
    groups = {}
    for i, t in enumerate(made):
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    out = {r.doc_id: r for r in deduplicate(documents(spark, made), DigestIndex(spark, f"{workdir}/index", 4)).collect()}
    assert len(out) == len(made)
    for text, ids in groups.items():
        for i in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert (out[i].keep_id, out[i].group_size, out[i].kept, out[i].text_sha256) == (max(ids), len(ids), i == max(ids), digest)


def test_later_batches_yield_to_the_stored_index(spark, workdir):
    first = documents(spark, ["a", "b"])
    deduplicate(first, DigestIndex(spark, f"{workdir}/index", 4)).collect()
    reopened = DigestIndex(spark, f"{workdir}/index", 4)
    later = first.selectExpr("doc_id + 10 AS doc_id", "IF(doc_id = 0, text, 'c') AS text")
    out = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(later, reopened).collect()}
    assert out == {10: (0, False), 11: (11, True)}
    deduplicate(later, reopened).collect()
    assert reopened.rows().count() == 3


def test_index_side_of_the_join_is_not_shuffled(spark, workdir):
    index = DigestIndex(spark, f"{workdir}/index", 4)
    new = spark.createDataFrame([("d", 1)], "digest string, keep_id long")
    plan = new.join(index.rows().select("digest").hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_an_empty_table_gives_no_rows(spark, workdir):
    assert deduplicate(documents(spark, []), DigestIndex(spark, f"{workdir}/index", 4)).count() == 0


def test_an_index_keeps_its_bucket_count(spark, workdir):
    docs = documents(spark, [f"text {i}" for i in range(60)])
    deduplicate(docs, DigestIndex(spark, f"{workdir}/index", 4)).collect()
    reopened = DigestIndex(spark, f"{workdir}/index", 8)
    later = docs.withColumn("doc_id", docs.doc_id + 100)
    assert all(r.keep_id < 100 and not r.kept for r in deduplicate(later, reopened).collect()) and reopened.rows().count() == 60


def test_large_groups_are_joined_without_meeting_in_a_task(spark, workdir, monkeypatch):
    monkeypatch.setattr(tables, "MOST_HOT_GROUPS", 10)
    made = ["same"] * 50 + [f"text {i // 2}" for i in range(50)]
    out = {r.doc_id: (r.keep_id, r.group_size) for r in deduplicate(documents(spark, made), DigestIndex(spark, f"{workdir}/index", 4)).collect()}
    assert out == {i: (49, 50) if i < 50 else (i | 1, 2) for i in range(100)}
