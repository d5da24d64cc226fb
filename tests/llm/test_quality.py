import re
from collections import Counter

from ledgerscope.llm import quality
from tests.llm.rows import documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_match_plain_python(spark):
    made = texts() + ["a b c x a b c", "a a a a", "\n\nx\nx\n x\nx", "q " * 3000 + "z"]
    out = quality.assess(documents(spark, made)).collect()
    assert len(out) == len(made)
    for r in out:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected(made[r.doc_id]), made[r.doc_id]
        assert not (r.kept and r.base_failed)


def test_long_texts_have_no_chance_repeats(spark):
    # The hashes of these two windows agree in their 46 high bits.
    made = " ".join(["w511237 x y", *(f"a{i}" for i in range(140_000)), "w16423545 x y"])
    assert [r.n_repeat_words for r in quality.assess(documents(spark, [made, f"{made} x y a0"])).collect()] == [0, 6]


def test_the_stage_keeps_what_the_assessment_keeps(spark):
    prose = " ".join(f"word{i} follows" for i in range(60))
    docs = documents(spark, [*texts(), prose])
    kept = {r.doc_id for r in quality.assess(docs).filter("kept").collect()}
    left = quality.reject(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == kept and len(texts()) in kept


def test_order_prefers_rules_that_reject_more(spark):
    from pyspark.sql import functions as F

    docs = documents(spark, ["a"] * 50)
    order = quality.order_rules(docs, {"never": F.lit(False), "always": F.col("text") == "a"})
    assert order == ["always", "never"]


def test_runs_without_python(spark):
    plan = quality.assess(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_an_empty_table_gives_no_rows(spark):
    assert quality.assess(documents(spark, [])).count() == 0
