"""Quality rules applied as a short-circuit cascade.

Each rule rejects documents by one measure of their text. A sample tells how
often a rule rejects and how long it takes; rules then run in order of rejections
per second, and a document leaves the cascade at the first rule that rejects it.
The order changes the cost and the reported reason, never who is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Documents drawn to estimate the rules' cost and selectivity.
SAMPLE_ROWS = 2000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, although a lambda inside the body uses it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.size(_words(text)).cast("long")


def word_chars(text: Column) -> Column:
    return F.length(F.array_join(_words(text), "")).cast("long")


def symbol_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))
    return _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long")


def _repeats(words: Column) -> Column:
    """Words covered by three-word windows that occur more than once.

    Sorting windows by their 64-bit hash, then position, brings equal ones together.
    """
    def window(word: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))

    def repeated(windows: Column) -> Column:
        same = lambda x, other: F.coalesce(x["hash"] == other["hash"], F.lit(False))
        return F.filter(windows, lambda x, k: same(x, F.get(windows, k - 1)) | same(x, F.get(windows, k + 1)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(p - F.get(at, k - 1), F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    windows = F.sort_array(F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), window))
    return _let(windows, lambda w: _let(F.sort_array(F.transform(repeated(w), lambda x: x["at"])), covered))


def repeated_words(text: Column) -> Column:
    return _let(_words(text), _repeats)


def measures(text: Column) -> Column:
    """All measures as one struct, with the text split into words once."""
    of_words = _let(_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeats(w).alias("n_repeat_words")))
    return F.struct(of_words.alias("words"), symbol_count(text).alias("n_symbols"), duplicate_lines(text).alias("n_dup_lines"))


#: How to compute each measure on its own.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": word_count, "word_chars": word_chars, "n_symbols": symbol_count,
    "n_dup_lines": duplicate_lines, "n_repeat_words": repeated_words}


def standard_rules(m: Mapping[str, Column], text: Column) -> dict[str, Column]:
    """Rules by name, each true where it rejects; ``m`` gives the measures as columns or expressions."""
    return {
        "too_short": m["n_words"] < 50,
        "repetitive": 100 * m["n_repeat_words"] > 50 * m["n_words"],
        "symbols": m["n_symbols"] * 5 > m["n_words"],
        "repeated_lines": 10 * m["n_dup_lines"] > 4 * F.size(F.split(F.coalesce(text, F.lit("")), "\n")),
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    }


def rules_on_text(text: Column) -> dict[str, Column]:
    """The standard rules, each computing only the measures it needs."""
    return standard_rules({name: measure(text) for name, measure in MEASURES.items()}, text)


def order_rules(docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second over about ``sample_rows`` documents, best first."""
    sample = docs.sample(min(1.0, sample_rows / max(1, docs.count())), seed=1).persist()
    try:
        sample.count()
        gain = {}
        for name, rejects in rules.items():
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rejects)).first()[0]
            gain[name] = rejected / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def first_rejection(rules: Mapping[str, Column], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects, NULL for documents that pass them all."""
    verdict = F.when(F.lit(False), F.lit(""))
    for name in order:
        verdict = verdict.when(rules[name], F.lit(name))
    return verdict


def reject(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass every standard rule, columns unchanged. NULL text has no words and is rejected."""
    rules = rules_on_text(F.col(text_col))
    return docs.filter(first_rejection(rules, order_rules(docs, rules)).isNull())


def assess(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of each document: kept, and the rule that rejected it.

    Returns one row per input row. Empty and NULL texts have no words and fail;
    an empty table gives no rows.
    """
    order = order_rules(docs, rules_on_text(F.col(text_col)))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("m", measures(F.col("text")))
    m = {name: F.col(f"m.{name}") for name in ("n_symbols", "n_dup_lines")}
    m |= {name: F.col(f"m.words.{name}") for name in ("n_words", "word_chars", "n_repeat_words")}
    rules = standard_rules(m, F.col("text"))
    return rows.select("doc_id", *(m[name].alias(name) for name in MEASURES),
                       (rules["too_short"] | rules["repetitive"]).alias("base_failed"),
                       first_rejection(rules, order).alias("rejected_by")).withColumn("kept", F.col("rejected_by").isNull())
