"""Periodic runs against a search that tries every period at every word."""

import hashlib
import random

import pytest

from ledgerscope.llm import periodic_runs
from tests.llm.rows import documents, texts


def every_run(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((at, length, period) for (at, length), period in found.items())


def without_repetitions(words, runs):
    return [w for i, w in enumerate(words) if not any(at + period <= i < at + length for at, length, period in runs)]


def repetitive(rng):
    words = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randrange(90))]
    at, period = rng.randrange(len(words) + 1), rng.randrange(1, 12)
    return words[:at] + [(words[at:at + period] or ["x"])[i % len(words[at:at + period] or ["x"])] for i in range(len(words) - at)]


def test_runs_equal_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(400):
        held = [[w.encode() for w in repetitive(rng)] for _ in range(rng.randrange(1, 6))]
        runs, collapsed = periodic_runs._describe(held)
        for words, own, text in zip(held, runs, collapsed):
            expected = every_run(words)
            assert [tuple(r) for r in own.tolist()] == expected
            assert text == b" ".join(without_repetitions(words, expected))


@pytest.mark.parametrize("words_at_once", [1, 50, 1 << 18])
def test_every_document_has_its_runs_and_its_collapsed_text(spark, monkeypatch, words_at_once):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", words_at_once)
    made = [*texts(), "go " * 5, "go " * 6, "a b " * 4000, "x " + "very  long \n" * 4 + "y"]
    out = {r.doc_id: r for r in periodic_runs.find_runs(documents(spark, made)).collect()}
    assert len(out) == len(made)
    for i, text in enumerate(made):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = every_run(words) if len(words) < 2000 else [(0, 8000, 2)]
        assert [tuple(r) for r in out[i].runs] == expected
        assert out[i].collapsed == " ".join(without_repetitions(words, expected))


def test_the_summary_names_the_run_that_repeats_most(spark):
    made = ["a " * 8 + "b c " * 8 + "d " * 8, "plain words only", None]
    out = {r.doc_id: r for r in periodic_runs.summarize(periodic_runs.find_runs(documents(spark, made))).collect()}
    assert (out[0].n_runs, out[0].start, out[0].length, out[0].period, out[0].exponent_milli) == (3, 0, 8, 1, 8000)
    assert out[0].runs_sha256 == hashlib.sha256(b"0,8,1\n8,16,2\n24,8,1\n").hexdigest()
    assert out[0].collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    for i in (1, 2):
        assert (out[i].n_runs, out[i].start, out[i].length, out[i].period, out[i].exponent_milli) == (0, None, None, None, None)
        assert out[i].runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_an_empty_table_has_no_rows(spark):
    assert periodic_runs.find_runs(documents(spark, [])).count() == 0
