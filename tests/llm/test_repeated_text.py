import random

import numpy as np
import pytest

from ledgerscope.llm import repeated_text
from ledgerscope.llm.tables import stored
from tests.llm.rows import documents, texts


def plain(made, length):
    data = [(t or "").encode() for t in made]
    first = {}
    for i, d in enumerate(data):
        for s in range(len(d) - length + 1):
            first.setdefault(d[s:s + length], i)
    out = {}
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for s in range(len(d) - length + 1):
            if first[d[s:s + length]] < i:
                gone[s:s + length] = [True] * length
        out[i] = (len(d), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), bytes(b for b, g in zip(d, gone) if not g))
    return out


def passages(seed, count):
    """Texts that share passages of about the threshold's length, in changing surroundings."""
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choice("abé ") for _ in range(n))
    shared = [letters(rng.randrange(40, 90)) for _ in range(12)] + ["ab" * 60, "a" * 130]
    return ["".join(letters(rng.randrange(0, 60)) + rng.choice(shared) for _ in range(rng.randrange(0, 5))) for _ in range(count)]


@pytest.mark.parametrize("length, made", [(50, texts() + passages(1, 150)), (12, passages(3, 60)), (31, passages(5, 200))])
def test_cuts_what_brute_force_cuts(spark, length, made):
    docs = stored(documents(spark, made).repartition(5), "test")
    out = repeated_text.remove_repeats(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out} == plain(made, length)


def test_stretches_with_a_common_digit_do_not_meet_in_one_task(spark):
    made = [(i, 7, i, 5 if i < 2 else 100 + i, 0, False) for i in range(2000)] + [(2000, 8, 1, 0, 0, True), (2001, 8, 2, 0, 0, False), (2002, 9, 1, 0, 0, True)]
    rows = spark.createDataFrame(made, "at long, digit long, content long, left long, right long, tied boolean")
    found = repeated_text._may_share_windows(rows)
    assert sorted(r["at"] for r in found.collect()) == [0, 1, 2000, 2001]
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()


def test_an_empty_table_gives_no_rows(spark):
    assert repeated_text.remove_repeats(stored(documents(spark, []), "test")).count() == 0


def test_first_digits_do_not_depend_on_pieces(monkeypatch):
    data = np.frombuffer("".join(passages(4, 30)).encode(), np.uint8)
    (*_, whole), = repeated_text._pieces(data, 50)
    monkeypatch.setattr(repeated_text, "PIECE", 64)
    parts = list(repeated_text._pieces(data, 50))
    assert len(parts) > 9 and (np.concatenate([first for *_, first in parts]) == whole).all()
