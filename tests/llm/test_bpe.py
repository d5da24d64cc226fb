import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerscope.llm import bpe, queries
from ledgerscope.llm.bpe import BpeCodec, ForcedBoundaryEncoder
from tests.llm.rows import documents, texts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names the folder of tokenizer files")


@pytest.fixture(scope="module")
def both():
    with open(FILE, encoding="utf-8") as f:
        return ForcedBoundaryEncoder(f.read()), Tokenizer.from_file(FILE)


def check(both, text):
    own, library = both
    ids = library.encode(text, add_special_tokens=False).ids
    encoded = own.encode(text)
    assert np.frombuffer(encoded, "<u4").tolist() == ids
    assert own.decode(encoded) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ["", "Hello  World", "it's we'll 'S", "a<|endoftext|> b<|startoftext|>", "ΑΣ ΣΑΣ", "İstanbul ǅ", "été",
                                  "x\x1cy\x85z w​v", "½ ² Ⅷ ٣4", "…###!?<|endof", "日本語テキスト🙂👩‍👩‍👧", "\x00\x01", "qzxjkvwqqq" * 50])
def test_special_cases_match_the_library(both, text):
    check(both, text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8", max_codepoint=0x24F) | st.sampled_from(" 'sSΣσ\n日🙂<|>"), max_size=60))
def test_any_text_matches_the_library(both, text):
    check(both, text)


def test_each_word_is_encoded_once_wherever_it_stands(both, monkeypatch):
    met = []
    encoder = ForcedBoundaryEncoder(both[0].definition)
    encode = encoder.words
    monkeypatch.setattr(encoder, "words", lambda words: met.extend(words) or encode(words))
    made = ["Rivers, rivers.\nrivers! (lakes)", None, "lakes<|endoftext|>rivers"]
    for _ in range(2):
        for text, ids in zip(made, encoder.encode_all(made), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == both[1].encode(text or "", add_special_tokens=False).ids
    assert sorted(met) == ["!", "(", ")", ",", ".", "lakes", "rivers"]


def test_texts_encoded_together_or_after_starting_anew_match_the_library(both, monkeypatch):
    made = texts()
    monkeypatch.setattr(bpe, "AT_ONCE", 500)
    monkeypatch.setattr(bpe, "KEPT", 2000)
    for text, ids in zip(made, ForcedBoundaryEncoder(both[0].definition).encode_all(made), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == both[1].encode(text or "", add_special_tokens=False).ids


def test_columns_round_trip(spark, both):
    made = texts()
    codec = BpeCodec(spark, FILE)
    ids = documents(spark, made).select("doc_id", codec.encode(F.col("text")).alias("ids"))
    for r in ids.withColumn("decoded", codec.decode(F.col("ids"))).collect():
        expected = both[1].encode(made[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == expected
        assert r.decoded == both[1].decode(expected, skip_special_tokens=False)


def test_texts_are_encoded_once_however_often_ids_are_used(spark, workdir):
    documents(spark, ["a text"]).write.parquet(f"{workdir}/documents.parquet")
    plan = queries.bpe_round_trip(spark, workdir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("[encode_and_decode(") == 1 and plan.count("ArrowEvalPython") == 1


def test_a_definition_with_other_rules_is_refused():
    with open(FILE, encoding="utf-8") as f:
        text = f.read()
    with pytest.raises(ValueError):
        ForcedBoundaryEncoder(text.replace('"NFC"', '"NFD"'))
