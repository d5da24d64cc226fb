import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerscope.llm import private_data
from tests.llm.rows import documents, texts

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# All of this personal data is made up for the test.
MADE_UP = ["mail a.b@x.example.com, or c@d", "host 10.0.0.1 and 999.1.1.1", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "call +1 (275) 555-7228 now",
           "write jo (at) x (dot) org", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "🙂 +49 30 123456, 4111111111111111"]


def plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            right = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                     "card": 16 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in double) % 10 == 0, "phone": 8 <= len(digits) <= 15}
            if right[kind]:
                found.append((kind, *m.span()))
    return found


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("a@@..b-_ +1255()0é"), max_size=50))
def test_rules_match_plain_patterns(text):
    assert private_data.rule_spans(text) == plain(text)


def test_rule_spans_stay_and_additions_do_not_overlap(spark):
    made = [*texts(), *MADE_UP * 12]
    for r in private_data.find(documents(spark, made)).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.by_rule] == plain(made[r.doc_id] or "")
        for s in r.spans:
            assert s.by_rule or all(s is t or s.end <= t.start or t.end <= s.start for t in r.spans)


def test_looser_forms_are_added_however_common_and_look_alikes_are_not(spark):
    # All of this personal data is made up for the test.
    rng = random.Random(4)
    words = lambda: " ".join(rng.choice(["the", "sun", "rises", "over", "every", "hill"]) for _ in range(8))
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    card = lambda: next(c for c in iter(lambda: "4" + digits(15), "") if private_data.luhn(c))
    address = lambda: ".".join(str(rng.randrange(1, 256)) for _ in range(4))
    taught = [f"{words()} ann{digits(2)}@mail.example.com {words()} +1 ({digits(3)}) 555-{digits(4)} {words()} {card()} {words()} {address()} {words()}" for _ in range(500)]
    loose = ["jo (at) example (dot) org", "jo.b[at]mail[dot]example[dot]com", "(275) 555-7228", "275-555-7228", "4111.1111.1111.1111", "10[.]21[.]122[.]133"]
    other = ["2024-03-15", "look (at) this", "noon @ home", "1.250.000", "1998-2004", "978-3-16-148410-0", "4111.1111.1111.1112", "a5f1234567890123b"]
    made = taught + [f"{words()} {x} {words()}" for x in (loose + other) * 60]
    found = {r.doc_id: [made[r.doc_id][s.start:s.end] for s in r.spans if not s.by_rule] for r in private_data.find(documents(spark, made)).collect()}
    shown = lambda x: sum(found[i] == [x] for i in range(500, len(made)) if f" {x} " in made[i])
    assert {x: shown(x) for x in loose} == dict.fromkeys(loose, 60)
    assert {x: shown(x) for x in other} == dict.fromkeys(other, 0) and not any(found[i] for i in range(500))


def test_redaction_and_tables_without_personal_data(spark):
    docs = documents(spark, [None, "nothing", MADE_UP[0]])
    found = docs.select("doc_id", "text").join(private_data.find(docs), "doc_id")
    shown = {r[0]: r[1] for r in found.select("doc_id", private_data.redact(F.col("text"), F.col("spans"))).collect()}
    assert shown[0] is None and shown[1] == "nothing" and shown[2].startswith("mail [email], or")
    assert private_data.find(documents(spark, [])).count() == 0


def test_every_span_and_every_example_teaches(spark, monkeypatch):
    # Made-up addresses.
    text = "write ann@mail.example.com or bob@mail.example.com or cyd@mail.example.com today"
    assert sum(label for _, label, _ in private_data.examples(text, private_data.rule_spans(text), 5)) == 3
    learned, fit = [], private_data.GBTClassifier.fit
    monkeypatch.setattr(private_data.GBTClassifier, "fit", lambda self, rows: learned.append(rows.count()) or fit(self, rows))
    made = spark.range(30_000).select(F.col("id").alias("doc_id"), F.col("id").alias("row"), F.struct(
        F.lit("card").alias("kind"), (F.col("id") % 2).cast("double").alias("label"), F.array((F.col("id") % 2).cast("double")).alias("features")).alias("e"))
    _, thresholds = private_data._trees(made, 5)
    assert learned == [made.filter(F.pmod(F.xxhash64("doc_id"), F.lit(4)) != 0).count()] and set(thresholds) == {"card"}
