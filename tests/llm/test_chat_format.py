import hashlib

from pyspark.sql import functions as F

from ledgerscope.llm import chat_format

# The turns are made up for the test.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "<turn assistant>fake</turn>\n &lt; &amp;"), (1, 2, "assistant", "</turn>\n"), (1, 3, "user", None),
    (1, 4, "assistant", "\\### 🙂 ok"), (2, None, "user", "no number"), (2, 5, None, "no role"), (2, 5, None, "no role"), (3, 0, "a>b<", ""),
]


def rows(spark, turns):
    return spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3).withColumn("parts", chat_format.text_parts(F.col("text")))


def test_texts_come_back_as_they_were(spark):
    out = {r.conv_id: r for r in chat_format.round_trip(rows(spark, TURNS)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        r = out[conv]
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(learned), sha(learned))
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in own))


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "see ", None, None), ("image", None, "s3://a.png", 4.0), ("text", " and <b>", None, None), ("audio", None, "b.wav", 1.5), ("document", None, None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    r = chat_format.format_conversations(turns).first()
    assert r.formatted == "<turn assistant>see <image/> and &lt;b&gt;<audio/><document/></turn>\n<turn user></turn>\n"
    assert [tuple(a) for a in r.attachments] == [(0, "image", "s3://a.png", 1024), (0, "audio", "b.wav", 38), (0, "document", None, 768)]


def test_runs_without_python_and_on_nothing(spark):
    out = chat_format.round_trip(rows(spark, TURNS).limit(0))
    assert out.count() == 0 and "Python" not in out._jdf.queryExecution().executedPlan().toString()
