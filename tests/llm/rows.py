"""Small document tables with the odd cases every operator must handle. All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits string, digest string, size string, kept string"


def documents(spark, texts, sources=("web", "books", None)):
    """A documents table; its extra columns bear names that operators also use."""
    rows = [(i, t, "en", sources[i % len(sources)], None, "x", "x", "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def texts(seed=3, count=120):
    rng = random.Random(seed)
    words = ["the", "Sun", "rises", "ÉTÉ", "über", "mañana", "don't", "42", "x1y2", "<b>", "###", "end.", "naïve", "日本語", "🙂"]
    made = [None, "", "   ", "\t\n", "one", "two words", "Same Text here", "same text HERE", "same text here", "word " * 400]
    while len(made) < count:
        if rng.random() < 0.3:
            made.append(rng.choice(made))
        else:
            made.append("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  ", "\r\n", " "]) for _ in range(rng.randrange(1, 120))))
    return made
