"""Find personal data with exact rules and a boosted classifier of further candidates.

Generators propose spans generously, and may overlap. Spans that meet a kind's
exact rule always stand. They also teach boosted trees what personal data looks
like by format and context: rewritten in their place into looser forms that no rule
takes, they are the positive examples, and look-alikes are the negative ones. A
candidate that meets no rule is added if its score reaches its kind's threshold,
calibrated on examples from held-out documents.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import regex
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
#: Share of the held-out examples accepted that must be right, for each kind.
PRECISION = 0.99
#: Look-alikes made for each rewritten span.
LOOK_ALIKES = 4
#: Characters around a span that tell its context.
CONTEXT = 30

EMAIL = regex.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_PART = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
IP = regex.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = regex.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = regex.compile(r"[0-9]")
NUMBER = regex.compile(r"[0-9]+")
AT = regex.compile(r" ?(?:@|[(\[]at[)\]]) ?")
DOT = regex.compile(r" ?(?:\.|[(\[]dot[)\]]) ?")
#: What may be personal data although it meets no rule.
CANDIDATES = {
    "email": regex.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]+(?:(?:\.| \. | ?[(\[]dot[)\]] ?)[A-Za-z0-9-]+)*"),
    "ip": regex.compile(r"[0-9]{1,3}(?:(?:\.|\[\.\]|-)[0-9]{1,3}){3}"),
    "card": regex.compile(r"[0-9](?:[\x20./-]?[0-9]){11,18}"),
    "phone": regex.compile(r"(?:\+|\(|00)?[0-9][\x20()./0-9-]{6,20}[0-9]"),
}
HINTS = {"email": ("mail", "contact"), "ip": ("ip", "host", "server"), "card": ("card", "visa", "pay"), "phone": ("phone", "tel", "call", "mobile")}
#: How addresses are written to be read by people only: what stands for the @ and for a dot.
SPELLED = ((" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", " [dot] "), ("[at]", "[dot]"), (" (at) ", "."), ("[at]", "."), (" @ ", "."), ("@", " (dot) "), ("@", "[dot]"))
#: Numbers that are no personal data, such as dates, years, amounts, book and serial numbers; # is any digit.
NUMBERS = {
    "ip": ("#-#-#-##", "1#-0#-20-##", "3##-###-4##-##", "1#.9##.###.#", "##[.]7##[.]#[.]##"),
    "card": ("#" * 13, "#" * 14, "#" * 15, "#" * 16, "#" * 19, "20##/0#/1# 1#.##.##", "978-#-##-######-#", "##.###.###.###.###", "b#" + "#" * 15 + "e"),
    "phone": ("20##-0#-1#", "1#.0#.20##", "0#/2#/19## 1#", "19##-20##", "#.###.###", "## ### ###", "978-#-##-######-#", "0.########", "#########", "##########", "c#" + "#" * 10 + "f"),
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) << (i & 1)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of EMAIL, looked for around each @ only."""
    at, end = text.find("@"), 0
    while at >= 0:
        if at >= end and (local := LOCAL_PART.match(text, end, at)) and (found := EMAIL.match(text, local.start())):
            end = found.end()
            yield found.span()
        at = text.find("@", at + 1)


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what meets an exact rule, by kind and start, in characters."""
    found = [("email", *span) for span in emails(text)]
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span, however it separates its parts, and the context around it."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + 1]
    numbers = NUMBER.findall(span) if kind != "email" else []
    digits, sizes = "".join(numbers), [len(n) for n in numbers] or [0]
    domain = DOT.split(AT.split(span, 1)[1]) if kind == "email" else [""]
    return [float(x) for x in (
        KINDS.index(kind), len(digits), len(numbers), max(sizes), min(sizes), sizes[0], sizes[-1], digits[:1] == "0", kind == "card" and luhn(digits),
        kind == "ip" and all(len(n) < 4 and int(n) < 256 for n in numbers), any(len(n) == 4 and n[:2] in ("19", "20") for n in numbers),
        len(domain), domain[-1].isalpha(), len(domain[-1]), "(" in span, "[" in span,
        before[-1:].isalnum(), after.isalnum(), any(h in before.lower() for h in HINTS[kind]))]


def looser(kind: str, span: str, rng: random.Random) -> str:
    """Such personal data in a form that people use and no exact rule takes; half the time shortened or with other numbers, for variety."""
    vary = rng.random() < 0.5
    if kind == "email":
        (name, _, domain), (at, dot) = span.partition("@"), rng.choice(SPELLED)
        return name + at + dot.join(domain.split(".")[-2 if vary else 0:])
    if kind == "ip":
        span = ".".join(str(rng.randrange(rng.choice((10, 100, 256)))) for _ in range(4)) if vary else span
        return span.replace(".", *rng.choice((("[.]", 3), ("[.]", 1), ("-", 3))))
    if kind == "card":
        digits = digits_of(span)
        if not vary:
            return rng.choice("./").join(digits[i:i + 4] for i in range(0, len(digits), 4))
        short = digits[:14] + next(d for d in "0123456789" if luhn(digits[:14] + d))
        return rng.choice(("", " ", "-")).join((short[:4], short[4:10], short[10:]))
    abroad = span[1:]
    home = regex.sub(r"^[0-9]{1,3}[\x20.-]+(?=[(0-9])", "", abroad)
    if home == abroad:
        return rng.choice(("00", "")) + abroad
    return rng.choice((f"00{abroad}", abroad, home, regex.sub(r"\) ?", "-", home.replace("(", "")), home if home[0] == "(" else f"0{home}"))


def look_alike(text: str, kind: str, start: int, end: int, rng: random.Random) -> tuple[int, int, str]:
    """Something like personal data that is none, and the part of the text it replaces: the span itself or a space anywhere."""
    span, gap = text[start:end], text.find(" ", rng.randrange(len(text)))
    beside = rng.random() < 0.5
    if kind == "email":
        (name, _, domain), at = span.partition("@"), rng.choice(SPELLED)[0]
        return (start, end, name + at + domain.partition(".")[0]) if beside or gap < 0 else (gap, gap + 1, at)
    if kind == "card" and beside:
        made = looser(kind, span, rng)
        return start, end, made[:-1] + str((int(made[-1]) + rng.randrange(1, 10)) % 10)
    number = regex.sub("#", lambda _: rng.choice("0123456789"), rng.choice(NUMBERS[kind]))
    return (start, end, number) if beside or gap < 0 else (gap, gap + 1, f" {number} ")


def examples(text: str, ruled: list[tuple[str, int, int]], seed: int) -> list[tuple]:
    """(kind, label, features) of each span rewritten, and of look-alikes.

    The candidates' own patterns must find them, in the text as it then reads.
    """
    rng, out = random.Random(f"{seed} {ruled[:9]}"), []
    for kind in dict.fromkeys(k for k, *_ in ruled):
        spans = [s for s in ruled if s[0] == kind]
        for _, start, end in rng.sample(spans, len(spans)):
            made = [(1.0, start, end, looser(kind, text[start:end], rng)), *((0.0, *look_alike(text, kind, start, end, rng)) for _ in range(LOOK_ALIKES))]
            for label, a, b, new in made:
                before = text[max(0, a - 2 * CONTEXT):a]
                shown, at, to = before + new + text[b:b + 2 * CONTEXT], len(before), len(before) + len(new)
                found = [m.span() for m in CANDIDATES[kind].finditer(shown) if m.start() < to and at < m.end()]
                out += [(kind, label, features(shown, kind, *span)) for span in found if not label or span == (at, to)]
    return out


def candidates(text: str | None) -> tuple[list[tuple], list[tuple[str, int, int]]]:
    """Spans that meet a rule, and other candidates that overlap none of them: (kind, start, end)."""
    text = text or ""
    digit = DIGIT.search(text) is not None
    if not digit and "@" not in text and "at)" not in text and "at]" not in text:
        return [], []
    ruled = rule_spans(text)
    starts = sorted(start for _, start, _ in ruled)
    reach = list(accumulate((end for _, _, end in sorted(ruled, key=lambda s: s[1])), max))
    free = lambda start, end: not (before := bisect_left(starts, end)) or reach[before - 1] <= start
    more = [(kind, *m.span()) for kind, pattern in CANDIDATES.items() if digit or kind == "email"
            for m in (pattern.finditer(text) if kind != "email" or regex.search(r"@|[(\[]at[)\]]", text) else ())]
    return ruled, [c for c in more if free(*c[1:])]


def propose(text: Column, seed: int) -> Column:
    """Candidates of a text, and examples made from those that meet a rule."""
    @F.pandas_udf("found array<struct<kind: string, start: int, end: int, by_rule: boolean, features: array<double>>>, "
                  "examples array<struct<kind: string, label: double, features: array<double>>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        found, made = [], []
        for t in texts:
            ruled, others = candidates(t)
            found.append([dict(zip(("kind", "start", "end", "by_rule", "features"), c))
                          for c in [*((*s, True, None) for s in ruled), *((*s, False, features(t, *s)) for s in others)]])
            made.append([dict(zip(("kind", "label", "features"), e)) for e in examples(t, ruled, seed)] if ruled else [])
        return pd.DataFrame({"found": pd.Series(found, dtype=object), "examples": pd.Series(made, dtype=object)})

    return of(text)


def _trees(made: DataFrame, seed: int):
    """Trees that tell personal data from look-alikes, and for each kind the score from which on to accept candidates.

    All examples count: the trees learn from those of three quarters of the documents, the
    thresholds from the others. None without examples of both classes.
    """
    rows = made.select("e.kind", "e.label", array_to_vector("e.features").alias("features"), (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("held"))
    if rows.filter("NOT held").select("label").distinct().count() < 2:
        return None, {}
    model = GBTClassifier(maxDepth=4, maxIter=10, seed=seed).fit(rows.filter("NOT held"))
    levels = model.transform(rows.filter("held")).groupBy("kind", _score().alias("score")).agg(F.sum("label").alias("right"), F.count("*").alias("n"))
    thresholds, sums = {}, dict.fromkeys(KINDS, (0, 0))
    for level in levels.orderBy(F.desc("score")).collect():
        right, n = sums[level.kind] = sums[level.kind][0] + level.right, sums[level.kind][1] + level.n
        if right >= PRECISION * n:
            thresholds[level.kind] = level.score
    return model, thresholds


def _score() -> Column:
    return F.round(vector_to_array("probability")[1], 2)


def _no_spans() -> Column:
    return F.from_json(F.lit("[]"), "array<struct<score: double, span: struct<rank: int, start: int, end: int, by_rule: boolean>>>")


def _with_added(ruled: Column, added: Column) -> Column:
    """``ruled`` spans and, best score first, those of ``added`` that overlap none taken before."""
    best_first = F.sort_array(added, asc=False)
    taken = F.aggregate(best_first, ruled, lambda spans, new: F.when(
        F.exists(spans, lambda s: (s["start"] < new["span"]["end"]) & (new["span"]["start"] < s["end"])), spans).otherwise(F.array_append(spans, new["span"])))
    return F.transform(F.array_sort(taken), lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["by_rule"].alias("by_rule")))


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 5) -> DataFrame:
    """Personal data of each document: doc_id and spans, an array of (kind, start, end, by_rule).

    Spans count characters, end exclusive, and are ordered by kind as in KINDS, then
    start. Those added by score overlap no other span. NULL and empty texts have none;
    rows repeated with the same id are returned as often; an empty table gives no rows.
    """
    proposed = stored(docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), propose(F.col(text_col), seed).alias("p"))
                      .select("doc_id", "row", "p.*"), "personal-data")
    span = lambda c: F.struct((F.array_position(F.array(*map(F.lit, KINDS)), c["kind"]).cast("int") - 1).alias("rank"),
                              c["start"].alias("start"), c["end"].alias("end"), c["by_rule"].alias("by_rule"))
    ruled = F.transform(F.filter("found", lambda c: c["by_rule"]), span)
    model, thresholds = _trees(proposed.select("doc_id", F.explode("examples").alias("e")), seed)
    if not thresholds:
        return proposed.select("doc_id", _with_added(ruled, _no_spans()).alias("spans"))
    others = proposed.select("row", F.explode(F.filter("found", lambda c: ~c["by_rule"])).alias("c"))
    scored = model.transform(others.withColumn("features", array_to_vector("c.features")))
    enough = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair))[F.col("c.kind")]
    accepted = scored.select("row", _score().alias("score"), span(F.col("c")).alias("span"), enough.alias("enough")).filter("score >= enough")
    added = accepted.groupBy("row").agg(F.collect_list(F.struct("score", "span")).alias("added"))
    both = proposed.join(added, "row", "left").withColumn("added", F.coalesce("added", _no_spans()))
    return both.select("doc_id", _with_added(ruled, F.col("added")).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets."""
    @F.pandas_udf("string")
    def of(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for t, row in zip(texts, found):
            parts, at = [], 0
            for s in sorted(row if row is not None else (), key=lambda s: s["start"]):
                parts += [t[at:s["start"]], f"[{s['kind']}]" * (s["start"] >= at)]
                at = max(at, s["end"])
            out.append(None if t is None else "".join(parts) + t[at:])
        return pd.Series(out, dtype=object)

    return of(text, spans)
