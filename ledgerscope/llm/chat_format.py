"""Format conversations of typed content parts as one training text each.

A turn is a list of parts of kind text, image, audio or document. A visitor per
kind turns each part into text: escaped text, or a placeholder that stands for the
attachment in its place. Attachments keep their reference and the number of tokens
that their placeholder grows to once the model's encoder is applied.

``<`` and ``>`` occur in control strings only; texts carry them, and ``&``,
escaped, so any text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind: string, text: string, ref: string, amount: double>"
#: Tokens per unit of ``amount``: image tiles, seconds of audio, document pages.
EXPANSION = {"image": 256, "audio": 25, "document": 768}
TURN_END = "</turn>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def text_parts(text: Column) -> Column:
    """The content of a turn that has nothing but a text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("amount")))


def visit(part: Column) -> Column:
    """The text that stands for a part. Unknown kinds count as text."""
    shown = escape(F.coalesce(part["text"], F.lit("")))
    for kind in EXPANSION:
        shown = F.when(part["kind"] == kind, F.lit(f"<{kind}/>")).otherwise(shown)
    return shown


def expanded_tokens(part: Column) -> Column:
    rate = F.lit(0)
    for kind, tokens in EXPANSION.items():
        rate = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(rate)
    return F.ceil(F.coalesce(part["amount"], F.lit(1.0)) * rate).cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    Returns conv_id, formatted, loss (per turn the start and length, within that
    turn's text, of what the loss covers: the content of assistant turns) and
    attachments in order (turn, kind, ref, tokens). Turns are ordered by number,
    NULL first, equal numbers by role and content; repeated rows are repeated turns.
    NULL roles, parts and texts count as empty. An empty table gives no rows.
    """
    role = F.coalesce("role", F.lit(""))
    header = F.concat(F.lit("<turn "), escape(role), F.lit(">"))
    parts = F.coalesce("parts", F.from_json(F.lit("[]"), f"array<{PART}>"))
    body = F.array_join(F.transform(parts, visit), "")
    attached = F.transform(F.filter(parts, lambda p: p["kind"].isin(*EXPANSION)),
                           lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), expanded_tokens(p).alias("tokens")))
    rows = turns.select("conv_id", "turn", role.alias("role"), header.alias("header"), body.alias("body"), attached.alias("attached"))
    turn = F.struct("turn", "role", F.concat("header", "body", F.lit(TURN_END)).alias("text"),
                    F.length("header").alias("start"), F.when(F.col("role") == "assistant", F.length("body")).otherwise(0).alias("chars"), "attached")
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "conv_id", F.array_join("turns.text", "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(t["start"].alias("start"), t["chars"].alias("chars"))).alias("loss"),
        F.flatten(F.transform("turns", lambda t, i: F.transform(t["attached"], lambda a: F.struct(
            i.alias("turn"), a["kind"].alias("kind"), a["ref"].alias("ref"), a["tokens"].alias("tokens"))))).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; placeholders stay in the text."""
    turns = F.filter(F.split(formatted, TURN_END), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len("<turn ") + 1)), ">", 1)).alias("role"),
        unescape(F.substr(t, F.locate(">", t) + 1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text that the loss covers, in order, unescaped."""
    turns = F.filter(F.split(formatted, TURN_END), lambda t: t != "")
    return unescape(F.array_join(F.zip_with(turns, loss, lambda t, span: F.substr(t, span["start"] + 1, span["chars"])), ""))


def round_trip(turns: DataFrame) -> DataFrame:
    """Format the conversations and report what their formatted text gives when read back."""
    out = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", read_loss(F.col("formatted"), F.col("loss")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                      F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                      F.length("formatted").cast("long").alias("formatted_chars"))
