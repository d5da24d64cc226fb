"""Suggesting a category for transactions that were booked without a usable one.

Booked transactions are counted per category in ever narrower *contexts*: the account
type, then also the department, the region and the size of the amount. A category's
share in a context is blended with its share in the wider one, so that a context with
few transactions leans on what is known more widely. Only the counts are learned; they
grow with departments, not with transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTEXT = ["wanted_type", "department_id", "region_id", "amount_band"]
# Stands for the account type of transactions whose own type says nothing about the category.
ANY_TYPE = "Any"
# The wider context counts as much as this many transactions.
PRIOR_WEIGHT = 3.0


def _usable(categories: DataFrame) -> DataFrame:
    return categories.filter(F.col("account_type").isin("Revenue", "Expense")).select(
        "category_id", F.col("account_type").alias("category_type"))


def _in_context(transactions: DataFrame, usable: DataFrame) -> DataFrame:
    """Each transaction once, with the columns of ``CONTEXT``."""
    types = usable.select(F.col("category_type").alias("wanted_type")).distinct()
    size = F.floor(2 * F.log2(F.abs("actual_amount").cast("double") + 1))
    rows = transactions.withColumn("own_type", F.initcap(F.trim("account_type"))).withColumn(
        "amount_band", F.when(F.col("actual_amount") < 0, -1 - size).otherwise(size))
    return (rows.join(F.broadcast(types), F.col("own_type") == F.col("wanted_type"), "left")
            .na.fill(ANY_TYPE, ["wanted_type"]).dropDuplicates(["actual_id"]))


def category_counts(actuals: DataFrame, categories: DataFrame) -> DataFrame:
    """Transactions with a usable category per context and category; ``kept_out`` marks a fixed fifth of them."""
    usable = _usable(categories)
    booked = _in_context(actuals.join(F.broadcast(usable), "category_id"), usable)
    kept_out = F.crc32(F.col("actual_id").cast("string")) % 5 == 0
    return booked.groupBy(*CONTEXT, "category_id", "category_type", kept_out.alias("kept_out")).agg(F.count("*").alias("n"))


def _key(level: int):
    """The first columns of the context as one value in which NULLs are equal."""
    return F.to_json(F.struct(*CONTEXT[:level]))


def _best_categories(asked: DataFrame, seen: DataFrame, categories: DataFrame) -> DataFrame:
    """The likeliest category of each context in ``asked``, with its estimated share; equal shares go to the smaller id."""
    types = F.explode(F.array("category_type", F.lit(ANY_TYPE))).alias("wanted_type")
    candidates = _usable(categories).select(F.col("category_id").alias("suggested_category_id"), types)
    choices = candidates.groupBy("wanted_type").agg(F.count("*").alias("choices"))
    learned = seen.select(types, *CONTEXT[1:], "category_id", "n")
    contexts = asked.select(*CONTEXT).distinct()
    share = 1 / F.col("choices")
    for level in range(1, len(CONTEXT) + 1):
        counts = learned.groupBy(_key(level).alias("key"), "category_id").agg(F.sum("n").alias("n"))
        # One entry per category, however many transactions a context has.
        counts = counts.groupBy("key").agg(F.sum("n").alias(f"n{level}"),
                                           F.map_from_entries(F.collect_list(F.struct("category_id", "n"))).alias(f"by_category{level}"))
        contexts = contexts.withColumn("key", _key(level)).join(counts, "key", "left").drop("key")
        here = F.coalesce(F.try_element_at(f"by_category{level}", F.col("suggested_category_id")), F.lit(0))
        share = (here + PRIOR_WEIGHT * share) / (F.coalesce(f"n{level}", F.lit(0)) + PRIOR_WEIGHT)
    scored = contexts.join(F.broadcast(candidates), "wanted_type").join(F.broadcast(choices), "wanted_type")
    best = F.max_by("suggested_category_id", F.struct("confidence", -F.col("suggested_category_id")))
    return (scored.select(*CONTEXT, "suggested_category_id", share.alias("confidence")).groupBy(*CONTEXT)
            .agg(best.alias("suggested_category_id"), F.max("confidence").alias("confidence"))
            .select(_key(len(CONTEXT)).alias("context"), "suggested_category_id", "confidence"))


def suggest_missing_categories(actuals: DataFrame, seen: DataFrame, categories: DataFrame) -> DataFrame:
    """A usable category, and the estimated chance that it is right, for each transaction without one.

    ``seen`` comes from :func:`category_counts`. A transaction marked as revenue or expense
    gets a category of that type if there is any. Nothing is suggested when nothing was learned.
    """
    usable = _usable(categories)
    asked = _in_context(actuals.join(F.broadcast(usable), "category_id", "left_anti"), usable)
    if seen.isEmpty():
        asked = asked.limit(0)
    return (asked.select("actual_id", "category_id", _key(len(CONTEXT)).alias("context"))
            .join(_best_categories(asked, seen, categories), "context")
            .select("actual_id", "category_id", "suggested_category_id", "confidence"))


def held_out_accuracy(seen: DataFrame, categories: DataFrame) -> DataFrame:
    """How many kept-out transactions get their own category when only the others are learned from."""
    asked = seen.filter("kept_out")
    best = _best_categories(asked, seen.filter("NOT kept_out"), categories)
    right = F.sum(F.when(F.col("category_id") == F.col("suggested_category_id"), F.col("n")).otherwise(0))
    return (asked.withColumn("context", _key(len(CONTEXT))).join(best, "context")
            .agg(F.sum("n").alias("transactions"), right.alias("right"), F.sum(F.col("n") * F.col("confidence")).alias("expected_right")))
