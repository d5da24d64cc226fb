"""Categories suggested for transactions without one: types, odd rows, and accuracy on categories taken away."""

import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerscope.operators import suggestions
from tests.conftest import data_root
from tests.ledger_fixture import ACTUAL_SCHEMA, d

DAY = d("2024-05-01")


def suggest(actuals, categories):
    return suggestions.suggest_missing_categories(actuals, suggestions.category_counts(actuals, categories), categories)


def small(spark, rows, types=((1, "Revenue"), (2, "Expense"), (3, "Expense"), (9, "Other"))):
    actuals = spark.createDataFrame([(i, DAY, dep, cat, reg, kind, D(5)) for i, dep, cat, reg, kind in rows], ACTUAL_SCHEMA)
    return actuals, spark.createDataFrame(list(types), "category_id bigint, account_type string")


BOOKED = [(1, 7, 1, 1, "Revenue"), (2, 7, 1, 1, "Revenue"), (3, 7, 1, 1, "Revenue"), (4, 7, 2, 1, "Expense"), (5, 8, 3, 1, None), (5, 8, 3, 1, None)]


def test_own_type_narrows_the_choice(spark):
    asked = [(10, 7, None, 1, " revenue"), (11, 7, 77, 1, "EXPENSE"), (12, 8, 9, 1, "Other"), (13, None, None, None, None), (13, None, None, None, None),
             (14, 8, None, 1, "Revenue")]
    found = {r.actual_id: (r.category_id, r.suggested_category_id) for r in suggest(*small(spark, BOOKED + asked)).collect()}
    assert found == {10: (None, 1), 11: (77, 2), 12: (9, 3), 13: (None, 1), 14: (None, 1)}


def test_a_type_never_booked_still_gets_its_category(spark):
    actuals, categories = small(spark, [(1, 7, 1, 1, "Revenue"), (2, 7, None, 1, "Expense")])
    row, = suggest(actuals, categories).collect()
    assert row.suggested_category_id == 2 and 0 <= row.confidence <= 1
    actuals, categories = small(spark, [(1, 7, 1, 1, "Revenue"), (2, 7, None, 1, "Expense")], [(1, "Revenue")])
    assert suggest(actuals, categories).first().suggested_category_id == 1


def test_nothing_learned_means_no_rows(spark):
    assert suggest(*small(spark, [(1, 7, None, 1, "Revenue"), (2, 7, 9, 1, "Other")])).isEmpty()
    assert suggest(*small(spark, [])).isEmpty()


def test_categories_taken_away_are_found_again(spark):
    folder = os.path.join(data_root(), "sf0.01")
    actuals = spark.read.parquet(os.path.join(folder, "fact_actuals.parquet")).dropDuplicates(["actual_id"])
    categories = spark.read.parquet(os.path.join(folder, "dim_category.parquet"))
    usable = actuals.join(categories.filter("account_type IN ('Revenue', 'Expense')").select("category_id"), "category_id", "left_semi")
    taken = usable.filter(F.xxhash64("actual_id") % 5 == 0).select("actual_id", F.col("category_id").alias("truth"))
    masked = actuals.join(taken, "actual_id", "left").withColumn("category_id", F.when(F.col("truth").isNull(), F.col("category_id"))).drop("truth")
    right = suggest(masked, categories).join(taken, "actual_id").agg(F.avg(F.expr("int(suggested_category_id = truth)")), F.avg("confidence")).first()
    most = (masked.join(usable.select("actual_id"), "actual_id", "left_semi").filter("category_id IS NOT NULL").groupBy("department_id", "category_id")
            .count().groupBy("department_id").agg(F.max_by("category_id", "count").alias("most")))
    naive = (masked.join(taken, "actual_id").join(most, "department_id", "left").agg(F.avg(F.expr("int(most <=> truth)")))).first()[0]
    assert right[0] >= naive and abs(right[0] - right[1]) < 0.05
