"""Defect seeding against its manifest, defect kinds, and CSV staging round trips."""

import hashlib
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import quality, sampling
from tests.conftest import data_root


@pytest.fixture(scope="module")
def facts(spark):
    folder = os.path.join(data_root(), "sf0.001")
    return (spark.read.parquet(os.path.join(folder, "fact_budget.parquet")),
            spark.read.parquet(os.path.join(folder, "fact_actuals.parquet")))


def test_manifest_counts_what_was_seeded(facts):
    budget, actuals = facts
    dirty_b, dirty_a, manifest = sampling.seed_quality_defects(budget, actuals)
    m = {r.issue_type: r.rows_affected for r in manifest.collect()}
    assert m["duplicate_budget_rows"] == dirty_b.count() - budget.count()
    assert m["unbudgeted_actuals"] == dirty_a.count() - actuals.count() == 20
    assert quality.missing_department_keys(dirty_a).count() >= m["missing_department_id"]
    assert quality.negative_actuals(dirty_a).count() >= quality.negative_actuals(actuals).count()
    assert quality.nonpositive_budgets(dirty_b).count() >= m["zero_budget_amount"] > 0
    new_rows = dirty_a.filter(F.col("actual_id") > actuals.agg(F.max("actual_id")).first()[0])
    assert new_rows.filter((F.col("department_id") == 1) & (F.col("category_id") == 1001)).count() == 20


@pytest.mark.parametrize("kind,column", [("zero", "actual_amount"), ("null", "region_id"),
                                         ("negate", "actual_amount")])
def test_defect_kinds_touch_only_chosen_ids(facts, kind, column):
    _, actuals = facts
    chosen = {r.actual_id for r in sampling.sample_exact(actuals, 5, "actual_id", 9).collect()}
    out = sampling.inject_value_defects(actuals, column, kind, 5, "actual_id", 9)
    assert out.count() == actuals.count()
    before = {(r.actual_id, r[column]) for r in actuals.collect()}
    changed = {a for (a, v) in {(r.actual_id, r[column]) for r in out.collect()} - before}
    assert changed <= chosen
    hit = out.filter(F.col("actual_id").isin(list(chosen))).collect()
    if kind == "zero":
        assert all(r[column] == Decimal("0.00") for r in hit)
    elif kind == "null":
        assert all(r[column] is None for r in hit)


def test_every_seeded_defect_is_detected(spark):
    from ledgerscope import jobs

    rows = jobs.seeded_defect_detection(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert len(rows) == 5
    assert all(r.fired for r in rows), rows


def test_one_pass_samples_equal_single_samples(spark):
    ids = [(i % 40,) for i in range(100)] + [(None,), (7,)]
    df = spark.createDataFrame(ids, "actual_id bigint")
    found = sampling.sample_for_seeds(df, {1: 5, 2: 12, 3: 60}, "actual_id")
    for seed, n in {1: 5, 2: 12, 3: 60}.items():
        single = {(r.actual_id, r.sample_rank) for r in sampling.sample_exact(df, n, "actual_id", seed).collect()}
        assert {(r.id, r.sample_rank) for r in found[seed]} == single and len(single) == min(n, 40)
        assert all(r.copies == ids.count((r.id,)) for r in found[seed])


def test_samples_of_ids_that_most_rows_repeat(spark):
    df = spark.range(20_000).select((F.col("id") % 50).alias("actual_id"))
    found = sampling.sample_for_seeds(df, {1: 20, 2: 45}, "actual_id")
    for seed, n in {1: 20, 2: 45}.items():
        best = sorted(range(50), key=lambda i: hashlib.md5(f"{seed}:{i}".encode()).hexdigest())[:n]
        assert [(r.id, r.sample_rank, r.copies) for r in found[seed]] == [(i, rank, 400) for rank, i in enumerate(best, 1)]
