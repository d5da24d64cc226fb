"""Budget history over repeated uploads, previews without uploads, and repairs of a defective ledger."""

import os

from ledgerscope.operators.reconcile import monthly_budget_vs_actual
from ledgerscope.plans.close import preview_close_changes
from ledgerscope.plans.repair import reconcile_repaired_ledger
from ledgerscope.plans.revisions import budget_revision_history
from tests.compare import assert_same_rows
from tests.ledger_fixture import ACTUALS, BUDGET, edge_ledger


def test_repairs_ignore_repeats_and_spelling_and_explain_what_is_set_aside(spark, workdir):
    ledger = edge_ledger(spark)
    first = reconcile_repaired_ledger(spark, ledger, os.path.join(workdir, "a")).collect()
    messy = edge_ledger(spark, BUDGET + BUDGET[:3], [(*r[:5], " revenue", r[6]) for r in ACTUALS + ACTUALS[:4]])
    assert_same_rows(reconcile_repaired_ledger(spark, messy, os.path.join(workdir, "b")).collect(), first)
    aside = spark.read.parquet(os.path.join(workdir, "a", "*", "fact_actuals_quarantine")).collect()
    assert {(r.actual_id, r.reason) for r in aside} == {
        (7, "no known department"), (10, "no known region"), (13, "date outside the calendar")}
    usable = [r for r in ACTUALS if r[0] not in (7, 10, 13)]
    clean = edge_ledger(spark, list(dict.fromkeys(BUDGET)), usable)
    assert_same_rows(first, monthly_budget_vs_actual(clean.actuals, clean.budget, clean.calendar).collect())
