"""Reconciliation against a plain-Python full outer join on random small ledgers with NULL keys."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscope.operators.reconcile import monthly_budget_vs_actual
from tests.ledger_fixture import ACTUAL_SCHEMA, BUDGET_SCHEMA, calendar

MONTHS = [dt.date(2024, m, 1) for m in (1, 2, 3)]
KEY_VALUES = st.one_of(st.none(), st.integers(1, 2))
TYPES = st.sampled_from([None, "Revenue", "Expense", "Other", "revenue"])
AMOUNTS = st.decimals(min_value=-500, max_value=500, places=2)

actual_rows = st.lists(st.tuples(st.sampled_from([dt.date(2024, 1, 5), dt.date(2024, 2, 29), dt.date(2024, 3, 31),
                                                  dt.date(2026, 1, 1)]),
                                 KEY_VALUES, KEY_VALUES, KEY_VALUES, TYPES, AMOUNTS), max_size=12)
budget_rows = st.lists(st.tuples(st.sampled_from(MONTHS + [dt.date(2024, 2, 15)]), KEY_VALUES, KEY_VALUES,
                                 KEY_VALUES, TYPES, AMOUNTS), max_size=12)


def brute_force(actuals, budgets):
    """Sum each side by key, then outer-join where a key with a NULL never matches."""
    def month(day):
        return day.replace(day=1) if dt.date(2024, 1, 1) <= day <= dt.date(2024, 12, 31) else None

    a, b = defaultdict(Decimal), defaultdict(Decimal)
    for day, dep, cat, reg, typ, amt in actuals:
        if month(day) is not None:
            a[(month(day), dep, cat, reg, typ)] += amt
    for m, dep, cat, reg, typ, amt in budgets:
        b[(m, dep, cat, reg, typ)] += amt
    cells = []
    for k in set(a) | set(b):
        if None in k:
            if k in a:
                cells.append((k, a[k], Decimal(0)))
            if k in b:
                cells.append((k, Decimal(0), b[k]))
        else:
            cells.append((k, a.get(k, Decimal(0)), b.get(k, Decimal(0))))
    out = []
    for k, ta, tb in cells:
        v = ta - tb
        typ = k[4]
        status = ("Favorable" if v >= 0 else "Unfavorable") if typ == "Revenue" else \
            ("Favorable" if v <= 0 else "Unfavorable") if typ == "Expense" else "Check"
        out.append((*k, ta, tb, v, None if tb == 0 else round(100.0 * float(v) / float(tb), 6), status))
    return out


def _key(r):
    return tuple((x is None, str(x)) for x in r)


@settings(max_examples=12, deadline=None)
@given(actuals=actual_rows, budgets=budget_rows)
def test_cells_equal_brute_force(spark, actuals, budgets):
    a = spark.createDataFrame([(i, *r) for i, r in enumerate(actuals)], ACTUAL_SCHEMA)
    b = spark.createDataFrame([(i, *r) for i, r in enumerate(budgets)], BUDGET_SCHEMA)
    got = [(*r[:5], r[5], r[6], r[7], None if r[8] is None else round(r[8], 6), r[9])
           for r in monthly_budget_vs_actual(a, b, calendar(spark, "2024-01-01", "2024-12-31")).collect()]
    assert sorted(got, key=_key) == sorted(brute_force(actuals, budgets), key=_key)


def test_cells_do_not_depend_on_partitioning(spark):
    from tests.ledger_fixture import edge_ledger

    m = edge_ledger(spark)
    base = sorted(map(str, monthly_budget_vs_actual(m.actuals, m.budget, m.calendar).collect()))
    spread = sorted(map(str, monthly_budget_vs_actual(m.actuals.repartition(5), m.budget.repartition(3),
                                                      m.calendar).collect()))
    assert base == spread
