"""Money arithmetic that stays exact.

Amounts are DECIMAL(18,2) in the tables. Every total is summed in decimal and
widened to DECIMAL(38,2) so that a status decided by comparing a sum with zero
never suffers from binary rounding. Percentages are doubles computed from the
exact totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)

REVENUE = "Revenue"
EXPENSE = "Expense"


def total(col: str | Column) -> Column:
    """Exact sum of a money column as DECIMAL(38,2)."""
    return F.sum(col).cast(TOTAL)


def zero() -> Column:
    """A DECIMAL(38,2) zero; a literal 0.0 would turn the column into a double."""
    return F.lit(0).cast(TOTAL)


def as_total(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(TOTAL)


def percent(num: str | Column, den: str | Column) -> Column:
    """100 x num / den as a double; NULL when den is 0 or NULL. The divisor keeps its sign."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, F.lit(100.0) * n.cast("double") / d.cast("double"))


def sum_where(cond: Column, col: str | Column) -> Column:
    """Exact conditional sum; rows failing the condition add 0, so an empty sum is 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(F.when(cond, c).otherwise(F.lit(0))).cast(TOTAL), zero())


def variance_status(account_type: str | Column, variance: str | Column) -> Column:
    """Favorable / Unfavorable / Check.

    Revenue is favorable at variance >= 0, expense at variance <= 0 (zero is
    favorable). Any other account type, NULL included, is 'Check'. The type is
    compared exactly as stored.
    """
    t = F.col(account_type) if isinstance(account_type, str) else account_type
    v = F.col(variance) if isinstance(variance, str) else variance
    return (
        F.when(t == REVENUE, F.when(v >= 0, "Favorable").otherwise("Unfavorable"))
        .when(t == EXPENSE, F.when(v <= 0, "Favorable").otherwise("Unfavorable"))
        .otherwise("Check")
    )


def impact(account_type: str | Column, variance: str | Column) -> Column:
    """Signed effect of a variance on net result.

    Revenue variance counts as is; expense variance is negated, since spending
    more than planned lowers the result; other types have no impact (NULL).
    """
    t = F.col(account_type) if isinstance(account_type, str) else account_type
    v = F.col(variance) if isinstance(variance, str) else variance
    return F.when(t == REVENUE, v).when(t == EXPENSE, -v).cast(TOTAL)
