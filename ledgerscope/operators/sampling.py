"""Repeatable sampling and seeding of data-quality defects.

Rows are chosen by the MD5 of ``'<seed>:<id>'``: the choice depends only on
the seed and the ids, never on partitioning or task order, and the same rule
can be written in any SQL engine. The chosen set is tiny (n rows), so it is
broadcast into the joins that apply a defect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerscope.functions.money import MONEY

# How many rows a first, cheap top-k pass keeps per requested row before checking
# that it found enough distinct ids.
OVERSAMPLE = 4


def _hash(seed: int, id_col: str):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def sample_exact(df: DataFrame, n: int, id_col: str, seed: int) -> DataFrame:
    """Exactly n distinct ids (all if fewer) by ascending hash, ties by id, with ``sample_rank`` 1..n.

    A top-k over all rows (each task keeps its best rows, no shuffle of the
    table) usually holds n distinct ids already, since copies of an id are
    rare; when it does not, the exact path takes the distinct ids first.
    """
    hashed = df.select(id_col).filter(F.col(id_col).isNotNull()).withColumn("_h", _hash(seed, id_col))
    head = hashed.orderBy("_h", id_col).limit(OVERSAMPLE * n).distinct()
    if head.count() < n:
        head = hashed.distinct()
    w = Window.orderBy("_h", id_col)
    # The window orders at most OVERSAMPLE * n rows, or the distinct ids on the rare exact path.
    return (head.orderBy("_h", id_col).limit(n)
            .select(id_col, F.row_number().over(w).cast("int").alias("sample_rank")))


def sample_for_seeds(df: DataFrame, sizes: dict[int, int], id_col: str) -> dict[int, list[Row]]:
    """What :func:`sample_exact` chooses for each seed in ``sizes``, all from one pass over the ids.

    Each entry is (id, sample_rank, copies), copies being the rows that have the id.
    Hashes are spread evenly, so a low bound leaves little more than the best ids, and
    no other row is sorted or moved. Where most rows are copies, the bound is raised
    until it leaves enough ids or holds nothing back.
    """
    ids = df.select(F.col(id_col).alias("id")).filter("id IS NOT NULL")
    hashed = ids.select("id", F.explode(F.array(*map(F.lit, sizes))).alias("seed")).withColumn("hash", F.md5(F.concat_ws(":", "seed", "id")))
    share = OVERSAMPLE * max(sizes.values()) / max(1, ids.count())
    while True:
        low = hashed.filter(F.col("hash") < f"{int(share * 16 ** 12):012x}") if share < 1 else hashed
        found = low.groupBy("seed", "hash", "id").agg(F.count("*").alias("copies")).collect()
        best = {seed: sorted((r for r in found if r.seed == seed), key=lambda r: (r.hash, r.id))[:n] for seed, n in sizes.items()}
        if share >= 1 or all(len(best[seed]) == n for seed, n in sizes.items()):
            return {seed: [Row(id=r.id, sample_rank=rank, copies=r.copies) for rank, r in enumerate(rows, 1)] for seed, rows in best.items()}
        share *= 8


def _stated(df: DataFrame, id_col: str, sample: list[Row]) -> DataFrame:
    return df.sparkSession.createDataFrame([(r.id, r.sample_rank) for r in sample], f"{id_col} bigint, sample_rank int")


def duplicate_rows(df: DataFrame, chosen: DataFrame, id_col: str) -> DataFrame:
    """Every row as stored plus one more copy of each row whose id is in ``chosen``."""
    return df.unionByName(df.join(F.broadcast(chosen.select(id_col)), id_col, "left_semi"))


def inject_duplicates(df: DataFrame, n: int, id_col: str, seed: int) -> DataFrame:
    """:func:`duplicate_rows` for n sampled ids."""
    return duplicate_rows(df, sample_exact(df, n, id_col, seed), id_col)


def corrupt_values(df: DataFrame, chosen: DataFrame, column: str, kind: str, id_col: str) -> DataFrame:
    """Corrupt the rows whose id is in ``chosen``: kind 'zero' or 'negate' an amount, or 'null' a key."""
    hits = F.broadcast(chosen.select(id_col, F.lit(True).alias("_hit")))
    c = F.col(column)
    if kind == "zero":
        new = F.lit(0).cast(df.schema[column].dataType)
    elif kind == "negate":
        new = -c
    elif kind == "null":
        new = F.lit(None).cast(df.schema[column].dataType)
    else:
        raise ValueError(f"unknown defect kind {kind!r}")
    out = df.join(hits, id_col, "left").withColumn(column, F.when(F.col("_hit"), new).otherwise(c))
    return out.select(*df.columns)


def inject_value_defects(df: DataFrame, column: str, kind: str, n: int, id_col: str, seed: int) -> DataFrame:
    """:func:`corrupt_values` for n sampled ids."""
    return corrupt_values(df, sample_exact(df, n, id_col, seed), column, kind, id_col)


def add_unbudgeted(actuals: DataFrame, chosen: DataFrame, date: str, department_id: int, category_id: int,
                   account_type: str = "Revenue", factor: str = "1.5") -> DataFrame:
    """Append copies of the chosen transactions moved onto an unbudgeted key combination, with new ids.

    New ids continue after the largest stored id in sample order; the amount
    is ``factor`` x the absolute amount, rounded half up to cents; the region
    is kept.
    """
    top = actuals.agg(F.max("actual_id").alias("_max"))
    copies = (actuals.join(F.broadcast(chosen), "actual_id").dropDuplicates(["actual_id"]).crossJoin(F.broadcast(top))
              .select(
                  (F.col("_max") + F.col("sample_rank")).cast("bigint").alias("actual_id"),
                  F.lit(date).cast("date").alias("date"),
                  F.lit(department_id).cast("bigint").alias("department_id"),
                  F.lit(category_id).cast("bigint").alias("category_id"),
                  "region_id",
                  F.lit(account_type).alias("account_type"),
                  F.round(F.abs("actual_amount") * F.lit(factor).cast("decimal(4,2)"), 2).cast(MONEY)
                  .alias("actual_amount"),
              ))
    return actuals.unionByName(copies)


def inject_unbudgeted(actuals: DataFrame, n: int, seed: int, **key) -> DataFrame:
    """:func:`add_unbudgeted` for n sampled transactions."""
    return add_unbudgeted(actuals, sample_exact(actuals, n, "actual_id", seed), **key)


# The defects seeded by seed_quality_defects: issue, table, the check that finds it, rows, seed.
SEEDED_DEFECTS = [
    ("duplicate_budget_rows", "fact_budget", "duplicate_budget_grain", 12, 42),
    ("zero_budget_amount", "fact_budget", "nonpositive_budgets", 8, 43),
    ("negative_actual_amount", "fact_actuals", "negative_actuals", 15, 44),
    ("missing_department_id", "fact_actuals", "missing_department_keys", 10, 45),
    ("unbudgeted_actuals", "fact_actuals", "unbudgeted_actuals", 20, 46),
]


def seed_quality_defects(budget: DataFrame, actuals: DataFrame, unbudgeted_key: dict | None = None
                         ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dirty copies of the budget and actuals tables and a manifest of what was seeded.

    Defects are applied in order, so a later one can hit a row touched by an
    earlier one: duplicated budget rows, zeroed budgets, negated actuals,
    NULL departments and unbudgeted transactions (counts and seeds in
    SEEDED_DEFECTS). No defect changes which ids exist, so all samples come from
    one pass over each original table. The manifest counts the rows each defect
    touches. Returns ``(dirty_budget, dirty_actuals, manifest)``.
    """
    key = {"date": "2025-12-31", "department_id": 1, "category_id": 1001, "account_type": "Revenue"}
    key.update(unbudgeted_key or {})
    seeds = {table: {seed: n for _, t, _, n, seed in SEEDED_DEFECTS if t == table} for table in ("fact_budget", "fact_actuals")}
    doubled, zeroed = sample_for_seeds(budget, seeds["fact_budget"], "budget_id").values()
    negated, nulled, moved = sample_for_seeds(actuals, seeds["fact_actuals"], "actual_id").values()

    dirty_budget = duplicate_rows(budget, _stated(budget, "budget_id", doubled), "budget_id")
    dirty_budget = corrupt_values(dirty_budget, _stated(budget, "budget_id", zeroed), "budget_amount", "zero", "budget_id")
    dirty_actuals = corrupt_values(actuals, _stated(actuals, "actual_id", negated), "actual_amount", "negate", "actual_id")
    dirty_actuals = corrupt_values(dirty_actuals, _stated(actuals, "actual_id", nulled), "department_id", "null", "actual_id")
    dirty_actuals = add_unbudgeted(dirty_actuals, _stated(actuals, "actual_id", moved), **key)

    twice = {r.id for r in doubled}
    touched = [sum(r.copies for r in doubled), sum(r.copies * (1 + (r.id in twice)) for r in zeroed),
               sum(r.copies for r in negated), sum(r.copies for r in nulled), len(moved)]
    manifest = budget.sparkSession.createDataFrame(
        [(issue, table, check, rows) for (issue, table, check, _, _), rows in zip(SEEDED_DEFECTS, touched)],
        "issue_type string, table_name string, expected_detection string, rows_affected bigint")
    return dirty_budget, dirty_actuals, manifest


# Reference SQL for the sampling rule and the seeded defects, over the fact tables.

def chosen_ids_sql(table: str, id_col: str, n: int, seed: int) -> str:
    """The n ids a seed chooses, with their rank, as SQL."""
    return f"""
SELECT {id_col}, CAST(ROW_NUMBER() OVER (ORDER BY h, {id_col}) AS INTEGER) AS sample_rank
FROM (SELECT DISTINCT {id_col}, md5('{seed}:' || CAST({id_col} AS VARCHAR)) AS h FROM {table}
      WHERE {id_col} IS NOT NULL) d
ORDER BY h, {id_col} LIMIT {n}
"""


SAMPLE_EXACT_SQL = chosen_ids_sql("fact_actuals", "actual_id", 15, 42)

INJECT_DUPLICATES_SQL = f"""
SELECT * FROM fact_budget
UNION ALL
SELECT * FROM fact_budget WHERE budget_id IN (SELECT budget_id FROM ({chosen_ids_sql("fact_budget", "budget_id", 12, 42)}) c)
"""

INJECT_VALUE_DEFECTS_SQL = f"""
SELECT actual_id, date, department_id, category_id, region_id, account_type,
       CASE WHEN actual_id IN (SELECT actual_id FROM ({chosen_ids_sql("fact_actuals", "actual_id", 15, 44)}) c)
            THEN -actual_amount ELSE actual_amount END AS actual_amount
FROM fact_actuals
"""

INJECT_UNBUDGETED_SQL = f"""
WITH chosen AS ({chosen_ids_sql("fact_actuals", "actual_id", 20, 46)}),
one AS (SELECT DISTINCT f.* FROM fact_actuals f JOIN chosen c ON f.actual_id = c.actual_id),
mx AS (SELECT MAX(actual_id) AS m FROM fact_actuals)
SELECT * FROM fact_actuals
UNION ALL
SELECT mx.m + c.sample_rank, DATE '2025-12-31', 1, 1001, o.region_id, 'Revenue',
       CAST(ROUND(ABS(o.actual_amount) * 1.5, 2) AS DECIMAL(18,2))
FROM one o JOIN chosen c ON o.actual_id = c.actual_id CROSS JOIN mx
"""
