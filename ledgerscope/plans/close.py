"""Validation, report publishing and the month-end close.

The close runs the incremental actuals load, merges budget revisions,
validates the updated tables and republishes the cells and reporting views.
Every step is either idempotent (a pure function of its inputs written with
overwrite) or resumable (the file ledger of the actuals load), so rerunning a
stopped close continues where it stopped and a rerun after completion gives
the same tables and rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.quality import validation_checks
from ledgerscope.operators.reconcile import MONTHLY_BUDGET_VS_ACTUAL_SQL, monthly_budget_vs_actual
from ledgerscope.operators.rollups import MONTHLY_PNL_SQL, VIEW_SQL, monthly_pnl
from ledgerscope.plans.loads import (
    INCREMENTAL_ACTUALS_LOAD_SQL,
    LOAD_BUDGET_REVISIONS_SQL,
    ActualsStore,
    accepted_revisions,
    budget_path,
    incremental_actuals_load,
    new_actuals,
    parquet_relation,
    store_budget_revisions,
)
from ledgerscope.sources.catalog import ensure_schema, publish_parquet, publish_sql, publish_version, schema_location
from ledgerscope.sources.tables import BUDGET_COLUMNS, Ledger

REPORTING_SCHEMA = "reporting"


def validate_staging_load(spark: SparkSession, ledger: Ledger, root: str) -> DataFrame:
    """Run the load's checks, append them with the run time to the results table, return this run's rows."""
    cells = monthly_budget_vs_actual(ledger.actuals, ledger.budget, ledger.calendar)
    checks = validation_checks(ledger.actuals, ledger.budget, ledger.calendar, ledger.departments,
                               ledger.categories, ledger.regions, cells)
    run_id = uuid.uuid4().hex
    path = os.path.join(root, "validation_results")
    (checks.withColumn("run_id", F.lit(run_id)).withColumn("run_at", F.current_timestamp())
     .write.mode("append").parquet(path))
    return (spark.read.parquet(path).filter(F.col("run_id") == run_id)
            .select("check_name", "rows_affected", "passed"))


def refresh_reporting_views(spark: SparkSession, ledger: Ledger, root: str, fact_sources: dict[str, str],
                            schema: str = REPORTING_SCHEMA, runs: DataFrame | None = None) -> DataFrame:
    """Rebuild the cells and publish them with the staging tables and the eight reporting views.

    Cells, copies of the dimensions and the load ``runs`` that the facts consist of are
    written under a new version. All views read the version that the view
    ``current_version`` names; replacing that one view publishes everything at once.
    ``fact_sources`` are SQL relations over the stored facts, which are not copied;
    they may read the published runs from ``{schema}.published_runs``.
    """
    version = uuid.uuid4().hex
    tables = {"monthly_budget_vs_actual": monthly_budget_vs_actual(ledger.actuals, ledger.budget, ledger.calendar),
              "dim_date": ledger.calendar, "dim_department": ledger.departments, "dim_category": ledger.categories,
              "dim_region": ledger.regions, "published_runs": spark.createDataFrame([], "run string") if runs is None else runs}
    for name, df in tables.items():
        df.write.parquet(os.path.join(root, name, f"version={version}"))
    ensure_schema(spark, schema, schema_location(root))
    if not spark.catalog.tableExists(f"{schema}.current_version"):
        publish_version(spark, schema, version)
    for name, df in tables.items():
        publish_parquet(spark, schema, name, os.path.join(root, name), df.columns)
    for name, relation in fact_sources.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM {relation}")
    relations = {"cells": "monthly_budget_vs_actual", "dim_date": "dim_date", "dim_department": "dim_department",
                 "dim_category": "dim_category", "dim_region": "dim_region"}
    for name, body in VIEW_SQL.items():
        publish_sql(spark, schema, name, body, relations)
    publish_version(spark, schema, version)
    return spark.read.parquet(os.path.join(root, "monthly_budget_vs_actual", f"version={version}"))


def preview_close_changes(ledger: Ledger, actuals_landing: DataFrame, budget_landing: DataFrame) -> DataFrame:
    """What the waiting uploads would change in each month's profit and loss; nothing is stored.

    The report adds up over fact rows, so the change is the report over the new
    transactions, the revised budget lines and the lines they replace, counted negatively.
    """
    def pnl(actuals: DataFrame, budget: DataFrame) -> DataFrame:
        return monthly_pnl(monthly_budget_vs_actual(actuals, budget, ledger.calendar), ledger.calendar)

    revised = accepted_revisions(budget_landing)
    replaced = ledger.budget.join(revised.select("budget_id"), "budget_id", "left_semi").withColumn("budget_amount", -F.col("budget_amount"))
    changes = pnl(new_actuals(actuals_landing, ledger.actuals)[0], revised.unionByName(replaced.select(revised.columns)))
    figures = ["actual_revenue", "actual_expense", "budget_revenue", "budget_expense"]
    before = pnl(ledger.actuals, ledger.budget).selectExpr("month_start_date", "net_result_variance AS net_variance_before")
    change = changes.select("month_start_date", *[F.col(c).alias(f"{c}_change") for c in figures],
                            F.col("net_result_variance").alias("net_variance_change"))
    both = before.join(change, "month_start_date", "full").na.fill(0)
    return both.select("month_start_date", *[f"{c}_change" for c in figures], "net_variance_before",
                       F.expr("CAST(net_variance_before + net_variance_change AS DECIMAL(38,2)) AS net_variance_after"),
                       "net_variance_change")


def month_end_close_run(spark: SparkSession, ledger: Ledger, base_actuals_path: str, actuals_landing: DataFrame,
                        budget_landing: DataFrame, root: str) -> DataFrame:
    """Load new uploads, merge budget revisions, validate and republish; return the published cells.

    ``base_actuals_path`` is where ``ledger.actuals`` is stored; the published
    actuals view reads it together with the runs recorded by now.
    """
    store, budget_root = ActualsStore(os.path.join(root, "actuals")), os.path.join(root, "budget")
    actuals = incremental_actuals_load(spark, actuals_landing, ledger.actuals, store.root)
    run = store_budget_revisions(budget_landing, ledger.budget, budget_root)
    budget = spark.read.parquet(os.path.join(budget_path(budget_root), f"run={run}"))
    updated = ledger.replace(actuals=actuals, budget=budget)
    validate_staging_load(spark, updated, os.path.join(root, "validation"))
    published = f"{REPORTING_SCHEMA}.published_runs"
    facts = {"fact_actuals": store.sql_relation(base_actuals_path, published),
             "fact_budget": f"(SELECT {', '.join(BUDGET_COLUMNS)} FROM {parquet_relation(budget_path(budget_root))} "
                            f"WHERE run IN (SELECT run FROM {published})) AS fact_budget"}
    runs = store.runs(spark).union(spark.createDataFrame([(run,)], "run string"))
    return refresh_reporting_views(spark, updated, os.path.join(root, "reports"), facts, runs=runs)


# Reference SQL for the close: the cells over the loaded actuals and the merged budget.

def _close_sql() -> str:
    cells = (MONTHLY_BUDGET_VS_ACTUAL_SQL.replace("FROM fact_actuals f", "FROM closed_actuals f")
             .replace("FROM fact_budget GROUP BY ALL", "FROM closed_budget GROUP BY ALL"))
    return (f"WITH closed_actuals AS ({INCREMENTAL_ACTUALS_LOAD_SQL}), "
            f"closed_budget AS ({LOAD_BUDGET_REVISIONS_SQL}) SELECT * FROM ({cells}) c")


MONTH_END_CLOSE_RUN_SQL = _close_sql()


def _pnl_after(actuals: str, budget: str) -> str:
    cells = (MONTHLY_BUDGET_VS_ACTUAL_SQL.replace("FROM fact_actuals f", f"FROM {actuals} f")
             .replace("FROM fact_budget GROUP BY ALL", f"FROM {budget} GROUP BY ALL"))
    return f"WITH cells AS ({cells}) {MONTHLY_PNL_SQL}"


# Reference SQL for the preview: the whole report before and after, subtracted.
PREVIEW_CLOSE_CHANGES_SQL = f"""
WITH closed_actuals AS ({INCREMENTAL_ACTUALS_LOAD_SQL}), closed_budget AS ({LOAD_BUDGET_REVISIONS_SQL}),
o AS ({_pnl_after("fact_actuals", "fact_budget")}), n AS ({_pnl_after("closed_actuals", "closed_budget")})
SELECT month_start_date, COALESCE(n.actual_revenue, 0) - COALESCE(o.actual_revenue, 0),
       COALESCE(n.actual_expense, 0) - COALESCE(o.actual_expense, 0), COALESCE(n.budget_revenue, 0) - COALESCE(o.budget_revenue, 0),
       COALESCE(n.budget_expense, 0) - COALESCE(o.budget_expense, 0), COALESCE(o.net_result_variance, 0),
       COALESCE(n.net_result_variance, 0), COALESCE(n.net_result_variance, 0) - COALESCE(o.net_result_variance, 0)
FROM o FULL JOIN n USING (month_start_date)
"""
