"""Runnable jobs: each takes a SparkSession and a folder of model tables and returns a DataFrame.

A folder holds one Parquet table per name (``fact_actuals.parquet``,
``dim_date.parquet``, ...). Jobs that store results (loads, publications,
streams) keep them under the session's shared checkpoint folder, in a place
derived from the job name and the input folder, so that a rerun resumes or
repeats its earlier work instead of starting over.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import attribution, distribution, measures, overruns, planning, postings, quality, ranking, rollups, sampling, suggestions
from ledgerscope.operators.reconcile import monthly_budget_vs_actual as reconcile
from ledgerscope.plans import activity, close, loads, repair, revisions
from ledgerscope.sources import dimensions
from ledgerscope.sources import landing as landing_src
from ledgerscope.sources.csv_files import export_csv, read_csv
from ledgerscope.sources.tables import BUDGET_COLUMNS, Ledger, load_ledger, read_table
from ledgerscope.sources.workspace import checkpointed, store_dir
from ledgerscope.streaming import ledger_stream


def _cells(ledger: Ledger) -> DataFrame:
    return reconcile(ledger.actuals, ledger.budget, ledger.calendar)


def _detail(ledger: Ledger, **slicers) -> DataFrame:
    return measures.variance_detail(_cells(ledger), ledger.calendar, ledger.departments, ledger.categories,
                                    ledger.regions, **slicers)


def _dims(ledger: Ledger) -> tuple:
    return ledger.calendar, ledger.departments, ledger.categories, ledger.regions


# Reconciled cells and reporting views

def monthly_budget_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    return _cells(load_ledger(spark, folder))


def department_variance(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return rollups.department_variance(_cells(m), m.departments)


def category_variance(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return rollups.category_variance(_cells(m), m.categories)


def region_variance(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return rollups.region_variance(_cells(m), m.regions)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return rollups.monthly_summary(_cells(m), m.calendar)


def monthly_pnl(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return rollups.monthly_pnl(_cells(m), m.calendar)


def unfavorable_variances(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return rollups.unfavorable_variances(_cells(m), *_dims(m))


def budget_utilization(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return rollups.budget_utilization(_cells(m), *_dims(m))


def ytd_budget_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.ytd_budget_vs_actual(monthly_summary(spark, folder))


# Ordered reads and top-k reports

def first_cells(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.first_cells(monthly_budget_vs_actual(spark, folder), 20)


def ordered_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.ordered_monthly_summary(monthly_summary(spark, folder))


def top_department_variances(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_department_variances(department_variance(spark, folder), 10)


def top_category_variances(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_category_variances(category_variance(spark, folder), 10)


def first_pnl_months(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.first_pnl_months(monthly_pnl(spark, folder), 20)


def top_unfavorable_variances(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_unfavorable_variances(unfavorable_variances(spark, folder), 20)


def top_budget_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_budget_utilization(budget_utilization(spark, folder), 20)


def first_ytd_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.first_ytd_rows(ytd_budget_vs_actual(spark, folder), 20)


def first_calendar_days(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.first_calendar_days(read_table(spark, folder, "dim_date"), 50)


# Calendar

def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Day calendar from January 1 of the first budget year to December 31 of the last."""
    return dimensions.calendar_for_budget(read_table(spark, folder, "fact_budget"))


def calendar_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.calendar_profile(read_table(spark, folder, "dim_date"))


def calendar_months(spark: SparkSession, folder: str) -> DataFrame:
    return quality.calendar_months(read_table(spark, folder, "dim_date"))


def date_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_key_check(read_table(spark, folder, "dim_date"), 20)


# Load validation and data quality

def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_row_counts(load_ledger(spark, folder).tables())


def actuals_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.actuals_date_range(read_table(spark, folder, "fact_actuals"))


def budget_month_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.budget_month_range(read_table(spark, folder, "fact_budget"))


def budget_by_account_type(spark: SparkSession, folder: str) -> DataFrame:
    return quality.budget_by_account_type(read_table(spark, folder, "fact_budget"))


def actuals_by_account_type(spark: SparkSession, folder: str) -> DataFrame:
    return quality.actuals_by_account_type(read_table(spark, folder, "fact_actuals"))


def actuals_without_department(spark: SparkSession, folder: str) -> DataFrame:
    return quality.actuals_without_department(read_table(spark, folder, "fact_actuals"),
                                              read_table(spark, folder, "dim_department"))


def actuals_without_category(spark: SparkSession, folder: str) -> DataFrame:
    return quality.actuals_without_category(read_table(spark, folder, "fact_actuals"),
                                            read_table(spark, folder, "dim_category"))


def actuals_without_region(spark: SparkSession, folder: str) -> DataFrame:
    return quality.actuals_without_region(read_table(spark, folder, "fact_actuals"),
                                          read_table(spark, folder, "dim_region"))


def duplicate_budget_grain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_budget_grain(read_table(spark, folder, "fact_budget"))


def stray_fact_dates(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return quality.stray_fact_dates(m.actuals, m.budget, m.calendar)


def nonpositive_budgets(spark: SparkSession, folder: str) -> DataFrame:
    return quality.nonpositive_budgets(read_table(spark, folder, "fact_budget"))


def negative_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_actuals(read_table(spark, folder, "fact_actuals"))


def missing_department_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_department_keys(read_table(spark, folder, "fact_actuals"))


def unbudgeted_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unbudgeted_actuals(monthly_budget_vs_actual(spark, folder))


def reconcile_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return quality.reconcile_control_totals(m.actuals, m.budget, _cells(m), m.departments)


def dq_issue_report(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return quality.dq_issue_report(m.actuals, m.budget, _cells(m))


def approx_transaction_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.approx_transaction_amount_quantiles(read_table(spark, folder, "fact_actuals"))


# Dashboard measures

def _sliced(ledger: Ledger, **slicers) -> DataFrame:
    return measures.sliced_variance_detail(ledger.actuals, ledger.budget, *_dims(ledger), **slicers)


def variance_detail(spark: SparkSession, folder: str, regions_in=("Nordhaven", "Metro Core"),
                    years_in=(2024,)) -> DataFrame:
    """Labelled variance detail sliced to two regions and one year."""
    return _sliced(load_ledger(spark, folder), regions_in=regions_in, years_in=years_in)


def sliced_dashboard_cards(spark: SparkSession, folder: str,
                           regions_in=("Nordhaven", "Westerly Reach", "Harborside", "Metro Core"),
                           year_months_in=("2025-07", "2025-08", "2025-09", "2025-10", "2025-11", "2025-12")) -> DataFrame:
    """All headline cards for four regions and the second half of a year."""
    return measures.dashboard_cards(_sliced(load_ledger(spark, folder), regions_in=regions_in, year_months_in=year_months_in))


def monthly_variance_by_department_group(spark: SparkSession, folder: str) -> DataFrame:
    return measures.monthly_variance_by_department_group(_detail(load_ledger(spark, folder)))


def year_end_forecast(spark: SparkSession, folder: str, year: int = 2025, closed_months: int = 9) -> DataFrame:
    """Each department's revenue and expense of a year, forecast from its closed months and the remaining budget."""
    return measures.year_end_forecast(_sliced(load_ledger(spark, folder), years_in=[year]), closed_months)


def variance_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    return measures.variance_drilldown(_detail(load_ledger(spark, folder)))


def recurring_overruns(spark: SparkSession, folder: str) -> DataFrame:
    return measures.recurring_overruns(_detail(load_ledger(spark, folder)))


def financial_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return measures.financial_kpis(_detail(load_ledger(spark, folder)))


def financial_line_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return measures.financial_line_matrix(financial_kpis(spark, folder))


def monthly_variance_trend(spark: SparkSession, folder: str) -> DataFrame:
    return measures.monthly_variance_trend(_detail(load_ledger(spark, folder)))


def category_variance_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return measures.category_variance_drivers(_detail(load_ledger(spark, folder)), 10)


def department_variance_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return measures.department_variance_drivers(_detail(load_ledger(spark, folder)), 10)


def department_utilization_gap(spark: SparkSession, folder: str) -> DataFrame:
    return measures.department_utilization_gap(_detail(load_ledger(spark, folder)))


def department_performance(spark: SparkSession, folder: str) -> DataFrame:
    return measures.department_performance(_detail(load_ledger(spark, folder)))


def unfavorable_category_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return measures.unfavorable_category_drivers(_detail(load_ledger(spark, folder)), 3)


def department_variance_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return measures.department_variance_extremes(department_performance(spark, folder))


def departments_over_budget(spark: SparkSession, folder: str) -> DataFrame:
    return measures.departments_over_budget(department_performance(spark, folder))


def region_performance(spark: SparkSession, folder: str) -> DataFrame:
    return measures.region_performance(_detail(load_ledger(spark, folder)))


def worst_region(spark: SparkSession, folder: str) -> DataFrame:
    return measures.worst_region(region_performance(spark, folder))


def gross_unfavorable_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return measures.gross_unfavorable_by_category(_detail(load_ledger(spark, folder)))


def unfavorable_variance_total(spark: SparkSession, folder: str) -> DataFrame:
    return measures.unfavorable_variance_total(_detail(load_ledger(spark, folder)))


def largest_variance_driver(spark: SparkSession, folder: str) -> DataFrame:
    return measures.largest_variance_driver(gross_unfavorable_by_category(spark, folder))


def worst_department_region(spark: SparkSession, folder: str) -> DataFrame:
    return measures.worst_department_region(_detail(load_ledger(spark, folder)))


def _names(df: DataFrame, col: str) -> list[str]:
    # Dimension members only (bounded by the dimension table), to fix the pivot's columns.
    return [r[0] for r in df.select(col).distinct().orderBy(col).collect()]


def department_region_matrix(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return measures.department_region_matrix(_detail(m), _names(m.regions, "region_name"))


def category_region_matrix(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return measures.category_region_matrix(_detail(m), _names(m.regions, "region_name"))


def department_category_matrix(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return measures.department_category_matrix(_detail(m), _names(m.categories, "category_name"))


# Attribution, overruns and lasting changes

def cells_behind_most_variance(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.cells_behind_most_variance(_detail(load_ledger(spark, folder)), 80)


def volume_price_mix_effects(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return attribution.volume_price_mix_effects(m.actuals, m.categories, 2024, 2025)


def department_results_after_shared_costs(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.department_results_after_shared_costs(_detail(load_ledger(spark, folder)))


def longest_overrun_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return overruns.longest_overrun_streaks(_detail(load_ledger(spark, folder)))


def overruns_occurring_together(spark: SparkSession, folder: str) -> DataFrame:
    return overruns.overruns_occurring_together(_detail(load_ledger(spark, folder)))


def spending_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return overruns.spending_level_shifts(m.actuals, m.calendar, m.categories)


def active_account_pairs(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return activity.active_account_pairs(spark, m.actuals, m.calendar, store_dir(spark, "active_account_pairs", folder))


# Postings that belong together

def suspected_double_postings(spark: SparkSession, folder: str) -> DataFrame:
    return postings.suspected_double_postings(read_table(spark, folder, "fact_actuals"), 3)


def match_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return postings.match_refunds(read_table(spark, folder, "fact_actuals"))


def suggest_missing_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Suggestions, and a stored report of how often they are right on transactions kept out of the learning."""
    actuals, categories = read_table(spark, folder, "fact_actuals"), read_table(spark, folder, "dim_category")
    seen = checkpointed(suggestions.category_counts(actuals, categories))
    root = os.path.join(store_dir(spark, "suggest_missing_categories", folder), f"run={uuid.uuid4().hex}")
    suggestions.held_out_accuracy(seen, categories).write.parquet(os.path.join(root, "held_out_accuracy"))
    return suggestions.suggest_missing_categories(actuals, seen, categories)


# Planning and scenarios

def _plan_inputs(spark: SparkSession, folder: str) -> tuple:
    return tuple(read_table(spark, folder, n) for n in ["plan_driver", "plan_seasonality", "plan_assignment"])


def build_annual_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Driver-based budget stored as a table; drivers with NULL or negative values stop the job."""
    drivers, seasonality, assignment = _plan_inputs(spark, folder)
    bad = planning.invalid_drivers(drivers, seasonality, assignment)
    if bad.limit(1).count() > 0:
        raise planning.DriverError("planning drivers hold NULL or negative values")
    m = load_ledger(spark, folder)
    plan = planning.build_annual_plan(m.calendar, drivers, seasonality, assignment, m.regions, m.categories)
    path = os.path.join(store_dir(spark, "build_annual_plan", folder), "fact_budget")
    plan.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def plan_revenue_budget(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return planning.plan_revenue_budget(m.calendar, *_plan_inputs(spark, folder), m.regions, m.categories)


def plan_expense_budget(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return planning.plan_expense_budget(m.calendar, *_plan_inputs(spark, folder), m.regions, m.categories)


def calibrate_plan_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers fitted to the booked actuals, also stored as the tables that planning reads."""
    m = load_ledger(spark, folder)
    root = os.path.join(store_dir(spark, "calibrate_plan_drivers", folder), f"run={uuid.uuid4().hex}")
    planning.calibrate_plan_drivers(m.actuals, m.calendar, m.regions, read_table(spark, folder, "plan_assignment")).write.parquet(
        os.path.join(root, "calibrated.parquet"))
    calibrated = spark.read.parquet(os.path.join(root, "calibrated.parquet"))
    for name, table in zip(["plan_driver", "plan_seasonality"], planning.driver_tables(calibrated)):
        table.write.parquet(os.path.join(root, f"{name}.parquet"))
    return calibrated


def plan_next_year_from_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's plan from the booked actuals; the same plan in cents is stored as a budget table."""
    m, assignment = load_ledger(spark, folder), read_table(spark, folder, "plan_assignment")
    drivers = checkpointed(planning.calibrate_plan_drivers(m.actuals, m.calendar, m.regions, assignment))
    plan = planning.plan_next_year_from_actuals(drivers, m.calendar, m.regions, assignment, m.categories)
    root = os.path.join(store_dir(spark, "plan_next_year_from_actuals", folder), f"run={uuid.uuid4().hex}")
    plan.write.parquet(os.path.join(root, "plan"))
    plan = spark.read.parquet(os.path.join(root, "plan"))
    in_cents = plan.withColumn("budget_amount", F.round(F.col("planned_amount").cast("decimal(28,10)"), 2).cast("decimal(18,2)"))
    planning.assign_surrogate_keys(in_cents, planning.PLAN_KEY, "budget_id").select(*BUDGET_COLUMNS).write.parquet(os.path.join(root, "fact_budget"))
    return plan


def apply_scenario(spark: SparkSession, folder: str) -> DataFrame:
    return planning.apply_scenario(read_table(spark, folder, "fact_budget"),
                                   read_table(spark, folder, "plan_driver"), 0.35)


def scenario_pnl(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    scenario = planning.apply_scenario(m.budget, read_table(spark, folder, "plan_driver"), 0.35)
    what_if = scenario.drop("budget_amount").withColumnRenamed("scenario_amount", "budget_amount")
    return rollups.monthly_pnl(reconcile(m.actuals, what_if, m.calendar), m.calendar)


def allocate_to_days(spark: SparkSession, folder: str) -> DataFrame:
    return planning.allocate_to_days(read_table(spark, folder, "fact_budget"), read_table(spark, folder, "dim_date"))


def daily_budget_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return planning.daily_budget_vs_actual(m.budget, m.actuals, m.calendar)


# Sampling and seeded defects

def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.sample_exact(read_table(spark, folder, "fact_actuals"), 15, "actual_id", 42)


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.inject_duplicates(read_table(spark, folder, "fact_budget"), 12, "budget_id", 42)


def inject_value_defects(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.inject_value_defects(read_table(spark, folder, "fact_actuals"), "actual_amount", "negate", 15,
                                         "actual_id", 44)


def inject_unbudgeted(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.inject_unbudgeted(read_table(spark, folder, "fact_actuals"), 20, 46, date="2025-12-31",
                                      department_id=1, category_id=1001, account_type="Revenue")


def seed_quality_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Write dirty copies of both facts and return the manifest of seeded defects."""
    budget, actuals, manifest = sampling.seed_quality_defects(read_table(spark, folder, "fact_budget"),
                                                              read_table(spark, folder, "fact_actuals"))
    root = store_dir(spark, "seed_quality_defects", folder)
    budget.write.mode("overwrite").parquet(os.path.join(root, "fact_budget_dirty"))
    actuals.write.mode("overwrite").parquet(os.path.join(root, "fact_actuals_dirty"))
    manifest.write.mode("overwrite").parquet(os.path.join(root, "dq_issue_manifest"))
    return spark.read.parquet(os.path.join(root, "dq_issue_manifest"))


def seeded_defect_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Seed defects into copies of the facts and show that every check finds them."""
    m = load_ledger(spark, folder)
    dirty_budget, dirty_actuals, manifest = sampling.seed_quality_defects(m.budget, m.actuals)
    clean = quality.detection_counts(m.actuals, m.budget, _cells(m))
    dirty = quality.detection_counts(dirty_actuals, dirty_budget,
                                     reconcile(dirty_actuals, dirty_budget, m.calendar))
    return quality.seeded_defect_detection(manifest, clean, dirty)


# Uploads, loads and publication

def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    return landing_src.conform_types(read_table(spark, folder, "actuals_landing"))


def repair_swapped_month(spark: SparkSession, folder: str) -> DataFrame:
    return landing_src.repair_swapped_month(read_table(spark, folder, "budget_landing"))


def load_actuals_upload(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_actuals_upload(spark, read_table(spark, folder, "actuals_landing"),
                                     read_table(spark, folder, "fact_actuals"),
                                     store_dir(spark, "load_actuals_upload", folder))


def recover_quarantined_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return loads.recover_quarantined_uploads(spark, read_table(spark, folder, "actuals_landing"),
                                             read_table(spark, folder, "fact_actuals"),
                                             store_dir(spark, "recover_quarantined_uploads", folder))


def load_budget_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_budget_revisions(spark, read_table(spark, folder, "budget_landing"),
                                       read_table(spark, folder, "fact_budget"),
                                       store_dir(spark, "load_budget_revisions", folder))


def budget_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.budget_revision_history(spark, read_table(spark, folder, "budget_landing"),
                                             read_table(spark, folder, "fact_budget"),
                                             store_dir(spark, "budget_revision_history", folder))


def uploads_vs_budget_in_force(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.uploads_vs_budget_in_force(*(read_table(spark, folder, n) for n in ["actuals_landing", "budget_landing", "fact_actuals", "fact_budget"]))


def resent_upload_history(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.resent_upload_history(read_table(spark, folder, "upload_delivery"))


def incremental_actuals_load(spark: SparkSession, folder: str) -> DataFrame:
    return loads.incremental_actuals_load(spark, read_table(spark, folder, "actuals_landing"),
                                          read_table(spark, folder, "fact_actuals"),
                                          store_dir(spark, "incremental_actuals_load", folder))


def reconcile_repaired_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return repair.reconcile_repaired_ledger(spark, load_ledger(spark, folder),
                                            store_dir(spark, "reconcile_repaired_ledger", folder))


def preview_close_changes(spark: SparkSession, folder: str) -> DataFrame:
    return close.preview_close_changes(load_ledger(spark, folder), read_table(spark, folder, "actuals_landing"),
                                       read_table(spark, folder, "budget_landing"))


def validate_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    return close.validate_staging_load(spark, load_ledger(spark, folder),
                                       store_dir(spark, "validate_staging_load", folder))


def _parquet(folder: str, name: str) -> str:
    return loads.parquet_relation(os.path.join(folder, f"{name}.parquet"))


def refresh_reporting_views(spark: SparkSession, folder: str) -> DataFrame:
    facts = {"fact_actuals": _parquet(folder, "fact_actuals"), "fact_budget": _parquet(folder, "fact_budget")}
    return close.refresh_reporting_views(spark, load_ledger(spark, folder),
                                         store_dir(spark, "refresh_reporting_views", folder), facts)


def export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the department view as CSV and return what reads back from the files."""
    view = department_variance(spark, folder)
    path = os.path.join(store_dir(spark, "export_report_csv", folder), "department_variance")
    export_csv(view, path)
    return read_csv(spark, path, view.schema)


def month_end_close_run(spark: SparkSession, folder: str) -> DataFrame:
    return close.month_end_close_run(
        spark, load_ledger(spark, folder), os.path.join(folder, "fact_actuals.parquet"),
        read_table(spark, folder, "actuals_landing"), read_table(spark, folder, "budget_landing"),
        store_dir(spark, "month_end_close_run", folder))


# Streams

def _actuals_stream(spark: SparkSession, folder: str) -> DataFrame:
    schema = read_table(spark, folder, "fact_actuals").schema
    return ledger_stream.read_actuals_stream(spark, folder, schema, file_glob="fact_actuals*.parquet")


def streaming_cells_refresh(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return ledger_stream.streaming_cells_refresh(spark, _actuals_stream(spark, folder), m.budget, m.calendar,
                                                 store_dir(spark, "streaming_cells_refresh", folder))


def streaming_monthly_pnl(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return ledger_stream.streaming_monthly_pnl(spark, _actuals_stream(spark, folder), m.budget, m.calendar,
                                               store_dir(spark, "streaming_monthly_pnl", folder))


def streaming_overspend_alerts(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return ledger_stream.streaming_overspend_alerts(spark, _actuals_stream(spark, folder), m.budget, m.calendar,
                                                    store_dir(spark, "streaming_overspend_alerts", folder))


def streaming_missing_postings(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return ledger_stream.streaming_missing_postings(spark, _actuals_stream(spark, folder), m.budget, m.calendar,
                                                    store_dir(spark, "streaming_missing_postings", folder))


def streaming_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = load_ledger(spark, folder)
    return ledger_stream.streaming_quality_counts(spark, _actuals_stream(spark, folder), *_dims(m),
                                                  store_dir(spark, "streaming_quality_counts", folder))
