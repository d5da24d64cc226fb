"""Reference SQL by query name, for checking the DataFrame jobs in another SQL engine.

Each statement reads the tables registered as views under their own names
(``fact_actuals``, ``dim_date``, ...) and states what the job of the same
name returns. The texts live beside the operators they describe; this module
only assembles them into complete statements.
"""

from __future__ import annotations

from ledgerscope.operators import attribution, overruns, postings
from ledgerscope.operators import measures as m
from ledgerscope.operators import planning as p
from ledgerscope.operators import quality as q
from ledgerscope.operators import ranking as t
from ledgerscope.operators import rollups as v
from ledgerscope.operators import sampling as s
from ledgerscope.operators.reconcile import MONTHLY_BUDGET_VS_ACTUAL_SQL, over_cells
from ledgerscope.plans import close, repair, revisions


def _over_view(view: str, body: str) -> str:
    return over_cells(f", s AS ({v.VIEW_SQL[view]}) {body}")


def _detail(body: str) -> str:
    return over_cells(m.over_detail(body))


def _scenario_pnl() -> str:
    cells = MONTHLY_BUDGET_VS_ACTUAL_SQL.replace("FROM fact_budget", "FROM scenario_budget")
    return (f"WITH scenario_budget AS (SELECT budget_id, month_start_date, department_id, category_id, region_id, "
            f"account_type, scenario_amount AS budget_amount FROM ({p.APPLY_SCENARIO_SQL}) a), "
            f"cells AS ({cells}) {v.MONTHLY_PNL_SQL}")


REFERENCE_SQL = {
    "monthly_budget_vs_actual": MONTHLY_BUDGET_VS_ACTUAL_SQL,
    **{name: over_cells(body) for name, body in v.VIEW_SQL.items()},
    "region_variance": over_cells(v.REGION_VARIANCE_SQL),
    "first_cells": over_cells(t.FIRST_CELLS_BODY),
    "ordered_monthly_summary": _over_view("monthly_summary", t.ORDERED_MONTHLY_SUMMARY_BODY),
    "top_department_variances": _over_view("department_variance", t.TOP_DEPARTMENT_VARIANCES_BODY),
    "top_category_variances": _over_view("category_variance", t.TOP_CATEGORY_VARIANCES_BODY),
    "first_pnl_months": _over_view("monthly_pnl", t.FIRST_PNL_MONTHS_BODY),
    "top_unfavorable_variances": _over_view("unfavorable_variances", t.TOP_UNFAVORABLE_VARIANCES_BODY),
    "top_budget_utilization": _over_view("budget_utilization", t.TOP_BUDGET_UTILIZATION_BODY),
    "first_ytd_rows": _over_view("ytd_budget_vs_actual", t.FIRST_YTD_ROWS_BODY),
    "first_calendar_days": t.FIRST_CALENDAR_DAYS_SQL,
    "table_row_counts": q.TABLE_ROW_COUNTS_SQL,
    "actuals_date_range": q.ACTUALS_DATE_RANGE_SQL,
    "budget_month_range": q.BUDGET_MONTH_RANGE_SQL,
    "budget_by_account_type": q.BUDGET_BY_ACCOUNT_TYPE_SQL,
    "actuals_by_account_type": q.ACTUALS_BY_ACCOUNT_TYPE_SQL,
    "actuals_without_department": q.ACTUALS_WITHOUT_DEPARTMENT_SQL,
    "actuals_without_category": q.ACTUALS_WITHOUT_CATEGORY_SQL,
    "actuals_without_region": q.ACTUALS_WITHOUT_REGION_SQL,
    "duplicate_budget_grain": q.DUPLICATE_BUDGET_GRAIN_SQL,
    "stray_fact_dates": q.STRAY_FACT_DATES_SQL,
    "calendar_profile": q.CALENDAR_PROFILE_SQL,
    "calendar_months": q.CALENDAR_MONTHS_SQL,
    "date_key_check": q.DATE_KEY_CHECK_SQL,
    "nonpositive_budgets": q.NONPOSITIVE_BUDGETS_SQL,
    "negative_actuals": q.NEGATIVE_ACTUALS_SQL,
    "missing_department_keys": q.MISSING_DEPARTMENT_KEYS_SQL,
    "unbudgeted_actuals": over_cells(q.UNBUDGETED_ACTUALS_BODY),
    "reconcile_control_totals": over_cells(q.RECONCILE_CONTROL_TOTALS_BODY),
    "dq_issue_report": over_cells(q.DQ_ISSUE_REPORT_BODY),
    "validate_staging_load": over_cells(q.VALIDATION_CHECKS_BODY),
    "refresh_reporting_views": MONTHLY_BUDGET_VS_ACTUAL_SQL,
    "export_report_csv": over_cells(v.DEPARTMENT_VARIANCE_SQL),
    "streaming_cells_refresh": MONTHLY_BUDGET_VS_ACTUAL_SQL,
    "streaming_monthly_pnl": over_cells(v.MONTHLY_PNL_SQL),
    "variance_detail": _detail(m.SLICED_VARIANCE_DETAIL_BODY),
    "variance_drilldown": _detail(m.VARIANCE_DRILLDOWN_BODY),
    "recurring_overruns": _detail(m.RECURRING_OVERRUNS_BODY),
    "financial_kpis": _detail(m.FINANCIAL_KPIS_BODY),
    "financial_line_matrix": _detail(m.FINANCIAL_LINE_MATRIX_BODY),
    "monthly_variance_trend": _detail(m.MONTHLY_VARIANCE_TREND_BODY),
    "category_variance_drivers": _detail(m.CATEGORY_VARIANCE_DRIVERS_BODY),
    "department_variance_drivers": _detail(m.DEPARTMENT_VARIANCE_DRIVERS_BODY),
    "department_utilization_gap": _detail(m.DEPARTMENT_UTILIZATION_GAP_BODY),
    "department_performance": _detail(m.DEPARTMENT_PERFORMANCE_BODY),
    "unfavorable_category_drivers": _detail(m.UNFAVORABLE_CATEGORY_DRIVERS_BODY),
    "department_variance_extremes": _detail(m.DEPARTMENT_VARIANCE_EXTREMES_BODY),
    "departments_over_budget": _detail(m.DEPARTMENTS_OVER_BUDGET_BODY),
    "region_performance": _detail(m.REGION_PERFORMANCE_BODY),
    "worst_region": _detail(m.WORST_REGION_BODY),
    "gross_unfavorable_by_category": _detail(m.GROSS_UNFAVORABLE_BY_CATEGORY_BODY),
    "unfavorable_variance_total": _detail(m.UNFAVORABLE_VARIANCE_TOTAL_BODY),
    "largest_variance_driver": _detail(m.LARGEST_VARIANCE_DRIVER_BODY),
    "worst_department_region": _detail(m.WORST_DEPARTMENT_REGION_BODY),
    "build_annual_plan": p.BUILD_ANNUAL_PLAN_SQL,
    "apply_scenario": p.APPLY_SCENARIO_SQL,
    "scenario_pnl": _scenario_pnl(),
    "allocate_to_days": p.ALLOCATE_TO_DAYS_SQL,
    "daily_budget_vs_actual": p.DAILY_BUDGET_VS_ACTUAL_SQL,
    "sample_exact": s.SAMPLE_EXACT_SQL,
    "inject_duplicates": s.INJECT_DUPLICATES_SQL,
    "inject_value_defects": s.INJECT_VALUE_DEFECTS_SQL,
    "inject_unbudgeted": s.INJECT_UNBUDGETED_SQL,
    "sliced_dashboard_cards": _detail(m.SLICED_DASHBOARD_CARDS_BODY),
    "monthly_variance_by_department_group": _detail(m.MONTHLY_VARIANCE_BY_DEPARTMENT_GROUP_BODY),
    "year_end_forecast": _detail(m.YEAR_END_FORECAST_BODY),
    "plan_revenue_budget": p.planned_budget_sql("Revenue"),
    "plan_expense_budget": p.planned_budget_sql("Expense"),
    "calibrate_plan_drivers": p.CALIBRATE_PLAN_DRIVERS_SQL,
    "plan_next_year_from_actuals": p.PLAN_NEXT_YEAR_SQL,
    "budget_revision_history": revisions.BUDGET_REVISION_HISTORY_SQL,
    "reconcile_repaired_ledger": repair.RECONCILE_REPAIRED_LEDGER_SQL,
    "preview_close_changes": close.PREVIEW_CLOSE_CHANGES_SQL,
    "suspected_double_postings": postings.SUSPECTED_DOUBLE_POSTINGS_SQL,
    "match_refunds": postings.MATCH_REFUNDS_SQL,
    "uploads_vs_budget_in_force": revisions.UPLOADS_VS_BUDGET_IN_FORCE_SQL,
    "resent_upload_history": revisions.RESENT_UPLOAD_HISTORY_SQL,
    "longest_overrun_streaks": _detail(overruns.LONGEST_OVERRUN_STREAKS_BODY),
    "spending_level_shifts": overruns.SPENDING_LEVEL_SHIFTS_SQL,
    "cells_behind_most_variance": _detail(attribution.CELLS_BEHIND_MOST_VARIANCE_BODY),
    "volume_price_mix_effects": attribution.VOLUME_PRICE_MIX_EFFECTS_SQL,
    "department_results_after_shared_costs": _detail(attribution.DEPARTMENT_RESULTS_AFTER_SHARED_COSTS_BODY),
    "month_end_close_run": close.MONTH_END_CLOSE_RUN_SQL,
}
