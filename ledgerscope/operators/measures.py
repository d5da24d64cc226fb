"""Dashboard measures over the labelled variance detail.

``variance_detail`` is the cells joined to the four dimensions with
``impact``, the signed effect of each cell on net result: revenue variance as
is, expense variance negated, NULL for other account types. Every measure here
aggregates that table; the detail itself is at cell grain (far smaller than
the facts), so these aggregates are cheap once the cells exist.

Revenue and expense are recognised by the account type exactly as stored
('Revenue', 'Expense'); other types add nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.money import EXPENSE, REVENUE, TOTAL, percent, total, zero
from ledgerscope.operators.reconcile import KEY, TOTALS, month_of_actuals, reconcile_cells
from ledgerscope.operators.rollups import MONTH_LABELS, months_of_cells

DETAIL_COLUMNS = MONTH_LABELS + [
    "department_id", "department_name", "department_group", "category_id", "category_name", "category_group",
    "region_id", "region_name", "account_type", *TOTALS, "variance_status", "impact",
]


def sliced_dimensions(calendar: DataFrame, departments: DataFrame, categories: DataFrame, regions: DataFrame,
                      departments_in: Sequence[str] | None = None, categories_in: Sequence[str] | None = None,
                      regions_in: Sequence[str] | None = None, years_in: Sequence[int] | None = None,
                      months_in: Sequence | None = None, year_months_in: Sequence[str] | None = None) -> tuple:
    """The four dimensions cut down to the members that the slicers keep.

    Each slicer keeps rows whose value is in its list; lists combine with OR
    inside one dimension and AND across dimensions; ``None`` keeps all.
    ``months_in`` lists dates, ``year_months_in`` labels such as '2025-07'.
    """
    def keep(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
        return df if values is None else df.filter(F.col(column).isin(list(values)))

    months = keep(keep(keep(calendar, "year", years_in), "date", months_in), "year_month", year_months_in)
    return (months, keep(departments, "department_name", departments_in), keep(categories, "category_name", categories_in),
            keep(regions, "region_name", regions_in))


def variance_detail(cells: DataFrame, calendar: DataFrame, departments: DataFrame, categories: DataFrame,
                    regions: DataFrame, **slicers) -> DataFrame:
    """Labelled cells with ``impact``; optional slicers as in :func:`sliced_dimensions`.

    Slicers filter the (small) dimension tables before the joins, so the inner
    joins do the filtering.
    """
    cal, d, c, r = sliced_dimensions(calendar, departments, categories, regions, **slicers)
    joined = (months_of_cells(cells, cal)
              .join(d.select("department_id", "department_name", "department_group"), "department_id")
              .join(F.broadcast(c.select("category_id", "category_name", "category_group")), "category_id")
              .join(F.broadcast(r.select("region_id", "region_name")), "region_id"))
    return joined.selectExpr(*DETAIL_COLUMNS[:-1], IMPACT_EXPR)


def sliced_variance_detail(actuals: DataFrame, budget: DataFrame, calendar: DataFrame, departments: DataFrame,
                           categories: DataFrame, regions: DataFrame, **slicers) -> DataFrame:
    """The variance detail of a slice, reconciling only the fact rows that belong to it.

    Gives the rows of :func:`variance_detail` over all cells with the same slicers, but
    the slicers reach the facts as semi joins before anything is shuffled.
    """
    months, d, c, r = sliced_dimensions(calendar, departments, categories, regions, **slicers)
    month_starts = F.broadcast(months.select(F.col("date").alias("month_start_date")))

    def in_slice(facts: DataFrame) -> DataFrame:
        kept = facts.join(F.broadcast(r.select("region_id")), "region_id", "left_semi").join(
            F.broadcast(c.select("category_id")), "category_id", "left_semi")
        return kept if slicers.get("departments_in") is None else kept.join(d.select("department_id"), "department_id", "left_semi")

    actual_rows = month_of_actuals(in_slice(actuals.select("date", *KEY[1:], "actual_amount")),
                                   calendar.join(month_starts, "month_start_date", "left_semi"))
    budget_rows = in_slice(budget.select(*KEY, "budget_amount")).join(month_starts, "month_start_date", "left_semi")
    return variance_detail(reconcile_cells(actual_rows, budget_rows), months, d, c, r)


# Signed effect on net result: revenue variance as is, expense variance negated, NULL otherwise.
IMPACT_EXPR = ("CAST(CASE WHEN account_type = 'Revenue' THEN variance_amount"
               " WHEN account_type = 'Expense' THEN -variance_amount END AS DECIMAL(38,2)) AS impact")


def _sum_of(kind: str, col: str) -> str:
    return f"CAST(COALESCE(SUM(CASE WHEN account_type = '{kind}' THEN {col} END), 0) AS DECIMAL(38,2))"


def _revenue_expense_sums():
    return [
        F.expr(_sum_of(REVENUE, "total_actual")).alias("actual_revenue"),
        F.expr(_sum_of(REVENUE, "total_budget")).alias("budget_revenue"),
        F.expr(_sum_of(EXPENSE, "total_actual")).alias("actual_expense"),
        F.expr(_sum_of(EXPENSE, "total_budget")).alias("budget_expense"),
    ]


def _diff(a: str, b: str):
    return F.expr(f"CAST({a} - {b} AS DECIMAL(38,2))")


def _variances(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "CAST(actual_revenue - budget_revenue AS DECIMAL(38,2)) AS revenue_variance",
        "CAST(budget_expense - actual_expense AS DECIMAL(38,2)) AS expense_variance",
        "CAST((actual_revenue - budget_revenue) + (budget_expense - actual_expense) AS DECIMAL(38,2))"
        " AS net_variance")


def revenue_expense_figures(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue and expense actual and budget, and the three dashboard variances, per ``by`` group.

    Expense variance is budget minus actual, so overspending is negative;
    net variance is revenue variance plus expense variance.
    """
    grouped = detail.groupBy(*by) if by else detail
    return _variances(grouped.agg(*_revenue_expense_sums()))


def financial_kpis(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Company headline figures and budget utilization (revenue and expense combined), per ``by`` group."""
    f = revenue_expense_figures(detail, by)
    return f.select(
        *by,
        "actual_revenue", "budget_revenue", "actual_expense", "budget_expense",
        _diff("actual_revenue", "actual_expense").alias("actual_net"),
        _diff("budget_revenue", "budget_expense").alias("budget_net"),
        "revenue_variance", "expense_variance", "net_variance",
        percent(F.col("actual_revenue") + F.col("actual_expense"),
                F.col("budget_revenue") + F.col("budget_expense")).alias("utilization_pct"),
    )


def financial_line_matrix(kpis: DataFrame) -> DataFrame:
    """Revenue, Expense and Net Result lines with actual, budget and variance."""
    def line(order: int, name: str, actual: str, budget: str, variance: str):
        return F.struct(F.lit(order).alias("line_order"), F.lit(name).alias("line_name"),
                        F.col(actual).alias("actual"), F.col(budget).alias("budget"),
                        F.col(variance).alias("variance"))

    return kpis.select(F.inline(F.array(
        line(1, "Revenue", "actual_revenue", "budget_revenue", "revenue_variance"),
        line(2, "Expense", "actual_expense", "budget_expense", "expense_variance"),
        line(3, "Net Result", "actual_net", "budget_net", "net_variance"),
    )))


def monthly_variance_trend(detail: DataFrame) -> DataFrame:
    """Per month: combined actual and budget, net variance and utilization."""
    f = revenue_expense_figures(detail, ["month_start_date"])
    return f.select(
        "month_start_date",
        (F.col("actual_revenue") + F.col("actual_expense")).cast(TOTAL).alias("actual_total"),
        (F.col("budget_revenue") + F.col("budget_expense")).cast(TOTAL).alias("budget_total"),
        "net_variance",
    ).withColumn("utilization_pct", percent("actual_total", "budget_total"))


def monthly_variance_by_department_group(detail: DataFrame) -> DataFrame:
    """Revenue, expense and net variance per month and department group."""
    return revenue_expense_figures(detail, ["month_start_date", "department_group"]).select(
        "month_start_date", "department_group", "revenue_variance", "expense_variance", "net_variance")


def year_end_forecast(detail: DataFrame, closed_months: int) -> DataFrame:
    """Full-year revenue and expense per department, from one year's detail.

    The budget of the months after ``closed_months`` is expected to be used at the rate
    seen so far; without any budget so far it is taken as it stands.
    """
    closed = F.col("month_number") <= closed_months

    def summed(cond, column: str):
        return F.coalesce(F.sum(F.when(cond, F.col(column))).cast(TOTAL), zero())

    sums = detail.filter(F.col("account_type").isin(REVENUE, EXPENSE)).groupBy("department_name", "account_type").agg(
        summed(closed, "total_actual").alias("actual_to_date"), summed(closed, "total_budget").alias("budget_to_date"),
        summed(~closed, "total_budget").alias("budget_remaining"))
    rate = ("CASE WHEN budget_to_date = 0 THEN 1D ELSE CAST(actual_to_date AS DOUBLE) / CAST(budget_to_date AS DOUBLE) END")
    return (sums.withColumn("budget_full_year", (F.col("budget_to_date") + F.col("budget_remaining")).cast(TOTAL))
            .withColumn("forecast_full_year", F.expr(f"CAST(actual_to_date AS DOUBLE) + CAST(budget_remaining AS DOUBLE) * {rate}"))
            .withColumn("forecast_utilization_pct", percent("forecast_full_year", "budget_full_year")))


def dashboard_cards(detail: DataFrame) -> DataFrame:
    """All headline cards of the dashboard in one row, from one pass over the detail.

    Grouping sets sum the detail per department, region, category and department-region
    pair and in total; each card then picks its row by the rules of the measure it shows.
    Without any detail the sums and counts are 0 and the names NULL.
    """
    names = ["department_name", "region_name", "category_name"]
    sets = {"department": names[:1], "region": names[1:2], "category": names[2:], "pair": names[:2], "company": []}
    # grouping_id has one bit per name, the first name highest, set when the name is summed over.
    ids = {label: sum(4 >> i for i, name in enumerate(names) if name not in kept) for label, kept in sets.items()}
    sums = _variances(detail.groupingSets(list(sets.values()), *names).agg(
        *_revenue_expense_sums(), F.grouping_id().alias("grouped"), F.sum("impact").cast(TOTAL).alias("impact"),
        F.coalesce(F.sum(F.when(F.col("impact") < 0, F.col("impact"))).cast(TOTAL), zero()).alias("unfavorable")))

    def of(label: str, value):
        return F.when(F.col("grouped") == ids[label], value)

    def first(label: str, name, *order):
        return F.min_by(name, of(label, F.struct(*order, name)))

    figures = ["actual_revenue", "budget_revenue", "actual_expense", "budget_expense"]
    pair = F.concat_ws(" - ", "department_name", "region_name")
    size = F.abs("net_variance")
    cards = sums.agg(
        *[F.coalesce(F.max(of("company", F.col(c))), zero()).alias(c) for c in [*figures, "unfavorable"]],
        F.count_if(of("department", F.col("actual_expense") > F.col("budget_expense"))).alias("departments_over_budget"),
        first("department", F.col("department_name"), size).alias("smallest_variance_department"),
        first("department", F.col("department_name"), -size).alias("largest_variance_department"),
        first("region", F.col("region_name"), F.col("net_variance")).alias("worst_region"),
        first("category", F.col("category_name"), F.col("unfavorable")).alias("largest_driver"),
        F.min_by(pair, F.when(F.col("impact").isNotNull(), of("pair", F.struct(F.col("impact"), pair)))).alias("worst_department_region"))
    return _variances(cards).select(
        *figures, _diff("actual_revenue", "actual_expense").alias("actual_net"),
        _diff("budget_revenue", "budget_expense").alias("budget_net"), "revenue_variance", "expense_variance", "net_variance",
        percent(F.col("actual_revenue") + F.col("actual_expense"), F.col("budget_revenue") + F.col("budget_expense")).alias("utilization_pct"),
        F.col("unfavorable").alias("unfavorable_variance"), "departments_over_budget", "smallest_variance_department",
        "largest_variance_department", "worst_region", "largest_driver", "worst_department_region")


def net_variance_by(detail: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum of impact per group, ignoring NULL impacts; groups whose impacts are all NULL drop."""
    return (detail.groupBy(*by).agg(F.sum("impact").cast(TOTAL).alias("net_variance"))
            .filter(F.col("net_variance").isNotNull()))


def _ranked_by_size(net: DataFrame, name: str, n: int) -> DataFrame:
    """Rows whose rank by |net_variance| (1 + the number of larger ones, ties sharing) is at most n.

    A distributed top-k finds the n-th largest size; only rows at or above it
    can rank within n, so the ranking window sees at most n rows plus ties,
    never the whole table.
    """
    sized = net.withColumn("abs_net_variance", F.abs("net_variance").cast(TOTAL))
    cutoff = sized.orderBy(F.col("abs_net_variance").desc()).limit(n).agg(F.min("abs_net_variance").alias("_cut"))
    head = sized.join(F.broadcast(cutoff), F.col("abs_net_variance") >= F.col("_cut")).drop("_cut")
    w = Window.orderBy(F.col("abs_net_variance").desc())
    return (head.withColumn("variance_rank", F.rank().over(w).cast("int"))
            .filter(F.col("variance_rank") <= n)
            .select(name, "net_variance", "abs_net_variance", "variance_rank"))


def category_variance_drivers(detail: DataFrame, n: int = 10) -> DataFrame:
    """Categories ranked by the size of their net variance (ties share a rank)."""
    return _ranked_by_size(net_variance_by(detail, ["category_name"]), "category_name", n)


def department_variance_drivers(detail: DataFrame, n: int = 10) -> DataFrame:
    """Departments ranked by the size of their net variance, revenue netted with expense."""
    return _ranked_by_size(net_variance_by(detail, ["department_name"]), "department_name", n)


def department_utilization_gap(detail: DataFrame) -> DataFrame:
    """Utilization minus 100 per department, on the headline base and on expenses only."""
    f = detail.groupBy("department_name").agg(*_revenue_expense_sums())
    return f.select(
        "department_name",
        (percent(F.col("actual_revenue") + F.col("actual_expense"),
                 F.col("budget_revenue") + F.col("budget_expense")) - 100.0).alias("headline_gap_pct"),
        (percent("actual_expense", "budget_expense") - 100.0).alias("expense_gap_pct"),
    )


def department_performance(detail: DataFrame) -> DataFrame:
    """Per department: expense actual and budget; revenue, expense and net variance."""
    f = revenue_expense_figures(detail, ["department_name"])
    return f.select("department_name", "actual_expense", "budget_expense", "revenue_variance", "expense_variance",
                    "net_variance")


def unfavorable_category_drivers(detail: DataFrame, n: int = 3, by: Sequence[str] = ("department_name",)
                                 ) -> DataFrame:
    """Within each ``by`` group, the categories with the most negative net variance, worst first."""
    net = net_variance_by(detail, [*by, "category_name"]).filter(F.col("net_variance") < 0)
    w = Window.partitionBy(*by).orderBy(F.col("net_variance").asc())
    return (net.withColumn("driver_rank", F.rank().over(w).cast("int")).filter(F.col("driver_rank") <= n)
            .select(*by, "category_name", "net_variance", "driver_rank"))


def department_variance_extremes(performance: DataFrame) -> DataFrame:
    """The departments with the smallest and the largest absolute net variance.

    Ties go to the first name in byte order. ``min_by``/``max_by`` over a
    struct key is a single aggregate, with no sort of the departments.
    """
    size = F.abs("net_variance")
    pick = performance.agg(
        F.min_by(F.struct("department_name", "net_variance"), F.struct(size, F.col("department_name")))
        .alias("smallest"),
        F.min_by(F.struct("department_name", "net_variance"), F.struct(-size, F.col("department_name")))
        .alias("largest"),
    )
    def extreme(label: str):
        return F.struct(F.lit(label).alias("extreme"), F.col(f"{label}.department_name").alias("department_name"),
                        F.col(f"{label}.net_variance").alias("net_variance"))

    return pick.select(F.inline(F.array(extreme("smallest"), extreme("largest")))).filter(
        F.col("department_name").isNotNull())


def departments_over_budget(performance: DataFrame) -> DataFrame:
    """Number of departments whose expense actuals exceed their expense budget."""
    return performance.agg(
        F.count_if(F.col("actual_expense") > F.col("budget_expense")).alias("departments_over_budget"))


def region_performance(detail: DataFrame) -> DataFrame:
    """Per region: revenue and expense actual and budget, and the three variances."""
    return revenue_expense_figures(detail, ["region_name"]).select(
        "region_name", "actual_revenue", "budget_revenue", "actual_expense", "budget_expense",
        "revenue_variance", "expense_variance", "net_variance")


def _lowest(df: DataFrame, name: str, value: str) -> DataFrame:
    return df.agg(F.min_by(F.struct(name, value), F.struct(value, name)).alias("m")).select(
        F.col(f"m.{name}").alias(name), F.col(f"m.{value}").alias(value)).filter(F.col(name).isNotNull())


def worst_region(region_figures: DataFrame) -> DataFrame:
    """The region with the lowest net variance; ties go to the first name."""
    return _lowest(region_figures, "region_name", "net_variance")


def gross_unfavorable_by_category(detail: DataFrame) -> DataFrame:
    """Per category, the sum of negative impacts only, with no offsetting by favorable cells."""
    neg = F.when(F.col("impact") < 0, F.col("impact"))
    return detail.groupBy("category_name").agg(
        F.coalesce(F.sum(neg).cast(TOTAL), zero()).alias("gross_unfavorable"))


def unfavorable_variance_total(detail: DataFrame) -> DataFrame:
    """The company's gross unfavorable variance: the sum of negative impacts only."""
    neg = F.when(F.col("impact") < 0, F.col("impact"))
    return detail.agg(F.coalesce(F.sum(neg).cast(TOTAL), zero()).alias("unfavorable_variance"))


def largest_variance_driver(gross: DataFrame) -> DataFrame:
    """The category with the worst gross unfavorable variance; ties go to the first name."""
    return _lowest(gross, "category_name", "gross_unfavorable")


def worst_department_region(detail: DataFrame) -> DataFrame:
    """The department and region pair with the lowest net variance, labelled 'Department - Region'."""
    net = net_variance_by(detail, ["department_name", "region_name"]).select(
        F.concat(F.col("department_name"), F.lit(" - "), F.col("region_name")).alias("label"), "net_variance")
    return _lowest(net, "label", "net_variance")


def variance_drilldown(detail: DataFrame, levels: Sequence[str] = ("department_group", "department_name",
                                                                   "category_name")) -> DataFrame:
    """Totals with subtotals along a dimension path, from the grand total (level 0) down.

    ``rollup`` computes every level in one aggregation; ``grouping_id`` tells
    a subtotal's NULL from a NULL value in the data.
    """
    lv = list(levels)
    g = detail.rollup(*lv).agg(
        total("total_actual").alias("total_actual"), total("total_budget").alias("total_budget"),
        total("variance_amount").alias("variance_amount"),
        F.coalesce(F.sum("impact").cast(TOTAL), zero()).alias("net_variance"),
        F.grouping_id(*lv).alias("_gid"),
    )
    # grouping_id has one bit per level, set when that level is rolled up; the level is the count of kept columns.
    level = F.lit(len(lv)) - F.bit_count(F.col("_gid"))
    return g.select(level.cast("int").alias("level"), *lv, "total_actual", "total_budget", "variance_amount",
                    "net_variance")


def recurring_overruns(detail: DataFrame) -> DataFrame:
    """Per expense category: months with rows, months over budget and their share."""
    monthly = (detail.filter(F.col("account_type") == EXPENSE)
               .groupBy("category_name", "month_start_date")
               .agg(total("total_actual").alias("a"), total("total_budget").alias("b")))
    return monthly.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("months_total"), F.count_if(F.col("a") > F.col("b")).alias("months_over"),
    ).withColumn("share_over", F.col("months_over").cast("double") / F.col("months_total").cast("double"))


def department_region_matrix(detail: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Net variance with departments down and the listed regions across."""
    return net_variance_matrix(detail, "department_name", "region_name", regions)


def category_region_matrix(detail: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Net variance with categories down and the listed regions across."""
    return net_variance_matrix(detail, "category_name", "region_name", regions)


def department_category_matrix(detail: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Net variance with departments down and the listed categories across."""
    return net_variance_matrix(detail, "department_name", "category_name", categories)


def net_variance_matrix(detail: DataFrame, rows: str, columns: str, values: Sequence[str]) -> DataFrame:
    """Net variance with ``rows`` down and the listed ``columns`` values across (a pivot).

    The column values are passed explicitly, which fixes the schema without an
    extra job to discover them. Combinations without cells stay NULL.
    """
    return detail.groupBy(rows).pivot(columns, list(values)).agg(F.sum("impact").cast(TOTAL))


# Reference SQL for the measures, over a relation ``detail`` built by VARIANCE_DETAIL_BODY.

VARIANCE_DETAIL_BODY = """
SELECT x.month_start_date, d.year, d.quarter, d.month_number, d.month_name, d.year_month,
       x.department_id, dp.department_name, dp.department_group, x.category_id, c.category_name, c.category_group,
       x.region_id, r.region_name, x.account_type, x.total_actual, x.total_budget, x.variance_amount,
       x.variance_pct, x.variance_status,
       CAST(CASE WHEN x.account_type = 'Revenue' THEN x.variance_amount
                 WHEN x.account_type = 'Expense' THEN -x.variance_amount END AS DECIMAL(38,2)) AS impact
FROM cells x
JOIN dim_date d ON x.month_start_date = d.date
JOIN dim_department dp ON x.department_id = dp.department_id
JOIN dim_category c ON x.category_id = c.category_id
JOIN dim_region r ON x.region_id = r.region_id
"""


def over_detail(body: str) -> str:
    """Statement text that runs ``body`` after defining ``detail`` (follows a ``WITH cells AS`` clause)."""
    return f", detail AS ({VARIANCE_DETAIL_BODY}) {body}"


_SUMS_SQL = """
CAST(COALESCE(SUM(CASE WHEN account_type = 'Revenue' THEN total_actual END), 0) AS DECIMAL(38,2)) AS ar,
CAST(COALESCE(SUM(CASE WHEN account_type = 'Revenue' THEN total_budget END), 0) AS DECIMAL(38,2)) AS br,
CAST(COALESCE(SUM(CASE WHEN account_type = 'Expense' THEN total_actual END), 0) AS DECIMAL(38,2)) AS ae,
CAST(COALESCE(SUM(CASE WHEN account_type = 'Expense' THEN total_budget END), 0) AS DECIMAL(38,2)) AS be
"""

FINANCIAL_KPIS_BODY = f"""
SELECT ar AS actual_revenue, br AS budget_revenue, ae AS actual_expense, be AS budget_expense,
       CAST(ar - ae AS DECIMAL(38,2)) AS actual_net, CAST(br - be AS DECIMAL(38,2)) AS budget_net,
       CAST(ar - br AS DECIMAL(38,2)) AS revenue_variance, CAST(be - ae AS DECIMAL(38,2)) AS expense_variance,
       CAST((ar - br) + (be - ae) AS DECIMAL(38,2)) AS net_variance,
       CASE WHEN br + be <> 0 THEN 100.0 * CAST(ar + ae AS DOUBLE) / CAST(br + be AS DOUBLE) END AS utilization_pct
FROM (SELECT {_SUMS_SQL} FROM detail) t
"""

FINANCIAL_LINE_MATRIX_BODY = f"""
SELECT 1 AS line_order, 'Revenue' AS line_name, actual_revenue AS actual, budget_revenue AS budget,
       revenue_variance AS variance FROM ({FINANCIAL_KPIS_BODY}) k
UNION ALL SELECT 2, 'Expense', actual_expense, budget_expense, expense_variance FROM ({FINANCIAL_KPIS_BODY}) k
UNION ALL SELECT 3, 'Net Result', actual_net, budget_net, net_variance FROM ({FINANCIAL_KPIS_BODY}) k
"""

MONTHLY_VARIANCE_TREND_BODY = f"""
SELECT month_start_date, CAST(ar + ae AS DECIMAL(38,2)) AS actual_total, CAST(br + be AS DECIMAL(38,2)) AS budget_total,
       CAST((ar - br) + (be - ae) AS DECIMAL(38,2)) AS net_variance,
       CASE WHEN br + be <> 0 THEN 100.0 * CAST(ar + ae AS DOUBLE) / CAST(br + be AS DOUBLE) END AS utilization_pct
FROM (SELECT month_start_date, {_SUMS_SQL} FROM detail GROUP BY month_start_date) t
"""


def _drivers_sql(name: str) -> str:
    return f"""
SELECT {name}, net_variance, CAST(ABS(net_variance) AS DECIMAL(38,2)) AS abs_net_variance, variance_rank
FROM (SELECT {name}, net_variance, CAST(RANK() OVER (ORDER BY ABS(net_variance) DESC) AS INTEGER) AS variance_rank
      FROM (SELECT {name}, CAST(SUM(impact) AS DECIMAL(38,2)) AS net_variance FROM detail GROUP BY {name}) g
      WHERE net_variance IS NOT NULL) r
WHERE variance_rank <= 10
"""


CATEGORY_VARIANCE_DRIVERS_BODY = _drivers_sql("category_name")
DEPARTMENT_VARIANCE_DRIVERS_BODY = _drivers_sql("department_name")

DEPARTMENT_UTILIZATION_GAP_BODY = f"""
SELECT department_name,
       CASE WHEN br + be <> 0 THEN 100.0 * CAST(ar + ae AS DOUBLE) / CAST(br + be AS DOUBLE) - 100.0 END
         AS headline_gap_pct,
       CASE WHEN be <> 0 THEN 100.0 * CAST(ae AS DOUBLE) / CAST(be AS DOUBLE) - 100.0 END AS expense_gap_pct
FROM (SELECT department_name, {_SUMS_SQL} FROM detail GROUP BY department_name) t
"""

DEPARTMENT_PERFORMANCE_BODY = f"""
SELECT department_name, ae AS actual_expense, be AS budget_expense, CAST(ar - br AS DECIMAL(38,2)) AS revenue_variance,
       CAST(be - ae AS DECIMAL(38,2)) AS expense_variance, CAST((ar - br) + (be - ae) AS DECIMAL(38,2)) AS net_variance
FROM (SELECT department_name, {_SUMS_SQL} FROM detail GROUP BY department_name) t
"""

UNFAVORABLE_CATEGORY_DRIVERS_BODY = """
SELECT department_name, category_name, net_variance, driver_rank FROM (
  SELECT department_name, category_name, net_variance,
         CAST(RANK() OVER (PARTITION BY department_name ORDER BY net_variance) AS INTEGER) AS driver_rank
  FROM (SELECT department_name, category_name, CAST(SUM(impact) AS DECIMAL(38,2)) AS net_variance
        FROM detail GROUP BY department_name, category_name) g
  WHERE net_variance < 0) r
WHERE driver_rank <= 3
"""

DEPARTMENT_VARIANCE_EXTREMES_BODY = f"""
, perf AS ({DEPARTMENT_PERFORMANCE_BODY})
SELECT * FROM (SELECT 'smallest' AS extreme, department_name, net_variance FROM perf
               ORDER BY ABS(net_variance), department_name LIMIT 1) a
UNION ALL
SELECT * FROM (SELECT 'largest', department_name, net_variance FROM perf
               ORDER BY ABS(net_variance) DESC, department_name LIMIT 1) b
"""

DEPARTMENTS_OVER_BUDGET_BODY = f"""
SELECT COUNT(*) FILTER (WHERE actual_expense > budget_expense) AS departments_over_budget
FROM ({DEPARTMENT_PERFORMANCE_BODY}) p
"""

REGION_PERFORMANCE_BODY = f"""
SELECT region_name, ar AS actual_revenue, br AS budget_revenue, ae AS actual_expense, be AS budget_expense,
       CAST(ar - br AS DECIMAL(38,2)) AS revenue_variance, CAST(be - ae AS DECIMAL(38,2)) AS expense_variance,
       CAST((ar - br) + (be - ae) AS DECIMAL(38,2)) AS net_variance
FROM (SELECT region_name, {_SUMS_SQL} FROM detail GROUP BY region_name) t
"""

WORST_REGION_BODY = f"""
SELECT region_name, net_variance FROM ({REGION_PERFORMANCE_BODY}) p ORDER BY net_variance, region_name LIMIT 1
"""

GROSS_UNFAVORABLE_BY_CATEGORY_BODY = """
SELECT category_name,
       CAST(COALESCE(SUM(CASE WHEN impact < 0 THEN impact END), 0) AS DECIMAL(38,2)) AS gross_unfavorable
FROM detail GROUP BY category_name
"""

UNFAVORABLE_VARIANCE_TOTAL_BODY = """
SELECT CAST(COALESCE(SUM(CASE WHEN impact < 0 THEN impact END), 0) AS DECIMAL(38,2)) AS unfavorable_variance
FROM detail
"""

LARGEST_VARIANCE_DRIVER_BODY = f"""
SELECT category_name, gross_unfavorable FROM ({GROSS_UNFAVORABLE_BY_CATEGORY_BODY}) g
ORDER BY gross_unfavorable, category_name LIMIT 1
"""

WORST_DEPARTMENT_REGION_BODY = """
SELECT department_name || ' - ' || region_name AS label, net_variance
FROM (SELECT department_name, region_name, CAST(SUM(impact) AS DECIMAL(38,2)) AS net_variance
      FROM detail GROUP BY department_name, region_name) g
WHERE net_variance IS NOT NULL
ORDER BY net_variance, label LIMIT 1
"""

VARIANCE_DRILLDOWN_BODY = """
SELECT 3 AS level, department_group, department_name, category_name,
       CAST(SUM(total_actual) AS DECIMAL(38,2)) AS total_actual, CAST(SUM(total_budget) AS DECIMAL(38,2)) AS total_budget,
       CAST(SUM(variance_amount) AS DECIMAL(38,2)) AS variance_amount,
       CAST(COALESCE(SUM(impact), 0) AS DECIMAL(38,2)) AS net_variance
FROM detail GROUP BY department_group, department_name, category_name
UNION ALL
SELECT 2, department_group, department_name, NULL, CAST(SUM(total_actual) AS DECIMAL(38,2)),
       CAST(SUM(total_budget) AS DECIMAL(38,2)), CAST(SUM(variance_amount) AS DECIMAL(38,2)),
       CAST(COALESCE(SUM(impact), 0) AS DECIMAL(38,2))
FROM detail GROUP BY department_group, department_name
UNION ALL
SELECT 1, department_group, NULL, NULL, CAST(SUM(total_actual) AS DECIMAL(38,2)),
       CAST(SUM(total_budget) AS DECIMAL(38,2)), CAST(SUM(variance_amount) AS DECIMAL(38,2)),
       CAST(COALESCE(SUM(impact), 0) AS DECIMAL(38,2))
FROM detail GROUP BY department_group
UNION ALL
SELECT 0, NULL, NULL, NULL, CAST(SUM(total_actual) AS DECIMAL(38,2)), CAST(SUM(total_budget) AS DECIMAL(38,2)),
       CAST(SUM(variance_amount) AS DECIMAL(38,2)), CAST(COALESCE(SUM(impact), 0) AS DECIMAL(38,2))
FROM detail
"""

RECURRING_OVERRUNS_BODY = """
SELECT category_name, COUNT(*) AS months_total, COUNT(*) FILTER (WHERE a > b) AS months_over,
       CAST(COUNT(*) FILTER (WHERE a > b) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS share_over
FROM (SELECT category_name, month_start_date, SUM(total_actual) AS a, SUM(total_budget) AS b
      FROM detail WHERE account_type = 'Expense' GROUP BY category_name, month_start_date) m
GROUP BY category_name
"""

SLICED_VARIANCE_DETAIL_BODY = """
SELECT * FROM detail WHERE region_name IN ('Nordhaven', 'Metro Core') AND year IN (2024)
"""


MONTHLY_VARIANCE_BY_DEPARTMENT_GROUP_BODY = """
SELECT month_start_date, department_group, rv, ev, rv + ev FROM (
  SELECT month_start_date, department_group,
         COALESCE(SUM(variance_amount) FILTER (WHERE account_type = 'Revenue'), 0) AS rv,
         -COALESCE(SUM(variance_amount) FILTER (WHERE account_type = 'Expense'), 0) AS ev
  FROM detail GROUP BY ALL) g
"""

YEAR_END_FORECAST_BODY = """
, s AS (
  SELECT department_name, account_type, COALESCE(SUM(total_actual) FILTER (WHERE month_number <= 9), 0) AS a,
         COALESCE(SUM(total_budget) FILTER (WHERE month_number <= 9), 0) AS b,
         COALESCE(SUM(total_budget) FILTER (WHERE month_number > 9), 0) AS r
  FROM detail WHERE year = 2025 AND account_type IN ('Revenue', 'Expense') GROUP BY ALL),
f AS (SELECT *, CASE WHEN b = 0 THEN CAST(a + r AS DOUBLE)
                     ELSE CAST(a AS DOUBLE) + CAST(r AS DOUBLE) * CAST(a AS DOUBLE) / CAST(b AS DOUBLE) END AS full_year FROM s)
SELECT department_name, account_type, a, b, r, b + r, full_year,
       CASE WHEN b + r <> 0 THEN 100 * full_year / CAST(b + r AS DOUBLE) END FROM f
"""

SLICED_DASHBOARD_CARDS_BODY = """
, s AS (SELECT * FROM detail WHERE region_name IN ('Nordhaven', 'Westerly Reach', 'Harborside', 'Metro Core')
        AND year_month BETWEEN '2025-07' AND '2025-12'),
k AS (SELECT COALESCE(SUM(total_actual) FILTER (WHERE account_type = 'Revenue'), 0) AS ar,
             COALESCE(SUM(total_budget) FILTER (WHERE account_type = 'Revenue'), 0) AS br,
             COALESCE(SUM(total_actual) FILTER (WHERE account_type = 'Expense'), 0) AS ae,
             COALESCE(SUM(total_budget) FILTER (WHERE account_type = 'Expense'), 0) AS be,
             COALESCE(SUM(impact) FILTER (WHERE impact < 0), 0) AS unfavorable FROM s),
d AS (SELECT department_name AS name, COALESCE(SUM(impact), 0) AS net,
             COALESCE(SUM(variance_amount) FILTER (WHERE account_type = 'Expense'), 0) AS over FROM s GROUP BY ALL),
r AS (SELECT region_name AS name, COALESCE(SUM(impact), 0) AS net FROM s GROUP BY ALL),
c AS (SELECT category_name AS name, COALESCE(SUM(impact) FILTER (WHERE impact < 0), 0) AS gross FROM s GROUP BY ALL),
p AS (SELECT department_name || ' - ' || region_name AS name, SUM(impact) AS net FROM s GROUP BY department_name, region_name
      HAVING SUM(impact) IS NOT NULL)
SELECT ar, br, ae, be, ar - ae, br - be, ar - br, be - ae, (ar - br) + (be - ae),
       CASE WHEN br + be <> 0 THEN 100.0 * CAST(ar + ae AS DOUBLE) / CAST(br + be AS DOUBLE) END, unfavorable,
       (SELECT COUNT(*) FROM d WHERE over > 0), (SELECT name FROM d ORDER BY ABS(net), name LIMIT 1),
       (SELECT name FROM d ORDER BY ABS(net) DESC, name LIMIT 1), (SELECT name FROM r ORDER BY net, name LIMIT 1),
       (SELECT name FROM c ORDER BY gross, name LIMIT 1), (SELECT name FROM p ORDER BY net, name LIMIT 1)
FROM k
"""
