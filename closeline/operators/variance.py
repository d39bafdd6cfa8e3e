"""Variance analysis of actuals and forecast against budget and prior year. Source rows are not deduplicated."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline import chart
from closeline.functions.expressions import literal, in_list, or_unknown
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.lattice import with_slice_rank, find_largest_slices
from closeline.functions.money import MONEY_TYPE, safe_divide, ratio, total
from closeline.operators import pnl
from closeline.periods import Close, Period
from closeline.sources import schema
from closeline.sources.books import Books
from closeline.workspace import materialize

VARIANCE_SCHEMA = """actual_ytd_usd decimal(18,2), budget_ytd_usd decimal(18,2), favorable_variance_usd decimal(18,2),
    favorable_variance_pct decimal(18,4)"""

FLEXED_BUDGET_SCHEMA = """pnl_line string, actual_ytd_usd decimal(18,2), budget_ytd_usd decimal(18,2),
    flexed_budget_usd decimal(18,2), favorable_variance_usd decimal(18,2), volume_variance_usd decimal(18,2),
    spending_variance_usd decimal(18,2)"""

OUTLOOK_SCHEMA = """metric string, closed_usd decimal(18,2), remaining_usd decimal(18,2), forecast_usd decimal(18,2),
    budget_usd decimal(18,2), variance_usd decimal(18,2)"""

REVENUE_CHANGE_SCHEMA = """dimension string, member string, stream string, current_usd decimal(18,2),
    prior_usd decimal(18,2), change_usd decimal(18,2)"""

SEGMENT_GAPS_SCHEMA = """region_id string, segment string, stream string, current_usd decimal(18,2), prior_usd decimal(18,2),
    change_usd decimal(18,2), implied_budget_usd decimal(18,2), gap_usd decimal(18,2)"""

CAUSE_MONTH_SCHEMA = """month_start date, favorable_variance_usd decimal(18,2), cumulative_variance_usd decimal(18,2),
    pattern string"""

DRILL_COLUMNS = ("business_line", "region_id", "department_id", "account_id")
MAX_ROOT_CAUSES = 10
PNL_LINE_COLUMNS = ("pnl_line", "statement_section")
REVENUE_LINES = (chart.SUBSCRIPTION_REVENUE, chart.SERVICES_REVENUE)
REVENUE_STREAM_EXPR = f"IF({in_list('pnl_line', chart.SUBSCRIPTION_REVENUE)}, 'recurring', 'services') AS stream"

# Management is measured on adjusted EBITDA, so depreciation is excluded from variances.
IS_NOT_DEPRECIATION = f"pnl_line <> {literal(chart.DEPRECIATION)}"


def by_line(books: Books, period: Period) -> DataFrame:
    """Compare actual with budget for every non-depreciation P&L line, even with no activity. Positive is favorable."""
    account_lines = (
        books.table(schema.ACCOUNTS)
        .filter(IS_NOT_DEPRECIATION)
        .select(*PNL_LINE_COLUMNS)
    )
    grouped_lines = union_by_name(
        [_aggregate_actual_and_budget(books, period), account_lines]
    ).groupBy(*PNL_LINE_COLUMNS)
    return conform_to_schema(
        _with_variance(grouped_lines.agg(*_build_scenario_totals(books))),
        f"pnl_line string, {VARIANCE_SCHEMA}",
    )


def rank_variances(variances: DataFrame) -> DataFrame:
    """Rank the `by_line` rows (one per P&L line) by absolute variance and add a status. Zero counts as favorable."""
    rank_window = Window.orderBy(F.abs("favorable_variance_usd").desc(), "pnl_line")
    return variances.select(
        F.row_number().over(rank_window).alias("variance_rank"),
        "*",
        F.expr(
            "IF(favorable_variance_usd < 0, 'Unfavorable', 'Favorable') AS variance_status"
        ),
    ).orderBy("variance_rank")


def compute_flexed_cost_variance(variances: DataFrame) -> DataFrame:
    """Split the cost variances from `by_line` into volume and spending components.

    Each budget is flexed to actual revenue: the matching stream's revenue for a cost of revenue, and
    total revenue for an operating expense. The volume variance is the part explained by the revenue
    difference alone. Only the remainder, the spending variance, reflects savings or overspending.
    """

    def revenue_base_sql(scenario: str) -> str:
        subscription, services = (
            f"sum(IF({in_list('pnl_line', line)}, {scenario}_ytd_usd, 0)) OVER ()"
            for line in REVENUE_LINES
        )
        return f"""CAST(CASE pnl_line
            WHEN {literal(chart.COST_OF_SUBSCRIPTION)} THEN {subscription}
            WHEN {literal(chart.COST_OF_SERVICES)} THEN {services}
            ELSE {subscription} + {services} END AS {MONEY_TYPE}) AS {scenario}_revenue"""

    flexed = (
        variances.selectExpr(
            "*", revenue_base_sql("actual"), revenue_base_sql("budget")
        )
        .filter(f"NOT {in_list('pnl_line', *REVENUE_LINES)}")
        .withColumn(
            "flexed_budget_usd",
            safe_divide("budget_ytd_usd * actual_revenue", "budget_revenue", 2),
        )
        .selectExpr(
            "*",
            "budget_ytd_usd - flexed_budget_usd AS volume_variance_usd",
            "flexed_budget_usd - actual_ytd_usd AS spending_variance_usd",
        )
    )
    return conform_to_schema(flexed, FLEXED_BUDGET_SCHEMA)


def build_variance_drilldown(
    books: Books, period: Period, dimensions: Sequence[str] = DRILL_COLUMNS
) -> DataFrame:
    """Compute the variance per P&L line for every subset of `dimensions`. Rolled-up dimensions are labeled 'ALL'."""
    amounts = _aggregate_actual_and_budget(books, period, "business_line").fillna(
        chart.UNKNOWN, "business_line"
    )
    grouping_sets = [
        [*PNL_LINE_COLUMNS, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    variances = _with_variance(
        amounts.groupingSets(grouping_sets, *PNL_LINE_COLUMNS, *dimensions).agg(
            *_build_scenario_totals(books)
        )
    )
    dimension_ddl = "".join(f"{column} string, " for column in dimensions)
    return conform_to_schema(
        variances.fillna(chart.ALL, list(dimensions)),
        f"pnl_line string, {dimension_ddl}{VARIANCE_SCHEMA}",
    )


def find_root_causes(
    books: Books,
    period: Period,
    max_causes: int = MAX_ROOT_CAUSES,
    dimensions: Sequence[str] = DRILL_COLUMNS,
) -> DataFrame:
    """Find up to `max_causes` non-overlapping slices that together explain the most absolute variance.

    Slices come from drilling down by P&L line and `dimensions` in any order, which may differ per branch. A
    region-wide shortfall is therefore reported once, and offsetting variances cannot mask each other. The leaves
    are the finest-grained rows of `build_variance_drilldown`. See `find_largest_slices` for tie-breaking and labels.
    """
    amounts = _aggregate_actual_and_budget(books, period, "business_line").fillna(
        chart.UNKNOWN, "business_line"
    )
    leaves = _with_variance(
        amounts.groupBy(*PNL_LINE_COLUMNS, *dimensions).agg(
            *_build_scenario_totals(books)
        )
    )
    slice_columns = ["pnl_line", *dimensions]
    scenario_columns = ["actual_ytd_usd", "budget_ytd_usd"]
    slices = find_largest_slices(
        leaves,
        slice_columns,
        "favorable_variance_usd",
        max_causes,
        also=scenario_columns,
    )
    return slices.orderBy(F.abs("favorable_variance_usd").desc(), *slice_columns)


def compute_root_cause_trends(
    books: Books,
    period: Period,
    max_causes: int = MAX_ROOT_CAUSES,
    dimensions: Sequence[str] = DRILL_COLUMNS,
) -> DataFrame:
    """Compute the monthly and cumulative variance of each `find_root_causes` slice and classify its pattern.

    All remaining variance is grouped into a final 'Other' cause, so each month's rows sum to its total variance.
    A cause has no row for a month without postings or budget. Its `pattern` is 'one_off' if one month accounts for
    more than two thirds of its absolute monthly variances, otherwise 'recurring' if at least three quarters of the
    period's months have the same sign as its total, and otherwise 'mixed'. The fact tables are scanned once.
    """
    amounts = _aggregate_actual_and_budget(
        books, period, "month_start", "business_line"
    ).fillna(chart.UNKNOWN, "business_line")
    leaves = materialize(
        _with_variance(
            amounts.groupBy("month_start", *PNL_LINE_COLUMNS, *dimensions).agg(
                *_build_scenario_totals(books)
            )
        )
    )
    slice_columns = ["pnl_line", *dimensions]
    variance_column = "favorable_variance_usd"
    cause_window = "OVER (PARTITION BY cause_rank)"
    pattern_expr = f"""CASE
        WHEN 3 * max(abs({variance_column})) {cause_window} > 2 * sum(abs({variance_column})) {cause_window} THEN 'one_off'
        WHEN 4 * count_if(sign({variance_column}) * direction > 0) {cause_window} >= 3 * {period.months} THEN 'recurring'
        ELSE 'mixed' END AS pattern"""
    cumulative_expr = f"sum({variance_column}) OVER (PARTITION BY cause_rank ORDER BY month_start) AS cumulative_variance_usd"
    trends = (
        with_slice_rank(leaves, slice_columns, variance_column, max_causes)
        .groupBy(F.col("slice_rank").alias("cause_rank"), *slice_columns, "month_start")
        .agg(total(variance_column).alias(variance_column))
        .selectExpr("*", f"sign(sum({variance_column}) {cause_window}) AS direction")
        .selectExpr("*", cumulative_expr, pattern_expr)
    )
    output_schema = f"cause_rank int, {''.join(f'{column} string, ' for column in slice_columns)}{CAUSE_MONTH_SCHEMA}"
    return conform_to_schema(trends, output_schema).orderBy("cause_rank", "month_start")


def build_full_year_outlook(books: Books, close: Close) -> DataFrame:
    """Compare forecast with budget for revenue and adjusted EBITDA. Closed months use the forecast's values."""
    is_forecast = in_list("scenario", books.chart.forecast_scenario)
    conditions = {
        "closed_usd": f"{is_forecast} AND {close.year_to_date.covers()}",
        "remaining_usd": f"{is_forecast} AND {close.rest_of_year.covers()}",
        "budget_usd": in_list("scenario", books.chart.budget_scenario),
    }
    metrics = [
        F.struct(
            F.lit(metric).alias("metric"),
            *[
                pnl.build_measure(measure, conditions[column]).alias(column)
                for column in conditions
            ],
        )
        for metric, measure in (
            ("revenue", "total_revenue_usd"),
            ("adjusted_ebitda", "adjusted_ebitda_usd"),
        )
    ]
    plan_amounts = pnl.cells(
        books, books.plan.filter(close.plan_year.covers()), "month_start", "scenario"
    )
    outlook = plan_amounts.agg(F.inline(F.array(*metrics))).selectExpr(
        "*",
        "closed_usd + remaining_usd AS forecast_usd",
        "forecast_usd - budget_usd AS variance_usd",
    )
    return conform_to_schema(outlook, OUTLOOK_SCHEMA)


def reconcile_forecast_to_actuals(books: Books, closed_period: Period) -> DataFrame:
    """Reconcile the forecast's closed months to the ledger, per month and P&L line.

    The two should be equal. A difference means that the full-year outlook is based on stale actuals.
    """
    condition = f"{closed_period.covers()} AND {in_list('scenario', chart.ACTUAL, books.chart.forecast_scenario)}"
    is_actual = in_list("scenario", chart.ACTUAL)
    return (
        pnl.cells(
            books,
            pnl.union_scenario_lines(books).filter(condition),
            "month_start",
            "scenario",
        )
        .groupBy("month_start", "pnl_line")
        .agg(
            total("amount_usd", f"NOT {is_actual}").alias("forecast_usd"),
            total("amount_usd", is_actual).alias("actual_usd"),
            total(f"IF({is_actual}, -amount_usd, amount_usd)").alias("difference_usd"),
        )
    )


def compute_yoy_revenue_change(books: Books, period: Period) -> DataFrame:
    """Compute the year-over-year revenue change by segment, by customer and by project.

    Plans have no customer dimension, so the prior year is the baseline. Each dimension sums to the same total.
    """
    is_current = period.covers()
    is_prior = period.year_before.covers()
    revenue = (
        books.coded(books.ledger.filter(f"{is_current} OR {is_prior}"))
        .filter(in_list("pnl_line", *REVENUE_LINES))
        .groupBy("customer_id", "project_id", F.expr(REVENUE_STREAM_EXPR))
        .agg(
            total("amount_usd", is_current).alias("current_usd"),
            total("amount_usd", is_prior).alias("prior_usd"),
        )
    )
    agg_exprs = [
        total("current_usd").alias("current_usd"),
        total("prior_usd").alias("prior_usd"),
    ]
    by_customer = (
        revenue.groupBy("customer_id", "stream")
        .agg(*agg_exprs)
        .join(books.customers.select("customer_id", "segment"), "customer_id", "left")
        .selectExpr(
            "*",
            "stack(2, 'segment', segment, 'customer', customer_id) AS (dimension, member)",
        )
    )
    by_project = revenue.selectExpr(
        "*", "'project' AS dimension", "project_id AS member"
    )
    by_member = (
        union_by_name([by_customer, by_project])
        .groupBy("dimension", F.expr(or_unknown("member")), "stream")
        .agg(*agg_exprs)
    )
    return conform_to_schema(
        by_member.selectExpr("*", "current_usd - prior_usd AS change_usd"),
        REVENUE_CHANGE_SCHEMA,
    )


def compute_segment_variances(books: Books, period: Period) -> DataFrame:
    """Compare each stream's revenue with the prior year and budget, per region and customer segment.

    Plans have no segment dimension, so a region's budget is allocated pro rata to prior-year segment revenue.
    If the region had no such revenue, the implied budget and gap are null. The region comes from the ledger posting.
    """
    is_current = period.covers()
    is_prior = period.year_before.covers()
    is_revenue_line = in_list("pnl_line", *REVENUE_LINES)
    budget_lines = books.plan.filter(
        f"{is_current} AND {in_list('scenario', books.chart.budget_scenario)}"
    )
    grouped_budgets = (
        pnl.cells(books, budget_lines)
        .filter(is_revenue_line)
        .groupBy("region_id", F.expr(REVENUE_STREAM_EXPR))
    )
    variances = (
        books.coded(books.ledger.filter(f"{is_current} OR {is_prior}"))
        .filter(is_revenue_line)
        .groupBy("customer_id", "region_id", F.expr(REVENUE_STREAM_EXPR))
        .agg(
            total("amount_usd", is_current).alias("current_usd"),
            total("amount_usd", is_prior).alias("prior_usd"),
        )
        .join(books.customers.select("customer_id", "segment"), "customer_id", "left")
        .groupBy("region_id", F.expr(or_unknown("segment")), "stream")
        .agg(
            total("current_usd").alias("current_usd"),
            total("prior_usd").alias("prior_usd"),
        )
        .join(
            grouped_budgets.agg(total("amount_usd").alias("budget")),
            ["region_id", "stream"],
            "left",
        )
        .withColumn(
            "all_prior",
            F.sum("prior_usd").over(Window.partitionBy("region_id", "stream")),
        )
        .withColumn(
            "implied_budget_usd",
            safe_divide("coalesce(budget, 0) * prior_usd", "all_prior", 2),
        )
        .selectExpr(
            "*",
            "current_usd - prior_usd AS change_usd",
            "current_usd - implied_budget_usd AS gap_usd",
        )
    )
    return conform_to_schema(variances, SEGMENT_GAPS_SCHEMA)


def _aggregate_actual_and_budget(
    books: Books, period: Period, *dimensions: str
) -> DataFrame:
    condition = f"{period.covers()} AND {in_list('scenario', chart.ACTUAL, books.chart.budget_scenario)}"
    return pnl.cells(
        books,
        pnl.union_scenario_lines(books).filter(condition),
        "scenario",
        *dimensions,
    ).filter(IS_NOT_DEPRECIATION)


def _build_scenario_totals(books: Books) -> list[Column]:
    return [
        total("amount_usd", in_list("scenario", chart.ACTUAL)).alias("actual_ytd_usd"),
        total("amount_usd", in_list("scenario", books.chart.budget_scenario)).alias(
            "budget_ytd_usd"
        ),
    ]


def _with_variance(scenario_totals: DataFrame) -> DataFrame:
    """Add variance columns. Revenue is favorable above budget; all other sections are favorable below it."""
    variance_expr = f"IF({pnl.IS_REVENUE}, 1, -1) * (actual_ytd_usd - budget_ytd_usd) AS favorable_variance_usd"
    return scenario_totals.selectExpr("*", variance_expr).withColumn(
        "favorable_variance_pct", ratio("favorable_variance_usd", "budget_ytd_usd")
    )
