"""Attribute the revenue variance against budget to recurring, timing and unexplained causes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline import chart
from closeline.functions.expressions import literal, month_index, month_diff, in_list
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.money import ratio, round_to_cents, total
from closeline.operators import pnl, projects
from closeline.operators.subscriptions import MRR_COLUMNS, get_latest_versions
from closeline.periods import Close, Period
from closeline.sources.books import Books

RECURRING = "recurring"
TIMING = "timing"
UNEXPLAINED = "unexplained"

# Budget-to-actual bridge steps per stream: (cause, nature, SQL amount expression over the aggregates below).
CAUSES = {
    chart.SUBSCRIPTION_STREAM: (
        ("Opening run rate against budget", RECURRING, "run_rate - budgeted_run_rate"),
        ("Gross customer churn", RECURRING, "-churn"),
        ("Gross contraction", RECURRING, "-contraction"),
        (
            "New and expansion business against budgeted net growth",
            RECURRING,
            "growth - budgeted_growth",
        ),
        (
            "Proration and posting",
            UNEXPLAINED,
            "subscription_actual - (run_rate + growth - contraction - churn)",
        ),
    ),
    chart.SERVICES_STREAM: (
        ("Contracted work against budget", UNEXPLAINED, "as_planned - services_budget"),
        ("Projects that started late", TIMING, "late_starts"),
        ("Projects that have yet to start", TIMING, "not_started"),
        (
            "Delivery against schedule",
            UNEXPLAINED,
            "delivered - (as_planned + late_starts + not_started)",
        ),
        ("Posting", UNEXPLAINED, "services_actual - delivered"),
    ),
}

# Sign of each movement's effect on MRR.
MOVEMENT_SIGNS = {"new": 1, "expansion": 1, "contraction": -1, "churn": -1}
DRIVER_TYPE = "struct<driver:string,mrr:decimal(18,2),sign:int,months:decimal(6,1)>"

BRIDGE_SCHEMA = """step int, stream string, cause string, nature string, amount_usd decimal(18,2),
    stream_gap_usd decimal(18,2), share_of_gap decimal(18,4)"""


def attribute_revenue_gap(books: Books, close: Close) -> DataFrame:
    """Bridge year-to-date revenue from budget to actual by cause. Negative amounts are shortfalls.

    A 'recurring' cause changes the run rate and affects every subsequent month. A 'timing' cause only
    defers contracted work to later months. The residual after known causes is 'unexplained': the source
    data does not show whether it will persist. Each stream's causes sum to its variance in
    `variance.by_line`, and `share_of_gap` is relative to the combined variance of both streams.

    The revenue budget has no opening MRR, so it is inferred as the first month's budget minus the effect
    of that month's actual MRR movement. The rest of the budget is treated as growth, net of any budgeted
    churn. Churn and contraction are therefore gross amounts here, not variances against budget.
    `compute_driver_variance` compares each movement with the budget assumptions, where available.
    """
    period = close.year_to_date
    delivered = books.project_financials.filter(period.covers()).agg(
        total("revenue_usd").alias("delivered")
    )
    components = union_by_name(
        [
            _aggregate_stream_revenue(books, period),
            _compute_mrr_effects(books, period),
            _compute_schedule_effects(books, close),
            delivered,
        ]
    )
    causes = [(stream, *cause) for stream, steps in CAUSES.items() for cause in steps]
    stack_args = ", ".join(
        f"{step}, {literal(stream)}, {literal(cause)}, {literal(nature)}, CAST({amount} AS decimal(18,2))"
        for step, (stream, cause, nature, amount) in enumerate(causes, start=1)
    )
    bridge = (
        components.agg(*[total(name).alias(name) for name in components.columns])
        .withColumn(
            "budgeted_run_rate",
            round_to_cents(f"(first_budget - first_movement / 2) * {period.months}"),
        )
        .withColumn(
            "budgeted_growth", F.expr("subscription_budget - budgeted_run_rate")
        )
        .selectExpr(
            "*",
            f"stack({len(causes)}, {stack_args}) AS (step, stream, cause, nature, amount_usd)",
        )
        .selectExpr(
            "*",
            "subscription_actual - subscription_budget AS subscription_gap",
            "services_actual - services_budget AS services_gap",
            f"IF({in_list('stream', chart.SUBSCRIPTION_STREAM)}, subscription_gap, services_gap) AS stream_gap_usd",
        )
        .withColumn(
            "share_of_gap", ratio("amount_usd", "subscription_gap + services_gap")
        )
    )
    return conform_to_schema(bridge, BRIDGE_SCHEMA)


def compute_driver_variance(books: Books, period: Period) -> DataFrame:
    """Compare opening MRR and each movement type with the budget assumptions per region. Positive is favorable.

    `revenue_effect_usd` is the variance's impact on the period's revenue, assuming movements occur
    mid-month. Customer months and budget assumptions are deduplicated, and null or unmatched regions
    are labeled 'Unknown'.
    """
    actual = get_latest_versions(
        books.subscriptions.filter(period.covers()), "region_id", *MRR_COLUMNS
    )
    budget = books.budget_drivers.filter(period.covers()).distinct()
    opening_fields = f"'opening', IF({in_list('month_start', period.first)}, opening_mrr_usd, 0), 1, {period.months}"
    movement_fields = [
        f"'{name}', {name}_mrr_usd, {sign}, {_months_since_sql(period)}"
        for name, sign in MOVEMENT_SIGNS.items()
    ]
    driver_structs = ", ".join(
        f"CAST(struct({fields}) AS {DRIVER_TYPE})"
        for fields in (opening_fields, *movement_fields)
    )
    favorable_mrr_expr = "IF(is_actual, sign, -sign) * mrr"
    return (
        union_by_name(
            [
                actual.withColumn("is_actual", F.lit(True)),
                budget.withColumn("is_actual", F.lit(False)),
            ]
        )
        .groupBy("is_actual", "month_start", "region_id")
        .agg(*[total(column).alias(column) for column in MRR_COLUMNS])
        .join(
            books.regions.selectExpr("region_id", "true AS is_known"),
            "region_id",
            "left",
        )
        .withColumn(
            "region_id", F.expr(f"IF(is_known, region_id, {literal(chart.UNKNOWN)})")
        )
        .selectExpr("*", f"inline(array({driver_structs}))")
        .groupBy("region_id", "driver")
        .agg(
            total("mrr", "is_actual").alias("actual_mrr_usd"),
            total("mrr", "NOT is_actual").alias("budget_mrr_usd"),
            total(favorable_mrr_expr).alias("favorable_mrr_usd"),
            round_to_cents(f"sum({favorable_mrr_expr} * months)").alias(
                "revenue_effect_usd"
            ),
        )
    )


def _aggregate_stream_revenue(books: Books, period: Period) -> DataFrame:
    """Aggregate actual and budgeted revenue per stream, plus the first month's subscription budget."""
    stream_lines = {
        "subscription": chart.SUBSCRIPTION_REVENUE,
        "services": chart.SERVICES_REVENUE,
    }
    scenarios = {"actual": chart.ACTUAL, "budget": books.chart.budget_scenario}
    conditions = {
        f"{stream}_{suffix}": f"{in_list('pnl_line', line)} AND {in_list('scenario', scenario)}"
        for stream, line in stream_lines.items()
        for suffix, scenario in scenarios.items()
    }
    conditions["first_budget"] = (
        f"{conditions['subscription_budget']} AND {in_list('month_start', period.first)}"
    )
    scenario_lines = pnl.union_scenario_lines(books).filter(
        f"{period.covers()} AND {in_list('scenario', *scenarios.values())}"
    )
    cells = pnl.cells(books, scenario_lines, "month_start", "scenario")
    return cells.agg(
        *[
            total("amount_usd", condition).alias(name)
            for name, condition in conditions.items()
        ]
    )


def _months_since_sql(period: Period) -> str:
    return f"({month_diff('month_start', literal(period.last))} + 0.5)"


def _compute_mrr_effects(books: Books, period: Period) -> DataFrame:
    """Compute run-rate revenue at constant opening MRR and the revenue impact of each movement type.

    Movements are assumed to occur mid-month.
    """
    months_elapsed = _months_since_sql(period)
    in_first_month = in_list("month_start", period.first)
    net_movement_expr = " + ".join(
        f"{sign} * coalesce({name}_mrr_usd, 0)" for name, sign in MOVEMENT_SIGNS.items()
    )
    return get_latest_versions(
        books.subscriptions.filter(period.covers()), *MRR_COLUMNS
    ).agg(
        (total("opening_mrr_usd", in_first_month) * period.months).alias("run_rate"),
        total(net_movement_expr, in_first_month).alias("first_movement"),
        round_to_cents(
            f"sum((coalesce(new_mrr_usd, 0) + coalesce(expansion_mrr_usd, 0)) * {months_elapsed})"
        ).alias("growth"),
        round_to_cents(f"sum(contraction_mrr_usd * {months_elapsed})").alias(
            "contraction"
        ),
        round_to_cents(f"sum(churn_mrr_usd * {months_elapsed})").alias("churn"),
    )


def _compute_schedule_effects(books: Books, close: Close) -> DataFrame:
    """Compute year-to-date straight-line revenue on the planned project schedules, and the impact of delays.

    A delay can also shift revenue into the year. A project that is due but has no activity by the close is
    assumed to start after it, unless it is completed or predates the history, in which case its rows are just missing.
    """
    first_index, last_index = (
        month_index(literal(month)) for month in (close.year_to_date.first, close.month)
    )

    def scheduled_revenue_sql(start_column: str) -> str:
        months_in_period = f"greatest(least({start_column} + duration - 1, {last_index}) - greatest({start_column}, {first_index}) + 1, 0)"
        return f"round(contract_value_usd * {months_in_period} / duration, 2)"

    first_activity = (
        books.project_financials.filter(f"month_start <= {literal(close.month)}")
        .groupBy("project_id")
        .agg(F.expr(f"{month_index('min(month_start)')} AS began"))
    )
    return (
        books.projects.filter("planned_end_month >= start_month")
        .join(first_activity, "project_id", "left")
        .selectExpr(
            "*",
            f"{month_diff('start_month', 'planned_end_month')} + 1 AS duration",
            f"{month_index('start_month')} AS planned_start",
            f"""CASE WHEN start_month < {literal(close.history_start)} THEN planned_start
                     WHEN began IS NULL AND {in_list("status", projects.COMPLETED)} THEN planned_start
                     ELSE greatest(coalesce(began, {last_index} + 1), planned_start) END AS actual_start""",
            f"{scheduled_revenue_sql('planned_start')} AS planned",
            f"{scheduled_revenue_sql('actual_start')} - planned AS moved",
        )
        .agg(
            total("planned").alias("as_planned"),
            total("moved", "began IS NOT NULL").alias("late_starts"),
            total("moved", "began IS NULL").alias("not_started"),
        )
    )
