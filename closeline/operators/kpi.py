"""KPIs that combine the ledger with the operational fact tables. Source rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline import chart
from closeline.functions.expressions import in_list
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.money import MONTHS_PER_YEAR, ratio, total, total_or_null
from closeline.operators import pnl, subscriptions, workforce
from closeline.periods import Close
from closeline.sources.books import Books

MONTHLY_KPI_SCHEMA = """month_start date, total_revenue_usd decimal(18,2), gross_margin_pct decimal(18,4),
    adjusted_ebitda_usd decimal(18,2), adjusted_ebitda_margin_pct decimal(18,4), ending_arr_usd decimal(18,2),
    active_customers bigint, total_fte decimal(18,1), services_utilization_pct decimal(18,4)"""


def compute_monthly_kpis(books: Books) -> DataFrame:
    """Compute actual revenue, margins, ARR, customers, FTE and utilization, with one row per month.

    Only months with both postings and subscription rows are included. Missing headcount or hours yield nulls.
    """
    fte_df = books.headcount.groupBy("month_start").agg(
        workforce.sum_reported_fte().alias("total_fte")
    )
    utilization_df = books.utilization.groupBy("month_start").agg(
        workforce.utilization().alias("services_utilization_pct")
    )
    kpis_df = (
        pnl.build_statement(
            pnl.cells(books, books.ledger, "month_start"), "month_start"
        )
        .join(subscriptions.arr_bridge(books), "month_start")
        .join(fte_df, "month_start", "left")
        .join(utilization_df, "month_start", "left")
    )
    return conform_to_schema(kpis_df, MONTHLY_KPI_SCHEMA)


def build_executive_snapshot(books: Books, close: Close) -> DataFrame:
    """Return twelve rows of `metric` and `value`. Flows are summed over their period; balances are as of the close."""
    prior_year = close.plan_year.year_before
    plan_year = close.plan_year
    ytd = close.year_to_date
    budget = books.chart.budget_scenario
    forecast = books.chart.forecast_scenario
    measure_specs = {
        "prior_revenue": ("total_revenue_usd", chart.ACTUAL, prior_year),
        "prior_subscription": ("subscription_revenue_usd", chart.ACTUAL, prior_year),
        "prior_services": ("services_revenue_usd", chart.ACTUAL, prior_year),
        "revenue": ("total_revenue_usd", chart.ACTUAL, ytd),
        "ebitda": ("adjusted_ebitda_usd", chart.ACTUAL, ytd),
        "budget_to_date": ("total_revenue_usd", budget, ytd),
        "budget": ("total_revenue_usd", budget, plan_year),
        "forecast": ("total_revenue_usd", forecast, plan_year),
    }
    lines_df = pnl.union_scenario_lines(books).filter(
        f"{prior_year.covers()} OR {plan_year.covers()}"
    )
    totals_df = pnl.cells(books, lines_df, "month_start", "scenario").agg(
        *[
            pnl.build_measure(
                measure, f"{in_list('scenario', scenario)} AND {period.covers()}"
            ).alias(name)
            for name, (measure, scenario, period) in measure_specs.items()
        ]
    )
    is_close_month = in_list("month_start", close.month)
    return union_by_name(
        [
            _unpivot_metrics(
                totals_df,
                prior_year_revenue=F.col("prior_revenue"),
                prior_year_subscription_share=ratio(
                    "prior_subscription", "prior_revenue"
                ),
                prior_year_services_share=ratio("prior_services", "prior_revenue"),
                ytd_revenue=F.col("revenue"),
                ytd_revenue_vs_budget=F.expr("revenue - budget_to_date"),
                ytd_adjusted_ebitda=F.col("ebitda"),
                ytd_adjusted_ebitda_margin=ratio("ebitda", "revenue"),
                full_year_forecast_revenue=F.col("forecast"),
                full_year_budget_revenue=F.col("budget"),
            ),
            _unpivot_metrics(
                books.subscriptions.filter(is_close_month),
                ending_arr=total_or_null("ending_mrr_usd") * MONTHS_PER_YEAR,
            ),
            _unpivot_metrics(
                books.headcount.filter(is_close_month),
                total_fte=workforce.sum_reported_fte(),
            ),
            _unpivot_metrics(
                books.utilization.filter(is_close_month),
                services_utilization=workforce.utilization(),
            ),
        ]
    )


def build_margin_bridge(books: Books) -> DataFrame:
    """Split each month's gross margin change into mix and rate effects, and report hosting cost and utilization.

    Mix is the shift of revenue between subscriptions and services at prior-month margins. Rate is
    the change in each stream's margin at current-month revenue shares. The two sum to the total change.
    """
    return _compute_monthly_margins(books).selectExpr(
        "month_start",
        "now.margin AS gross_margin",
        "now.margin - was.margin AS margin_change",
        """(now.subscription_share - was.subscription_share) * was.subscription_margin
            + (now.services_share - was.services_share) * was.services_margin AS mix_effect""",
        "subscription_rate + services_rate AS rate_effect",
        "now.hosting_per_dollar",
        "now.utilization",
    )


def compute_rate_effects(books: Books) -> DataFrame:
    """Split the rate effect of `build_margin_bridge` into hosting cost, utilization and each stream's other costs.

    Effects are fractions of revenue, and positive values raise the margin. Payroll per services dollar
    is assumed to be inversely proportional to utilization. If either month has no hours, the utilization
    effect is null and the entire services rate effect is attributed to other costs.
    """
    return _compute_monthly_margins(books).selectExpr(
        "month_start",
        "subscription_rate + services_rate AS rate_effect",
        "now.subscription_share * (was.hosting_per_dollar - now.hosting_per_dollar) AS hosting_effect",
        """now.services_share * was.payroll_per_dollar * (1 - try_divide(was.utilization, now.utilization))
            AS utilization_effect""",
        "subscription_rate - hosting_effect AS other_subscription_effect",
        "services_rate - coalesce(utilization_effect, 0) AS other_services_effect",
    )


def _compute_monthly_margins(books: Books) -> DataFrame:
    """Compute each ledger month's ratios (`now`), the prior calendar month's (`was`), and the rate effect per stream."""
    measures = {
        "subscription": pnl.build_measure("subscription_revenue_usd"),
        "subscription_cost": pnl.build_measure("cost_of_subscription_usd"),
        "services": pnl.build_measure("services_revenue_usd"),
        "services_cost": pnl.build_measure("cost_of_services_usd"),
        "hosting": total(
            "amount_usd", in_list("account_id", *books.chart.hosting_accounts)
        ),
        "payroll": total(
            "amount_usd", in_list("account_id", *books.chart.services_payroll_accounts)
        ),
    }
    revenue_expr = "subscription + services"
    ratio_exprs = {
        "margin": _safe_divide_sql(
            f"{revenue_expr} - subscription_cost - services_cost", revenue_expr
        ),
        "subscription_share": _safe_divide_sql("subscription", revenue_expr),
        "subscription_margin": _safe_divide_sql(
            "subscription - subscription_cost", "subscription"
        ),
        "services_share": _safe_divide_sql("services", revenue_expr),
        "services_margin": _safe_divide_sql("services - services_cost", "services"),
        "hosting_per_dollar": _safe_divide_sql("hosting", "subscription"),
        "payroll_per_dollar": _safe_divide_sql("payroll", "services"),
        "utilization": _safe_divide_sql("billable", "available"),
    }
    hours_df = books.utilization.groupBy("month_start").agg(
        total("billable_hours").alias("billable"),
        total("available_hours").alias("available"),
    )
    monthly_df = (
        pnl.cells(books, books.ledger, "month_start")
        .groupBy("month_start")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(hours_df, "month_start", "left")
        .withColumn(
            "now",
            F.struct(
                *[F.expr(f"{expr} AS {name}") for name, expr in ratio_exprs.items()]
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return monthly_df.withColumn(
        "was", F.when(is_consecutive, F.lag("now").over(month_window))
    ).selectExpr(
        "*",
        "now.subscription_share * (now.subscription_margin - was.subscription_margin) AS subscription_rate",
        "now.services_share * (now.services_margin - was.services_margin) AS services_rate",
    )


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"try_divide(double({numerator}), double({denominator}))"


def _unpivot_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    wide_df = df.select(
        *[
            value.cast("decimal(22,4)").alias(metric)
            for metric, value in metrics.items()
        ]
    )
    return wide_df.unpivot([], list(metrics), "metric", "value")
