"""Measure how much of the revenue forecast for the open months is covered by existing contracts."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline import chart
from closeline.functions.expressions import (
    literal,
    month_diff,
    offset_sequence,
    in_list,
)
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.money import safe_divide, round_to_cents, total
from closeline.operators import pnl, projects
from closeline.operators.subscriptions import get_latest_versions
from closeline.operators.variance import REVENUE_LINES
from closeline.periods import Close
from closeline.sources import schema
from closeline.sources.books import Books

COVERAGE_SCHEMA = """month_start date, region_id string, pnl_line string, committed_usd decimal(18,2),
    renewal_usd decimal(18,2), forecast_usd decimal(18,2), uncovered_usd decimal(18,2)"""


@dataclass(frozen=True)
class RenewalTerms:
    """Renewal price uplift and expected revenue retention rates by segment, with `otherwise` as the default rate."""

    uplift: Decimal
    retention: Mapping[str, Decimal]
    otherwise: Decimal

    def share_kept(self) -> str:
        """Return a SQL expression for the retention rate of a customer's segment."""
        retention_sql = literal(self.otherwise)
        for segment, rate in self.retention.items():
            retention_sql = (
                f"IF({in_list('segment', segment)}, {literal(rate)}, {retention_sql})"
            )
        return retention_sql

    def factor(self) -> str:
        """Return a SQL expression for the expected multiplier on a customer's MRR at renewal."""
        return f"({literal(1 + self.uplift)} * {self.share_kept()})"


# The contractual uplift and management's retention assumptions.
STANDARD_TERMS = RenewalTerms(
    Decimal("0.03"),
    {"Enterprise": Decimal("0.982"), "Mid-Market": Decimal("0.96")},
    otherwise=Decimal("0.93"),
)


def compute_forecast_coverage(
    books: Books, close: Close, terms: RenewalTerms = STANDARD_TERMS
) -> DataFrame:
    """Return committed, renewal, forecast and uncovered revenue per open month, region and revenue line.

    A known customer's closing MRR is committed until its renewal month, and from then on projected using
    `terms`. An in-progress project recognizes its remaining contract value at its planned monthly rate.
    """
    forecast_df = books.plan.filter(close.rest_of_year.covers()).filter(
        in_list("scenario", books.chart.forecast_scenario)
    )
    spine_df = _explode_open_months(books.table(schema.REGIONS), close).withColumn(
        "pnl_line", F.explode(F.lit(list(REVENUE_LINES)))
    )
    component_dfs = [
        spine_df.select("month_start", "region_id", "pnl_line"),
        pnl.cells(books, forecast_df, "month_start").filter(
            in_list("pnl_line", *REVENUE_LINES)
        ),
        _forecast_subscription_revenue(books, close, terms),
        _forecast_backlog_revenue(books, close),
    ]
    coverage_df = (
        union_by_name(component_dfs)
        .join(books.regions, "region_id", "left_semi")
        .groupBy("month_start", "region_id", "pnl_line")
        .agg(
            total("committed").alias("committed_usd"),
            total("renewal").alias("renewal_usd"),
            total("amount_usd").alias("forecast_usd"),
        )
    )
    return conform_to_schema(
        coverage_df.selectExpr(
            "*", "forecast_usd - committed_usd - renewal_usd AS uncovered_usd"
        ),
        COVERAGE_SCHEMA,
    )


def _forecast_subscription_revenue(
    books: Books, close: Close, terms: RenewalTerms
) -> DataFrame:
    closing_subscriptions_df = books.subscriptions.filter(
        in_list("month_start", close.month)
    )
    mrr_by_renewal_df = (
        get_latest_versions(closing_subscriptions_df, "region_id", "ending_mrr_usd")
        .filter("ending_mrr_usd > 0")
        .join(
            books.customers.select("customer_id", "segment", "renewal_month"),
            "customer_id",
        )
        .withColumn("renewed", round_to_cents(f"ending_mrr_usd * {terms.factor()}"))
        .groupBy("region_id", "renewal_month")
        .agg(total("ending_mrr_usd").alias("mrr"), total("renewed").alias("renewed"))
    )
    renewal_offset = f"pmod(renewal_month - {close.month.month + 1}, 12)"
    months_since_close = month_diff(literal(close.month), "month_start")
    has_renewed = (
        f"renewal_month BETWEEN 1 AND 12 AND {renewal_offset} < {months_since_close}"
    )
    return _explode_open_months(mrr_by_renewal_df, close).selectExpr(
        "month_start",
        "region_id",
        f"{literal(chart.SUBSCRIPTION_REVENUE)} AS pnl_line",
        f"IF({has_renewed}, 0, mrr) AS committed",
        f"IF({has_renewed}, renewed, 0) AS renewal",
    )


def _forecast_backlog_revenue(books: Books, close: Close) -> DataFrame:
    recognized_revenue_df = books.project_financials.groupBy("project_id").agg(
        total("revenue_usd").alias("delivered")
    )
    planned_months = f"{month_diff('start_month', 'planned_end_month')} + 1"
    active_projects_df = (
        books.projects.filter(
            f"{in_list('status', projects.IN_PROGRESS)} AND planned_end_month >= start_month"
        )
        .join(recognized_revenue_df, "project_id", "left")
        .withColumn("pace", safe_divide("contract_value_usd", planned_months, 2))
    )
    months_elapsed = month_diff(
        f"greatest(start_month, {literal(close.rest_of_year.first)})", "month_start"
    )
    remaining_backlog = (
        f"contract_value_usd - coalesce(delivered, 0) - pace * {months_elapsed}"
    )
    return (
        _explode_open_months(active_projects_df, close)
        .filter(f"pace > 0 AND {months_elapsed} >= 0 AND {remaining_backlog} > 0")
        .selectExpr(
            "month_start", "region_id", f"least(pace, {remaining_backlog}) AS committed"
        )
        .withColumn("pnl_line", F.lit(chart.SERVICES_REVENUE))
    )


def _explode_open_months(df: DataFrame, close: Close) -> DataFrame:
    open_period = close.rest_of_year
    exploded_df = df.selectExpr(
        "*", f"explode({offset_sequence(str(open_period.months - 1))}) AS ahead"
    )
    return exploded_df.withColumn(
        "month_start", F.expr(f"add_months({literal(open_period.first)}, ahead)")
    )
