"""Margins and revenue recognition for services projects. Project financials are not deduplicated."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.expressions import literal, in_list
from closeline.functions.frames import conform_to_schema
from closeline.functions.joins import lookup_join
from closeline.functions.money import (
    MONEY_TYPE,
    safe_divide,
    ratio,
    round_to_cents,
    total,
    total_or_null,
)
from closeline.sources.books import Books

# Values of dim_project.contract_type and dim_project.status.
TIME_AND_MATERIALS = "Time and Materials"
FIXED_PRICE = "Fixed Price"
COMPLETED = "Completed"
IN_PROGRESS = "In Progress"

# Materiality threshold: minimum life-to-date revenue for a project's margin to warrant management review.
MIN_MATERIAL_REVENUE = Decimal(100_000)

AMOUNT_COLUMNS = (
    "billable_hours",
    "revenue_usd",
    "direct_labor_cost_usd",
    "subcontractor_cost_usd",
    "travel_cost_usd",
    "gross_profit_usd",
)

MARGINS_SCHEMA = """project_id string, customer_name string, segment string, region_name string, project_type string,
    contract_type string, start_month date, planned_end_month date, status string, revenue_to_date_usd decimal(18,2),
    direct_labor_cost_usd decimal(18,2), subcontractor_cost_usd decimal(18,2), travel_cost_usd decimal(18,2),
    gross_profit_usd decimal(18,2), gross_margin_pct decimal(18,4), realized_bill_rate_usd decimal(18,2)"""

EARNED_REVENUE_SCHEMA = """project_id string, month_start date, billable_hours decimal(18,2), to_date_hours decimal(18,2),
    earned_to_date_usd decimal(18,2), earned_revenue_usd decimal(18,2), booked_revenue_usd decimal(18,2)"""


def aggregate_life_to_date(books: Books) -> DataFrame:
    """Sum hours, revenue, costs and stored gross profit per project. A sum is null if all its inputs are null."""
    agg_exprs = [total_or_null(column).alias(column) for column in AMOUNT_COLUMNS]
    return books.project_financials.groupBy("project_id").agg(*agg_exprs)


def compute_margins(books: Books) -> DataFrame:
    """Compute the life-to-date margin and realized bill rate of each project with a known customer and region.

    Customer and region come from the project dimension, even if the project financials disagree.
    """
    customers_df = books.customers.select("customer_id", "customer_name", "segment")
    margins_df = (
        lookup_join(books.projects, customers_df, "customer_id")
        .join(books.regions, "region_id")
        .join(aggregate_life_to_date(books), "project_id")
        .withColumns(
            {
                "revenue_to_date_usd": F.col("revenue_usd"),
                "gross_margin_pct": ratio("gross_profit_usd", "revenue_usd"),
                "realized_bill_rate_usd": safe_divide(
                    "revenue_usd", "billable_hours", 2
                ),
            }
        )
    )
    return conform_to_schema(margins_df, MARGINS_SCHEMA)


def find_margin_exceptions(
    margins_df: DataFrame, min_revenue: Decimal = MIN_MATERIAL_REVENUE, limit: int = 20
) -> DataFrame:
    """Return the `limit` lowest-margin `compute_margins` rows with at least `min_revenue`. Null margins sort first."""
    return (
        margins_df.filter(f"revenue_to_date_usd >= {literal(min_revenue)}")
        .select(
            "project_id",
            "customer_name",
            "project_type",
            "contract_type",
            "revenue_to_date_usd",
            "gross_margin_pct",
            "realized_bill_rate_usd",
        )
        .orderBy(F.asc_nulls_first("gross_margin_pct"), "project_id")
        .limit(limit)
    )


def derive_revenue(books: Books) -> DataFrame:
    """Compute earned revenue per project and month, alongside booked revenue.

    Time-and-materials revenue is hours times bill rate. Fixed-price revenue uses percentage of completion
    against planned hours, capped at the contract value. Monthly amounts are differences of the rounded
    cumulative amount, which avoids rounding drift. Earned revenue is null if contract terms are incomplete.
    """
    monthly_df = books.project_financials.groupBy("project_id", "month_start").agg(
        total("billable_hours").alias("billable_hours"),
        total("revenue_usd").alias("booked_revenue_usd"),
    )
    project_window = Window.partitionBy("project_id").orderBy("month_start")
    earned_to_date = F.when(
        F.expr(in_list("contract_type", TIME_AND_MATERIALS)),
        round_to_cents("to_date_hours * blended_bill_rate_usd"),
    ).when(
        F.expr(f"{in_list('contract_type', FIXED_PRICE)} AND planned_hours > 0"),
        safe_divide(
            "contract_value_usd * least(to_date_hours, planned_hours)",
            "planned_hours",
            2,
        ),
    )
    schedule_df = (
        monthly_df.withColumn(
            "to_date_hours",
            F.sum("billable_hours").over(project_window).cast(MONEY_TYPE),
        )
        .join(books.projects, "project_id")
        .withColumn("earned_to_date_usd", earned_to_date)
        .withColumn(
            "earned_revenue_usd",
            F.col("earned_to_date_usd")
            - F.lag("earned_to_date_usd", 1, 0).over(project_window),
        )
    )
    return conform_to_schema(schedule_df, EARNED_REVENUE_SCHEMA)
