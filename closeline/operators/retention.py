"""Customer and recurring revenue retention metrics.

Subscriptions are deduplicated to the latest version per customer and month. This leaves at most
one row per customer per calendar month, which bounds the size of each customer's window partition.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.expressions import literal, month_index, month_diff, or_unknown
from closeline.functions.frames import get_latest_records, conform_to_schema
from closeline.functions.joins import lookup_join
from closeline.functions.money import MONTHS_PER_YEAR, ratio, total
from closeline.operators.subscriptions import (
    CUSTOMER_MONTH_KEYS,
    MRR_COLUMNS,
    get_latest_versions,
)
from closeline.periods import Close, Period
from closeline.sources.books import Books

# Contractual price increase at each renewal.
CONTRACTUAL_UPLIFT = Decimal("0.03")

RETENTION_SCHEMA = """month_start date, segment string, base_customers bigint, lost_customers bigint,
    base_arr_usd decimal(18,2), current_arr_usd decimal(18,2), net_retention_pct decimal(18,4),
    gross_retention_pct decimal(18,4), churn_pct decimal(18,4)"""

COHORTS_SCHEMA = """cohort_month date, months_since int, cohort_customers bigint, active_customers bigint,
    arr_usd decimal(18,2), customer_retention_pct decimal(18,4), arr_retention_pct decimal(18,4)"""

RENEWALS_SCHEMA = """month_start date, segment string, renewals_due bigint, renewals_lost bigint, due_arr_usd decimal(18,2),
    lost_arr_usd decimal(18,2), renewed_arr_usd decimal(18,2), missed_uplift_arr_usd decimal(18,2)"""

LOSSES_SCHEMA = """customer_id string, customer_name string, segment string, last_loss_month date, churn_arr_usd decimal(18,2),
    contraction_arr_usd decimal(18,2), gained_arr_usd decimal(18,2), net_lost_arr_usd decimal(18,2)"""


def compute_twelve_month_retention(books: Books, period: Period) -> DataFrame:
    """Compute retention and churn per month and segment for customers who were paying twelve months earlier.

    Net retention includes expansion; gross retention caps each customer at their prior-year MRR.
    """
    paying_months_df = _get_paying_months(
        books, Period(period.year_before.first, period.last).covers()
    )
    next_year_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.expr(month_index("month_start")))
        .rangeBetween(12, 12)
    )
    retention_df = (
        paying_months_df.withColumn(
            "later", F.coalesce(F.max("balance").over(next_year_window), F.lit(0))
        )
        .filter(period.year_before.covers())
        .join(books.customers.select("customer_id", "segment"), "customer_id", "left")
        .groupBy(
            F.expr("add_months(month_start, 12) AS month_start"),
            F.expr(or_unknown("segment")),
        )
        .agg(
            F.expr("count(*) AS base_customers"),
            F.expr("count_if(later = 0) AS lost_customers"),
            (total("balance") * MONTHS_PER_YEAR).alias("base_arr_usd"),
            (total("later") * MONTHS_PER_YEAR).alias("current_arr_usd"),
            (total("least(balance, later)") * MONTHS_PER_YEAR).alias("kept_arr_usd"),
        )
    )
    rates = {
        "net_retention_pct": ratio("current_arr_usd", "base_arr_usd"),
        "gross_retention_pct": ratio("kept_arr_usd", "base_arr_usd"),
        "churn_pct": ratio("lost_customers", "base_customers"),
    }
    return conform_to_schema(retention_df.withColumns(rates), RETENTION_SCHEMA)


def compute_cohort_retention(books: Books, close: Close) -> DataFrame:
    """Compute monthly customer and ARR retention through the close, with cohorts defined by first paying month.

    Reactivated customers stay in their original cohort. Months with no active customers are zero-filled.
    """
    cohort_totals_df = (
        _get_paying_months(books, f"month_start <= {literal(close.month)}")
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.expr(f"{month_diff('cohort_month', 'month_start')} AS age"),
        )
        .agg(
            F.expr("count(*) AS customers"),
            (total("balance") * MONTHS_PER_YEAR).alias("arr"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("age")
    gap_end_age = (
        f"coalesce(next_age - 1, {month_diff('cohort_month', literal(close.month))})"
    )
    gap_filled_df = (
        cohort_totals_df.withColumns(
            {
                "cohort_customers": F.first("customers").over(cohort_window),
                "starting_arr": F.first("arr").over(cohort_window),
                "next_age": F.lead("age").over(cohort_window),
            }
        )
        .selectExpr("*", f"explode(sequence(age, {gap_end_age})) AS months_since")
        .selectExpr(
            "*",
            "IF(months_since = age, customers, 0) AS active_customers",
            "IF(months_since = age, arr, 0) AS arr_usd",
        )
    )
    rates = {
        "customer_retention_pct": ratio("active_customers", "cohort_customers"),
        "arr_retention_pct": ratio("arr_usd", "starting_arr"),
    }
    return conform_to_schema(gap_filled_df.withColumns(rates), COHORTS_SCHEMA)


def compute_renewal_outcomes(
    books: Books, uplift: Decimal = CONTRACTUAL_UPLIFT
) -> DataFrame:
    """Compute renewals due and lost per month and segment, and the price uplift shortfall on renewed contracts."""
    # All versions of a customer month match the renewal filter or none do, so filter first to deduplicate 1/12 of the rows.
    terms_df = books.customers.selectExpr(
        "customer_id", "renewal_month", or_unknown("segment")
    )
    renewal_versions_df = lookup_join(
        books.subscriptions, terms_df, "customer_id"
    ).filter("month(month_start) = renewal_month")
    amount_columns = ("opening_mrr_usd", "expansion_mrr_usd", "ending_mrr_usd")
    renewals_df = get_latest_records(
        renewal_versions_df,
        [*CUSTOMER_MONTH_KEYS, "segment"],
        "loaded_at",
        amount_columns,
    ).filter("opening_mrr_usd > 0")

    is_renewed = "coalesce(ending_mrr_usd, 0) > 0"
    uplift_shortfall = f"greatest(round(opening_mrr_usd * {literal(uplift)}, 2) - coalesce(expansion_mrr_usd, 0), 0)"
    outcomes_df = renewals_df.groupBy("month_start", "segment").agg(
        F.expr("count(*) AS renewals_due"),
        F.expr(f"count_if(NOT {is_renewed}) AS renewals_lost"),
        (total("opening_mrr_usd") * MONTHS_PER_YEAR).alias("due_arr_usd"),
        (total("opening_mrr_usd", f"NOT {is_renewed}") * MONTHS_PER_YEAR).alias(
            "lost_arr_usd"
        ),
        (total("ending_mrr_usd", is_renewed) * MONTHS_PER_YEAR).alias(
            "renewed_arr_usd"
        ),
        (total(uplift_shortfall, is_renewed) * MONTHS_PER_YEAR).alias(
            "missed_uplift_arr_usd"
        ),
    )
    return conform_to_schema(outcomes_df, RENEWALS_SCHEMA)


def find_largest_losses(books: Books, period: Period, limit: int = 20) -> DataFrame:
    """Return the top `limit` customers by ARR lost in the period, net of new and expansion ARR."""
    mrr_expr_by_arr_column = {
        "churn_arr_usd": "churn_mrr_usd",
        "contraction_arr_usd": "contraction_mrr_usd",
        "gained_arr_usd": "coalesce(new_mrr_usd, 0) + coalesce(expansion_mrr_usd, 0)",
    }
    losses_df = (
        get_latest_versions(books.subscriptions.filter(period.covers()), *MRR_COLUMNS)
        .groupBy("customer_id")
        .agg(
            *[
                (total(mrr_expr) * MONTHS_PER_YEAR).alias(arr_column)
                for arr_column, mrr_expr in mrr_expr_by_arr_column.items()
            ],
            F.expr(
                "max(month_start) FILTER (WHERE churn_mrr_usd > 0 OR contraction_mrr_usd > 0) AS last_loss_month"
            ),
        )
        .selectExpr(
            "*",
            "churn_arr_usd + contraction_arr_usd - gained_arr_usd AS net_lost_arr_usd",
        )
        .filter("net_lost_arr_usd > 0")
        .join(books.customers, "customer_id", "left")
    )
    return (
        conform_to_schema(losses_df, LOSSES_SCHEMA)
        .orderBy(F.desc("net_lost_arr_usd"), "customer_id")
        .limit(limit)
    )


def _get_paying_months(books: Books, month_filter: str) -> DataFrame:
    """Return customer months that match `month_filter` and have positive ending MRR, renamed to `balance`."""
    latest_df = get_latest_versions(
        books.subscriptions.filter(month_filter), "ending_mrr_usd"
    )
    return latest_df.withColumnRenamed("ending_mrr_usd", "balance").filter(
        "balance > 0"
    )
