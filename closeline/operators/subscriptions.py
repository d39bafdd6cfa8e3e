"""Recurring revenue: the ARR bridge and the accounting rules used to validate billing data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.expressions import literal, month_diff
from closeline.functions.frames import get_latest_records, conform_to_schema
from closeline.functions.money import (
    MONEY_TYPE,
    MONTHS_PER_YEAR,
    round_to_cents,
    total_or_null,
)
from closeline.periods import Close
from closeline.sources.books import Books

BRIDGE_STEPS = ("opening", "new", "expansion", "contraction", "churn", "ending")
MRR_COLUMNS = tuple(f"{step}_mrr_usd" for step in BRIDGE_STEPS)
ARR_COLUMNS = tuple(f"{step}_arr_usd" for step in BRIDGE_STEPS)
CUSTOMER_MONTH_KEYS = ("customer_id", "month_start")

BRIDGE_SCHEMA = f"month_start date, {', '.join(f'{column} {MONEY_TYPE}' for column in ARR_COLUMNS)}, active_customers bigint"

MOVEMENTS_SCHEMA = f"""customer_id string, month_start date, {", ".join(f"{column} {MONEY_TYPE}" for column in MRR_COLUMNS)},
    was_booked boolean, differs boolean"""

RATABLE_REVENUE_SCHEMA = """customer_id string, month_start date, ratable_revenue_usd decimal(18,2),
    booked_revenue_usd decimal(18,2), true_up_usd decimal(18,2), differs boolean"""


def get_latest_versions(subscriptions: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the latest loaded record per customer and month, dropping null customer IDs."""
    return get_latest_records(
        subscriptions.filter("customer_id IS NOT NULL"),
        CUSTOMER_MONTH_KEYS,
        "loaded_at",
        columns,
    )


def arr_bridge(books: Books) -> DataFrame:
    """Build the monthly opening-to-ending annual recurring revenue (ARR) bridge, without deduplication.

    Contraction and churn are positive. Ending ARR is summed rather than derived, so a bridge
    that does not reconcile indicates an error in the billing data.
    """
    arr_totals = [
        (total_or_null(mrr) * MONTHS_PER_YEAR).alias(arr)
        for mrr, arr in zip(MRR_COLUMNS, ARR_COLUMNS)
    ]
    active_customers = F.expr("count_if(ending_mrr_usd > 0) AS active_customers")
    return conform_to_schema(
        books.subscriptions.groupBy("month_start").agg(*arr_totals, active_customers),
        BRIDGE_SCHEMA,
    )


def get_bridge_trend(bridge: DataFrame, since: date) -> DataFrame:
    """Return the `arr_bridge` rows from `since` onward, ordered by month."""
    return bridge.filter(f"month_start >= {literal(since)}").orderBy("month_start")


def derive_movements(books: Books, close: Close) -> DataFrame:
    """Recompute MRR movements from ending balances for every customer month up to the close.

    Missing months and null or negative balances are treated as 0. An increase from 0 is new business, including
    reactivations, and a decrease to 0 is churn. `differs` flags months that do not match the billing data.
    """
    latest_records = get_latest_versions(
        books.subscriptions.filter(f"month_start <= {literal(close.month)}"),
        *MRR_COLUMNS,
    )
    booked = latest_records.selectExpr(
        "customer_id",
        "month_start AS booked_month",
        "greatest(ending_mrr_usd, 0) AS balance",
        f"struct({', '.join(MRR_COLUMNS)}) AS booked",
    )
    customer_window = Window.partitionBy("customer_id").orderBy("booked_month")
    lag_lead_columns = {
        "month_before": F.lag("booked_month").over(customer_window),
        "balance_before": F.lag("balance").over(customer_window),
        "month_after": F.lead("booked_month").over(customer_window),
    }
    # Fill gaps by exploding each booked row across the missing months that follow it.
    gap_months = month_diff(
        "booked_month", f"coalesce(add_months(month_after, -1), {literal(close.month)})"
    )
    gap_filled = booked.withColumns(lag_lead_columns).selectExpr(
        "*", f"explode(sequence(0, {gap_months})) AS later"
    )
    balances = gap_filled.selectExpr(
        "customer_id",
        "add_months(booked_month, later) AS month_start",
        "later = 0 AS was_booked",
        "booked",
        """CASE WHEN later > 0 THEN IF(later = 1, balance, 0)
                WHEN month_before IS NULL THEN greatest(booked.opening_mrr_usd, 0)
                WHEN add_months(month_before, 1) = booked_month THEN balance_before
                ELSE 0 END AS opening_mrr_usd""",
        "IF(later = 0, balance, 0) AS ending_mrr_usd",
    )
    movements = balances.selectExpr(
        "*",
        "IF(opening_mrr_usd = 0, ending_mrr_usd, 0) AS new_mrr_usd",
        "IF(opening_mrr_usd > 0, greatest(ending_mrr_usd - opening_mrr_usd, 0), 0) AS expansion_mrr_usd",
        "IF(ending_mrr_usd > 0, greatest(opening_mrr_usd - ending_mrr_usd, 0), 0) AS contraction_mrr_usd",
        "IF(ending_mrr_usd = 0, opening_mrr_usd, 0) AS churn_mrr_usd",
    )
    matches_booked = " AND ".join(
        f"{column} <=> IF(was_booked, booked.{column}, 0)" for column in MRR_COLUMNS
    )
    return conform_to_schema(
        movements.selectExpr("*", f"NOT ({matches_booked}) AS differs"),
        MOVEMENTS_SCHEMA,
    )


def derive_ratable_revenue(books: Books) -> DataFrame:
    """Compare ratable revenue (the mean of opening and ending MRR) with booked revenue per customer month.

    `differs` flags months that need a true-up or cannot be checked because a balance is null.
    """
    latest_records = get_latest_versions(
        books.subscriptions,
        "opening_mrr_usd",
        "ending_mrr_usd",
        "recognized_revenue_usd",
    )
    comparison = latest_records.withColumn(
        "ratable_revenue_usd",
        round_to_cents("(opening_mrr_usd + ending_mrr_usd) * 0.5"),
    ).selectExpr(
        "*",
        "coalesce(recognized_revenue_usd, 0) AS booked_revenue_usd",
        "ratable_revenue_usd - booked_revenue_usd AS true_up_usd",
        "NOT (true_up_usd <=> 0) AS differs",
    )
    return conform_to_schema(comparison, RATABLE_REVENUE_SCHEMA)
