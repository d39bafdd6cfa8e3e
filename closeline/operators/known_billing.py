"""Point-in-time lookup of the customer billing data available when each ledger entry was posted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.as_of import as_of_join
from closeline.functions.frames import conform_to_schema
from closeline.functions.joins import find_hot_keys, lookup_join
from closeline.sources.books import Books

POSTINGS_SCHEMA = """entry_id bigint, customer_id string, month_start date, posted_at timestamp_ntz, amount_usd decimal(18,2),
    known_month date, known_loaded_at timestamp_ntz, known_mrr_usd decimal(18,2), known_revenue_usd decimal(18,2),
    status string"""


def join_subscriptions_as_of_posting(books: Books) -> DataFrame:
    """Join each distinct ledger entry that has a customer to the subscription figures as of its posting time.

    Among the data loaded by then, uses the latest version of the latest month up to the entry's own. The status
    is 'none' if there is no match, 'earlier_month' if the entry's month had not been loaded yet, 'restated' if
    it was reloaded later, and 'final' otherwise. Later loads affect only the status.

    The lookup is bitemporal. The month is selected from a per-customer array with one element per month,
    regardless of restatements; the version is then resolved with an as-of join.
    """
    ledger_df, billing_df = (
        df.filter("customer_id IS NOT NULL")
        for df in (books.ledger, books.subscriptions)
    )
    hot_keys = find_hot_keys(
        ledger_df.select("customer_id").union(billing_df.select("customer_id")),
        ["customer_id"],
    )
    calendars_df = (
        billing_df.groupBy("customer_id", F.col("month_start").alias("known_month"))
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
        .groupBy("customer_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(known_month, first_load, last_load))) AS calendar"
            )
        )
    )
    is_available = (
        "month -> month.known_month <= month_start AND month.first_load <= posted_at"
    )
    entries_df = ledger_df.select(
        "entry_id", "customer_id", "month_start", "posted_at", "amount_usd"
    ).distinct()
    entries_with_month_df = (
        lookup_join(entries_df, calendars_df, "customer_id", "left", hot_keys)
        .withColumn(
            "latest", F.expr(f"try_element_at(filter(calendar, {is_available}), -1)")
        )
        .select(*entries_df.columns, "latest.known_month", "latest.last_load")
    )
    versions_df = billing_df.selectExpr(
        "customer_id",
        "month_start AS known_month",
        "loaded_at AS known_loaded_at",
        "ending_mrr_usd AS known_mrr_usd",
        "recognized_revenue_usd AS known_revenue_usd",
    )
    status_expr = """CASE WHEN known_month IS NULL THEN 'none' WHEN known_month < month_start THEN 'earlier_month'
        WHEN known_loaded_at < last_load THEN 'restated' ELSE 'final' END AS status"""
    joined_df = as_of_join(
        entries_with_month_df,
        versions_df,
        ["customer_id", "known_month"],
        "posted_at",
        "known_loaded_at",
        hot_keys,
    )
    return conform_to_schema(joined_df.selectExpr("*", status_expr), POSTINGS_SCHEMA)
