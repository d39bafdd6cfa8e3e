"""Bucket tables by customer, for workloads that repeatedly query the same close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.chart import Chart
from closeline.functions.expressions import in_list
from closeline.functions.frames import conform_to_schema
from closeline.functions.money import MONEY_TYPE, total
from closeline.sources import schema
from closeline.sources.books import Books
from closeline.sources.bucketed import BUCKET_KEY, BucketedBooks
from closeline.workspace import generate_temp_path

AMOUNT_COLUMNS = (
    "ledger_revenue_usd",
    "subscription_revenue_usd",
    "services_revenue_usd",
    "invoiced_usd",
    "outstanding_usd",
)

CUSTOMER_ACCOUNTS_SCHEMA = f"""customer_id string, customer_name string, segment string, fact_rows bigint,
    {", ".join(f"{column} {MONEY_TYPE}" for column in AMOUNT_COLUMNS)}"""


def bucket_by_customer(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write customers and their facts as bucketed tables, and return `summarize_customer_accounts` over them.

    Reopen the output with `BucketedBooks.open`. A rerun overwrites the tables.
    """
    books = Books.open(spark, source)
    return summarize_customer_accounts(
        BucketedBooks.write(
            books, output or generate_temp_path(spark, "bucketed"), buckets
        ),
        books.chart,
    )


def summarize_customer_accounts(
    bucketed_books: BucketedBooks, chart: Chart
) -> DataFrame:
    """Return each known customer's ledger, billing, project and invoice totals to date, computed from raw rows.

    The four fact tables are aggregated and joined within buckets. Only the result, one row per bucket key, is shuffled.
    """
    is_revenue = in_list(
        "account_id", *chart.subscription_accounts, *chart.services_accounts
    )
    aggs_by_table = {
        schema.LEDGER: [total("amount_usd", is_revenue).alias("ledger_revenue_usd")],
        schema.SUBSCRIPTIONS: [
            total("recognized_revenue_usd").alias("subscription_revenue_usd")
        ],
        schema.PROJECT_FINANCIALS: [total("revenue_usd").alias("services_revenue_usd")],
        schema.INVOICES: [
            total("invoice_amount_usd").alias("invoiced_usd"),
            total("outstanding_usd").alias("outstanding_usd"),
        ],
    }
    joined_df = bucketed_books.tables[schema.CUSTOMERS]
    for table, aggs in aggs_by_table.items():
        aggregated_df = (
            bucketed_books.tables[table]
            .groupBy(*BUCKET_KEY)
            .agg(F.count("*").alias(table.name), *aggs)
        )
        joined_df = joined_df.join(aggregated_df, BUCKET_KEY, "left")
    accounts_df = joined_df.groupBy("customer_id", "customer_name", "segment").agg(
        F.sum(sum(F.zeroifnull(table.name) for table in aggs_by_table)).alias(
            "fact_rows"
        ),
        *[total(column).alias(column) for column in AMOUNT_COLUMNS],
    )
    return conform_to_schema(accounts_df, CUSTOMER_ACCOUNTS_SCHEMA)
