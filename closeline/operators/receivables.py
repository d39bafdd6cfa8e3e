"""Accounts receivable: aging, collections and payment behavior.

The aging report and its summaries do not deduplicate invoices; each row is aged as of its own snapshot date.
The other functions deduplicate to the latest snapshot of each invoice.
"""

from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.expressions import (
    literal,
    month_diff,
    offset_sequence,
    or_unknown,
)
from closeline.functions.frames import (
    get_latest_records,
    conform_to_schema,
    union_by_name,
)
from closeline.functions.joins import lookup_join
from closeline.functions.money import safe_divide, ratio, share_of_total, total
from closeline.functions.ordering import with_rank
from closeline.operators import pnl, projects
from closeline.periods import Close, Period
from closeline.sources.books import Books

# Inclusive upper bound of each aging bucket, in days past due. A final open-ended bucket holds anything older.
BUCKET_EDGES = (0, 30, 60, 90)

# Gross margin below which a project with material revenue is flagged as low-margin.
LOW_MARGIN_THRESHOLD = Decimal("0.25")

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Treat invoices without a due date as past due, since they cannot be confirmed as current.
IS_PAST_DUE = "(days_past_due > 0 OR days_past_due IS NULL)"

CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "segment",
    "credit_risk_tier",
    "region_id",
)

AGING_SCHEMA = """invoice_id string, customer_id string, customer_name string, segment string, region_name string,
    project_id string, invoice_type string, issue_date date, due_date date, invoice_amount_usd decimal(18,2),
    amount_paid_usd decimal(18,2), outstanding_usd decimal(18,2), invoice_status string, days_past_due int,
    aging_bucket string, as_of_date date"""

WORKLIST_SCHEMA = """past_due_rank bigint, customer_id string, customer_name string, segment string, credit_risk_tier string,
    region_name string, invoice_count bigint, past_due_usd decimal(18,2), oldest_days_past_due int"""

STATUS_SCHEMA = """invoice_id string, customer_id string, due_date date, outstanding_usd decimal(18,2), invoice_status string,
    stored_due_date date, stored_outstanding_usd decimal(18,2), stored_invoice_status string, differs boolean"""


def current_invoices(invoices_df: DataFrame, *columns: str) -> DataFrame:
    """Return `invoice_id` and `columns` from the latest snapshot of each invoice."""
    return get_latest_records(invoices_df, ["invoice_id"], "as_of_date", columns)


def get_bucket_labels(edges: Sequence[int] = BUCKET_EDGES) -> list[str]:
    """Return the aging bucket labels in ascending order of days past due."""
    return [
        "Current",
        *(f"{low + 1}-{high} days" for low, high in pairwise(edges)),
        f"{edges[-1]}+ days",
    ]


def compute_aging(books: Books, edges: Sequence[int] = BUCKET_EDGES) -> DataFrame:
    """Compute days past due and aging bucket for invoice rows with a positive balance and a known customer and region."""
    invoices_df = lookup_join(
        _get_open_invoices(books),
        books.customers.select(*CUSTOMER_COLUMNS),
        "customer_id",
    )
    return conform_to_schema(
        invoices_df.join(books.regions, "region_id").selectExpr(
            "*", _aging_bucket_sql("days_past_due", edges)
        ),
        AGING_SCHEMA,
    )


def summarize_aging(
    aging_df: DataFrame, edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """Aggregate `compute_aging` rows to a count, balance and share per non-empty bucket, in ascending age order."""
    return (
        aging_df.groupBy("aging_bucket")
        .agg(
            F.expr("count(*) AS invoice_count"),
            total("outstanding_usd").alias("outstanding_usd"),
        )
        .withColumn("share_of_open_ar", share_of_total("outstanding_usd"))
        .orderBy(
            F.array_position(F.lit(get_bucket_labels(edges)), F.col("aging_bucket"))
        )
    )


def summarize_by_region(books: Books) -> DataFrame:
    """Sum open and past-due balances per customer region, over the same invoice rows as `compute_aging`."""
    region_totals_df = (
        _aggregate_open_balances(books)
        .groupBy("region_id", "region_name")
        .agg(
            F.expr("sum(open_rows) AS invoice_count"),
            total("open_ar_usd").alias("open_ar_usd"),
            total("past_due_usd").alias("past_due_usd"),
        )
    )
    return region_totals_df.withColumns(
        {
            "past_due_share": ratio("past_due_usd", "open_ar_usd"),
            "share_of_open_ar": share_of_total("open_ar_usd"),
        }
    )


def build_collections_worklist(books: Books) -> DataFrame:
    """List customers with past-due invoices in `compute_aging`, ranked by past-due balance."""
    past_due_df = (
        _aggregate_open_balances(books)
        .filter("past_due_rows > 0")
        .selectExpr(
            "customer_id",
            "customer_name",
            "segment",
            "credit_risk_tier",
            "region_name",
            "past_due_rows AS invoice_count",
            "past_due_usd",
            "oldest_days_past_due",
        )
    )
    return conform_to_schema(
        with_rank(
            past_due_df, [F.desc("past_due_usd"), "customer_id"], "past_due_rank"
        ),
        WORKLIST_SCHEMA,
    )


def compute_days_sales_outstanding(books: Books, period: Period) -> DataFrame:
    """Compute days sales outstanding (DSO) from the open receivables in `compute_aging` and the period's actual revenue."""
    revenue_df = (
        pnl.cells(books, books.ledger.filter(period.covers()))
        .filter(pnl.IS_REVENUE)
        .select("amount_usd")
    )
    return (
        union_by_name(
            [_aggregate_open_balances(books).select("open_ar_usd"), revenue_df]
        )
        .agg(
            total("open_ar_usd").alias("open_ar_usd"),
            total("amount_usd").alias("revenue_usd"),
        )
        .withColumn("days", F.lit(period.days))
        .withColumn("dso", safe_divide("open_ar_usd * days", "revenue_usd", 1))
    )


def build_aging_history(
    books: Books, period: Period, edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """Reconstruct the aging summary at each month end of the period from issue and payment dates.

    Partial payments are undated, so a paid invoice carries its full amount until its paid date, and an
    invoice that is still open carries its current balance in every month.
    """
    invoices_df = current_invoices(
        books.invoices,
        "issue_date",
        "due_date",
        "paid_date",
        "invoice_amount_usd",
        "outstanding_usd",
    )
    # Pre-aggregate invoices with the same open months and due date before exploding to one row per month.
    open_intervals_df = (
        invoices_df.filter("issue_date IS NOT NULL")
        .selectExpr(
            f"greatest(trunc(issue_date, 'month'), {literal(period.first)}) AS first_month",
            f"least(add_months(trunc(paid_date, 'month'), -1), {literal(period.last)}) AS last_month",
            "due_date",
            "IF(paid_date IS NULL, outstanding_usd, invoice_amount_usd) AS balance",
        )
        .filter("balance > 0")
        .groupBy("first_month", "last_month", "due_date")
        .agg(F.expr("count(*) AS invoices"), total("balance").alias("balance"))
    )
    return (
        open_intervals_df.selectExpr(
            "*",
            f"explode({offset_sequence(month_diff('first_month', 'last_month'))}) AS later",
        )
        .selectExpr("*", "last_day(add_months(first_month, later)) AS month_end")
        .groupBy(
            "month_end",
            F.expr(_aging_bucket_sql("datediff(month_end, due_date)", edges)),
        )
        .agg(
            F.expr("sum(invoices) AS invoice_count"),
            total("balance").alias("open_ar_usd"),
        )
    )


def derive_status(books: Books, close: Close) -> DataFrame:
    """Recompute each invoice's due date, balance and status as of the close, using the customer's payment terms.

    Falls back to the stored due date if the payment terms or issue date are missing. `differs` flags
    invoices whose stored values do not match the derived ones.
    """
    compare_columns = ("due_date", "outstanding_usd", "invoice_status")
    input_columns = (
        "customer_id",
        "issue_date",
        "payment_terms_days",
        "invoice_amount_usd",
        "amount_paid_usd",
    )
    invoices_df = lookup_join(
        books.invoices,
        books.customers.select("customer_id", "payment_terms_days"),
        "customer_id",
        "left",
    )
    matches_stored = " AND ".join(
        f"{column} <=> stored_{column}" for column in compare_columns
    )
    status_df = (
        current_invoices(invoices_df, *input_columns, *compare_columns)
        .withColumnsRenamed({column: f"stored_{column}" for column in compare_columns})
        .selectExpr(
            "*",
            "coalesce(date_add(issue_date, payment_terms_days), stored_due_date) AS due_date",
            "coalesce(invoice_amount_usd, 0) - coalesce(amount_paid_usd, 0) AS outstanding_usd",
            f"""CASE WHEN outstanding_usd <= 0 THEN 'Paid'
                     WHEN due_date < {literal(close.day)} THEN 'Past Due'
                     WHEN amount_paid_usd > 0 THEN 'Partially Paid'
                     ELSE 'Open' END AS invoice_status""",
            f"NOT ({matches_stored}) AS differs",
        )
    )
    return conform_to_schema(status_df, STATUS_SCHEMA)


def estimate_days_to_pay_quantiles(books: Books) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of days to pay, by invoice type, segment and credit tier."""
    group_columns = ("invoice_type", "segment", "credit_risk_tier")
    customers_df = books.customers.select("customer_id", "segment", "credit_risk_tier")
    return (
        current_invoices(
            lookup_join(books.invoices, customers_df, "customer_id", "left"),
            *group_columns,
            "days_to_pay",
        )
        .filter("days_to_pay IS NOT NULL")
        .groupBy(*[F.expr(or_unknown(column)) for column in group_columns])
        .agg(
            F.expr("count(*) AS paid_invoices"),
            F.percentile_approx(
                "days_to_pay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("days"),
        )
        .selectExpr(
            *group_columns,
            "paid_invoices",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def compute_risk_concentration(
    books: Books,
    close: Close,
    min_revenue: Decimal = projects.MIN_MATERIAL_REVENUE,
    margin_threshold: Decimal = LOW_MARGIN_THRESHOLD,
) -> DataFrame:
    """Summarize past-due balances, material low-margin projects and customers with both, per region and segment."""
    past_due_df = (
        current_invoices(books.invoices, "customer_id", "due_date", "outstanding_usd")
        .filter(f"outstanding_usd > 0 AND due_date < {literal(close.day)}")
        .select("customer_id", "outstanding_usd")
    )
    low_margin_df = (
        projects.aggregate_life_to_date(books)
        .selectExpr(
            "project_id",
            "coalesce(revenue_usd, 0) AS revenue",
            "coalesce(gross_profit_usd, 0) AS profit",
        )
        .filter(
            f"revenue >= {literal(min_revenue)} AND profit < revenue * {literal(margin_threshold)}"
        )
        .join(books.projects, "project_id")
        .select("customer_id", "revenue")
    )
    exposure_df = (
        union_by_name([past_due_df, low_margin_df])
        .groupBy("customer_id")
        .agg(
            total("outstanding_usd").alias("overdue"),
            F.expr("count(revenue) AS weak"),
            total("revenue").alias("weak_revenue"),
        )
    )
    return (
        books.customers.join(books.regions, "region_id", "left_semi")
        .join(exposure_df, "customer_id", "left")
        .groupBy("region_id", F.expr(or_unknown("segment")))
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count_if(overdue > 0) AS overdue_customers"),
            total("overdue").alias("overdue_usd"),
            F.expr("coalesce(sum(weak), 0) AS weak_projects"),
            total("weak_revenue").alias("weak_revenue_usd"),
            F.expr("count_if(overdue > 0 AND weak > 0) AS customers_with_both"),
        )
    )


def _aging_bucket_sql(days_past_due: str, edges: Sequence[int]) -> str:
    *bounded_labels, oldest_label = get_bucket_labels(edges)
    when_clauses = " ".join(
        f"WHEN {days_past_due} <= {edge} THEN {literal(label)}"
        for edge, label in zip(edges, bounded_labels)
    )
    return f"CASE {when_clauses} ELSE {literal(oldest_label)} END AS aging_bucket"


def _get_open_invoices(books: Books) -> DataFrame:
    open_invoices_df = books.invoices.filter("outstanding_usd > 0")
    return open_invoices_df.selectExpr(
        "*", "datediff(as_of_date, due_date) AS days_past_due"
    )


def _aggregate_open_balances(books: Books) -> DataFrame:
    """Sum the invoice rows in `compute_aging` per customer. Aggregating before the join avoids skew from large customers."""
    return (
        _get_open_invoices(books)
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS open_rows"),
            total("outstanding_usd").alias("open_ar_usd"),
            F.expr(f"count_if({IS_PAST_DUE}) AS past_due_rows"),
            total("outstanding_usd", IS_PAST_DUE).alias("past_due_usd"),
            F.expr(
                f"max(days_past_due) FILTER (WHERE {IS_PAST_DUE}) AS oldest_days_past_due"
            ),
        )
        .join(books.customers.select(*CUSTOMER_COLUMNS), "customer_id")
        .join(books.regions, "region_id")
    )
