"""Apply customer payments to invoices: by reference, then by exact amount, then oldest first (FIFO)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.expressions import literal
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.joins import lookup_join
from closeline.functions.money import MONEY_TYPE, total
from closeline.functions.ordering import with_running_sums
from closeline.operators.receivables import current_invoices
from closeline.sources.books import Books
from closeline.workspace import materialize

UNAPPLIED = "unapplied"

APPLICATIONS_SCHEMA = """payment_id bigint, method string, invoice_id string, customer_id string, paid_date date,
    applied_usd decimal(18,2)"""

DIFFERENCES_SCHEMA = """invoice_id string, customer_id string, amount_paid_usd decimal(18,2), applied_usd decimal(18,2),
    difference_usd decimal(18,2)"""


def apply_payments(books: Books) -> DataFrame:
    """Return one row per deduplicated payment, `method` and invoice. Each payment's rows sum to its amount.

    - 'reference': a payment referencing a known invoice is applied in full, regardless of sign or payer.
    - 'amount': a customer's nth unmatched payment of a given amount settles its nth invoice with that exact balance.
    - 'oldest': the customer's remaining payments are applied FIFO to its remaining balances, split as needed.
    - 'unapplied': any remaining amount, with an empty `invoice_id`.

    The 'amount' and 'oldest' passes only match positive amounts. Payments are ordered by date and id, and
    invoices (latest snapshot) by due date and id, with null dates last.
    """
    invoices = materialize(
        current_invoices(
            books.invoices, "customer_id", "due_date", "invoice_amount_usd"
        )
    )
    invoice_lookup = invoices.selectExpr("invoice_id", "true AS is_known")
    payments = materialize(
        lookup_join(
            books.payments.filter("amount_usd <> 0").distinct(),
            invoice_lookup,
            "invoice_id",
            "left",
        )
    )
    reference_matches = payments.filter("is_known")
    unmatched_payments = payments.filter("is_known IS NULL").drop("invoice_id")

    received_totals = reference_matches.groupBy("invoice_id").agg(
        total("amount_usd").alias("received")
    )
    balances = invoices.join(received_totals, "invoice_id", "left").selectExpr(
        "customer_id",
        "invoice_id",
        "due_date",
        f"CAST(coalesce(invoice_amount_usd, 0) - coalesce(received, 0) AS {MONEY_TYPE}) AS amount_usd",
    )
    is_open = "customer_id IS NOT NULL AND amount_usd > 0"
    amount_matches = materialize(
        _match_equal_amounts(
            union_by_name([unmatched_payments, balances]).filter(is_open)
        )
    )
    is_matched = "payment_id IS NOT NULL AND invoice_id IS NOT NULL"

    applications = union_by_name(
        [
            reference_matches.withColumn("method", F.lit("reference")),
            amount_matches.filter(is_matched).withColumn("method", F.lit("amount")),
            _allocate_fifo(amount_matches.filter(f"NOT ({is_matched})")).withColumn(
                "method", F.lit("oldest")
            ),
            unmatched_payments.filter(f"NOT ({is_open})"),
        ]
    )
    output_columns = {
        "method": F.expr(f"IF(invoice_id IS NULL, {literal(UNAPPLIED)}, method)"),
        "invoice_id": F.expr("coalesce(invoice_id, '')"),
        "applied_usd": F.col("amount_usd"),
    }
    return conform_to_schema(
        applications.withColumns(output_columns), APPLICATIONS_SCHEMA
    )


def find_payment_differences(books: Books, applications: DataFrame) -> DataFrame:
    """Return invoices whose applied cash differs from `amount_paid_usd`. A positive difference is unbooked cash."""
    applications_by_invoice = applications.filter(
        f"method <> {literal(UNAPPLIED)}"
    ).groupBy("invoice_id")
    reconciliation = (
        current_invoices(books.invoices, "customer_id", "amount_paid_usd")
        .join(
            applications_by_invoice.agg(total("applied_usd").alias("cash")),
            "invoice_id",
            "left",
        )
        .withColumn("applied_usd", F.expr("coalesce(cash, 0)"))
        .withColumn(
            "difference_usd", F.expr("applied_usd - coalesce(amount_paid_usd, 0)")
        )
    )
    return conform_to_schema(
        reconciliation.filter("difference_usd <> 0"), DIFFERENCES_SCHEMA
    )


def _with_cumulative_sums(
    open_items: DataFrame, partition_columns: list[str], **sum_exprs: str
) -> DataFrame:
    """Add running sums per customer and `partition_columns`, separately for payments and invoices."""
    tagged_items = open_items.selectExpr(
        "*",
        "payment_id IS NOT NULL AS is_payment",
        "coalesce(paid_date, due_date) AS day",
    )
    order_by = [F.asc_nulls_last("day"), "payment_id", "invoice_id"]
    return with_running_sums(
        tagged_items,
        ["customer_id", "is_payment", *partition_columns],
        order_by,
        sum_exprs,
    )


def _match_equal_amounts(open_items: DataFrame) -> DataFrame:
    """Pair the nth payment with the nth invoice per customer and amount. Either side may be null."""
    passthrough_columns = ("payment_id", "paid_date", "invoice_id", "due_date")
    numbered_items = _with_cumulative_sums(open_items, ["amount_usd"], nth="1")
    return numbered_items.groupBy("customer_id", "amount_usd", "nth").agg(
        *[F.max(name).alias(name) for name in passthrough_columns]
    )


def _allocate_fifo(open_items: DataFrame) -> DataFrame:
    """Split payments across invoices in FIFO order, leaving `invoice_id` null for any excess.

    A customer's cumulative payments and cumulative balances define interval boundaries. Counting the
    boundaries before each interval identifies its payment and invoice, which avoids a range join.
    """
    cumulative_items = materialize(
        _with_cumulative_sums(open_items, [], number="1", reach="amount_usd")
    )
    sum_exprs = {
        "payments": "int(is_payment)",
        "invoices": "int(NOT is_payment)",
        "paid": "IF(is_payment, amount_usd, 0)",
        "owed": "IF(is_payment, 0, amount_usd)",
    }
    intervals = with_running_sums(
        cumulative_items, ["customer_id"], ["reach", "is_payment"], sum_exprs
    ).selectExpr(
        "customer_id",
        "payments + int(NOT is_payment) AS payment_no",
        "invoices + int(is_payment) AS invoice_no",
        "least(amount_usd, reach - IF(is_payment, owed, paid)) AS amount_usd",
    )
    payments = cumulative_items.filter("is_payment").selectExpr(
        "customer_id", "number AS payment_no", "payment_id", "paid_date"
    )
    invoices = cumulative_items.filter("NOT is_payment").selectExpr(
        "customer_id", "number AS invoice_no", "invoice_id"
    )
    return (
        intervals.filter("amount_usd > 0")
        .join(payments, ["customer_id", "payment_no"])
        .join(invoices, ["customer_id", "invoice_no"], "left")
    )
