"""Reconciliation of the sub-ledgers, the general ledger and billing."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.chart import SERVICES_STREAM, SUBSCRIPTION_STREAM, Chart
from closeline.functions.expressions import literal, in_list
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.money import total
from closeline.operators.audit import NULL_KEY
from closeline.operators.receivables import current_invoices
from closeline.sources import schema
from closeline.sources.books import Books
from closeline.sources.schema import Table

# Maximum absolute difference, in dollars, for two amounts to be considered reconciled.
TOLERANCE = Decimal("0.05")

BREAKS_SCHEMA = """control string, month_start date, item_id string, subledger_usd decimal(18,2), ledger_usd decimal(18,2),
    difference_usd decimal(18,2), break_type string"""

CONTRACT_POSITION_SCHEMA = """customer_id string, stream string, month_start date, billed_usd decimal(18,2),
    recognized_usd decimal(18,2), deferred_usd decimal(18,2), unbilled_usd decimal(18,2)"""


@dataclass(frozen=True)
class TieOut:
    """A rule that reconciles a sub-ledger amount to a set of ledger accounts on the shared key column `item`."""

    name: str
    table: Table
    amount: str
    accounts: tuple[str, ...]
    item: str
    where: str = "true"

    @property
    def in_accounts(self) -> str:
        return in_list("account_id", *self.accounts)


def build_tie_outs(chart: Chart) -> tuple[TieOut, TieOut, TieOut]:
    """Build the tie-outs for subscription revenue, services revenue and services payroll."""
    return (
        TieOut(
            "subscription",
            schema.SUBSCRIPTIONS,
            "recognized_revenue_usd",
            chart.subscription_accounts,
            "customer_id",
        ),
        TieOut(
            "services",
            schema.PROJECT_FINANCIALS,
            "revenue_usd",
            chart.services_accounts,
            "project_id",
        ),
        TieOut(
            "labor",
            schema.HEADCOUNT,
            "total_personnel_cost_usd",
            chart.services_payroll_accounts,
            "region_id",
            where=in_list("department_id", chart.services_department),
        ),
    )


def find_subledger_breaks(books: Books, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Find tie-out breaks by month and customer, project or region, so errors on different keys cannot offset.

    As in the close controls, source rows are not deduplicated. Both sides are unioned and aggregated
    together, so the ledger is scanned once and no join is needed.
    """
    tie_outs = build_tie_outs(books.chart)

    def build_line_sql(tie_out: TieOut, amount_column: str, in_ledger: bool) -> str:
        return f"""struct({literal(tie_out.name)} AS control, month_start, {amount_column} AS amount,
            coalesce({tie_out.item}, {literal(NULL_KEY)}) AS item_id, {literal(in_ledger)} AS in_ledger)"""

    when_clauses = " ".join(
        f"WHEN {tie_out.in_accounts} THEN {build_line_sql(tie_out, 'amount_usd', True)}"
        for tie_out in tie_outs
    )
    postings_df = books.ledger.filter(
        " OR ".join(tie_out.in_accounts for tie_out in tie_outs)
    )
    source_dfs = [postings_df.selectExpr(f"CASE {when_clauses} END AS line")] + [
        books.table(tie_out.table)
        .filter(tie_out.where)
        .selectExpr(f"{build_line_sql(tie_out, tie_out.amount, False)} AS line")
        for tie_out in tie_outs
    ]
    breaks_df = (
        union_by_name(source_dfs)
        .select("line.*")
        .groupBy("control", "month_start", "item_id")
        .agg(
            total("amount", "NOT in_ledger").alias("subledger_usd"),
            total("amount", "in_ledger").alias("ledger_usd"),
            F.expr("""CASE WHEN NOT bool_or(in_ledger) THEN 'missing_in_ledger'
                        WHEN bool_and(in_ledger) THEN 'missing_in_subledger'
                        ELSE 'amount' END AS break_type"""),
        )
        .selectExpr("*", "subledger_usd - ledger_usd AS difference_usd")
        .filter(f"abs(difference_usd) > {literal(tolerance)}")
    )
    return conform_to_schema(breaks_df, BREAKS_SCHEMA)


def compare_billed_to_recognized(books: Books) -> DataFrame:
    """Compare billings to recognized revenue per customer, stream and month, with a running balance.

    Billings in excess of revenue are deferred revenue; revenue in excess of billings is unbilled. Invoices and
    subscription months are deduplicated to their latest version; project financials are not deduplicated.
    """
    invoices_df = current_invoices(
        books.invoices,
        "customer_id",
        "invoice_type",
        "issue_date",
        "invoice_amount_usd",
    )
    billings_df = invoices_df.filter(
        in_list("invoice_type", SUBSCRIPTION_STREAM, SERVICES_STREAM)
    )
    lines_df = union_by_name(
        [
            billings_df.selectExpr(
                "*",
                "invoice_type AS stream",
                "trunc(issue_date, 'month') AS month_start",
            ),
            books.subscriptions.withColumn("stream", F.lit(SUBSCRIPTION_STREAM)),
            books.project_financials.withColumn("stream", F.lit(SERVICES_STREAM)),
        ]
    )
    # The grouping matches the subscription deduplication key, so picking the latest version needs no extra shuffle.
    latest_subscription_revenue = F.expr(
        "coalesce(max_by(recognized_revenue_usd, loaded_at), 0)"
    )
    contract_window = Window.partitionBy("customer_id", "stream").orderBy("month_start")
    positions_df = (
        lines_df.filter("customer_id IS NOT NULL AND month_start IS NOT NULL")
        .groupBy("customer_id", "stream", "month_start")
        .agg(
            total("invoice_amount_usd").alias("billed_usd"),
            (latest_subscription_revenue + total("revenue_usd")).alias(
                "recognized_usd"
            ),
        )
        .withColumn(
            "ahead", F.expr("sum(billed_usd - recognized_usd)").over(contract_window)
        )
        .selectExpr(
            "*",
            "greatest(ahead, 0) AS deferred_usd",
            "greatest(-ahead, 0) AS unbilled_usd",
        )
    )
    return conform_to_schema(positions_df, CONTRACT_POSITION_SCHEMA)
