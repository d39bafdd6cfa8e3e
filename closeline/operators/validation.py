"""Row-level data quality checks on source tables: accounting identities and value ranges."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from closeline.functions.expressions import literal
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.sources import schema
from closeline.sources.books import Books
from closeline.sources.schema import Table

RESULT_SCHEMA = "check_name string, max_difference decimal(18,4), tolerance decimal(18,4), failing_rows bigint"


@dataclass(frozen=True)
class Identity:
    """Two SQL expressions that must match within a tolerance, checked per row or, for aggregates, per table."""

    name: str
    table: Table
    stated: str
    implied: str
    tolerance: Decimal

    @property
    def residual(self) -> str:
        return f"{self.stated} - ({self.implied})"


# Check names are published in reports. Tolerances allow for rounding in each stored operand.
REGION_WEIGHTS = Identity(
    "Region weights equal 1.0",
    schema.REGIONS,
    "sum(revenue_weight)",
    "1",
    Decimal("0.0001"),
)
MRR_ROLLFORWARD = Identity(
    "MRR roll-forward",
    schema.SUBSCRIPTIONS,
    stated="ending_mrr_usd",
    implied="opening_mrr_usd + new_mrr_usd + expansion_mrr_usd - contraction_mrr_usd - churn_mrr_usd",
    tolerance=Decimal("0.011"),
)
INVOICE_BALANCE = Identity(
    "invoice_outstanding_equation",
    schema.INVOICES,
    stated="invoice_amount_usd",
    implied="amount_paid_usd + outstanding_usd",
    tolerance=Decimal("0.01"),
)
PERSONNEL_COST = Identity(
    "Headcount personnel-cost equation",
    schema.HEADCOUNT,
    stated="total_personnel_cost_usd",
    implied="monthly_base_salary_usd + bonus_accrual_usd + benefits_usd + payroll_taxes_usd",
    tolerance=Decimal("0.021"),
)
UTILIZATION_HOURS = Identity(
    "Utilization hours equation",
    schema.UTILIZATION,
    stated="available_hours",
    implied="billable_hours + internal_hours + bench_hours",
    tolerance=Decimal("0.11"),
)
PROJECT_GROSS_PROFIT = Identity(
    "Project gross-profit equation",
    schema.PROJECT_FINANCIALS,
    stated="gross_profit_usd",
    implied="revenue_usd - direct_labor_cost_usd - subcontractor_cost_usd - travel_cost_usd",
    tolerance=Decimal("0.021"),
)
IDENTITIES = (
    REGION_WEIGHTS,
    MRR_ROLLFORWARD,
    INVOICE_BALANCE,
    PERSONNEL_COST,
    UTILIZATION_HOURS,
    PROJECT_GROSS_PROFIT,
)

# Predicates matching invalid rows. Comparisons with literals are pushed down to skip row groups with no violations.
OUT_OF_RANGE_RULES = {
    schema.HEADCOUNT: "fte <= 0 OR fte > 1",
    schema.UTILIZATION: """available_hours < 0 OR billable_hours < 0 OR internal_hours < 0 OR bench_hours < 0
        OR utilization_rate < 0 OR utilization_rate > 1""",
    schema.INVOICES: """invoice_amount_usd < 0 OR amount_paid_usd < 0 OR outstanding_usd < 0
        OR amount_paid_usd > invoice_amount_usd""",
}


def check_identities(
    books: Books, identities: Sequence[Identity] = IDENTITIES
) -> DataFrame:
    """Return the maximum absolute difference and the number of rows exceeding tolerance for each identity.

    Rows with a null operand cannot be checked and pass. An empty fact table yields a null count,
    which distinguishes missing data from data with no failures.
    """

    def check_identity(identity: Identity) -> DataFrame:
        tolerance = literal(identity.tolerance)
        differences = books.table(identity.table).selectExpr(
            f"abs({identity.residual}) AS gap"
        )
        return differences.selectExpr(
            f"{literal(identity.name)} AS check_name",
            "max(gap) AS max_difference",
            f"{tolerance} AS tolerance",
            f"sum(IF(gap > {tolerance}, 1, 0)) AS failing_rows",
        )

    return conform_to_schema(
        union_by_name(map(check_identity, identities)), RESULT_SCHEMA
    )


def find_out_of_range_rows(books: Books, table: Table) -> DataFrame:
    """Return the full, unmodified source rows that match the table's predicate in OUT_OF_RANGE_RULES."""
    return books.table(table).filter(OUT_OF_RANGE_RULES[table])
