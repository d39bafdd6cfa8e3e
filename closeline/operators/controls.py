"""Month-end close controls: nine differences that must be within tolerance before reports are trusted.

Controls compare all-time totals of the raw source rows, so offsetting errors can cancel out;
`reconciliation.find_subledger_breaks` checks at a finer grain. A failed control is reported, not raised.
"""

import operator
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from decimal import Decimal
from enum import IntEnum
from functools import reduce

from pyspark.sql import DataFrame

from closeline.chart import Chart
from closeline.functions.expressions import literal, in_list
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.money import MONTHS_PER_YEAR, total, total_or_null
from closeline.operators import integrity, reconciliation, validation
from closeline.sources import schema
from closeline.sources.books import Books
from closeline.sources.schema import Table

# Derived datasets that controls read in addition to the source tables.
PLAN_MONTHS = "plan months"
BROKEN_LINKS = "broken links"
ControlSource = Table | str

RESULT_SCHEMA = """check_order int, check_name string, difference decimal(18,2), tolerance decimal(18,2), status string,
    fix_location string"""


class Check(IntEnum):
    """Control identifiers, numbered in report order."""

    SUBSCRIPTION_REVENUE = 1
    SERVICES_REVENUE = 2
    SERVICES_LABOR = 3
    BUDGET_MONTHS = 4
    FORECAST_MONTHS = 5
    INVOICE_BALANCES = 6
    NEGATIVE_MRR = 7
    IMPOSSIBLE_UTILIZATION = 8
    FOREIGN_KEYS = 9


@dataclass(frozen=True)
class Control:
    """A check that per-row amounts, given as one SQL expression per source, sum to `expected`.

    Counts default to zero. A monetary sum with no input values is null instead and fails the control,
    so that a missing source cannot pass.
    """

    name: str
    fix_location: str
    amounts: dict[ControlSource, str]
    is_count: bool
    expected: int = 0

    @property
    def tolerance(self) -> Decimal:
        return Decimal(0) if self.is_count else reconciliation.TOLERANCE


def evaluate_controls(
    books: Books,
    checks: Collection[Check] = tuple(Check),
    violations: DataFrame | None = None,
) -> DataFrame:
    """Return each control's difference and PASS/FAIL status in report order, using a single aggregation.

    Pass the result of `integrity.find_violations`, if already materialized, to avoid recomputing it.
    """
    controls = {
        int(check): control
        for check, control in _build_controls(books.chart).items()
        if check in checks
    }
    columns_by_source = defaultdict(list)
    totals = []
    result_structs = []
    for order, control in controls.items():
        amount_columns = [
            f"side_{order}_{index}" for index in range(len(control.amounts))
        ]
        for amount_column, (source, amount_sql) in zip(
            amount_columns, control.amounts.items()
        ):
            columns_by_source[source].append(f"{amount_sql} AS {amount_column}")
        sum_func = total if control.is_count else total_or_null
        totals.append(
            reduce(operator.add, map(sum_func, amount_columns)).alias(f"total_{order}")
        )
        result_structs.append(
            f"""struct({order} AS check_order, {literal(control.name)} AS check_name,
                total_{order} - {control.expected} AS difference, {literal(control.tolerance)} AS tolerance,
                {literal(control.fix_location)} AS fix_location)"""
        )
    results_df = (
        union_by_name(
            _get_source_rows(books, source, violations).selectExpr(*columns)
            for source, columns in columns_by_source.items()
        )
        .agg(*totals)
        .selectExpr(f"inline(array({', '.join(result_structs)}))")
        .selectExpr("*", "IF(abs(difference) <= tolerance, 'PASS', 'FAIL') AS status")
    )
    return conform_to_schema(results_df, RESULT_SCHEMA).orderBy("check_order")


def _get_source_rows(
    books: Books, source: ControlSource, violations: DataFrame | None
) -> DataFrame:
    if source == PLAN_MONTHS:
        return books.plan.select("scenario", "month_start").distinct()
    if source == BROKEN_LINKS:
        return (
            integrity.find_missing_ids(books)
            if violations is None
            else violations.selectExpr("1 AS orphan_rows")
        )
    return books.table(source)


def _build_controls(chart: Chart) -> dict[Check, Control]:
    """Build the control definitions. Names and fix locations are published in the quality-check extract."""
    subscription, services, labor = reconciliation.build_tie_outs(chart)
    invoice_rule = validation.INVOICE_BALANCE
    return {
        Check.SUBSCRIPTION_REVENUE: _build_tie_out_control(
            "Subscription revenue ties to GL", subscription
        ),
        Check.SERVICES_REVENUE: _build_tie_out_control(
            "Services revenue ties to GL", services
        ),
        Check.SERVICES_LABOR: _build_tie_out_control(
            "Services labor ties to payroll", labor
        ),
        Check.BUDGET_MONTHS: _build_full_year_control(
            "Budget has twelve months", "fact_budget", chart.budget_scenario
        ),
        Check.FORECAST_MONTHS: _build_full_year_control(
            "Forecast has twelve months", "fact_forecast", chart.forecast_scenario
        ),
        Check.INVOICE_BALANCES: Control(
            "Invoices reconcile",
            invoice_rule.table.name,
            {invoice_rule.table: invoice_rule.residual},
            is_count=False,
        ),
        Check.NEGATIVE_MRR: _build_zero_count_control(
            "No negative MRR", schema.SUBSCRIPTIONS, "ending_mrr_usd < 0"
        ),
        Check.IMPOSSIBLE_UTILIZATION: _build_zero_count_control(
            "No impossible utilization",
            schema.UTILIZATION,
            "utilization_rate NOT BETWEEN 0 AND 1 OR billable_hours > available_hours",
        ),
        Check.FOREIGN_KEYS: Control(
            "Foreign key integrity",
            "database schema",
            {BROKEN_LINKS: "orphan_rows"},
            is_count=True,
        ),
    }


def _build_tie_out_control(name: str, tie_out: reconciliation.TieOut) -> Control:
    amounts = {
        tie_out.table: f"IF({tie_out.where}, {tie_out.amount}, NULL)",
        schema.LEDGER: f"IF({tie_out.in_accounts}, -amount_usd, NULL)",
    }
    return Control(
        name,
        f"{tie_out.table.name} vs {'/'.join(tie_out.accounts)}",
        amounts,
        is_count=False,
    )


def _build_full_year_control(name: str, fix_location: str, scenario: str) -> Control:
    amounts = {PLAN_MONTHS: f"int({in_list('scenario', scenario)})"}
    return Control(name, fix_location, amounts, is_count=True, expected=MONTHS_PER_YEAR)


def _build_zero_count_control(name: str, table: Table, condition: str) -> Control:
    return Control(name, table.name, {table: f"int({condition})"}, is_count=True)
