"""Budgets and forecasts built from rates per P&L line. Source rows are not deduplicated."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline import chart
from closeline.functions.expressions import literal, in_list
from closeline.functions.frames import conform_to_schema
from closeline.functions.money import round_to_cents
from closeline.operators import pnl
from closeline.periods import CALENDAR_YEARS, Close, FiscalCalendar
from closeline.sources.books import Books

PLAN_CELL_SCHEMA = """plan_version string, month_start date, account_id string, department_id string, region_id string,
    business_line string"""


@dataclass(frozen=True)
class Rates:
    """Rates of change, looked up by account, then by P&L line, with `otherwise` as the default."""

    by_line: Mapping[str, Decimal]
    otherwise: Decimal = Decimal(0)
    by_account: Mapping[str, Decimal] | None = None

    def factor(self) -> str:
        """Return a SQL expression for a plan cell's growth factor (1 + rate)."""
        rate_lookups = [
            ("account_id", self.by_account or {}),
            ("pnl_line", self.by_line),
        ]
        case_exprs = [
            f"CASE WHEN {in_list(column, key)} THEN {_growth_factor_sql(rate)} END"
            for column, rates in rate_lookups
            for key, rate in rates.items()
        ]
        return (
            f"coalesce({', '.join([*case_exprs, _growth_factor_sql(self.otherwise)])})"
        )


# Management's growth targets over the prior year, and its mid-year revision of the budget.
BUDGET_GROWTH = Rates(
    {
        chart.SUBSCRIPTION_REVENUE: Decimal("0.18"),
        chart.SERVICES_REVENUE: Decimal("0.14"),
    },
    otherwise=Decimal("0.10"),
)
FORECAST_ADJUSTMENT = Rates(
    {
        chart.SUBSCRIPTION_REVENUE: Decimal("-0.045"),
        chart.SERVICES_REVENUE: Decimal("-0.08"),
    }
)


def budget(
    books: Books,
    year: int,
    version: str,
    growth: Rates = BUDGET_GROWTH,
    calendar: FiscalCalendar = CALENDAR_YEARS,
) -> DataFrame:
    """Build the budget for fiscal `year` by applying growth rates to actuals from the same month of the prior year."""
    prior_year_df = _aggregate_plan_cells(
        books, books.ledger.filter(calendar.year(year - 1).covers())
    )
    budget_df = prior_year_df.withColumns(
        {
            "plan_version": F.lit(version),
            "month_start": F.add_months("month_start", 12),
            "prior_year_usd": F.col("amount_usd"),
            "amount_usd": round_to_cents(f"amount_usd * {growth.factor()}"),
        }
    )
    return conform_to_schema(
        budget_df,
        f"{PLAN_CELL_SCHEMA}, prior_year_usd decimal(18,2), amount_usd decimal(18,2)",
    )


def forecast(
    books: Books, close: Close, version: str, adjustment: Rates = FORECAST_ADJUSTMENT
) -> DataFrame:
    """Build a full-year forecast from actuals through the close and the adjusted budget for the remaining months."""
    is_actual = in_list("scenario", chart.ACTUAL)
    is_budget = in_list("scenario", books.chart.budget_scenario)
    lines_df = pnl.union_scenario_lines(books).filter(
        f"({is_actual} AND {close.year_to_date.covers()}) OR ({is_budget} AND {close.rest_of_year.covers()})"
    )
    forecast_df = _aggregate_plan_cells(books, lines_df, "scenario").withColumns(
        {
            "plan_version": F.lit(version),
            "basis": F.expr(f"IF({is_actual}, 'Actual', 'Estimate')"),
            "amount_usd": round_to_cents(
                f"amount_usd * IF({is_actual}, 1, {adjustment.factor()})"
            ),
        }
    )
    return conform_to_schema(
        forecast_df, f"{PLAN_CELL_SCHEMA}, basis string, amount_usd decimal(18,2)"
    )


def _growth_factor_sql(rate: Decimal) -> str:
    return literal(1 + Decimal(str(rate)))


def _aggregate_plan_cells(
    books: Books, lines_df: DataFrame, *group_columns: str
) -> DataFrame:
    return pnl.cells(
        books,
        lines_df.fillna(chart.UNKNOWN, "business_line"),
        "month_start",
        "business_line",
        *group_columns,
    )
