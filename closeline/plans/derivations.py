"""Jobs that apply the accounting and planning rules and write the derived tables."""

from pyspark.sql import DataFrame, SparkSession

from closeline.functions.expressions import in_list
from closeline.operators import planning, receivables, subscriptions
from closeline.operators.planning import Rates
from closeline.periods import DEFAULT_CLOSE, Close
from closeline.sources.books import Books
from closeline.sources.stored import StoredTable
from closeline.workspace import generate_temp_path


def rebuild_mrr_movements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    close: Close = DEFAULT_CLOSE,
) -> DataFrame:
    """Write derived movements per customer-month to `mrr_movements`; return rows that differ from booked values."""
    return _write_and_get_mismatches(
        subscriptions.derive_movements(Books.open(spark, source), close),
        output,
        "mrr_movements",
    )


def rebuild_ratable_revenue(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ratable revenue per customer-month to `ratable_revenue`; return rows that need a true-up."""
    derived_df = subscriptions.derive_ratable_revenue(Books.open(spark, source))
    return _write_and_get_mismatches(derived_df, output, "ratable_revenue")


def rebuild_invoice_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    close: Close = DEFAULT_CLOSE,
) -> DataFrame:
    """Write each invoice's derived due date, balance and status to `invoice_status`; return mismatches with the source."""
    return _write_and_get_mismatches(
        receivables.derive_status(Books.open(spark, source), close),
        output,
        "invoice_status",
    )


def build_budget(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    close: Close = DEFAULT_CLOSE,
    year: int | None = None,
    version: str | None = None,
    growth: Rates = planning.BUDGET_GROWTH,
) -> DataFrame:
    """Write a budget version to the `budgets` table and return it.

    `year` defaults to the fiscal year of the close and `version` to 'FY<year> Budget'.
    """
    year = year or close.fiscal_year
    version = version or f"FY{year} Budget"
    budget_df = planning.budget(
        Books.open(spark, source), year, version, growth, close.calendar
    )
    return _overwrite_plan_version(budget_df, version, output, "budgets")


def build_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    close: Close = DEFAULT_CLOSE,
    version: str | None = None,
    adjustment: Rates = planning.FORECAST_ADJUSTMENT,
) -> DataFrame:
    """Write a forecast version (default 'Q<quarter> Forecast') to the `forecasts` table and return it."""
    version = version or f"Q{close.calendar.quarter_of(close.day)} Forecast"
    forecast_df = planning.forecast(
        Books.open(spark, source), close, version, adjustment
    )
    return _overwrite_plan_version(forecast_df, version, output, "forecasts")


def _write_and_get_mismatches(
    derived_df: DataFrame, output: str | None, table_name: str
) -> DataFrame:
    spark = derived_df.sparkSession
    table = StoredTable(
        spark, f"{output or generate_temp_path(spark, 'derived')}/{table_name}"
    )
    return table.replace(derived_df).read().filter("differs").drop("differs")


def _overwrite_plan_version(
    plan_df: DataFrame, version: str, output: str | None, table_name: str
) -> DataFrame:
    """Overwrite one plan version's partition, even if `plan_df` is empty. Other partitions are not rewritten."""
    spark = plan_df.sparkSession
    table = StoredTable(
        spark,
        f"{output or generate_temp_path(spark, 'plans')}/{table_name}",
        partition_by="plan_version",
    )
    return (
        table.replace_partitions(plan_df, also=[version])
        .read()
        .filter(in_list("plan_version", version))
    )
