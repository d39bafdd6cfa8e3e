"""Reconcile the statistical forecast so it is consistent across accounts, departments and regions."""

from pyspark.sql import DataFrame, SparkSession

from closeline.models import coherence
from closeline.periods import DEFAULT_CLOSE, Close
from closeline.sources.books import Books
from closeline.sources.stored import StoredTable
from closeline.workspace import generate_temp_path


def reconcile_forecasts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    close: Close = DEFAULT_CLOSE,
) -> DataFrame:
    """Write and return `reconciled_forecast`: forecasts that sum consistently across all hierarchy levels.

    The effect of reconciliation on backtest errors for this year's closed months is written to `forecast_accuracy`.
    """
    output = output or generate_temp_path(spark, "forecast")
    reconciled_df = coherence.build_coherent_forecast(Books.open(spark, source), close)
    forecast_df = (
        StoredTable(spark, f"{output}/reconciled_forecast")
        .replace(reconciled_df)
        .read()
    )
    StoredTable(spark, f"{output}/forecast_accuracy").replace(
        coherence.compute_backtest_accuracy(forecast_df)
    )
    return forecast_df
