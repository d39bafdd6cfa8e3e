"""Ingest a CSV delivery of the source tables."""

from pyspark.sql import DataFrame, SparkSession

from closeline.operators import audit
from closeline.sources.delivery import load_delivery
from closeline.workspace import generate_temp_path


def load_csv_delivery(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the CSV delivery in `source` into typed tables that downstream jobs can read from `output`.

    A header mismatch, a malformed record or a row count that differs from the manifest fails the load
    and leaves the previous load intact. Returns the control totals of the stored tables.
    """
    return audit.compute_control_totals(
        load_delivery(spark, source, output or generate_temp_path(spark, "tables"))
    )
