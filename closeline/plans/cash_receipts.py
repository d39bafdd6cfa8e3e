"""Cash application job that matches bank payments to invoices."""

from pyspark.sql import DataFrame, SparkSession

from closeline.operators import cash_application
from closeline.sources.books import Books
from closeline.sources.stored import StoredTable
from closeline.workspace import generate_temp_path


def apply_cash_receipts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply all payments to invoices, then overwrite and return the `cash_applications` table.

    Invoices whose booked payments differ from their applied cash are written to `cash_differences`.
    """
    output = output or generate_temp_path(spark, "cash")
    books = Books.open(spark, source)
    applications_df = (
        StoredTable(spark, f"{output}/cash_applications")
        .replace(cash_application.apply_payments(books))
        .read()
    )
    StoredTable(spark, f"{output}/cash_differences").replace(
        cash_application.find_payment_differences(books, applications_df)
    )
    return applications_df
