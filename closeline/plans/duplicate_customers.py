"""Detect potential duplicate customers for review by master data stewards."""

from pyspark.sql import DataFrame, SparkSession

from closeline.operators import customer_names
from closeline.sources.books import Books
from closeline.sources.stored import StoredTable
from closeline.workspace import generate_temp_path


def find_duplicate_customers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return `duplicate_names`: names that are shared by multiple customers or fuzzy-match another name.

    The customers with each name are written to `duplicate_name_customers`. A rerun overwrites both tables.
    """
    output = output or generate_temp_path(spark, "duplicates")
    books = Books.open(spark, source)
    candidates_df = (
        StoredTable(spark, f"{output}/duplicate_names")
        .replace(customer_names.find_duplicate_candidates(books))
        .read()
    )
    StoredTable(spark, f"{output}/duplicate_name_customers").replace(
        customer_names.get_candidate_customers(books, candidates_df)
    )
    return candidates_df
