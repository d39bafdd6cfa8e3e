"""Clean the raw fact tables and run the close reports on the result."""

from pyspark.sql import DataFrame, SparkSession

from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.operators import cleaning, controls, pnl
from closeline.sources import schema
from closeline.sources.books import Books
from closeline.sources.stored import StoredTable
from closeline.workspace import run_concurrently, generate_temp_path

OUTCOMES_SCHEMA = (
    "table_name string, outcome string, row_count bigint, control_total decimal(18,2)"
)


def rebuild_clean_books(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the fact tables to `<output>/clean` without duplicates, superseded versions or invalid codes.

    Dimensions are copied unchanged, so the directory can be opened with `Books.open`. Every source row is
    accounted for: removed rows are written in full to `<output>/removed`, and `repaired_ids` logs every changed ID.
    `close_control_report` and `monthly_pnl` are built from the clean tables. A rerun overwrites all outputs.
    Returns `outcomes`: row counts and control totals per fact table and outcome. See `operators.cleaning` for the rules.
    """
    output, books = output or generate_temp_path(spark, "clean"), Books.open(
        spark, source
    )

    def write_tables(outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        def write_table(name: str) -> DataFrame:
            return StoredTable(spark, f"{output}/{name}").replace(outputs[name]).read()

        return dict(zip(outputs, run_concurrently(spark, write_table, outputs)))

    classified_dfs = run_concurrently(
        spark, lambda table: cleaning.classify_rows(books, table), schema.FACTS
    )
    classified_facts = list(zip(classified_dfs, schema.FACTS))
    stored_dfs = write_tables(
        {
            **{
                f"clean/{table.name}": cleaning.get_clean_rows(df, table)
                for df, table in classified_facts
            },
            **{
                f"clean/{table.name}": books.table(table) for table in schema.DIMENSIONS
            },
            **{
                f"removed/{table.name}": cleaning.get_removed_rows(df, table)
                for df, table in classified_facts
            },
            "repaired_ids": union_by_name(
                cleaning.repaired_ids(df, table) for df, table in classified_facts
            ),
        }
    )
    clean_books = books.with_tables(
        {table: stored_dfs[f"clean/{table.name}"] for table in schema.TABLES}
    )
    reports = {
        "close_control_report": controls.evaluate_controls(clean_books),
        "monthly_pnl": pnl.build_monthly_statement(clean_books),
        "outcomes": conform_to_schema(
            union_by_name(
                cleaning.outcomes(df, table) for df, table in classified_facts
            ),
            OUTCOMES_SCHEMA,
        ),
    }
    return write_tables(reports)["outcomes"]
