"""Pre-close data quality audit of the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.functions.expressions import literal
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.operators import audit, integrity, validation
from closeline.sources.books import Books
from closeline.sources.stored import StoredTable
from closeline.workspace import run_concurrently, generate_temp_path

SUMMARY_SCHEMA = """table_name string, row_count bigint, declared_primary_key string, duplicate_keys bigint,
    fk_violations bigint, out_of_range_rows bigint"""


def run_source_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Audit the tables in the `source` directory; see `audit_sources`."""
    return audit_sources(
        Books.open(spark, source), output or generate_temp_path(spark, "audit")
    )


def audit_sources(books: Books, output: str) -> DataFrame:
    """Write the audit reports under `output` and return one summary row per source table.

    The reports cover the field inventory, declared foreign keys, sample rows, and all duplicate keys,
    foreign key violations, orphaned subscriptions and out-of-range values. Findings neither fail the job
    nor modify the source. The summary is computed from the stored findings, so the two are always consistent.
    """
    report_builders = {
        "duplicate_keys": lambda: audit.find_duplicate_keys(books),
        "broken_links": lambda: integrity.find_violations(books),
        "fields": lambda: audit.build_field_inventory(books),
        "sample_rows": lambda: audit.sample_rows(books),
        "links": lambda: integrity.list_foreign_keys(books.spark),
        "subscription_orphans": lambda: integrity.find_subscription_orphans(books),
        **{
            f"out_of_range/{table.name}": lambda table=table: validation.find_out_of_range_rows(
                books, table
            )
            for table in validation.OUT_OF_RANGE_RULES
        },
    }

    def write_report(name: str) -> DataFrame:
        return (
            StoredTable(books.spark, f"{output}/{name}")
            .replace(report_builders[name]())
            .read()
        )

    stored_dfs = dict(
        zip(
            report_builders,
            run_concurrently(books.spark, write_report, report_builders),
        )
    )
    findings_df = union_by_name(
        [
            stored_dfs["fields"]
            .filter("column_order = 0")
            .select("table_name", "row_count"),
            audit.summarize_primary_keys(stored_dfs["duplicate_keys"]),
            stored_dfs["broken_links"].selectExpr(
                "child_table AS table_name", "1 AS fk_violations"
            ),
            *(
                stored_dfs[f"out_of_range/{table.name}"].selectExpr(
                    f"{literal(table.name)} AS table_name", "1 AS out_of_range_rows"
                )
                for table in validation.OUT_OF_RANGE_RULES
            ),
        ]
    )
    count_columns = (
        "row_count",
        "duplicate_keys",
        "fk_violations",
        "out_of_range_rows",
    )
    summary_df = findings_df.groupBy("table_name").agg(
        F.expr("max(declared_primary_key) AS declared_primary_key"),
        *[
            F.expr(f"coalesce(sum({column}), 0) AS {column}")
            for column in count_columns
        ],
    )
    return conform_to_schema(summary_df, SUMMARY_SCHEMA)
