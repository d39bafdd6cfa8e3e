"""Load the source tables with foreign key constraints enforced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.functions.expressions import literal
from closeline.functions.frames import union_by_name
from closeline.operators import integrity
from closeline.sources import schema
from closeline.sources.books import Books
from closeline.sources.schema import Table
from closeline.sources.stored import StoredTable
from closeline.workspace import run_concurrently, materialize, generate_temp_path

# Tables in a stage load concurrently, after all of their parent tables have loaded.
LOAD_STAGES = (
    (schema.ACCOUNTS, schema.DEPARTMENTS, schema.REGIONS),
    (schema.CUSTOMERS,),
    (schema.PROJECTS,),
    schema.FACTS,
)


def load_enforcing_links(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write rows that satisfy their foreign keys to `<output>/accepted` and the rest to `<output>/refused`.

    Parent tables load first and children are validated against accepted rows only, so rejections cascade.
    Rejected rows are kept in full, with the first violating column in `broken_column`. Code tables are copied
    to the accepted directory so it can be opened with `Books.open`. A rerun overwrites both directories.
    Returns the written row counts per table and outcome, which is 'accepted' or the violating column.
    """
    output = output or generate_temp_path(spark, "load")
    books = Books.open(spark, source)
    accepted_dfs, rejected_dfs = {}, {}

    def write_table(df: DataFrame, subdir: str, table: Table) -> DataFrame:
        return StoredTable(spark, f"{output}/{subdir}/{table.name}").replace(df).read()

    def load_table(table: Table) -> None:
        if table.is_code_table:
            accepted_dfs[table.name] = write_table(
                books.table(table), "accepted", table
            )
            return
        flagged_df = _flag_constraint_violations(
            books.table(table), table, Books.of(spark, accepted_dfs)
        )
        rejected_dfs[table.name] = write_table(
            flagged_df.filter("broken_column IS NOT NULL"), "refused", table
        )
        accepted_dfs[table.name] = write_table(
            flagged_df.filter("broken_column IS NULL").drop("broken_column"),
            "accepted",
            table,
        )

    for stage in LOAD_STAGES:
        run_concurrently(spark, load_table, stage)

    outcomes_df = union_by_name(
        df.selectExpr(f"{literal(name)} AS table_name", f"{outcome_expr} AS outcome")
        for name in sorted(rejected_dfs)
        for df, outcome_expr in (
            (accepted_dfs[name], "'accepted'"),
            (rejected_dfs[name], "broken_column"),
        )
    )
    return outcomes_df.groupBy("table_name", "outcome").agg(
        F.expr("count(*) AS row_count")
    )


def _flag_constraint_violations(
    df: DataFrame, table: Table, parent_books: Books
) -> DataFrame:
    """Add `broken_column`. If the check may shuffle, materialize the result to avoid recomputing it per output."""
    flagged_df = integrity.with_broken_column(df, table.links, parent_books)
    can_broadcast = all(
        integrity.can_broadcast_keys(parent_books, parent)
        for parent in table.links.values()
    )
    return flagged_df if can_broadcast else materialize(flagged_df)
