"""Profile source tables, reporting their declared schemas and statistics on the raw data."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline import chart
from closeline.functions.expressions import literal, month_diff, in_list
from closeline.functions.frames import (
    create_literal_df,
    conform_to_schema,
    union_by_name,
)
from closeline.sources import schema
from closeline.sources.books import Books
from closeline.sources.schema import TABLES, Table

NULL_KEY = "<null>"

PROFILE_SCHEMA = """table_name string, column_order int, column_name string, data_type string, is_required boolean,
    primary_key_order int, null_count bigint, row_count bigint"""

COVERAGE_SCHEMA = """source_name string, first_month date, last_month date, months_present int, months_missing int,
    undated_rows bigint"""

# Business conditions under which a null is expected, by table and column.
EXPECTED_NULL_RULES = {
    schema.CUSTOMERS: {"churn_month": "NOT coalesce(has_churned, false)"},
    schema.INVOICES: {
        "paid_date": "outstanding_usd > 0",
        "days_to_pay": "outstanding_usd > 0",
        "project_id": in_list("invoice_type", chart.SUBSCRIPTION_STREAM),
    },
    schema.LEDGER: {
        "customer_id": in_list(
            "entry_type", "Payroll", "Vendor", "Depreciation", "Correction"
        ),
        "project_id": "entry_type <> 'Project'",
    },
}


def row_key_sql(table: Table) -> str:
    """Return SQL that formats a row's key as a readable string, so findings from all tables can be unioned."""
    key_parts = ", ".join(
        f"coalesce(string({column}), {literal(NULL_KEY)})" for column in table.key
    )
    return f"concat_ws('|', {key_parts})"


def aggregate_per_column(
    df: DataFrame,
    table: Table,
    build_agg_sql: Callable[[str], str],
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Compute the aggregates from `build_agg_sql` in a single pass, returning one row per column (default: all)."""
    struct_exprs = [
        f"struct({literal(name)} AS column_name, {build_agg_sql(name)})"
        for name in columns or table.columns
    ]
    return df.selectExpr(
        _table_name_sql(table), f"inline(array({', '.join(struct_exprs)}))"
    )


def count_table_rows(books: Books, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return the exact row count of each table."""
    return union_by_name(
        books.table(table).selectExpr(_table_name_sql(table), "count(*) AS row_count")
        for table in tables
    )


def profile_columns(books: Books, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return each column's declared position, type, required flag, key position and null count. One scan per table."""
    return build_field_inventory(books, tables).drop("row_count")


def build_field_inventory(books: Books, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return the `profile_columns` output plus each table's `row_count`, computed in the same scan."""

    def build_profile_sql(table: Table, column: str) -> str:
        return f"""{list(table.columns).index(column)} AS column_order,
            {literal(table.columns[column])} AS data_type,
            {literal(table.is_required(column))} AS is_required,
            {table.key.index(column) + 1 if column in table.key else 0} AS primary_key_order,
            count(*) - count({column}) AS null_count,
            count(*) AS row_count"""

    return conform_to_schema(
        union_by_name(
            aggregate_per_column(
                books.table(table), table, partial(build_profile_sql, table)
            )
            for table in tables
        ),
        PROFILE_SCHEMA,
    )


def compute_control_totals(books: Books, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Compute the row count, null count and control total per column for source-to-target reconciliation.

    The control total sums numeric values, string lengths, or days since the Unix epoch for dates and timestamps.
    """

    def build_totals_sql(table: Table, column: str) -> str:
        return f"""count(*) AS row_count, count(*) - count({column}) AS null_count,
            CAST(coalesce(sum({_numeric_value_sql(column, table.columns[column])}), 0) AS decimal(38,4)) AS control_total"""

    return union_by_name(
        aggregate_per_column(
            books.table(table), table, partial(build_totals_sql, table)
        )
        for table in tables
    )


def sample_rows(
    books: Books, tables: Sequence[Table] = TABLES, size: int = 5
) -> DataFrame:
    """Return up to `size` arbitrary rows per table as JSON, to preview the source data."""
    row_json_sql = f"to_json(struct(*), map('timestampNTZFormat', {literal(schema.TIMESTAMP_FORMAT)})) AS row_json"
    samples = union_by_name(
        books.table(table).limit(size).selectExpr(_table_name_sql(table), row_json_sql)
        for table in tables
    )
    return samples.selectExpr(
        "table_name",
        "row_number() OVER (PARTITION BY table_name ORDER BY row_json) AS sample_no",
        "row_json",
    )


def find_duplicate_keys(books: Books, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return keys that appear in multiple rows, whether or not the rows are identical. Nulls compare as equal."""
    return union_by_name(
        books.table(table)
        .groupBy(*table.key)
        .agg(F.expr("count(*) AS duplicate_count"))
        .filter("duplicate_count > 1")
        .selectExpr(
            _table_name_sql(table),
            f"{row_key_sql(table)} AS key_value",
            "duplicate_count",
        )
        for table in tables
    )


def summarize_primary_keys(
    duplicates: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return each table's declared primary key and the number of keys reported by `find_duplicate_keys`."""
    declared_keys = create_literal_df(
        duplicates.sparkSession,
        [(table.name, ", ".join(table.key)) for table in tables],
        "table_name string, declared_primary_key string",
    )
    duplicate_counts = duplicates.groupBy("table_name").agg(
        F.expr("count(*) AS duplicate_keys")
    )
    return declared_keys.join(duplicate_counts, "table_name", "left").fillna(0)


def compute_date_coverage(books: Books) -> DataFrame:
    """Return the month range and the counts of missing months and undated rows for each fact table.

    Budget and forecast share a table but come from separate feeds, so each has its own row.
    """
    sources = {
        **{
            table.name: books.table(table).select("month_start")
            for table in schema.FACTS
            if table not in (schema.PLAN, schema.INVOICES)
        },
        "fact_budget": books.plan.filter(
            in_list("scenario", books.chart.budget_scenario)
        ),
        "fact_forecast": books.plan.filter(
            in_list("scenario", books.chart.forecast_scenario)
        ),
        schema.INVOICES.name: books.invoices.selectExpr(
            "trunc(issue_date, 'month') AS month_start"
        ),
    }
    rows_per_month = (
        union_by_name(
            df.selectExpr(f"{literal(name)} AS source_name", "month_start")
            for name, df in sources.items()
        )
        .groupBy("source_name", "month_start")
        .agg(F.expr("count(*) AS row_count"))
    )
    source_names = create_literal_df(
        books.spark, [(name,) for name in sources], "source_name string"
    )
    coverage = (
        union_by_name([rows_per_month, source_names])
        .groupBy("source_name")
        .agg(
            F.expr("min(month_start) AS first_month"),
            F.expr("max(month_start) AS last_month"),
            F.expr("count(month_start) AS months_present"),
            F.expr(
                "coalesce(sum(row_count) FILTER (WHERE month_start IS NULL), 0) AS undated_rows"
            ),
        )
        .selectExpr(
            "*",
            f"coalesce({month_diff('first_month', 'last_month')} + 1, 0) - months_present AS months_missing",
        )
    )
    return conform_to_schema(coverage, COVERAGE_SCHEMA)


def check_null_policy(books: Books) -> DataFrame:
    """Count expected and unexpected nulls for each column in EXPECTED_NULL_RULES."""
    churn_flags = books.subscriptions.groupBy("customer_id").agg(
        F.expr(
            "max(month_start) = max(month_start) FILTER (WHERE churn_mrr_usd > 0) AS has_churned"
        )
    )
    sources = {table: books.table(table) for table in EXPECTED_NULL_RULES}
    sources[schema.CUSTOMERS] = books.customers.join(churn_flags, "customer_id", "left")

    def build_null_counts_sql(rules: dict[str, str], column: str) -> str:
        return f"""count_if({column} IS NULL AND ({rules[column]}) IS TRUE) AS expected_nulls,
            count_if({column} IS NULL AND ({rules[column]}) IS NOT TRUE) AS unexpected_nulls"""

    return union_by_name(
        aggregate_per_column(
            sources[table], table, partial(build_null_counts_sql, rules), columns=rules
        )
        for table, rules in EXPECTED_NULL_RULES.items()
    )


def _numeric_value_sql(column: str, data_type: str) -> str:
    if data_type == schema.STRING:
        return f"length({column})"
    if data_type in (schema.DATE, schema.TIMESTAMP):
        return f"unix_date(CAST({column} AS date))"
    # Cast to decimal because summing the ids of a large ledger overflows bigint.
    return f"CAST({column} AS decimal(28,0))" if data_type == "bigint" else column


def _table_name_sql(table: Table) -> str:
    return f"{literal(table.name)} AS table_name"
