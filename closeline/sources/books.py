"""A company's books: the twelve source tables as lazily loaded DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline import files
from closeline.chart import DEFAULT_CHART, Chart
from closeline.functions.frames import union_by_name
from closeline.functions.joins import estimate_size_bytes
from closeline.sources import schema
from closeline.sources.footers import find_files_missing_columns
from closeline.sources.schema import Table
from closeline.sources.stored import StoredTable

CHART_FILE = "chart.json"
CODE_TABLE_BYTES = 8 * 1024 * 1024
CODE_COLUMNS = ("account_id", "department_id", "region_id")


class MissingColumnsError(ValueError):
    """Raised when a source file is missing columns declared in its table schema."""


def resolve_table_path(spark: SparkSession, source_dir: str, table: Table) -> str:
    """Return `<name>.parquet` if it exists, otherwise the current snapshot path of the stored table `<name>`."""
    parquet_path = f"{source_dir}/{table.name}.parquet"
    if files.exists(spark, parquet_path):
        return parquet_path
    (location,) = StoredTable(spark, f"{source_dir}/{table.name}").locations()
    return location


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table's Parquet files with the declared columns in schema order, regardless of partitioning.

    Raises `MissingColumnsError` if any file is missing a declared column.
    """
    df = spark.read.schema(table.ddl).parquet(path)
    for file, missing_columns in find_files_missing_columns(
        spark, df.inputFiles(), list(table.columns)
    ):
        raise MissingColumnsError(
            f"{table.name} lacks {', '.join(missing_columns)} in {file}"
        )
    return df.selectExpr(*table.columns)


def read_chart(spark: SparkSession, source_dir: str) -> Chart:
    """Return the default chart with overrides from an optional `chart.json` in `source_dir`."""
    path = f"{source_dir}/{CHART_FILE}"
    overrides = files.read_json(spark, path) if files.exists(spark, path) else {}
    return Chart(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        }
    )


def union_budget_and_forecast(
    budget_df: DataFrame, forecast_df: DataFrame, chart: Chart = DEFAULT_CHART
) -> DataFrame:
    """Build `fact_plan` from a budget table with `budget_version` and a forecast table with `forecast_version`."""

    def to_plan_schema(df: DataFrame, version_column: str, scenario: str) -> DataFrame:
        return _cast_to_schema(
            df.withColumns(
                {"plan_version": F.col(version_column), "scenario": F.lit(scenario)}
            ),
            schema.PLAN,
        )

    return to_plan_schema(
        budget_df, "budget_version", chart.budget_scenario
    ).unionByName(
        to_plan_schema(forecast_df, "forecast_version", chart.forecast_scenario)
    )


class Books:
    """A company's source tables and chart of accounts. Each table is loaded on first access."""

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[Table], DataFrame],
        chart: Chart = DEFAULT_CHART,
    ):
        self.spark = spark
        self.chart = chart
        self._load = cache(loader)

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str) -> Books:
        """Open the Parquet tables in `source_dir` with their declared schemas and the directory's chart."""
        chart = read_chart(spark, source_dir)
        return cls(
            spark,
            lambda table: read_table(
                spark, resolve_table_path(spark, source_dir, table), table
            ),
            chart,
        )

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        dfs_by_name: Mapping[str, DataFrame],
        chart: Chart = DEFAULT_CHART,
    ) -> Books:
        """Create `Books` from DataFrames keyed by table name, casting columns to their declared types.

        Only the tables and columns that a report uses are required.
        """
        return cls(
            spark, lambda table: _cast_to_schema(dfs_by_name[table.name], table), chart
        )

    def with_plan_versions(self, *versions: str) -> Books:
        """Return a copy with the plan filtered to `versions`. Use when versions are alternatives rather than additive."""
        return self.with_tables(
            {schema.PLAN: self.plan.filter(F.col("plan_version").isin(*versions))}
        )

    def with_tables(self, overrides: Mapping[Table, DataFrame]) -> Books:
        """Return a copy in which `overrides` replace the corresponding tables."""
        return Books(
            self.spark,
            lambda table: overrides[table] if table in overrides else self.table(table),
            self.chart,
        )

    def table(self, table: Table) -> DataFrame:
        return self._load(table)

    def code_table(self, table: Table) -> DataFrame:
        """Return a lookup table, with a broadcast hint if its estimated size is at most `CODE_TABLE_BYTES`."""
        df = self.table(table)
        return F.broadcast(df) if estimate_size_bytes(df) <= CODE_TABLE_BYTES else df

    def coded(self, df: DataFrame) -> DataFrame:
        """Join `df` to the account, department and region dimensions, dropping unmatched rows.

        The account's business line is dropped because the one on the posting takes precedence.
        """
        return (
            df.join(self.accounts.drop("business_line"), "account_id")
            .join(self.departments, "department_id")
            .join(self.regions, "region_id")
        )

    @cached_property
    def known_codes(self) -> dict[str, list[str]] | None:
        """The IDs in each of the three lookup tables by key column, or None if any is too large to collect."""
        key_dfs = {
            column: self.table(schema.DIMENSION_BY_KEY[column]).select(column)
            for column in CODE_COLUMNS
        }
        if any(
            estimate_size_bytes(key_df) > CODE_TABLE_BYTES
            for key_df in key_dfs.values()
        ):
            return None
        rows = union_by_name(key_dfs.values()).collect()
        return {
            column: [row[column] for row in rows if row[column] is not None]
            for column in CODE_COLUMNS
        }

    @cached_property
    def accounts(self) -> DataFrame:
        return self.code_table(schema.ACCOUNTS)

    @cached_property
    def departments(self) -> DataFrame:
        return self.code_table(schema.DEPARTMENTS)

    @cached_property
    def regions(self) -> DataFrame:
        return self.code_table(schema.REGIONS)

    @property
    def customers(self) -> DataFrame:
        return self.table(schema.CUSTOMERS)

    @property
    def projects(self) -> DataFrame:
        return self.table(schema.PROJECTS)

    @property
    def ledger(self) -> DataFrame:
        return self.table(schema.LEDGER)

    @property
    def plan(self) -> DataFrame:
        return self.table(schema.PLAN)

    @property
    def subscriptions(self) -> DataFrame:
        return self.table(schema.SUBSCRIPTIONS)

    @property
    def headcount(self) -> DataFrame:
        return self.table(schema.HEADCOUNT)

    @property
    def utilization(self) -> DataFrame:
        return self.table(schema.UTILIZATION)

    @property
    def project_financials(self) -> DataFrame:
        return self.table(schema.PROJECT_FINANCIALS)

    @property
    def invoices(self) -> DataFrame:
        return self.table(schema.INVOICES)

    @property
    def payments(self) -> DataFrame:
        return self.table(schema.PAYMENTS)

    @property
    def budget_drivers(self) -> DataFrame:
        return self.table(schema.BUDGET_DRIVERS)


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    present_columns = [
        (column, data_type)
        for column, data_type in table.columns.items()
        if column in df.columns
    ]
    return df.selectExpr(
        *[
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in present_columns
        ]
    )
