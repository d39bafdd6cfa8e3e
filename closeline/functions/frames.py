"""Helpers to union, cast and deduplicate DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closeline.functions.expressions import Value, literal


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select, reorder and cast columns to match a DDL schema string."""
    return df.to(StructType.fromDDL(schema_ddl))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Value]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of metadata or parameters, inlined in the query plan. `rows` must not be empty."""
    schema = StructType.fromDDL(schema_ddl)
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values} AS given({', '.join(schema.names)})").to(schema)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return `keys` and `columns` from the row with the highest `version_col` per key. Tied rows must be duplicates.

    Uses an aggregate rather than a window, so that hot keys are partially aggregated before the shuffle.
    """
    grouped = df.groupBy(*keys)
    dtypes = dict(df.dtypes)
    if all(dtypes[column] != "string" for column in columns):
        # Individual fixed-width columns support hash aggregation; strings and structs need a sort.
        return grouped.agg(
            *[
                F.expr(f"max_by({column}, {version_col}) AS {column}")
                for column in columns
            ]
        )
    latest_record = F.expr(
        f"max_by(struct({', '.join(columns)}), {version_col}) AS newest"
    )
    return grouped.agg(latest_record).select(*keys, "newest.*")
