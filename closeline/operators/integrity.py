"""Referential integrity checks for the source tables.

A foreign key is violated when a non-null id has no exact match in its dimension. Ids are
deduplicated before they are joined to a large dimension, so neither a hot customer key nor
the many rows with a null customer skew the join.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.functions.expressions import literal, in_list
from closeline.functions.frames import create_literal_df, union_by_name
from closeline.functions.joins import (
    find_hot_keys_from_counts,
    fits_broadcast,
    lookup_join,
)
from closeline.operators.audit import row_key_sql
from closeline.sources import schema
from closeline.sources.books import CODE_COLUMNS, Books
from closeline.sources.schema import Table
from closeline.workspace import materialize

FOREIGN_KEY_COLUMNS = ["child_table", "child_column"]
CHILD_TABLES = tuple(table for table in schema.TABLES if table.links)

# All ids share the `id` column; `dimension` is their key's index in DIMENSION_KEYS. Code columns sort last.
ID_COLUMNS = ["dimension", "id"]
DIMENSION_KEYS = sorted(schema.DIMENSION_BY_KEY, key=CODE_COLUMNS.__contains__)


def list_foreign_keys(spark: SparkSession) -> DataFrame:
    """List every foreign key in the data model, from child column to dimension key."""
    foreign_keys = [
        (child.name, column, parent.name, column)
        for child in CHILD_TABLES
        for column, parent in child.links.items()
    ]
    return create_literal_df(
        spark,
        foreign_keys,
        "child_table string, child_column string, parent_table string, parent_column string",
    )


def find_missing_ids(books: Books) -> DataFrame:
    """Return each `id` missing from its dimension, with its `orphan_rows` count per foreign key. Scans each table once."""

    def count_by_id(ids_df: DataFrame) -> DataFrame:
        return ids_df.groupBy("child_table", *ID_COLUMNS).agg(
            F.expr("count(*) AS orphan_rows")
        )

    child_id_dfs = [_extract_foreign_key_values(books, child) for child in CHILD_TABLES]
    parent_ids_df = _get_dimension_ids(books)
    if fits_broadcast(parent_ids_df):
        return _with_foreign_key_names(
            count_by_id(
                union_by_name(child_id_dfs).join(
                    F.broadcast(parent_ids_df), ID_COLUMNS, "left_anti"
                )
            )
        )
    return _with_foreign_key_names(
        union_by_name(map(count_by_id, child_id_dfs)).join(
            parent_ids_df, ID_COLUMNS, "left_anti"
        )
    )


def summarize_foreign_keys(books: Books) -> DataFrame:
    """Count the orphan rows and distinct missing ids for every declared foreign key."""
    orphan_counts_df = (
        find_missing_ids(books)
        .groupBy(*FOREIGN_KEY_COLUMNS)
        .agg(
            F.expr("sum(orphan_rows) AS orphan_rows"),
            F.expr("count(*) AS missing_keys"),
        )
    )
    return (
        list_foreign_keys(books.spark)
        .join(orphan_counts_df, FOREIGN_KEY_COLUMNS, "left")
        .fillna(0)
    )


def find_violations(books: Books) -> DataFrame:
    """Return one row per source row and violated foreign key, including the row key so it can be fixed.

    Dimensions are broadcast if they fit. Otherwise a first pass finds the much smaller set of missing
    ids, and a second selects their rows. The second pass shuffles only if those ids are also too large
    to broadcast, and then spreads the hot keys found in the first pass, valid ids included, across partitions.
    """
    child_ids_df = union_by_name(
        _extract_foreign_key_values(books, child, f"{row_key_sql(child)} AS row_key")
        for child in CHILD_TABLES
    )
    parent_ids_df = _get_dimension_ids(books)
    if fits_broadcast(parent_ids_df):
        orphans_df = child_ids_df.join(
            F.broadcast(parent_ids_df), ID_COLUMNS, "left_anti"
        )
    else:
        counts_df = materialize(child_ids_df.groupBy(*ID_COLUMNS).count())
        missing_ids_df = materialize(
            counts_df.join(parent_ids_df, ID_COLUMNS, "left_anti").select(*ID_COLUMNS)
        )
        orphans_df = lookup_join(
            child_ids_df,
            missing_ids_df,
            ID_COLUMNS,
            "left_semi",
            find_hot_keys_from_counts(counts_df, ID_COLUMNS, F.col("count")),
        )
    return _with_foreign_key_names(orphans_df).selectExpr(
        "child_table", "row_key", "child_column", "parent_table", "id AS missing_value"
    )


def find_subscription_orphans(books: Books) -> DataFrame:
    """Return the customer id of each orphan subscription row. Unlike the foreign key checks, this includes null ids."""
    ids_df = books.subscriptions.select("customer_id")
    return lookup_join(
        ids_df, books.customers.select("customer_id"), "customer_id", "left_anti"
    )


def can_broadcast_keys(books: Books, dimension: Table) -> bool:
    """Return whether a dimension's keys can be broadcast to validate rows during the scan."""
    return dimension.is_code_table or fits_broadcast(
        books.table(dimension).select(*dimension.key)
    )


def with_broken_column(
    df: DataFrame, foreign_keys: Iterable[str], parents: Books, required: bool = False
) -> DataFrame:
    """Add `broken_column`: the first of `foreign_keys` whose id is missing from `parents`, or null.

    A null id is a violation only if `required` is set. As in `find_violations`, when a dimension is
    too large to broadcast, the rows are joined to its missing ids instead.
    """
    flagged_df, when_clauses = df, []
    for column in foreign_keys:
        if required:
            when_clauses.append(f"WHEN {column} IS NULL THEN {literal(column)}")
        parent = schema.DIMENSION_BY_KEY[column]
        parent_ids_df = (
            parents.code_table(parent)
            if parent.is_code_table
            else parents.table(parent)
        ).select(column)
        flag_column = f"_{column}_matched"
        if can_broadcast_keys(parents, parent):
            flagged_df = flagged_df.join(
                parent_ids_df.withColumn(flag_column, F.lit(True)), column, "left"
            )
            when_clauses.append(
                f"WHEN {column} IS NOT NULL AND {flag_column} IS NULL THEN {literal(column)}"
            )
        else:
            missing_ids_df = materialize(
                df.select(column)
                .dropna()
                .distinct()
                .join(parent_ids_df, column, "left_anti")
            )
            flagged_df = lookup_join(
                flagged_df,
                missing_ids_df.withColumn(flag_column, F.lit(True)),
                column,
                "left",
            )
            when_clauses.append(f"WHEN {flag_column} THEN {literal(column)}")
    return flagged_df.selectExpr(
        *df.columns, f"CASE {' '.join(when_clauses)} END AS broken_column"
    )


def _extract_foreign_key_values(
    books: Books, child: Table, *extra_exprs: str
) -> DataFrame:
    """Explode `child` to one row per foreign key value to validate, with the SQL expressions `extra_exprs`.

    For large tables, code columns are validated inline and emitted only for rows that fail that check.
    """

    def build_array_sql(keys: Iterable[str]) -> str:
        return (
            f"array({', '.join(key if key in child.links else 'NULL' for key in keys)})"
        )

    child_df = books.table(child)
    ids_expr = build_array_sql(DIMENSION_KEYS)
    if not fits_broadcast(child_df) and books.known_codes:
        valid_codes = {
            column: codes
            for column, codes in books.known_codes.items()
            if column in child.links
        }
        predicates = [
            in_list(column, *codes) if codes else "false"
            for column, codes in valid_codes.items()
        ]
        ids_expr = f"IF({' AND '.join(['true', *predicates])}, {build_array_sql(DIMENSION_KEYS[: -len(CODE_COLUMNS)])}, {ids_expr})"
    return (
        child_df.selectExpr("*", f"posexplode({ids_expr}) AS (dimension, id)")
        .filter("id IS NOT NULL")
        .selectExpr(f"{literal(child.name)} AS child_table", *ID_COLUMNS, *extra_exprs)
    )


def _get_dimension_ids(books: Books) -> DataFrame:
    return union_by_name(
        books.table(schema.DIMENSION_BY_KEY[key]).selectExpr(
            f"{position} AS dimension", f"{key} AS id"
        )
        for position, key in enumerate(DIMENSION_KEYS)
    )


def _with_foreign_key_names(ids_df: DataFrame) -> DataFrame:
    column_names = ", ".join(map(literal, DIMENSION_KEYS))
    table_names = ", ".join(
        literal(schema.DIMENSION_BY_KEY[key].name) for key in DIMENSION_KEYS
    )
    return ids_df.selectExpr(
        "*",
        f"array({column_names})[dimension] AS child_column",
        f"array({table_names})[dimension] AS parent_table",
    )
