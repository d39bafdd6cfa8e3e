"""Classify source rows to determine which are retained in the cleaned books.

IDs are normalized first: surrounding spaces are trimmed, ASCII letters are uppercased, and empty IDs become
null. Each row is then assigned the first matching outcome:

- 'copy': an exact duplicate after normalization; deduplication keeps one row, preferring one with unchanged IDs;
- 'superseded': a customer month that was reloaded later, or an invoice with a later snapshot;
- 'quarantined': its account, department or region is null or unknown;
- 'repaired' if an ID changed, otherwise 'kept'. Both are retained, even with an unknown customer or project.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.expressions import literal, in_list
from closeline.functions.frames import union_by_name
from closeline.functions.joins import find_hot_keys, lookup_join
from closeline.functions.money import total
from closeline.functions.repeats import (
    build_duplicate_bitmap,
    with_possible_duplicate_flag,
)
from closeline.operators import integrity
from closeline.sources import schema
from closeline.sources.books import CODE_COLUMNS, Books
from closeline.sources.schema import Table
from closeline.workspace import materialize

VERSION_COLUMNS = {schema.SUBSCRIPTIONS: "loaded_at", schema.INVOICES: "as_of_date"}

CONTROL_COLUMNS = {
    schema.LEDGER: "amount_usd",
    schema.PLAN: "amount_usd",
    schema.SUBSCRIPTIONS: "recognized_revenue_usd",
    schema.HEADCOUNT: "total_personnel_cost_usd",
    schema.UTILIZATION: "billable_hours",
    schema.PROJECT_FINANCIALS: "revenue_usd",
    schema.INVOICES: "outstanding_usd",
}

# A row's duplicates are expanded in batches of this size so that no single task has to write them all.
COPIES_PER_LOT = 100_000

_IS_RETAINED = in_list("outcome", "repaired", "kept")


def classify_rows(books: Books, table: Table) -> DataFrame:
    """Normalize and deduplicate a fact table, assigning an `outcome` to each distinct row.

    `spellings` lists the original `ids` variants and their `source_rows` counts; deduplication keeps the first.
    It is null for the many rows that a scan proves unique and valid. Those are kept without being shuffled
    or materialized, and are re-read from the source. The rest are classified and materialized eagerly.
    """
    # All duplicates and versions of a row share these columns.
    source_df = books.table(table)
    dedup_columns = list(table.key if table in VERSION_COLUMNS else table.columns)
    flagged_df = with_possible_duplicate_flag(
        source_df,
        dedup_columns,
        build_duplicate_bitmap(_with_normalized_ids(source_df, table), dedup_columns),
    )
    conditions = [
        "NOT may_repeat",
        *(_is_clean_id_sql(books, fk) for fk in table.links),
    ]
    is_clean = F.expr(f"({' AND '.join(conditions)}) IS true")
    classified_df = materialize(
        _classify_source_rows(
            books, table, materialize(flagged_df.filter(~is_clean).drop("may_repeat"))
        )
    )
    return union_by_name(
        [
            classified_df,
            flagged_df.filter(is_clean).select(
                *table.columns, F.lit("kept").alias("outcome")
            ),
        ]
    )


def _is_clean_id_sql(books: Books, column: str) -> str:
    """Return a SQL predicate that is true only if the ID is already normalized and, for code columns, known."""
    if column not in CODE_COLUMNS:
        return f"{column} <=> {_normalized_id_sql(column)}"
    known_codes = books.known_codes[column] if books.known_codes else []
    valid_codes = [
        code for code in known_codes if code and code == code.strip().upper()
    ]
    return in_list(column, *valid_codes) if valid_codes else "false"


def _classify_source_rows(books: Books, table: Table, source: DataFrame) -> DataFrame:
    """Apply the `classify_rows` rules to `source`, which must include every duplicate and version of its rows."""
    normalized_df = _with_normalized_ids(
        source.withColumn("ids", F.struct(*table.links)), table
    )
    is_unchanged = F.col("ids") == F.struct(*table.links)
    # Pre-aggregate the few repaired rows to keep the collected lists short while shuffling the table only once.
    repaired_df = (
        normalized_df.filter(~is_unchanged)
        .groupBy(*table.columns, "ids")
        .agg(F.count("*").alias("source_rows"))
    )
    unchanged_variant_sql = f"struct(struct({', '.join(table.links)}) AS ids, count_if(ids IS NULL) AS source_rows)"
    variants_sql = f"""filter(array({unchanged_variant_sql}), spelling -> spelling.source_rows > 0)
        || sort_array(collect_list(struct(ids, source_rows)) FILTER (WHERE ids IS NOT NULL)) AS spellings"""
    deduped_df = (
        union_by_name([normalized_df.filter(is_unchanged).drop("ids"), repaired_df])
        .groupBy(*table.columns)
        .agg(F.expr(variants_sql))
    )

    is_superseded = has_invalid_code = F.lit(False)
    if code_columns := [column for column in CODE_COLUMNS if column in table.links]:
        deduped_df = integrity.with_broken_column(
            deduped_df, code_columns, books, required=True
        )
        has_invalid_code = F.isnotnull("broken_column")
    if version_column := VERSION_COLUMNS.get(table):
        latest_versions_df = normalized_df.groupBy(*table.key).agg(
            F.max(version_column).alias("last_version")
        )
        deduped_df = lookup_join(
            deduped_df,
            latest_versions_df,
            table.key,
            "left",
            find_hot_keys(normalized_df, table.key),
        )
        is_superseded = F.col(version_column) < F.col("last_version")
    outcome = (
        F.when(is_superseded, "superseded")
        .when(has_invalid_code, "quarantined")
        .when(F.col("spellings")[0]["ids"] != F.struct(*table.links), "repaired")
        .otherwise("kept")
    )
    return deduped_df.select(*table.columns, "spellings", outcome.alias("outcome"))


def get_clean_rows(classified_df: DataFrame, table: Table) -> DataFrame:
    """Return the retained rows with the table's original columns."""
    return classified_df.filter(_IS_RETAINED).select(*table.columns)


def get_removed_rows(classified_df: DataFrame, table: Table) -> DataFrame:
    """Return every removed source row with its original values and its `outcome`."""
    batches_df = (
        _explode_outcomes(classified_df)
        .filter(f"NOT {_IS_RETAINED}")
        .withColumn(
            "done", F.expr(f"explode(sequence(0, row_count - 1, {COPIES_PER_LOT}))")
        )
        .repartition(classified_df.sparkSession.sparkContext.defaultParallelism)
    )
    removed_df = batches_df.withColumn(
        "copy",
        F.expr(f"explode(sequence(1, least(row_count - done, {COPIES_PER_LOT})))"),
    )
    return removed_df.withColumns(
        {fk: F.col(f"ids.{fk}") for fk in table.links}
    ).select(*table.columns, "outcome")


def repaired_ids(classified_df: DataFrame, table: Table) -> DataFrame:
    """Return each ID changed by normalization, with its row key, old and new values, `outcome` and row count."""
    changes_sql = ", ".join(
        f"struct({literal(fk)} AS column_name, ids.{fk} AS old_value, {fk} AS new_value)"
        for fk in table.links
    )
    return (
        _explode_outcomes(classified_df)
        .selectExpr(*table.key, "outcome", "row_count", f"inline(array({changes_sql}))")
        .filter("NOT old_value <=> new_value")
        .selectExpr(
            f"{literal(table.name)} AS table_name",
            f"to_json(struct({', '.join(table.key)})) AS row_key",
            *("column_name", "old_value", "new_value", "outcome", "row_count"),
        )
    )


def outcomes(classified_df: DataFrame, table: Table) -> DataFrame:
    """Return the row count and control total per outcome, accounting for every source row."""
    passthrough_df = classified_df.filter("spellings IS NULL").withColumn(
        "row_count", F.lit(1).cast("long")
    )
    outcomes_df = union_by_name(
        df.select("outcome", "row_count", CONTROL_COLUMNS[table])
        for df in (_explode_outcomes(classified_df), passthrough_df)
    )
    grouped = outcomes_df.groupBy(F.lit(table.name).alias("table_name"), "outcome")
    control_total = total(f"{CONTROL_COLUMNS[table]} * row_count")
    return grouped.agg(
        F.sum("row_count").alias("row_count"), control_total.alias("control_total")
    )


def _with_normalized_ids(rows: DataFrame, table: Table) -> DataFrame:
    return rows.withColumns({fk: F.expr(_normalized_id_sql(fk)) for fk in table.links})


def _normalized_id_sql(column: str) -> str:
    # translate() is slow, so skip it for IDs that are already uppercase.
    uppercase_sql = f"translate({column}, '{ascii_lowercase}', '{ascii_uppercase}')"
    return f"IF(trim({column}) = '', NULL, trim(IF(upper({column}) = {column}, {column}, {uppercase_sql})))"


def _explode_outcomes(classified_df: DataFrame) -> DataFrame:
    """Return one row per original `ids` variant and `outcome`, with the number of source rows in `row_count`."""
    outcomes_sql = """array(
        struct(verdict AS outcome, bigint(place = 0) AS row_count),
        struct('copy' AS outcome, spelling.source_rows - bigint(place = 0) AS row_count))"""
    return (
        classified_df.filter("spellings IS NOT NULL")
        .withColumnRenamed("outcome", "verdict")
        .selectExpr("*", "posexplode(spellings) AS (place, spelling)")
        .selectExpr("*", "spelling.ids AS ids", f"inline({outcomes_sql})")
        .filter("row_count > 0")
    )
