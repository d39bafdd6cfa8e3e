"""Export and load CSV deliveries: files with a header row for each table, and a manifest of row counts.

    <delivery>/manifest.json        {"row_counts": {"dim_account": 22, ...}}
    <delivery>/dim_account.csv      one file, or a directory of files that each have a header

Quoted fields may span lines, so files are not splittable. Large tables should be delivered as many files.
"""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline import files
from closeline.sources.books import Books
from closeline.sources.schema import (
    DATE,
    TIMESTAMP,
    TIMESTAMP_FORMAT,
    TABLES,
    STRING,
    Table,
)
from closeline.sources.stored import Snapshot, StoredTable
from closeline.workspace import run_concurrently, compute_rows_per_file

MANIFEST_FILE = "manifest.json"

# Approximate serialized size of a number, date or timestamp.
VALUE_BYTES = 12

# Pattern that an entire field must match, by type. Timestamps are ISO 8601 without a time zone, to the microsecond.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
FIELD_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + r"[T ]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?",
}

# RFC 4180 in UTF-8, for both reads and writes: quotes are escaped by doubling, backslashes and spaces
# are literal characters, and a mismatched header or a malformed record is an error.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


class IncompleteDeliveryError(ValueError):
    """Raised when a delivered table's row count does not match the manifest."""


def write_delivery(
    books: Books, delivery_dir: str, tables: Sequence[Table] = TABLES
) -> None:
    """Export tables as a delivery in a new directory. The manifest is written last as a completion marker.

    Each file is read by a single task, so file size is capped based on the estimated average row size.
    """

    def export_table(table: Table) -> int:
        df = books.table(table)
        row_count, avg_row_bytes = df.agg(
            F.count("*"), F.avg(_estimate_row_bytes(df))
        ).first()
        rows_per_file = compute_rows_per_file(
            books.spark, row_count, avg_row_bytes or 1
        )
        writer = df.write.options(**CSV_OPTIONS, timestampNTZFormat=TIMESTAMP_FORMAT)
        writer.option("maxRecordsPerFile", rows_per_file).csv(
            f"{delivery_dir}/{table.name}.csv"
        )
        return row_count

    row_counts = dict(
        zip(
            (table.name for table in tables),
            run_concurrently(books.spark, export_table, tables),
        )
    )
    files.create_json(
        books.spark, f"{delivery_dir}/{MANIFEST_FILE}", {"row_counts": row_counts}
    )


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV with a header row into a table's declared types. Empty fields, quoted or not, become null.

    Spark's built-in parsers read `12,50` as 1250, round extra decimal places and fill in partial dates. Fields
    are therefore read as strings and parsed strictly; a value that does not match its type raises an error.
    """
    string_table = replace(table, columns=dict.fromkeys(table.columns, STRING))
    raw_df = spark.read.schema(string_table.ddl).options(**CSV_OPTIONS).csv(path)
    return raw_df.withColumns(
        {
            name: _parse_column(table, name, data_type)
            for name, data_type in table.columns.items()
            if data_type != STRING
        }
    )


def load_delivery(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str,
    tables: Sequence[Table] = TABLES,
) -> Books:
    """Load a delivery into typed tables under `output_dir`, replacing any previous load.

    No table is committed until all tables are staged and their row counts match the manifest.
    """
    expected_counts = files.read_json(spark, f"{delivery_dir}/{MANIFEST_FILE}")[
        "row_counts"
    ]
    targets = {
        table: StoredTable(spark, f"{output_dir}/{table.name}") for table in tables
    }

    def stage_table(table: Table) -> Snapshot:
        snapshot = targets[table].stage(
            read_csv(spark, f"{delivery_dir}/{table.name}.csv", table)
        )
        actual_count = targets[table].read(snapshot).count()
        if actual_count != expected_counts.get(table.name):
            raise IncompleteDeliveryError(
                f"{table.name} has {actual_count} rows; the manifest says {expected_counts.get(table.name)}"
            )
        return snapshot

    for table, snapshot in zip(tables, run_concurrently(spark, stage_table, tables)):
        targets[table].commit(snapshot)
    return Books.open(spark, output_dir)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row as a CSV record."""
    field_sizes = [
        f"ifnull(octet_length({name}), 0)" if data_type == STRING else str(VALUE_BYTES)
        for name, data_type in df.dtypes
    ]
    return F.expr(" + ".join([f"{len(field_sizes)}L", *field_sizes]))


def _parse_column(table: Table, column: str, data_type: str) -> Column:
    if decimal_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", data_type):
        pattern = rf"[+-]?(?=\.?\d)\d*(\.\d{{0,{decimal_match[1]}}}0*)?"
    else:
        pattern = FIELD_PATTERNS[data_type]
    raw_value = F.col(column)
    parsed_value = F.when(
        raw_value.rlike(rf"\A{pattern}\z"), raw_value.try_cast(data_type)
    )
    error_message = F.concat(
        F.lit(f"{table.name}.{column} does not fit {data_type}: "), raw_value
    )
    return F.when(
        raw_value != "", F.coalesce(parsed_value, F.raise_error(error_message))
    )
