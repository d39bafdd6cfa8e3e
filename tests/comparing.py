"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from closeline.sources.schema import AUXILIARY_TABLES, TABLES


def collect_values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order, converting dates to strings, decimals to floats and single-column rows to scalars."""

    def normalize(value):
        return (
            float(value)
            if isinstance(value, Decimal)
            else str(value) if isinstance(value, date) else value
        )

    rows = [
        tuple(normalize(row[column]) for column in columns or df.columns)
        for row in df.collect()
    ]
    return [row[0] if len(row) == 1 else row for row in rows]


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Return the result of `collect_values`, sorted with nulls first."""
    return sorted(
        collect_values(df, *columns),
        key=lambda row: _sort_key(row if isinstance(row, tuple) else [row]),
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in `folder`."""
    connection = duckdb.connect()
    for table in TABLES + AUXILIARY_TABLES:
        connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets. Decimals must match exactly, floats within a 1e-9 tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: Sequence) -> list:
    return [(False, 0) if value is None else (True, value) for value in row]


def measure_shuffle_rows(spark, action) -> tuple:
    """Run `action` and return its result with the number of shuffle records its jobs wrote."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        result = action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in context.statusTracker().getJobInfo(job_id).stageIds
    }
    return result, sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
