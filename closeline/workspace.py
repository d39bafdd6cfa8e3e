"""Temporary storage that is shared by all executors and survives executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from closeline import files

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8
MIN_ROWS_PER_FILE = 25_000
MAX_FILE_BYTES = 32 << 20
TYPICAL_ROW_BYTES = 128

_materialized_paths: list[str] = []


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="closeline-"))
    return context.getCheckpointDir()


def generate_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, grouped by application ID for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/closeline/{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and return a DataFrame backed by those files.

    Besides truncating the lineage, this gives the optimizer size statistics for choosing join strategies,
    and enables column pruning and row group skipping downstream.
    """
    path = generate_temp_path(rows.sparkSession, "step")
    _materialized_paths.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def discard_materialized(spark: SparkSession) -> None:
    """Delete the folders written by `materialize` in this process, invalidating DataFrames that read them."""
    while _materialized_paths:
        files.remove(spark, _materialized_paths.pop())


def compute_rows_per_file(
    spark: SparkSession, row_count: int, row_bytes: float = TYPICAL_ROW_BYTES
) -> int:
    """Return a `maxRecordsPerFile` value that targets one file per core while avoiding small files.

    Files are capped at `MAX_FILE_BYTES`, estimated from an uncompressed row size of `row_bytes`.
    """
    file_count = min(
        max(row_count // MIN_ROWS_PER_FILE, 1), spark.sparkContext.defaultParallelism
    )
    return math.ceil(min(row_count / file_count, MAX_FILE_BYTES / row_bytes))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
