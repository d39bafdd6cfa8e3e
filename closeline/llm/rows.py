"""Helpers for joining results back to their source rows and materializing intermediate tables."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline import files
from closeline.workspace import generate_temp_path

Materializer = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def origin() -> Column:
    """Return a document's join key. Unlike `doc_id`, it is never null and distinguishes texts that share an id."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("checksum")
    )


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def join_results(documents: DataFrame, results: DataFrame, *columns: str) -> DataFrame:
    """Left join `columns` from `results` onto `documents`. `results` must have at most one row per `origin`.

    The results grow with the corpus, so this always uses a sort-merge join and never a broadcast join.
    """
    join_key = unique_column_name(documents, "origin")
    keyed_results_df = results.select(F.col("origin").alias(join_key), *columns).hint(
        "merge"
    )
    return (
        documents.drop(*columns)
        .withColumn(join_key, origin())
        .join(keyed_results_df, join_key, "left")
        .drop(join_key)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage as Parquet and reads it back.

    The files survive executor loss. They are deleted when the context exits, so the final result
    must be written elsewhere before then.
    """
    scratch_dir = generate_temp_path(spark, "scratch")
    table_ids = itertools.count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        with shuffles_released(spark):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        files.remove(spark, scratch_dir)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends instead of at garbage collection, unless already configured."""
    was_unset = spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
