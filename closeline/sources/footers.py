"""Detect Parquet files with missing columns by reading only their footers.

Spark fills a missing column with nulls, which would pass every control, and schema merging
only shows whether at least one file has the column.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from closeline import files

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
DRIVER_SCAN_MAX_FILES = 16


def find_files_missing_columns(
    spark: SparkSession, uris: Sequence[str], columns: Sequence[str]
) -> Iterator[tuple[str, list]]:
    """Yield the URI and missing columns of each file that lacks any of the lowercase `columns`.

    Partition columns in the path, such as `a=1`, count as present. For long file lists, the executors first
    filter out the files that have every column. The rest, including any that need Spark's file systems or
    credentials to open, are then checked lazily on the driver, one at a time.
    """
    for uri in (
        uris
        if len(uris) <= DRIVER_SCAN_MAX_FILES
        else _find_suspect_files(spark, uris, set(columns))
    ):
        file_columns = files.parquet_columns(spark, uri)
        if missing := [column for column in columns if column not in file_columns]:
            yield unquote(uri), missing


def _find_suspect_files(
    spark: SparkSession, uris: Sequence[str], columns: set[str]
) -> Iterator[str]:
    def has_all_columns(uri: str) -> bool:
        try:
            filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
            file_columns = pq.read_schema(path, filesystem=filesystem).names
        except (OSError, pa.ArrowException):
            return False
        return columns <= {
            name.lower() for name in [*file_columns, *re.findall(r"/(\w+)=", uri)]
        }

    def filter_suspect_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(
                    [not has_all_columns(uri) for uri in batch["uri"].to_pylist()],
                    pa.bool_(),
                )
            )

    uris_df = spark.createDataFrame([(uri,) for uri in uris], "uri string")
    return (
        row.uri
        for row in uris_df.mapInArrow(filter_suspect_files, uris_df.schema).collect()
    )
