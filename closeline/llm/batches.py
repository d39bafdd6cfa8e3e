"""Running numpy code on Arrow batches whose size is bounded in bytes, however long the texts are."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closeline.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    find_run_starts,
)

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 8 << 20

# A kernel needs some tens of bytes of working memory per byte of text.
SLICE_BYTES = 1 << 20

ROWS_PER_BATCH = 1000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have the session send Python at most `TRANSFER_BYTES` at a time, unless it has a limit of its own."""
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, str(MAX_BATCH_BYTES))


def iter_slices(column: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Row ranges of about `budget` bytes of a text column, or as many elements of a list column."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    lengths = pc.list_value_length(column) if is_list else pc.binary_length(column)
    return iter_bounded_slices(
        lengths_to_offsets(lengths.fill_null(0).to_numpy()), budget
    )


def make_arrow_udf(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    returns: str,
    budget: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """`kernel` as a column function. It is called on `slices` of its first argument."""
    limit_arrow_batch_size(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        parts = [
            kernel(*(column[rows] for column in columns))
            for rows in iter_slices(columns[0], budget)
        ]
        return pa.concat_arrays(parts)

    # Query plans show a function by its name.
    apply.__name__ = getattr(kernel, "func", kernel).__name__
    return F.arrow_udf(apply, returns)


def map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    returns: str,
    budget: int = SLICE_BYTES,
) -> DataFrame:
    """The columns that `kernel` makes, with any number of rows, from `slices` of the `text` column's batches."""
    limit_arrow_batch_size(rows.sparkSession)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch["text"], budget):
                yield pa.record_batch(kernel(batch[part]))

    return rows.mapInArrow(apply, returns)


def map_sorted_groups(
    rows: DataFrame,
    key: Sequence[str],
    step: Callable[[Iterator[dict]], Iterator[dict]],
    returns: str,
) -> DataFrame:
    """Stream each run of rows with one `key` through `step`, and put the key before what it yields.

    No run is ever held whole.
    """
    schema = StructType(
        [*rows.select(*key).schema.toNullable(), *StructType.fromDDL(returns)]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        given = (row for batch in batches for row in batch.to_pylist())
        for shared, run in groupby(
            given, lambda row: {name: row[name] for name in key}
        ):
            for row in step(run):
                made.append({**shared, **row})
                size += sum(
                    len(value)
                    for value in row.values()
                    if isinstance(value, (str, bytes))
                )
                if len(made) >= ROWS_PER_BATCH or size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(made, arrow_schema)
                    made, size = [], 0
        yield pa.RecordBatch.from_pylist(made, arrow_schema)

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(apply, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by `key`, in batches of at most `max_rows` or one key. No key is split."""
    unfinished = []
    for batch in batches:
        batch = pa.concat_batches([*unfinished, batch])
        starts = find_run_starts(batch[key].to_numpy())
        for groups in iter_bounded_slices(starts, max_rows):
            yield batch[starts[groups.start] : starts[groups.stop]]
        unfinished = [batch[start:] for start in starts[-1:]]
    yield from unfinished


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of a list column and their offsets; a null list is empty."""
    return column.flatten(), lengths_to_offsets(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
