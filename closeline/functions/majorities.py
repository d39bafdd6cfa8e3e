"""Find rows that differ from the mode of their group, for many groupings in one pass.

Each row's `lot` number selects the rules that apply to it. A task processes one block of a single lot at a time,
dictionary-encodes each column once, and evaluates all rules on the encoded values.
"""

import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 100_000
ROWS_PER_TASK = 1_000_000

# Indexed by lot, then by rule ID: (grouping columns, column whose mode is computed).
VoteSpecs = Sequence[Mapping[int, tuple[tuple[str, ...], str]]]


def gathered(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition into sorted partitions of bounded size, so rows with the same `lot` and `key` share a block."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(row_count // BLOCK_ROWS + 1, parallelism), row_count // ROWS_PER_TASK
    )
    # One packed integer sorts much faster than two columns. Collisions are harmless: the keys just share a block.
    keyed = rows.withColumn(
        "key", F.expr("shiftleft(bigint(lot), 40) + shiftrightunsigned(key, 24)")
    )
    return keyed.repartition(num_partitions, "key").sortWithinPartitions("key")


def count_minority_rows(
    rows: DataFrame, vote_specs: VoteSpecs, max_minority_ratio: float = 1
) -> DataFrame:
    """Count the rows that differ from their group's mode within a block, as `outvoted` per task and `rule`.

    Totals are exact if `gathered` co-located the rows by a subset of every grouping, and lower bounds otherwise.
    A task skips a rule while its minority rows exceed `max_minority_ratio` of the lot's rows seen so far.
    """

    def count_in_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows_seen, counts = Counter(), Counter()
        for block in _iter_blocks(batches):
            rows_seen[block.lot] += block.size
            for rule_id, (group_cols, column) in vote_specs[block.lot].items():
                if counts[rule_id] <= max_minority_ratio * rows_seen[block.lot]:
                    _, mode_counts = _mode_by_group(
                        block.codes(group_cols), block.codes((column,))
                    )
                    counts[rule_id] += block.size - int(mode_counts.sum())
        if counts:
            yield pa.record_batch(
                {
                    "rule": pa.array(list(counts), pa.int32()),
                    "outvoted": list(counts.values()),
                }
            )

    return rows.mapInArrow(count_in_partition, "rule int, outvoted bigint")


def find_minority_rows(rows: DataFrame, vote_specs: VoteSpecs) -> DataFrame:
    """Return the `row_key` of each row that differs from its group's mode, with the found and expected values.

    `rows` must be partitioned by `gathered`. Ties for the mode resolve to the smallest string, nulls first.
    """

    def find_in_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            for rule_id, (group_cols, column) in vote_specs[block.lot].items():
                group_codes, (value_codes, dictionary) = block.codes(
                    group_cols
                ), block.ranks(column)
                modes, mode_counts = _mode_by_group(group_codes, value_codes)
                minority_indices = np.flatnonzero(value_codes != modes[group_codes])
                yield pa.record_batch(
                    {
                        "rule": np.full(len(minority_indices), rule_id, np.int32),
                        "row_key": block.rows["row_key"].take(minority_indices),
                        "found_value": dictionary.take(value_codes[minority_indices]),
                        "expected": dictionary.take(
                            modes[group_codes[minority_indices]]
                        ),
                        "supporting_rows": mode_counts[group_codes[minority_indices]],
                    }
                )

    schema_ddl = "rule int, row_key string, found_value string, expected string, supporting_rows bigint"
    return rows.mapInArrow(find_in_partition, schema_ddl)


class _Block:
    def __init__(self, batches: Sequence[pa.RecordBatch]):
        self.rows = pa.concat_batches(batches)
        self.lot, self.size = self.rows["lot"][0].as_py(), len(self.rows)
        self._codes = {}

    def codes(self, columns: tuple[str, ...]) -> np.ndarray:
        """Dictionary-encode `columns` into one dense integer code per row, treating null as a value."""
        if columns not in self._codes:
            values = self.rows[columns[0]]
            if len(columns) > 1:
                values = pa.array(
                    self.codes(columns[:-1]) << 32 | self.codes(columns[-1:])
                )
            self._codes[columns] = (
                values.dictionary_encode("encode").indices.to_numpy().astype(np.int64)
            )
        return self._codes[columns]

    def ranks(self, column: str) -> tuple[np.ndarray, pa.Array]:
        """Return each row's zero-based dense rank in `column`, and the sorted distinct values."""
        encoded = self.rows[column].dictionary_encode("encode")
        sort_indices = pc.array_sort_indices(
            encoded.dictionary, null_placement="at_start"
        )
        return np.argsort(sort_indices.to_numpy())[
            encoded.indices.to_numpy()
        ], encoded.dictionary.take(sort_indices)


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
    """Yield single-lot blocks of about `BLOCK_ROWS` rows, never splitting a run of equal `key` values, if present."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        lot_starts = _find_run_starts(batch["lot"].to_numpy())
        for start, end in zip(lot_starts, [*lot_starts[1:], len(batch)]):
            chunk = batch[start:end]
            if buffer and chunk["lot"][0] != buffer[0]["lot"][0]:
                split_points = [0]
            elif buffered_rows >= BLOCK_ROWS:
                split_points = (
                    _find_run_starts(chunk["key"].to_numpy())[1:2]
                    if "key" in chunk.schema.names
                    else [0]
                )
            else:
                split_points = []
            for split_point in split_points:
                yield _Block([*buffer, chunk[:split_point]])
                buffer = []
                buffered_rows = 0
                chunk = chunk[split_point:]
            buffer.append(chunk)
            buffered_rows += len(chunk)
    if buffer:
        yield _Block(buffer)


def _mode_by_group(
    group_codes: np.ndarray, value_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's mode and its frequency. Ties resolve to the smallest value."""
    pairs, counts = np.unique(group_codes << 32 | value_codes, return_counts=True)
    group_starts = _find_run_starts(pairs >> 32)
    mode_counts = np.maximum.reduceat(counts, group_starts)
    mode_indices = np.flatnonzero(counts == mode_counts[pairs >> 32])
    return (
        pairs[mode_indices[np.searchsorted(mode_indices, group_starts)]] & 0xFFFFFFFF,
        mode_counts,
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))
