"""Track customer-months in Spark's state store and emit a changelog of retractions and insertions.

Spark's streaming aggregations cannot retract rows, so restatements need a custom stateful operator.
Python is called once per state key, so each key covers one month for a block of customers that share
an ID prefix: at most 1,000 customers if the suffix is numeric. A batch reads and writes only the blocks
it has rows for, and block size stays bounded regardless of customer count or how long the stream runs.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from closeline.functions.money import MONEY_TYPE

ID_SUFFIX_BYTES = 3

# Each entry is an integer array: the month in epoch days, the encoded customer ID suffix, the first and last load
# timestamps in microseconds, the ledger amount in cents, and the latest value of each loaded column in cents.
MONTH, ID_END, FIRST_LOADED, LAST_LOADED, POSTED, LOADED_COLUMNS = range(6)
MAX_TIMESTAMP = 2**63 - 1


def build_changelog(df: DataFrame, loaded_columns: Sequence[str]) -> DataFrame:
    """Emit the old row with `sign` -1 and the new row with `sign` 1 for each customer-month that a batch changes.

    `df` must have `customer_id`, `month_start`, `loaded_at`, the `loaded_columns` (the latest load wins)
    and `posted_usd` (summed). Output rows have `month_start`, these amounts with nulls replaced by 0,
    and `restated`, which is true if more than one distinct `loaded_at` has been seen.
    """

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Combine map-side to limit skew, so a hot customer shuffles a few entries per batch instead of all its rows."""
        for batch in batches:
            entries = batch["entry"].flatten().to_numpy().reshape(len(batch), -1)
            block_ids = batch["block"].dictionary_encode().indices.to_numpy()
            merged, row_indices = _merge_customer_entries(
                entries, block_ids, entries[:, MONTH]
            )
            entry_array = pa.FixedSizeListArray.from_arrays(
                merged.ravel(), merged.shape[1]
            ).cast(batch["entry"].type)
            yield pa.record_batch(
                [batch["block"].take(row_indices), entry_array], batch.schema.names
            )

    def update_state(
        _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_entries = state.get[0] if state.exists else []
        before = after = np.array(state_entries, np.int64).reshape(
            -1, LOADED_COLUMNS + len(loaded_columns)
        )
        for batch in batches:
            after, _ = _merge_customer_entries(np.vstack([*batch["entry"], after]))
        positions = np.searchsorted(after[:, ID_END], before[:, ID_END])
        is_unchanged = (after[positions] == before).all(axis=1)
        retractions = before[~is_unchanged]
        insertions = np.delete(after, positions[is_unchanged], axis=0)
        if len(insertions):
            state.update((after.tolist(),))
            yield pd.DataFrame(
                {
                    "sign": [-1] * len(retractions) + [1] * len(insertions),
                    "entry": [*retractions, *insertions],
                }
            )

    # Prepend a 1 so that the integer encoding preserves the length of the ID suffix.
    id_suffix = (
        f"bigint(conv('1' || right(hex(customer_id), {2 * ID_SUFFIX_BYTES}), 16, 10))"
    )
    loaded_micros = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', loaded_at)"
    cents = ", ".join(
        f"coalesce(bigint({column} * 100), 0)"
        for column in ("posted_usd", *loaded_columns)
    )
    entries = df.selectExpr(
        f"left(hex(customer_id), 2 * (octet_length(customer_id) - {ID_SUFFIX_BYTES})) AS block",
        f"""array(unix_date(month_start), {id_suffix},
            coalesce({loaded_micros}, {MAX_TIMESTAMP}), coalesce({loaded_micros}, -{MAX_TIMESTAMP}), {cents}) AS entry""",
    )
    changelog = (
        entries.mapInArrow(pre_aggregate, entries.schema)
        .withColumn("month", F.col("entry")[MONTH])
        .groupBy("block", "month")
        .applyInPandasWithState(
            update_state,
            "sign int, entry array<long>",
            "entries array<array<long>>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return _unpack_entries(changelog, loaded_columns)


def current(
    spark: SparkSession, checkpoint: str, loaded_columns: Sequence[str]
) -> DataFrame:
    """Read the latest state of every customer-month from the checkpoint of a `build_changelog` stream."""
    state = spark.read.format("statestore").load(checkpoint)
    entries = state.select(
        "key.block", F.explode("value.groupState.entries").alias("entry")
    )
    customer_id = (
        f"string(unhex(block || substr(hex(entry[{ID_END}]), 2))) AS customer_id"
    )
    return _unpack_entries(entries.selectExpr(customer_id, "entry"), loaded_columns)


def _merge_customer_entries(
    entries: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one merged entry per customer and group, sorted by ID suffix, and the row index of its latest version."""
    keys = np.array([*group_keys, entries[:, ID_END]])
    order = np.lexsort([entries[:, LAST_LOADED], *keys])
    group_ends = np.flatnonzero(np.append(np.diff(keys[:, order]).any(axis=0), True))
    group_starts = np.append(0, group_ends[:-1] + 1)
    merged = entries[order[group_ends]]
    merged[:, FIRST_LOADED] = np.minimum.reduceat(
        entries[order, FIRST_LOADED], group_starts
    )
    merged[:, POSTED] = np.add.reduceat(entries[order, POSTED], group_starts)
    return merged, order[group_ends]


def _unpack_entries(entries: DataFrame, loaded_columns: Sequence[str]) -> DataFrame:
    amount_columns = [
        (POSTED, "posted_usd"),
        *enumerate(loaded_columns, LOADED_COLUMNS),
    ]
    return entries.selectExpr(
        "* EXCEPT (entry)",
        f"date_from_unix_date(int(entry[{MONTH}])) AS month_start",
        f"entry[{FIRST_LOADED}] < entry[{LAST_LOADED}] AS restated",
        *[
            f"CAST(entry[{position}] * 0.01 AS {MONEY_TYPE}) AS {column}"
            for position, column in amount_columns
        ],
    )
