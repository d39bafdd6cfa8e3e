"""Helpers for starting streaming queries, writing batches exactly once, and replaying stored tables as streams."""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from closeline.functions.joins import estimate_size_bytes, find_hot_keys
from closeline.sources.books import read_table, resolve_table_path
from closeline.sources.schema import LEDGER, Table
from closeline.sources.stored import StoredTable
from closeline.workspace import compute_rows_per_file

MAX_BATCH_BYTES = 32 << 30
SOURCE_BYTES_PER_STATE_PARTITION = 1 << 30
REPLAY_BATCHES = 3
BATCHES_PER_COMPACTION = 100

# Entry IDs never expire from state, so keep state on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


def read_feed(
    spark: SparkSession, folder: str, table: Table, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream with the table's declared schema.

    Each batch reads files totaling at most `batch_bytes`, or a single file that exceeds the limit.
    """
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(folder).select(*table.columns)


def replay_table(
    spark: SparkSession,
    source: str,
    table: Table,
    output: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of about `batches` batches, or more if needed to respect `MAX_BATCH_BYTES`.

    Batches consist of whole files, so a table with enough files is read in place. Otherwise it is
    first copied into smaller files under `output`. The copy is reused when the job is resumed.
    """
    folder = resolve_table_path(spark, source, table)
    df = read_table(spark, folder, table)
    if len(df._jdf.inputFiles()) < max(batches, 2):
        replay_copy = StoredTable(spark, f"{output}/replayed/{table.name}")
        if not replay_copy.current():
            rows_per_file = compute_rows_per_file(
                spark, math.ceil(df.count() / batches)
            )
            StoredTable(
                spark,
                replay_copy.path,
                options={"maxRecordsPerFile": str(rows_per_file)},
            ).replace(df)
        (folder,) = replay_copy.locations()
    batch_bytes = _estimate_table_bytes(spark, folder, table) // batches + 1
    stream = read_feed(spark, folder, table, min(batch_bytes, MAX_BATCH_BYTES))
    return (
        deduplicate_before_shuffle(stream)
        if table is LEDGER and find_hot_keys(df, table.key)
        else stream
    )


def deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Deduplicate a ledger stream by `entry_id`, no matter how late the duplicates arrive."""
    return postings.dropDuplicates(["entry_id"])


def deduplicate_before_shuffle(postings: DataFrame) -> DataFrame:
    """Deduplicate a ledger stream map-side to prevent skew from a heavily duplicated entry.

    A streaming `dropDuplicates` does not combine rows before the shuffle, so this drops duplicates within
    each Arrow batch. It is stateless, so it can be added or removed at any restart.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["entry_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return postings.mapInArrow(deduplicate_batches, postings.schema)


def estimate_state_partitions(spark: SparkSession, source: str, *tables: Table) -> int:
    """Estimate the number of state partitions needed to stream these tables, with at least one per core."""
    total_bytes = sum(
        _estimate_table_bytes(spark, resolve_table_path(spark, source, table), table)
        for table in tables
    )
    return max(
        math.ceil(total_bytes / SOURCE_BYTES_PER_STATE_PARTITION),
        spark.sparkContext.defaultParallelism,
    )


def get_checkpoint_path(output: str) -> str:
    return f"{output}/checkpoint"


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    state_partitions: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint next to its output tables. Always keep or delete them together.

    `state_partitions` cannot change after the first start, so size it for the feed's eventual
    volume. It defaults to the session's `spark.sql.shuffle.partitions`.
    """
    overrides = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with _apply_stream_conf(spark, overrides):
        return (
            writer.option("checkpointLocation", get_checkpoint_path(output))
            .trigger(**trigger)
            .start()
        )


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    state_partitions: int | None = None,
) -> None:
    """Process everything that has arrived since the last run, then stop."""
    start(spark, writer, output, state_partitions, availableNow=True).awaitTermination()


def is_new_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether `table` has yet to commit this batch. On restart, Spark may rerun the last batch with the same ID."""
    last_batch_id = table.progress(default=-1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is at batch {last_batch_id} but its stream at {batch_id}: the checkpoint was lost"
        )
    return last_batch_id < batch_id


def compact(table: StoredTable) -> None:
    """Compact an append-only table once it has more than `BATCHES_PER_COMPACTION` data folders."""
    if len(table.locations()) > BATCHES_PER_COMPACTION:
        table.replace(table.read(), table.progress())


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for multiple writes. It is always fully evaluated, which Spark requires to commit state."""
    batch.persist().count()
    try:
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _apply_stream_conf(
    spark: SparkSession, chosen: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set the `chosen` overrides and any unset `STATE_STORE_CONF` keys for a starting query to inherit."""
    with _stream_start_lock:
        original_conf = {
            key: spark.conf.get(key, None) for key in {**STATE_STORE_CONF, **chosen}
        }
        for key, value in original_conf.items():
            spark.conf.set(key, chosen.get(key) or value or STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key)
                if value is not None:
                    spark.conf.set(key, value)


def _estimate_table_bytes(spark: SparkSession, folder: str, table: Table) -> int:
    return estimate_size_bytes(spark.read.schema(table.ddl).parquet(folder))
