"""Skew-aware lookup joins and group aggregates for enriching fact tables."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.expressions import in_list

# A key is hot if it would fill a shuffle partition by itself, assuming at least this many partitions.
MIN_PARTITIONS = 200
SAMPLE_FRACTION = 0.02
MIN_SAMPLED_ROWS = 5

# Salts can hash to the same partition; using several per partition evens out the load.
SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """Hot values of `columns`. `shares` maps each value's hash to its fraction of all rows."""

    columns: tuple[str, ...]
    shares: Mapping[int, float]

    def __bool__(self) -> bool:
        return bool(self.shares)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`: measured for file scans, typically too high for joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `table` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the values of `keys` with too many rows for one task. The result is empty if `df` can be broadcast.

    Null counts as a key. Runs eagerly on a sample of the key columns and collects at most one
    key per partition. Callers use the result only for partitioning, so it never affects their output.
    """
    if fits_broadcast(df):
        return HotKeys(tuple(keys), {})
    return find_hot_keys_from_counts(df.sample(SAMPLE_FRACTION, seed=0), keys, F.lit(1))


def find_hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], row_count: Column
) -> HotKeys:
    """Find hot keys in pre-aggregated data, where each row of `counts_df` represents `row_count` source rows."""
    num_partitions = max(_get_shuffle_partitions(counts_df), MIN_PARTITIONS)
    by_hash = counts_df.select(
        F.xxhash64(*keys).alias("key"), row_count.alias("count")
    ).rollup("key")
    # The rollup's grand total has a null hash and the largest count, so it is always collected.
    top_counts = dict(
        by_hash.agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"))
        .take(num_partitions + 1)
    )
    num_rows = top_counts.pop(None, 0)
    threshold = max(num_rows / num_partitions, MIN_SAMPLED_ROWS)
    return HotKeys(
        tuple(keys),
        {
            key_hash: n / num_rows
            for key_hash, n in top_counts.items()
            if n >= threshold
        },
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key; `how` is inner, left, left_semi or left_anti.

    Broadcasts `lookup_df` if it is within the broadcast threshold. Otherwise both sides are shuffled,
    and each hot key is salted in proportion to its row count. If `df` is expensive to compute,
    pass the hot keys of its source as `hot`, for all or a subset of the join keys.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    return _salted_join(
        df, lookup_df, keys, how, find_hot_keys(df, keys) if hot is None else hot
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add per-key `aggregates` to each row, dropping rows with a null key.

    A window needs only one shuffle, but sends each key to a single task. If any key is hot, this uses
    a groupBy, which combines map-side, and joins the result back. See `lookup_join` for `hot`.
    """
    df = df.filter(" AND ".join(f"{column} IS NOT NULL" for column in keys))
    hot = find_hot_keys(df, keys) if hot is None else hot
    if hot:
        aggregated = df.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        return _salted_join(df, aggregated, list(keys), "inner", hot)
    return df.withColumns(
        {
            name: expr.over(Window.partitionBy(*keys))
            for name, expr in aggregates.items()
        }
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, hot: HotKeys
) -> DataFrame:
    if not hot:
        return df.join(lookup_df, keys, how)
    total_salts = SALTS_PER_PARTITION * _get_shuffle_partitions(df)
    hash_expr = f"xxhash64({', '.join(hot.columns)})"
    salts_by_hash = ", ".join(
        f"{key_hash}L, {math.ceil(share * total_salts)}"
        for key_hash, share in hot.shares.items()
    )
    num_salts = (
        f"IF({in_list(hash_expr, *hot.shares)}, map({salts_by_hash})[{hash_expr}], 1)"
    )
    # Salt by input partition ID. A row hash would keep duplicates in the same partition,
    # and a random salt could send a row to a different partition when its task is retried.
    salted = df.selectExpr("*", f"spark_partition_id() % {num_salts} AS _salt")
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
