"""As-of (point-in-time) joins that avoid joining each row to every version of its key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.frames import union_by_name
from closeline.functions.joins import HotKeys, find_hot_keys
from closeline.functions.ordering import partition_by_range

# On equal timestamps, versions sort before the rows that look them up.
_TIMELINE_ORDER = ("_time", "_is_row", "_version")


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add to each row the non-key columns of its key's latest version with `valid_from` <= `time_col`.

    Unmatched rows get nulls, and null keys or timestamps never match. Ties resolve to the greatest version struct.

    Both sides are unioned into one sorted timeline per key, and versions are forward-filled. Hot keys are
    range-partitioned by time, and each range is seeded with the version in effect at its start.
    See `joins.lookup_join` for `hot`.
    """
    version = F.struct(*versions.drop(*keys).columns).alias("_version")
    timeline = union_by_name(
        [
            df.withColumns({"_time": F.col(time_col), "_is_row": F.lit(True)}),
            versions.select(
                *keys,
                F.col(valid_from).alias("_time"),
                F.lit(False).alias("_is_row"),
                version
            ).dropna(),
        ]
    )
    hot = find_hot_keys(timeline, keys) if hot is None else hot
    is_hot = F.xxhash64(*hot.columns).isin(*hot.shares) if hot else F.lit(False)
    joined = timeline.filter(~is_hot).withColumn("_found", _last_version(*keys))
    if hot:
        joined = union_by_name(
            [joined, _forward_fill_by_range(timeline.filter(is_hot), keys)]
        )
    return joined.filter("_is_row").select(*df.columns, "_found.*")


def _last_version(*partition_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*_TIMELINE_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.last("_version", ignorenulls=True).over(window)


def _forward_fill_by_range(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Rows with the same timestamp can go in any order, so the source partition ID can split them across ranges.
    salted = timeline.withColumns(
        {"_key": F.struct(*keys), "_source": F.spark_partition_id()}
    )
    partitioned = partition_by_range(salted, [*keys, *_TIMELINE_ORDER, "_source"])
    segment_keys = ["_band", "_key"]
    preceding_window = (
        Window.partitionBy("_key")
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first key in a range can continue from an earlier range, so there is at most one row per range.
    initial_versions = (
        partitioned.groupBy(*segment_keys)
        .agg(
            F.expr("max_by(_version, _position) FILTER (WHERE NOT _is_row) AS closing")
        )
        .select(
            *segment_keys,
            F.last("closing", ignorenulls=True)
            .over(preceding_window)
            .alias("_inherited")
        )
        .filter("_inherited IS NOT NULL")
    )
    return (
        partitioned.withColumn("_found", _last_version(*segment_keys))
        .join(F.broadcast(initial_versions), segment_keys, "left")
        .withColumn("_found", F.coalesce("_found", "_inherited"))
    )
