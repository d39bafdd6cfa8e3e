"""Ranks, running totals and lag/lead over a whole table or a hot key, without a single-partition window.

Rows are range-partitioned, each range (`_band`) is numbered or summed independently, and an offset
from the preceding ranges is added. Only the summary, with one row per range, passes through a single
task and is broadcast. The ranges are materialized first, because their boundaries come from
a sample and could change if the partitioning were recomputed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.joins import find_hot_keys
from closeline.workspace import materialize

_PRECEDING_RANGES_WINDOW = (
    "OVER (ORDER BY _band ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def partition_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition, sort and materialize `df`, adding the partition ID `_band` and the row ID `_position`.

    Both increase with `order`; positions are not consecutive.
    """
    position_cols = {
        "_band": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(position_cols)
    )


def with_rank(
    df: DataFrame, order: Sequence[Column | str], rank_col: str, total_of: str = "1"
) -> DataFrame:
    """Add a 1-based global row number as `rank_col`; `order` must have no ties.

    Also adds `grand_total`, the sum of the expression `total_of` over all rows.
    """
    partitioned = partition_by_range(df, order)
    offsets = (
        partitioned.groupBy("_band")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(_position) AS first"),
            F.expr(f"sum({total_of}) AS amount"),
        )
        .selectExpr(
            "_band",
            f"coalesce(sum(size) {_PRECEDING_RANGES_WINDOW}, 0) - first + 1 AS _offset",
            "sum(amount) OVER () AS grand_total",
        )
    )
    ranked = partitioned.join(F.broadcast(offsets), "_band").withColumn(
        rank_col, F.expr("_position + _offset")
    )
    return ranked.drop("_band", "_position", "_offset")


def with_running_total(
    df: DataFrame, order: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add the `running_total` of `amount_col` up to and including each row, and its `grand_total`."""
    partitioned = partition_by_range(df, order)
    offsets = (
        partitioned.groupBy("_band")
        .agg(F.sum(amount_col).alias("amount"))
        .selectExpr(
            "_band",
            f"coalesce(sum(amount) {_PRECEDING_RANGES_WINDOW}, 0) AS _offset",
            "sum(amount) OVER () AS grand_total",
        )
    )
    window = (
        Window.partitionBy("_band")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(offsets), "_band")
        .withColumn("running_total", F.sum(amount_col).over(window) + F.col("_offset"))
        .drop("_band", "_position", "_offset")
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Add running sums per key, including the current row. `sums` maps output column names to SQL expressions.

    Keys and amounts must be non-null, and `order` must have no ties. Uses a plain window unless a key is hot.
    In that case each range is summed independently, and a key that continues from an earlier range gets an offset.
    """

    def build_running_sums(*partition_by: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            name: F.sum(F.expr(amount)).over(window) for name, amount in sums.items()
        }

    if not find_hot_keys(df, keys):
        return df.withColumns(build_running_sums(*keys))

    partitioned = partition_by_range(df, [*keys, *order])
    segment_keys = ["_band", *keys]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*segment_keys)
        .agg(*[F.sum(F.expr(amount)).alias(name) for name, amount in sums.items()])
        .select(
            *segment_keys,
            *[F.sum(name).over(preceding_window).alias(f"_{name}") for name in sums],
        )
        .dropna()
    )
    return (
        partitioned.withColumns(build_running_sums(*segment_keys))
        .join(F.broadcast(offsets), segment_keys, "left")
        .selectExpr(
            *df.columns, *[f"{name} + coalesce(_{name}, 0) AS {name}" for name in sums]
        )
    )


def with_neighbors(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate `df` and add the row `number`, previous row (`before`) and next row (`after`) within each key.

    Keys must be non-null, and rows that tie in `order` must be duplicates. Uses a plain window unless
    a key is hot. In that case each range is processed independently, and keys that span a range boundary
    (at most two per range) get their offset and neighboring rows from the other ranges.
    """
    row_struct = F.struct(*df.columns)

    def build_neighbor_cols(*partition_by: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(order)
        return {
            "number": F.row_number().over(window),
            "before": F.lag(row_struct).over(window),
            "after": F.lead(row_struct).over(window),
        }

    if not find_hot_keys(df, keys):
        return df.distinct().withColumns(build_neighbor_cols(*keys))

    partitioned = partition_by_range(df.distinct(), [*keys, order])
    segment_keys = ["_band", *keys]
    segment_window = Window.partitionBy(*keys).orderBy("_band")
    boundary_segments = (
        partitioned.groupBy(*segment_keys)
        .agg(
            F.count("*").alias("size"),
            F.min_by(row_struct, order).alias("first"),
            F.max_by(row_struct, order).alias("last"),
        )
        .select(
            *segment_keys,
            (F.sum("size").over(segment_window) - F.col("size"))
            .cast("int")
            .alias("_offset"),
            F.lag("last").over(segment_window).alias("_before"),
            F.lead("first").over(segment_window).alias("_after"),
        )
        .filter("_before IS NOT NULL OR _after IS NOT NULL")
    )
    return (
        partitioned.withColumns(build_neighbor_cols(*segment_keys))
        .join(F.broadcast(boundary_segments), segment_keys, "left")
        .selectExpr(
            *df.columns,
            "number + coalesce(_offset, 0) AS number",
            "coalesce(before, _before) AS before",
            "coalesce(after, _after) AS after",
        )
    )
