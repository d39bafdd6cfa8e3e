"""Exact piecewise-constant segmentation of time series using PELT (Killick, Fearnhead and Eckley, 2012).

Each series is collected into an array and searched with Spark SQL's `aggregate`, using exact decimals. The
accumulator holds the unpruned candidates: possible starts of the last segment, each with the optimal
segmentation up to that point.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.expressions import let, literal

LEVEL_TYPE = "decimal(28,6)"

_COST_TYPE = "decimal(36,6)"
_CANDIDATE_TYPE = (
    f"struct<start: int, cost: {_COST_TYPE}, borders: array<int>, expires: int>"
)


def segment_by_level(
    points: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    penalty: int | Decimal,
    min_length: int,
) -> DataFrame:
    """Return one row per segment of each `key`'s series: `first` and `last` time, `length`, `level` and `change`.

    Minimizes the sum of absolute deviations from each segment's median (its level) plus a cost per
    breakpoint. That cost is `penalty` times the median absolute difference between consecutive values, so
    noisy series need more evidence. All medians are lower medians. Segments have at least `min_length` points,
    unless the whole series is shorter. Ties are broken by fewest breakpoints, then by the earliest differing one.
    Values are rounded to six decimal places and must not be null; times must be unique within a series.
    """
    if penalty < 0 or min_length < 1:
        raise ValueError(
            "the penalty may not be negative, and min_length must be positive"
        )
    abs_diffs = "array_compact(transform(amounts, (amount, at) -> abs(amount - get(amounts, at - 1))))"
    series = (
        points.groupBy(*key)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({time_col} AS time, CAST({value_col} AS {LEVEL_TYPE}) AS amount))) AS points"
            )
        )
        .selectExpr(*key, "points.time AS times", "points.amount AS amounts")
        .selectExpr(
            "*",
            f"coalesce({literal(penalty)} * {_lower_median(abs_diffs)}, 0) AS price",
            f"least({min_length}, size(amounts)) AS shortest",
        )
    )
    segment = f"""struct(times[start] AS first, times[stop - 1] AS last, stop - start AS length,
        {_lower_median("slice(amounts, start + 1, stop - start)")} AS level)"""
    starts = "slice(borders, 1, size(borders) - 1)"
    stops = "slice(borders, 2, size(borders))"
    segments = let(
        "borders",
        _optimal_breakpoints(),
        f"zip_with({starts}, {stops}, (start, stop) -> {segment})",
    )
    with_change = "transform(segments, (segment, at) -> struct(segment, segment.level - get(segments, at - 1).level))"
    exploded = series.selectExpr(
        *key,
        f"inline_outer({let('segments', segments, with_change)}) AS (segment, change)",
    )
    return exploded.select(*key, "segment.*", "change")


def _optimal_breakpoints() -> str:
    """Build a SQL expression for the optimal segment start positions, followed by the series length."""
    # The sum of absolute deviations from the median equals the sum of the upper half minus that of the lower half.
    segment_cost = f"""aggregate(
        transform(sort_array(slice(amounts, way.start + 1, stop - way.start)),
            (amount, at) -> tinyint(sign(2 * at + 1 - (stop - way.start))) * amount),
        CAST(0 AS {_COST_TYPE}), (so_far, signed) -> CAST(so_far + signed AS {_COST_TYPE}))"""
    scored_candidates = f"""transform(candidates, way -> struct(
        IF(stop - way.start >= shortest, way.cost + {segment_cost}, NULL) AS cost,
        size(way.borders) AS cuts, way.borders AS borders, way AS way))"""

    # Prune candidates that cost more than the best one plus the breakpoint penalty. This is only safe
    # once a segment starting here has reached the minimum length, so they expire at that point.
    expiry = "coalesce(offer.way.expires, IF(offer.cost > best.cost + price, stop + shortest, NULL))"
    updated_candidate = f"CAST(struct(offer.way.start, offer.way.cost, offer.way.borders, {expiry}) AS {_CANDIDATE_TYPE})"
    active_candidates = f"filter(transform(offers, offer -> {updated_candidate}), way -> NOT way.expires <=> stop + 1)"
    new_candidate = f"CAST(struct(stop, best.cost + price, array_append(best.borders, stop), NULL) AS {_CANDIDATE_TYPE})"
    best = "array_min(filter(offers, offer -> offer.cost IS NOT NULL))"
    step = let(
        "offers",
        scored_candidates,
        let("best", best, f"array_append({active_candidates}, {new_candidate})"),
    )

    initial_state = f"array(CAST(struct(0, 0, array(0), NULL) AS {_CANDIDATE_TYPE}))"
    final_candidate = f"element_at(aggregate(sequence(shortest, size(amounts)), {initial_state}, (candidates, stop) -> {step}), -1)"
    return f"{final_candidate}.borders"


def _lower_median(array_expr: str) -> str:
    return let(
        "sorted",
        f"sort_array({array_expr})",
        "get(sorted, int((size(sorted) - 1) div 2))",
    )
