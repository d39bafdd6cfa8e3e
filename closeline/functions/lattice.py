"""Find the slices of a table that contribute most to a measure, across all drill-down paths.

A cube cell fixes some dimensions and rolls up the rest. A plan is a set of cells that one drill-down can
produce. The best plan of each size for a cell is either the cell itself or a knapsack combination of its
children's best plans under one split. Plans are therefore computed bottom-up, one cube level at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline.chart import ALL
from closeline.functions.expressions import let, literal, in_list
from closeline.functions.money import total
from closeline.workspace import materialize

OTHER = "Other"

# Plans are compared field by field. A cell is an array of dimension values, with null for a rolled-up dimension.
_PLAN_TYPE = (
    "struct<gain: decimal(28,2), squares: decimal(38,4), cells: array<array<string>>>"
)


def find_largest_slices(
    df: DataFrame,
    dims: Sequence[str],
    measure: str,
    limit: int,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return up to `limit` disjoint slices of `df` that maximize the sum of their absolute `measure` totals.

    A drill-down can split any slice on all values of one of `dims`, which must be non-null string columns;
    different slices can use different dimensions. Ties are broken by fewer slices, then the larger sum of squares,
    then slice values. Each output row has the dimension values common to its input rows ('ALL' where they differ),
    its `leaf_count`, and the totals of `measure` and `also`. The result is empty if `measure` is 0 in every row.
    """
    return _select_cells(df, dims, measure, limit, also).drop("cell")


def with_slice_rank(
    df: DataFrame, dims: Sequence[str], measure: str, limit: int
) -> DataFrame:
    """Add the `slice_rank` of each row's slice (see `find_largest_slices`) and replace `dims` with its labels.

    Rank 1 has the largest absolute total, with ties broken by label. Rows outside all slices rank last and are
    labeled 'Other'. `df` may have a finer grain than `dims`; it is scanned twice and should be file-backed.
    """

    def build_slice_struct(rank: int, labels: Sequence[str]) -> Column:
        return F.struct(
            *[
                F.lit(value).alias(name)
                for name, value in zip(["slice_rank", *dims], [rank, *labels])
            ]
        )

    def is_in_cell(cell: Sequence[str | None]) -> Column:
        predicates = [
            in_list(column, value)
            for column, value in zip(dims, cell)
            if value is not None
        ]
        return F.expr(" AND ".join(["true", *predicates]))

    slices = (
        _select_cells(df, dims, measure, limit)
        .orderBy(F.abs(measure).desc(), *dims)
        .select("cell", *dims)
        .take(limit)
    )
    cases = [
        F.when(is_in_cell(cell), build_slice_struct(rank, labels))
        for rank, (cell, *labels) in enumerate(slices, start=1)
    ]
    matched_slice = F.coalesce(
        *cases, build_slice_struct(len(slices) + 1, [OTHER] * len(dims))
    )
    return df.withColumn("_slice", matched_slice).select(
        "_slice.*", *df.drop(*dims).columns
    )


def _select_cells(
    df: DataFrame,
    dims: Sequence[str],
    measure: str,
    limit: int,
    also: Sequence[str] = (),
) -> DataFrame:
    if limit < 1:
        raise ValueError("count must be positive")
    cells = materialize(_build_cube(df, dims, [*also, measure]))
    unsplit = cells.filter(f"{measure} <> 0").selectExpr(
        "depth",
        "cell",
        f"CAST(struct(abs({measure}), {measure} * {measure}, array(cell)) AS {_PLAN_TYPE}) AS plan",
    )
    plans = unsplit.filter(f"depth = {len(dims)}").drop("depth")
    for depth in reversed(range(len(dims))):
        candidates = _build_split_plans(plans, limit).unionByName(
            unsplit.filter(f"depth = {depth}").drop("depth")
        )
        plans = (
            candidates.groupBy("cell", F.size("plan.cells"))
            .agg(F.max("plan").alias("plan"))
            .select("cell", "plan")
        )
    selected = (
        plans.orderBy(F.desc("plan.gain"), F.size("plan.cells"))
        .limit(1)
        .selectExpr("explode(plan.cells) AS cell")
    )
    return cells.join(F.broadcast(selected), "cell").drop("depth")


def _build_cube(
    df: DataFrame, dims: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    cube_cols = {f"fixed_{column}": F.col(column) for column in dims}
    labels = [
        F.expr(f"IF(min({name}) = max({name}), min({name}), {literal(ALL)}) AS {name}")
        for name in dims
    ]
    return (
        df.withColumns(cube_cols)
        .cube(*cube_cols)
        .agg(
            *labels,
            F.count("*").alias("leaf_count"),
            *[total(measure).alias(measure) for measure in measures],
        )
        .selectExpr(
            "*",
            f"array({', '.join(cube_cols)}) AS cell",
            "size(array_compact(cell)) AS depth",
        )
        .drop(*cube_cols)
    )


def _build_split_plans(plans: DataFrame, limit: int) -> DataFrame:
    """Return the best plan per size and split dimension for each parent of the cells in `plans`."""
    child_plans = (
        plans.selectExpr(
            "cell AS part", "plan", "posexplode(cell) AS (split_by, value)"
        )
        .filter("value IS NOT NULL")
        .selectExpr(
            "*",
            "transform(part, (fixed, at) -> IF(at = split_by, NULL, fixed)) AS cell",
        )
    )
    # A plan uses at most `limit` children, so a child plan outside the top `limit` of its size can always be swapped
    # for an unused one. Pruning these bounds the list collected per split, regardless of the dimension's cardinality.
    rank_window = Window.partitionBy("cell", "split_by", F.size("plan.cells")).orderBy(
        F.desc("plan")
    )
    splits = (
        child_plans.withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {limit}")
        .groupBy("cell", "split_by")
        .agg(F.expr("sort_array(collect_list(struct(value, plan))) AS options"))
    )

    # `best[n]` is the best plan with exactly n cells among the children processed so far, or null.
    merged = f"CAST(struct(rest.gain + own.gain, rest.squares + own.squares, rest.cells || own.cells) AS {_PLAN_TYPE})"
    extended = let(
        "rest", "get(best, n - size(own.cells))", f"IF(rest IS NULL, NULL, {merged})"
    )
    next_state = let(
        "offers",
        "filter(options, option -> option.value = part).plan",
        f"transform(best, (without, n) -> greatest(without, array_max(transform(offers, own -> {extended}))))",
    )
    initial_state = f"transform(sequence(0, {limit}), n -> IF(n = 0, CAST(struct(0, 0, array()) AS {_PLAN_TYPE}), NULL))"
    best_plans = f"aggregate(array_distinct(options.value), {initial_state}, (best, part) -> {next_state})"
    return splits.selectExpr("cell", f"explode_outer({best_plans}) AS plan").filter(
        "size(plan.cells) > 0"
    )
