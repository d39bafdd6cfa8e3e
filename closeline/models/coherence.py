"""Hierarchical forecast reconciliation by weighted least squares (Hyndman et al., 2016).

Aggregate series are less noisy, while leaf series retain detail lost in aggregation. Reconciliation finds the
leaf values whose sums best fit the base forecasts at all levels, adjusting the least certain forecasts most.
"""

import sys
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.chart import ALL
from closeline.functions.expressions import literal
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.money import ratio, round_to_cents, total
from closeline.models.forecasting import forecast_series
from closeline.operators import pnl
from closeline.periods import Close, add_months
from closeline.sources.books import CODE_COLUMNS, Books
from closeline.workspace import materialize

# Pickle the solver by value so that executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Floor each series' error at one dollar, even if it has a perfect historical fit.
MIN_ERROR = 1.0
RELATIVE_TOLERANCE = 1e-12
MAX_ITERATIONS_PER_UNKNOWN = 50

FORECAST_SCHEMA = """account_id string, department_id string, region_id string, month_start date, run string,
    actual_usd decimal(18,2), base_usd decimal(18,2), reconciled_usd decimal(18,2)"""

ACCURACY_SCHEMA = """level string, forecasts bigint, base_error_usd decimal(18,2), reconciled_error_usd decimal(18,2),
    error_ratio decimal(18,4)"""


def build_coherent_forecast(books: Books, close: Close) -> DataFrame:
    """Forecast the plan year for every combination of account, department and region, with 'ALL' marking totals.

    Amounts are signed by their effect on operating income, so costs are negative and the grand total is operating
    income. `base_usd` forecasts each series independently, using the same runs and model as `forecast_ledger`.
    `reconciled_usd` adds up to the cent along every dimension. Series that began this year are padded with leading zeros.
    """

    def negate_costs(df: DataFrame, *amount_columns: str) -> DataFrame:
        signed_columns = {
            column: F.expr(f"IF(NOT {pnl.IS_REVENUE}, -{column}, {column})")
            for column in amount_columns
        }
        return (
            df.join(books.accounts, "account_id", "left")
            .withColumns(signed_columns)
            .select(df.columns)
        )

    actuals = materialize(
        negate_costs(pnl.build_monthly_series(books, close), "amount_usd")
    )
    months_sql = f"sequence({literal(add_months(close.plan_year.first, -1))}, {literal(close.month)}, INTERVAL 1 MONTH)"
    month_spine = (
        actuals.select(*CODE_COLUMNS)
        .distinct()
        .withColumn("month_start", F.expr(f"explode({months_sql})"))
    )
    history = with_totals(
        union_by_name([actuals, month_spine]),
        CODE_COLUMNS,
        ["month_start"],
        "amount_usd",
    )
    # Restore each account's ledger sign before fitting so that the results match `forecast_ledger`.
    predictions = forecast_series(
        negate_costs(history, "amount_usd"), CODE_COLUMNS, close
    )
    base_forecast = negate_costs(
        predictions.withColumn("base_usd", round_to_cents("predicted_usd")),
        "actual_usd",
        "base_usd",
    )
    return conform_to_schema(
        reconcile(materialize(base_forecast), CODE_COLUMNS, ["month_start"]),
        FORECAST_SCHEMA,
    )


def compute_backtest_accuracy(forecast: DataFrame) -> DataFrame:
    """Sum the absolute backtest errors of `build_coherent_forecast` per level, before and after reconciliation."""
    dimension_names_sql = ", ".join(
        f"IF({column} = {literal(ALL)}, NULL, '{column.removesuffix('_id')}')"
        for column in CODE_COLUMNS
    )
    errors = (
        forecast.filter("actual_usd IS NOT NULL")
        .groupBy(
            F.expr(
                f"coalesce(nullif(concat_ws(', ', {dimension_names_sql}), ''), 'company') AS level"
            )
        )
        .agg(
            F.count("*").alias("forecasts"),
            total("abs(base_usd - actual_usd)").alias("base_error_usd"),
            total("abs(reconciled_usd - actual_usd)").alias("reconciled_error_usd"),
        )
    )
    return conform_to_schema(
        errors.withColumn(
            "error_ratio", ratio("reconciled_error_usd", "base_error_usd")
        ),
        ACCURACY_SCHEMA,
    )


def with_totals(
    leaves: DataFrame,
    dimensions: Sequence[str],
    group_keys: Sequence[str],
    amount_column: str,
) -> DataFrame:
    """Sum `amount_column` over the cube of `dimensions` within each group, marking rolled-up dimensions as 'ALL'."""
    for column in dimensions:
        leaves = leaves.withColumn(column, F.explode(F.array(column, F.lit(ALL))))
    return leaves.groupBy(*dimensions, *group_keys).agg(
        total(amount_column).alias(amount_column)
    )


def reconcile(
    base_forecast: DataFrame, dimensions: Sequence[str], group_keys: Sequence[str]
) -> DataFrame:
    """Add `reconciled_usd`, given `base_usd` and `typical_error` for each row of a `with_totals` cube.

    Each `group_keys` group is solved independently in one task. Its size depends on the code combinations in
    use, not the number of postings. `base_forecast` is read twice and should be materialized to files.
    """

    def reconcile_group(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by([(column, "ascending") for column in dimensions])
        index_by_key = {
            key: index
            for index, key in enumerate(
                zip(*(nodes[column].to_pylist() for column in dimensions))
            )
        }
        leaves = [key for key in index_by_key if ALL not in key]
        leaf_to_nodes = np.array(
            [
                [
                    index_by_key[node]
                    for node in product(*zip(leaf, [ALL] * len(dimensions)))
                ]
                for leaf in leaves
            ]
        )
        errors = np.maximum(nodes["typical_error"].to_numpy(), MIN_ERROR)
        amounts = solve_weighted_least_squares(
            nodes["amount"].to_numpy(), errors, leaf_to_nodes
        )
        return (
            nodes.take(leaf_to_nodes[:, 0])
            .select([*dimensions, *group_keys])
            .append_column("amount", pa.array(amounts))
        )

    nodes = base_forecast.select(
        *dimensions,
        *group_keys,
        F.col("base_usd").cast("double").alias("amount"),
        "typical_error",
    )
    reconciled_leaves = nodes.groupBy(*group_keys).applyInArrow(
        reconcile_group, nodes.drop("typical_error").schema.toNullable()
    )
    coherent_forecast = with_totals(
        reconciled_leaves.withColumn("reconciled_usd", round_to_cents("amount")),
        dimensions,
        group_keys,
        "reconciled_usd",
    )
    return base_forecast.join(coherent_forecast, [*dimensions, *group_keys])


def solve_weighted_least_squares(
    base_forecast: np.ndarray, errors: np.ndarray, leaf_to_nodes: np.ndarray
) -> np.ndarray:
    """Return the leaf amounts whose sums minimize squared deviation from `base_forecast`, in units of `errors`.

    Row `i` of `leaf_to_nodes` lists the nodes that include leaf `i`, itself first. The conjugate gradient solver is
    matrix-free, as it only needs sums over these lists. The unknowns are leaf adjustments in units of each leaf's error.
    """
    leaf_indices = leaf_to_nodes[:, 0]

    def aggregate_leaves(leaf_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            leaf_to_nodes.ravel(),
            np.repeat(leaf_values, leaf_to_nodes.shape[1]),
            len(base_forecast),
        )

    def apply_weighted_transpose(node_values: np.ndarray) -> np.ndarray:
        return errors[leaf_indices] * (node_values / errors**2)[leaf_to_nodes].sum(
            axis=1
        )

    adjustments = np.zeros(len(leaf_indices))
    direction = residual = apply_weighted_transpose(
        base_forecast - aggregate_leaves(base_forecast[leaf_indices])
    )
    tolerance_sq = RELATIVE_TOLERANCE**2 * (residual @ residual)
    for _ in range(MAX_ITERATIONS_PER_UNKNOWN * len(leaf_indices)):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= tolerance_sq:
            return base_forecast[leaf_indices] + errors[leaf_indices] * adjustments
        matvec = apply_weighted_transpose(
            aggregate_leaves(errors[leaf_indices] * direction)
        )
        step_size = residual_norm_sq / (direction @ matvec)
        adjustments = adjustments + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    raise ArithmeticError("the reconciliation did not converge")
