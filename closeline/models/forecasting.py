"""Forecast the ledger from historical actuals as an independent benchmark for the submitted plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.expressions import literal, offset_sequence
from closeline.functions.frames import conform_to_schema
from closeline.operators import pnl
from closeline.periods import Close, Period
from closeline.sources.books import CODE_COLUMNS, Books

# Candidate smoothing factors (alpha) for the level. The best-fitting value is selected per series.
SMOOTHING_GRID = (0.1, 0.2, 0.35, 0.5, 0.7, 0.9)

FORECAST_SCHEMA = """account_id string, department_id string, region_id string, month_start date, run string,
    actual_usd decimal(18,2), predicted_usd decimal(18,2)"""


def forecast_ledger(books: Books, close: Close) -> DataFrame:
    """Predict each month of the plan year for every account, department and region with history before that year.

    The 'backtest' run predicts the closed months from the end of the prior year and includes actuals
    for comparison. The 'forecast' run predicts the open months from the close.

    The model is exponential smoothing with drift. Drift is the median year-over-year change, which is
    robust to seasonality and outliers. The level is fitted to three-month rolling medians, which remove
    isolated spikes but preserve level shifts of any size. Each series is stored as one short array.
    """
    return conform_to_schema(
        forecast_series(pnl.build_monthly_series(books, close), CODE_COLUMNS, close),
        FORECAST_SCHEMA,
    )


def forecast_series(
    monthly_amounts: DataFrame, key_columns: Sequence[str], close: Close
) -> DataFrame:
    """Compute the `forecast_ledger` runs for any monthly `amount_usd` series with no gaps up to the close.

    Each prediction includes its series' `typical_error`, the in-sample one-step-ahead mean absolute error.
    """
    closed_period = close.year_to_date
    open_period = close.rest_of_year
    series = (
        monthly_amounts.groupBy(*key_columns)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(month_start, amount_usd))).amount_usd AS amounts"
            )
        )
        .withColumn("earlier_months", F.expr(f"size(amounts) - {closed_period.months}"))
        .filter("earlier_months > 0")
    )
    runs = series.selectExpr(
        "*",
        f"""inline(array(
            {_run_struct_sql("backtest", closed_period, "earlier_months")},
            {_run_struct_sql("forecast", open_period, "size(amounts)")}))""",
    )
    return (
        _with_fit(
            runs.selectExpr(
                "*", "CAST(slice(amounts, 1, known_months) AS array<double>) AS history"
            )
        )
        .selectExpr("*", f"explode({offset_sequence('horizon - 1')}) AS ahead")
        .selectExpr(
            *key_columns,
            "add_months(first_month, ahead) AS month_start",
            "run",
            "get(amounts, known_months + ahead) AS actual_usd",
            "fit.level + drift * (ahead + 1) AS predicted_usd",
            "fit.error / greatest(known_months - 1, 1) AS typical_error",
        )
    )


def _run_struct_sql(name: str, period: Period, known_months: str) -> str:
    return f"""struct({literal(name)} AS run, {literal(period.first)} AS first_month, {period.months} AS horizon,
        {known_months} AS known_months)"""


def _with_fit(df: DataFrame) -> DataFrame:
    """Fit the `history` array, adding its monthly `drift` and a `fit` struct of total `error` and final `level`."""
    smoothing_sql = """aggregate(
        slice(cleaned, 2, size(cleaned)),
        struct(0D AS error, cleaned[0] AS level),
        (fit, amount) -> struct(
            fit.error + abs(amount - fit.level - drift) AS error,
            fit.level + drift + smoothing * (amount - fit.level - drift) AS level))"""
    grid_sql = ", ".join(map(literal, SMOOTHING_GRID))
    rolling_median = _median_sql("get(history, i - 1)", "amount", "get(history, i + 1)")
    # The last month has no successor, so extrapolate one from the two preceding months (Tukey's end-point rule).
    endpoint_median = _median_sql(
        "get(medians, i - 1)",
        "amount",
        "3 * get(medians, i - 1) - 2 * get(medians, i - 2)",
    )
    column_expressions = {
        "medians": f"transform(history, (amount, i) -> {rolling_median})",
        "cleaned": f"transform(medians, (amount, i) -> IF(i = size(history) - 1, {endpoint_median}, amount))",
        "changes": "sort_array(array_compact(transform(cleaned, (amount, i) -> amount - get(cleaned, i - 12))))",
        "drift": "coalesce(get(changes, int(size(changes) / 2)) / 12, 0)",
        "fit": f"array_min(transform(array({grid_sql}), smoothing -> {smoothing_sql}))",
    }
    for name, expression in column_expressions.items():
        df = df.withColumn(name, F.expr(expression))
    return df


def _median_sql(previous: str, current: str, following: str) -> str:
    """Return SQL for the median of three values, falling back to `current` if either neighbor is null."""
    return f"IF(isnull({previous}) OR isnull({following}), {current}, sort_array(array({previous}, {current}, {following}))[1])"
