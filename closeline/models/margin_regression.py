"""Linear regression of gross margin for completed projects."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from closeline.functions.expressions import literal, in_list
from closeline.functions.frames import create_literal_df
from closeline.operators import projects
from closeline.sources.books import Books

TERMS = {
    "fixed_price": f"double(contract_type <=> {literal(projects.FIXED_PRICE)})",
    "hours_overrun": "double(coalesce(billable_hours, 0)) / double(planned_hours) - 1",
    "subcontractor_share": "double(coalesce(subcontractor_cost_usd, 0)) / double(revenue_usd)",
    "log_revenue": "ln(double(revenue_usd))",
}
MARGIN_SQL = "double(coalesce(gross_profit_usd, 0)) / double(revenue_usd)"

# Relative differences below this tolerance are treated as floating-point error.
NUMERICAL_TOLERANCE = 1e-11


def fit_margin_regression(books: Books) -> DataFrame:
    """Fit an OLS regression of margin on TERMS for completed projects with revenue, returning one row per term.

    Means and covariances are computed in one distributed pass, and the normal equations are solved on the driver.
    Coefficients are null if there is no unique solution, e.g. when a term is constant.
    """
    columns = [*TERMS, "margin"]
    observations = (
        books.projects.filter(
            f"{in_list('status', projects.COMPLETED)} AND planned_hours > 0"
        )
        .join(
            projects.aggregate_life_to_date(books).filter("revenue_usd > 0"),
            "project_id",
        )
        .selectExpr(
            *[
                f"{sql} AS {name}"
                for name, sql in zip(columns, [*TERMS.values(), MARGIN_SQL])
            ]
        )
    )
    covariance_sql = ", ".join(
        f"covar_pop({left}, {right})"
        for left, right in combinations_with_replacement(columns, 2)
    )
    count, means, upper_triangle = observations.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({covariance_sql})",
    ).first()

    coefficients, r_squared = [None] * len(columns), None
    if count >= len(columns):
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = upper_triangle
        covariance += np.triu(covariance, 1).T
        coefficients, r_squared = _solve_least_squares(np.array(means), covariance) or (
            coefficients,
            None,
        )
    return create_literal_df(
        books.spark,
        [
            (term, value, count, r_squared)
            for term, value in zip(["intercept", *TERMS], coefficients)
        ],
        "term string, coefficient double, projects bigint, r_squared double",
    )


def _solve_least_squares(
    means: np.ndarray, covariance: np.ndarray
) -> tuple[list[float], float | None] | None:
    """Regress the last variable on the rest. Return ([intercept, *slopes], R-squared), or None if singular."""
    std_devs = np.sqrt(np.diag(covariance))
    has_variance = std_devs > NUMERICAL_TOLERANCE * np.abs(means)
    if not has_variance[:-1].all():
        return None
    correlation = covariance[:-1, :-1] / np.outer(std_devs[:-1], std_devs[:-1])
    if np.linalg.eigvalsh(correlation).min() < NUMERICAL_TOLERANCE:
        return None
    slopes = (
        np.linalg.solve(correlation, covariance[:-1, -1] / std_devs[:-1])
        / std_devs[:-1]
    )
    r_squared = (
        float(slopes @ covariance[:-1, -1] / covariance[-1, -1])
        if has_variance[-1]
        else None
    )
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], r_squared
