"""Logistic regression trained with MLlib and scored as a plain column expression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.expressions import literal

# Standard deviation of the normal prior on each standardized coefficient. It regularizes fits on
# a few hundred examples and has less effect as the training set grows.
PRIOR_STDDEV = 0.2

# Features derived from the customer master. Matching ignores case and surrounding spaces, and
# missing values are treated as the middle tier or segment.
CUSTOMER_FEATURES = {
    "tier_a": "upper(trim(credit_risk_tier)) <=> 'A'",
    "tier_c": "upper(trim(credit_risk_tier)) <=> 'C'",
    "enterprise": "lower(trim(segment)) <=> 'enterprise'",
    "small_business": "lower(trim(segment)) <=> 'smb'",
    "billed_quarterly": "lower(trim(billing_cadence)) <=> 'quarterly'",
}


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with an intercept and one coefficient per named feature. Features are SQL expressions."""

    intercept: float
    coefficients: Mapping[str, float]
    features: Mapping[str, str]

    def log_odds(self) -> str:
        terms = [
            f"{literal(value)} * double({self.features[name]})"
            for name, value in self.coefficients.items()
        ]
        return f"({' + '.join([literal(self.intercept), *terms])})"


def sigmoid_sql(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


def fit(
    examples: DataFrame, features: Mapping[str, str], label: str, weight: str = "1"
) -> LogisticModel:
    """Fit a model for the boolean `label`. Features must not be null, and `examples` is read twice.

    If either class is absent, return an intercept-only model with a smoothed base rate.
    """
    training_df = examples.select(
        array_to_vector(
            F.expr(f"array({', '.join(f'double({sql})' for sql in features.values())})")
        ).alias("features"),
        F.expr(f"double({label}) AS label"),
        F.expr(f"double({weight}) AS weight"),
    ).filter("weight > 0")
    positive_weight, negative_weight = training_df.selectExpr(
        "sum(weight * label)", "sum(weight * (1 - label))"
    ).first()
    if not (positive_weight and negative_weight):
        return LogisticModel(
            math.log(((positive_weight or 0) + 1) / ((negative_weight or 0) + 1)),
            {},
            features,
        )
    reg_param = 1 / (PRIOR_STDDEV**2 * (positive_weight + negative_weight))
    model = LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-5).fit(
        training_df
    )
    return LogisticModel(
        model.intercept, dict(zip(features, map(float, model.coefficients))), features
    )
