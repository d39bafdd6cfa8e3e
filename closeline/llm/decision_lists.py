"""Decision lists by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995).

Each rule is grown on two thirds of the rows, one threshold at a time, and pruned to the prefix that
scores best on the held-out third. The rows it covers are then removed, and the next rule is
learned from the rest. The result is a short, human-readable list that Spark can evaluate.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


class Rule(NamedTuple):
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Features) -> np.ndarray:
        return np.all(
            [condition.holds(features) for condition in self.conditions], axis=0
        )

    def column(self, features: Mapping[str, Column]) -> Column:
        predicate = F.lit(True)
        for feature, above, threshold in self.conditions:
            predicate &= (
                features[feature] > threshold
                if above
                else features[feature] <= threshold
            )
        return predicate

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.column(features), str(rule))
    return case_expr


def fit_rules(
    features: Features,
    is_positive: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn an ordered list of rules for the positive class. Input rows should be in random order.

    Training stops at the first rule that covers fewer than `min_support` of the remaining positive
    rows or whose precision is below `min_precision`. Ties between conditions are broken by
    feature order, then `>` before `<=`, then the lowest threshold.
    """
    rules = []
    remaining = np.ones(len(is_positive), bool)
    while (is_positive & remaining).any():
        rank_in_class = np.where(
            is_positive,
            np.cumsum(is_positive & remaining),
            np.cumsum(~is_positive & remaining),
        )
        held_out = remaining & (rank_in_class % 3 == 0)
        conditions = _grow_rule(features, is_positive, remaining & ~held_out)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, is_positive, held_out)
        covered = remaining & rule.covers(features)
        if is_positive[covered].sum() < max(min_support, min_precision * covered.sum()):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow_rule(
    features: Features, is_positive: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    conditions = []
    while is_positive[covered].any() and not is_positive[covered].all():
        splits = [
            _find_best_split(name, above, values[covered], is_positive[covered])
            for name, values in features.items()
            for above in (True, False)
        ]
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL information gain and its condition. Thresholds are midpoints between adjacent values."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    n_covered = np.cumsum(np.bincount(inverse))[:-1]
    true_positives = np.cumsum(np.bincount(inverse, is_positive))[:-1]
    if above:
        n_covered = len(values) - n_covered
        true_positives = is_positive.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / n_covered / is_positive.mean()
    )
    best = gains.argmax()
    threshold = min(
        (unique_values[best] + unique_values[best + 1]) / 2,
        np.nextafter(unique_values[best + 1], -np.inf),
    )
    return gains[best], Condition(feature, above, float(threshold))


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    is_positive: np.ndarray,
    held_out: np.ndarray,
) -> Rule:
    """Return the shortest prefix that maximizes true positives minus false positives on the held-out rows."""

    def score_rule(rule: Rule) -> int:
        covered_labels = is_positive[held_out & rule.covers(features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )
