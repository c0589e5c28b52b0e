"""Decision lists, learned by sequential covering with reduced-error pruning.

Each iteration grows a conjunction of threshold conditions on two thirds of the uncovered examples,
prunes it to the prefix that performs best on the held-out third, and removes the examples it
covers. The result is a short list of readable rules that runs in Spark as one `CASE` expression.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a pandas DataFrame or a mapping of Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that each predict the positive class; rows matching no rule are negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if none matches."""
        case = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case = case.when(rule.holds(features), str(rule))
        return case


def learn_decision_list(
    features: pd.DataFrame,
    target: pd.Series,
    min_precision: float = 0.7,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that predict where `target` is true. Rows should be in random order.

    Training stops at the first rule that covers fewer than `min_support` positives or has precision
    below `min_precision`. The list is empty unless both classes are present.
    """
    rules = []
    while target.any() and not target.all():
        is_holdout = target.groupby(target).cumcount() % 3 == 2
        conditions = _grow_rule(features[~is_holdout], target[~is_holdout])
        if not conditions:
            break
        rule = _prune_rule(conditions, features[is_holdout], target[is_holdout])
        covered = rule.holds(features)
        eval_sets = [
            labels
            for labels in (target[covered], target[covered & is_holdout])
            if len(labels)
        ]
        if (
            target[covered].sum() < min_support
            or min(map(np.mean, eval_sets)) < min_precision
        ):
            break
        rules.append(rule)
        features, target = features[~covered], target[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(features: pd.DataFrame, target: pd.Series) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives are covered or no gain remains."""
    conditions = []
    while not target.all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(features[name], target)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, target = features[covered], target[covered]
    return conditions


def _find_best_splits(
    feature: pd.Series, target: pd.Series
) -> list[tuple[float, float, Condition]]:
    """Return the best upper and lower bounds by FOIL gain, as (gain, relative margin, condition)."""
    values, value_indices = np.unique(feature.to_numpy(float), return_inverse=True)
    if len(values) < 2:
        return []
    rows_below = np.bincount(value_indices).cumsum()[:-1]
    positives_below = np.bincount(value_indices, target.to_numpy(float)).cumsum()[:-1]
    counts_by_side = {
        False: (positives_below, rows_below),
        True: (target.sum() - positives_below, len(target) - rows_below),
    }
    splits = []
    for above, (n_positives, n_rows) in counts_by_side.items():
        gains = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_rows / target.mean()
        )
        best = gains.argmax()
        low = float(values[best])
        high = float(values[best + 1])
        condition = Condition(str(feature.name), above, _round_between(low, high))
        splits.append(
            (round(gains[best], 9), (high - low) / (abs(high) + abs(low)), condition)
        )
    return splits


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that stay in the interval's middle half."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 4)


def _prune_rule(
    conditions: list[Condition], features: pd.DataFrame, target: pd.Series
) -> Rule:
    """Return the shortest prefix with the best Laplace-smoothed precision on the holdout set."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = target[rule.holds(features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    prefixes = (Rule(tuple(conditions[: end + 1])) for end in range(len(conditions)))
    return max(prefixes, key=smoothed_precision)
