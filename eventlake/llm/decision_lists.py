"""Learn an ordered list of threshold rules by sequential covering.

Uses incremental reduced error pruning (Fürnkranz and Widmer, 1994; Cohen, "Fast Effective Rule
Induction", 1995): grow a rule on two thirds of the examples, prune it on the remaining third,
remove the covered examples, and repeat.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np

# Conditions are evaluated on NumPy arrays during training and on Spark columns during inference.
Values = TypeVar("Values")


@dataclass(frozen=True)
class Condition:
    """A threshold predicate (``>`` or ``<=``) on a single feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Return a boolean mask of the rows that satisfy the condition."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Return a boolean mask of the rows that satisfy all conditions."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.7,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules that predict the positive class. Examples must already be shuffled.

    Stops at the first rule that covers fewer than ``min_support`` remaining positives, or whose
    precision is below ``min_precision`` on either all remaining examples or the pruning set.
    """
    rules, remaining = [], np.ones(len(labels), bool)
    while (remaining & labels).any():
        prune_mask = np.zeros_like(remaining)
        for class_mask in (remaining & labels, remaining & ~labels):
            prune_mask[np.flatnonzero(class_mask)[2::3]] = True
        conditions = _grow_rule(
            features, labels, remaining & ~prune_mask, max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(conditions, features, labels, prune_mask)
        covered = remaining & rule.holds(features)
        eval_labels = (labels[covered], labels[covered & prune_mask])
        if eval_labels[0].sum() < min_support or any(
            y.sum() < min_precision * len(y) for y in eval_labels
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positive examples are covered."""
    conditions = []
    while len(conditions) < max_conditions and not labels[covered].all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[covered], labels[covered])
        ]
        (gain, _), best_condition = max(
            splits, key=lambda split: split[0], default=((0, 0), None)
        )
        if gain <= 0:
            break
        conditions.append(best_condition)
        covered = covered & best_condition.holds(features)
    return conditions


def _find_best_splits(
    feature_name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best split per direction, with its FOIL gain and relative gap (a tiebreaker)."""
    unique_values, bins = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    cum_positives = np.cumsum(np.bincount(bins, labels))
    cum_counts = np.cumsum(np.bincount(bins))
    counts_by_direction = {
        False: (cum_positives[:-1], cum_counts[:-1]),
        True: (
            cum_positives[-1] - cum_positives[:-1],
            cum_counts[-1] - cum_counts[:-1],
        ),
    }
    splits = []
    for above, (positives, covered) in counts_by_direction.items():
        gains = positives * (
            np.log2(np.maximum(positives, 1) / covered) - np.log2(labels.mean())
        )
        best_idx = int(np.argmax(gains))
        low, high = unique_values[best_idx : best_idx + 2].tolist()
        score = (float(gains[best_idx]), (high - low) / float(values.std()))
        splits.append((score, Condition(feature_name, above, (low + high) / 2)))
    return splits


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the shortest condition prefix with the best smoothed precision on the pruning set."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[prune_mask & rule.holds(features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    prefixes = (Rule(tuple(conditions[: i + 1])) for i in range(len(conditions)))
    return max(prefixes, key=smoothed_precision)
