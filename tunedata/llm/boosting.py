"""Gradient boosted trees over counted combinations of small whole-number features.

The trees learn from a histogram: one row per distinct feature combination with
its number of rows and of positive rows. All data counts, yet the input stays as
small as the feature ranges allow. A fitted model is a plain SQL expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_GAIN = 1e-6


@dataclass(frozen=True)
class Leaf:
    value: float

    def score(self, row: Sequence[int]) -> float:
        return self.value

    def column(self, features: Sequence[Column]) -> Column:
        return F.lit(self.value)


@dataclass(frozen=True)
class Split:
    feature: int
    limit: int
    low: Leaf | Split
    high: Leaf | Split

    def score(self, row: Sequence[int]) -> float:
        return (self.low if row[self.feature] <= self.limit else self.high).score(row)

    def column(self, features: Sequence[Column]) -> Column:
        return F.when(features[self.feature] <= self.limit, self.low.column(features)).otherwise(
            self.high.column(features)
        )


def _grow(rows: list[tuple[Sequence[int], float, float]], depth: int, rate: float) -> Leaf | Split:
    """A tree for ``rows`` of (features, gradient, curvature)."""
    def strength(gradient: float, curvature: float) -> float:
        return gradient * gradient / (curvature + 1)

    gradient, curvature = (sum(r[k] for r in rows) for k in (1, 2))
    best = (LEAST_GAIN, 0, 0)
    for feature in range(len(rows[0][0])) if depth else ():
        by_value: dict[int, list[float]] = {}
        for values, g, h in rows:
            total = by_value.setdefault(values[feature], [0.0, 0.0])
            total[0] += g
            total[1] += h
        g = h = 0.0
        for value in sorted(by_value)[:-1]:
            g, h = g + by_value[value][0], h + by_value[value][1]
            gain = strength(g, h) + strength(gradient - g, curvature - h) - strength(gradient, curvature)
            best = max(best, (gain, -feature, -value))
    gain, feature, limit = best[0], -best[1], -best[2]
    if gain <= LEAST_GAIN:
        return Leaf(rate * gradient / (curvature + 1))
    sides = [[r for r in rows if (r[0][feature] <= limit) == low] for low in (True, False)]
    return Split(feature, limit, *(_grow(side, depth - 1, rate) for side in sides))


def boost(histogram: list[tuple[Sequence[int], int, int]], *, trees: int = 20, depth: int = 3,
          rate: float = 0.5) -> list[Leaf | Split]:
    """Trees whose summed scores are the log-odds, from rows of (features, count, positives)."""
    histogram = [row for row in histogram if row[1]]
    scores, model = [0.0] * len(histogram), []
    for _ in range(trees if histogram else 0):
        rows = []
        for (features, count, positives), score in zip(histogram, scores):
            p = 1 / (1 + math.exp(-score))
            rows.append((features, positives - count * p, count * p * (1 - p)))
        model.append(_grow(rows, depth, rate))
        scores = [max(-30.0, min(30.0, s + model[-1].score(r[0]))) for s, r in zip(scores, rows)]
    return model
