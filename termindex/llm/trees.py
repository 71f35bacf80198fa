"""Small gradient-boosted trees for tables of a few numbers per row.

They are fitted on bounded input and compiled to Spark column expressions,
so applying them needs no Python on the executors.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Test(NamedTuple):
    """``feature <= limit`` if ``below``, else ``feature > limit``."""

    feature: int
    limit: float
    below: bool


class Leaf(NamedTuple):
    tests: tuple[Test, ...]
    value: float


def holds(tests: tuple[Test, ...], x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` that pass every test."""
    inside = np.ones(len(x), bool)
    for feature, limit, below in tests:
        inside &= (x[:, feature] <= limit) == below
    return inside


def condition(tests: tuple[Test, ...], features: list[Column]) -> Column:
    """The tests as one Spark condition."""
    parts = [features[t.feature] <= t.limit if t.below else features[t.feature] > t.limit for t in tests]
    return reduce(Column.__and__, parts, F.lit(True))


def _limits(x: np.ndarray, steps: int) -> list[np.ndarray]:
    """Candidate limits of every feature: midpoints between distinct quantiles."""
    marks = [np.unique(np.quantile(column, np.linspace(0, 1, steps + 1), method="nearest")) for column in x.T]
    return [(m[:-1] + m[1:]) / 2 for m in marks]


def _grow(x, bins, limits, slope, bend, depth, least, tests) -> list[Leaf]:
    """Leaves of one tree that fits the logistic loss with slopes and curvatures."""
    total, weight = slope.sum(), bend.sum()
    best, choice = 1e-6, None
    if depth and len(x) >= 2 * least:
        for feature, limit in enumerate(limits):
            n = len(limit) + 1
            left, curve = (np.cumsum(np.bincount(bins[:, feature], w, n))[:-1] for w in (slope, bend))
            count = np.cumsum(np.bincount(bins[:, feature], minlength=n))[:-1]
            gain = left**2 / (curve + 1) + (total - left) ** 2 / (weight - curve + 1) - total**2 / (weight + 1)
            gain[(count < least) | (len(x) - count < least)] = 0
            if len(gain) and gain.max() > best:
                best, choice = gain.max(), (feature, int(gain.argmax()))
    if choice is None:
        return [Leaf(tests, float(total / (weight + 1)))]
    feature, cut = choice
    leaves = []
    for below in (True, False):
        part = (bins[:, feature] <= cut) == below
        test = Test(feature, float(limits[feature][cut]), below)
        leaves += _grow(x[part], bins[part], limits, slope[part], bend[part], depth - 1, least, (*tests, test))
    return leaves


def boosted_trees(x: np.ndarray, y: np.ndarray, trees: int, depth: int, rate: float = 0.3, least: int = 5) -> tuple[float, list[list[Leaf]]]:
    """Base log-odds and trees whose leaf values add up to log-odds of label 1.

    Fits ``x`` (rows by features, finite) and ``y`` (0 or 1). Without rows the
    log-odds are 0; with one label only, they are finite and no tree splits.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    if not len(x):
        return base, []
    limits = _limits(x, 64)
    bins = np.stack([np.searchsorted(limit, column) for limit, column in zip(limits, x.T)], 1)
    odds, grown = np.full(len(x), base), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        leaves = _grow(x, bins, limits, y - chance, chance * (1 - chance), depth, least, ())
        leaves = [Leaf(leaf.tests, rate * leaf.value) for leaf in leaves]
        for leaf in leaves:
            odds[holds(leaf.tests, x)] += leaf.value
        grown.append(leaves)
    return base, grown


def logistic(odds: Column) -> Column:
    """Probability of log-odds."""
    return 1 / (1 + F.exp(-odds))


def weighted_conditions(base: float, parts: list[tuple[tuple[Test, ...], float]], features: list[Column]) -> Column:
    """Log-odds: ``base`` plus the weight of every group of tests that holds."""
    return reduce(Column.__add__, (F.when(condition(tests, features), weight).otherwise(0.0) for tests, weight in parts), F.lit(base))
