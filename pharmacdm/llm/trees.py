"""Small decision trees, fitted on a few labelled rows and usable in Python or as Spark expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A leaf's value, or (feature, limit, tree for values up to the limit, tree for others).
Tree = float | tuple


def fit_tree(rows: Sequence[Sequence[float]], targets: Sequence[float], depth: int, weights: Sequence[float] | None = None) -> Tree:
    """The regression tree that splits greedily for the least squared error; leaves hold the sum of targets over that of weights."""
    weights = weights or [1.0] * len(rows)
    total, mass = sum(targets), sum(weights)
    best = (total * total / mass + 1e-9, None)
    if depth:
        for feature in range(len(rows[0])):
            order = sorted(range(len(rows)), key=lambda i: rows[i][feature])
            left, left_mass = 0.0, 0.0
            for i, j in zip(order, order[1:]):
                left, left_mass = left + targets[i], left_mass + weights[i]
                if rows[i][feature] < rows[j][feature] and left_mass > 0 and mass > left_mass:
                    gain = left * left / left_mass + (total - left) ** 2 / (mass - left_mass)
                    if gain > best[0]:
                        best = (gain, (feature, (rows[i][feature] + rows[j][feature]) / 2))
    if best[1] is None:
        return total / mass
    feature, limit = best[1]
    sides = [[i for i, row in enumerate(rows) if (row[feature] <= limit) == low] for low in (True, False)]
    return (feature, limit, *(fit_tree([rows[i] for i in own], [targets[i] for i in own], depth - 1, [weights[i] for i in own]) for own in sides))


def value(tree: Tree, row: Sequence[float]) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def boost(rows: Sequence[Sequence[float]], labels: Sequence[int], rounds: int = 20, depth: int = 2, rate: float = 0.3) -> list[Tree]:
    """Trees whose values sum to the log-odds of label 1: each corrects the errors of those before it."""
    trees: list[Tree] = []
    odds = [0.0] * len(rows)
    for _ in range(rounds):
        chances = [1 / (1 + math.exp(-o)) for o in odds]
        tree = fit_tree(rows, [rate * (y - p) for y, p in zip(labels, chances)], depth, [p * (1 - p) + 0.05 for p in chances])
        trees.append(tree)
        odds = [o + value(tree, row) for o, row in zip(odds, rows)]
    return trees


def as_column(tree: Tree, features: Sequence[Column]) -> Column:
    """The tree's value as an expression over feature columns."""
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    feature, limit, low, high = tree
    return F.when(features[feature] <= limit, as_column(low, features)).otherwise(as_column(high, features))
