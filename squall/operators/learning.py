"""Least-squares fits over the whole cluster.

Every task adds up the products of its rows' terms, Spark adds up the tasks' sums, and the
small system that is left is solved on the driver. One pass over the data is enough and
what reaches the driver does not grow with them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strength of the pull towards the prior, relative to the mean square of each term.
PULL = 1e-6


def summed(sums: DataFrame, shape: tuple[int, ...], column: str = "sums") -> np.ndarray:
    """Element-wise total of the arrays in ``column``, each of the given shape laid out flat; zeros without rows."""
    total = np.zeros(int(np.prod(shape)))
    for row in sums.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect():
        total[row["at"]] = row["value"]
    return total.reshape(shape)


def solve(equations: np.ndarray, prior: np.ndarray | None = None) -> np.ndarray:
    """Weights from products ``[terms, terms + 1]``, the last column being those with the wanted values.

    Terms that the data leave open keep their ``prior`` weight, by default zero.
    """
    products, wanted = equations[:, :-1], equations[:, -1]
    prior = np.zeros(len(products)) if prior is None else prior
    scale = np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1))
    system = products / np.outer(scale, scale) + PULL * np.eye(len(products))
    return prior + np.linalg.solve(system, (wanted - products @ prior) / scale) / scale


def solve_non_negative(equations: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """As ``solve``, with no weight below zero, by improving one weight at a time."""
    products, wanted = equations[:, :-1], equations[:, -1]
    weights = np.zeros(len(products))
    for _ in range(rounds):
        before = weights.copy()
        for k in np.flatnonzero(np.diag(products) > 0):
            weights[k] = max(0.0, weights[k] + (wanted[k] - products[k] @ weights) / products[k, k])
        if np.abs(weights - before).max(initial=0) <= 1e-10 * max(1.0, np.abs(weights).max(initial=0)):
            break
    return weights
