"""Additive effects of two categories on a value, such as driver and team on a finishing position."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def solve_effects(first: np.ndarray, second: np.ndarray, n: np.ndarray, total: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Overall level and the effects of both categories, from each pair's count and sum of values.

    ``first`` and ``second`` number the categories from 0.  The effects of ``first``
    follow from the others, so conjugate gradients run on the level and ``second`` only.
    """
    n_first, n_second = np.bincount(first, n), np.bincount(second, n)

    def first_given(x: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.bincount(first, total - n * (x[0] + x[1:][second])) / (n_first + 1)

    def remainder(x: np.ndarray, total: np.ndarray) -> np.ndarray:
        left = total - n * (x[0] + x[1:][second] + first_given(x, total)[first])
        return np.append(left.sum(), np.bincount(second, left) - x[1:])

    own = n_second + 1 - np.bincount(second, n**2 / (n_first[first] + 1))
    diagonal = np.append((n_first / (n_first + 1)).sum(), own)
    x = np.append(total.sum() / n.sum(), np.zeros(len(n_second)))
    rest = remainder(x, total)
    step = scaled = rest / diagonal
    size = rest @ scaled
    enough = 1e-20 * max(size, 1.0)
    for _ in range(100 + 10 * len(x)):
        if size <= enough:
            return x[0], first_given(x, total), x[1:]
        pushed = -remainder(step, np.zeros(len(n)))
        length = size / (step @ pushed)
        x, rest = x + length * step, rest - length * pushed
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        step = scaled + size / before * step
    raise ArithmeticError("the effects did not converge")


def category_effects(rows: DataFrame, value: str, first: str, second: str, kinds: tuple[str, str]) -> DataFrame:
    """``kind, id, n_results, effect``: the overall level (id 0) and every category's effect on ``value``.

    Minimizes the squared errors plus the squared effects; the level is free.  Rows
    with a NULL in one of the three columns take no part, and no rows give no effects.
    Spark reduces the rows to a count and a sum for each pair of categories.  One task
    solves for the effects, so its memory grows with the different pairs, not with the rows.
    """
    pairs = rows.na.drop(subset=[value, first, second]).groupBy(F.col(first).alias("first"), F.col(second).alias("second")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).cast("double").alias("total"))

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values(["first", "second"])
        (ids, a), (other_ids, b) = (np.unique(pairs[c], return_inverse=True) for c in ("first", "second"))
        n = pairs["n"].to_numpy(float)
        level, effects, other_effects = solve_effects(a, b, n, pairs["total"].to_numpy())
        return pd.concat([
            pd.DataFrame({"kind": ["overall"], "id": [0], "n_results": [n.sum()], "effect": [level]}),
            pd.DataFrame({"kind": kinds[0], "id": ids, "n_results": np.bincount(a, n), "effect": effects}),
            pd.DataFrame({"kind": kinds[1], "id": other_ids, "n_results": np.bincount(b, n), "effect": other_effects}),
        ]).astype({"n_results": "int64"})

    return pairs.groupBy().applyInPandas(solve, "kind string, id bigint, n_results bigint, effect double")
