"""How much of a label each feature explains, shared fairly between features that overlap."""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.elastic_net import moment_bundle
from pitlane.operators.moments import merge_parts


def explained(correlations: np.ndarray, chosen: list[int]) -> float:
    """Share of the label's variance that a linear fit on the ``chosen`` features explains.

    ``correlations`` has the label last.  Collinear features count once.
    """
    if not chosen:
        return 0.0
    with_label = correlations[chosen, -1]
    return float(np.clip(with_label @ np.linalg.pinv(correlations[np.ix_(chosen, chosen)], rcond=1e-9, hermitian=True) @ with_label, 0, 1))


def shares(cov: np.ndarray) -> tuple[list[float], list[float]]:
    """Each feature's R² alone, and its mean gain in R² over all orders in which features can be added."""
    spread = np.sqrt(np.diag(cov))
    scale = np.where(spread > 0, spread, np.inf)  # a constant feature explains nothing
    correlations, p = cov / np.outer(scale, scale), len(cov) - 1
    r2 = [explained(correlations, [k for k in range(p) if chosen >> k & 1]) for chosen in range(1 << p)]
    gains = np.zeros(p)
    for chosen in range(1 << p):
        before = chosen.bit_count()
        for k in range(p):
            if not chosen >> k & 1:
                weight = factorial(before) * factorial(p - before - 1) / factorial(p)
                gains[k] += weight * max(r2[chosen | 1 << k] - r2[chosen], 0)
    return [r2[1 << k] for k in range(p)], gains.tolist()


def feature_importance(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """``feature, r2_alone, importance, rank`` of a few features, from one pass over the rows.

    The work grows with two to the power of the number of features.  Without rows, or with a constant label, the values are NULL.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for parts in batch["parts"]:
                n, _, cov = merge_parts(parts)
                alone, gains = shares(cov) if n and cov[-1, -1] > 0 else ([None] * len(features),) * 2
                yield pd.DataFrame({"feature": features, "r2_alone": alone, "importance": gains}).astype({"r2_alone": float, "importance": float})

    found = moment_bundle(rows, features, label, F.lit("all")).mapInPandas(measure, "feature string, r2_alone double, importance double")
    found = found.withColumns({c: F.nanvl(c, F.lit(None)) for c in ("r2_alone", "importance")})
    rank = F.rank().over(Window.orderBy(F.desc(F.round("importance", 6))))  # one row per feature
    return found.withColumn("rank", F.when(F.col("importance").isNotNull(), rank))
