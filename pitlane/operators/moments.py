"""Sufficient statistics for squared-error models.

A least-squares fit with any mix of L1 and L2 penalties depends on the data
only through the row count, the means and the population covariance matrix of
the features and the label.  One aggregation therefore serves every candidate
of a search: rows are reduced once, per part (train, validation, fold, season
...), to ``n``, ``mean`` (array) and ``cov`` (row-major matrix as an array),
with the label last.  The aggregation is partial on every task, so the shuffle
carries a few hundred numbers per part however many rows there are, and a part
holding a third of all rows costs no more than any other.

Parts are merged with the pairwise (Chan) formula, which keeps centred
moments exact enough for unscaled, badly conditioned features.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_aggregates(columns: list[str]) -> list[Column]:
    """Aggregates giving ``n``, ``mean`` and the flattened population ``cov`` of ``columns``."""
    xs = [F.col(c).cast("double") for c in columns]
    m = len(xs)
    upper = {(i, j): F.covar_pop(xs[i], xs[j]) for i in range(m) for j in range(i, m)}
    cov = [upper[(min(i, j), max(i, j))] for i in range(m) for j in range(m)]
    return [
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(x) for x in xs]).alias("mean"),
        F.array(*cov).alias("cov"),
    ]


def part_moments(rows: DataFrame, columns: list[str], part: Column | str,
                 group_cols: list[str] = ()) -> DataFrame:
    """One row of moments per (group, part)."""
    part_col = (F.col(part) if isinstance(part, str) else part).cast("string").alias("part")
    return rows.groupBy(*group_cols, part_col).agg(*moment_aggregates(columns))


def bundle_parts(moments: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """All parts of a group in one row, as an array of moment structs (bounded by the part count)."""
    parts = F.collect_list(F.struct("part", "n", "mean", "cov")).alias("parts")
    if group_cols:
        return moments.groupBy(*group_cols).agg(parts)
    return moments.agg(parts)


# --- merging on the executors (numpy, inside the solve tasks) -------------------------------

def merge_parts(parts) -> tuple[int, np.ndarray, np.ndarray]:
    """Merge moment parts into one (n, mean, cov), skipping empty parts."""
    n_tot, mean_tot, m2_tot = 0, None, None
    for p in parts:
        n = int(p["n"] or 0)
        if n == 0 or p["mean"] is None or p["cov"] is None:
            continue
        mean = np.asarray(p["mean"], dtype=float)
        k = mean.size
        m2 = np.asarray(p["cov"], dtype=float).reshape(k, k) * n
        if n_tot == 0:
            n_tot, mean_tot, m2_tot = n, mean, m2
            continue
        total = n_tot + n
        delta = mean - mean_tot
        mean_tot = mean_tot + delta * (n / total)
        m2_tot = m2_tot + m2 + np.outer(delta, delta) * (n_tot * n / total)
        n_tot = total
    if n_tot == 0:
        return 0, None, None
    return n_tot, mean_tot, m2_tot / n_tot
