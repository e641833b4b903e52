"""Refits of a model on redrawn groups of rows, to see how far its numbers can be trusted.

Rows of a group depend on each other, so whole groups are drawn, with replacement.  A group's
rows are reduced to their moments once; a resample is then a weighted sum of
moments, and thousands of refits take one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.hashing import md5_bucket
from pitlane.operators.elastic_net import Candidate
from pitlane.operators.moments import part_moments
from pitlane.operators.solver import residual_mse, solve_elastic_net


def sums(n: np.ndarray, mean: np.ndarray, cov: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Each row's moments as count, sums and sums of products around ``centre``, which add up over rows."""
    off = mean - centre
    products = cov.reshape(len(n), len(centre), len(centre)) + off[:, :, None] * off[:, None, :]
    return np.concatenate([n[:, None], n[:, None] * off, n[:, None] * products.reshape(len(n), -1)], axis=1)


def moments(total: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance matrix from ``sums`` of at least one row."""
    m = len(centre)
    off = total[1 : m + 1] / total[0]
    return centre + off, total[m + 1 :].reshape(m, m) / total[0] - np.outer(off, off)


def resampled_fits(rows: DataFrame, features: list[str], label: str, group: str, candidate: Candidate, resamples: int = 2000, seed: int = 12345,
                   block_groups: int = 5000) -> DataFrame:
    """``resample, intercept, coefficients, rmse`` of fits on redrawn groups; ``rows`` has a ``split`` of train and test.

    Each resample draws as many groups as there are.  It has no row if it drew no train rows, and
    a NULL ``rmse`` without test rows.  Draws depend on the seed and the groups' ids alone: the groups are
    dealt by hash to blocks of about ``block_groups``, and every task draws first how many fall to each block.
    """
    columns = [*features, label]
    per_group = part_moments(rows, columns, "split", [group]).checkpoint()
    centre = np.array([x or 0.0 for x in rows.agg(*[F.avg(c) for c in columns]).first()], float)
    count = per_group.select(group).distinct().count()
    blocks = max(1, -(-count // block_groups))
    dealt = per_group.withColumn("_block", md5_bucket(group, f"{seed}:", blocks))
    sizes = np.zeros(blocks, np.int64)
    for r in dealt.groupBy("_block").agg(F.count_distinct(group).alias("n")).collect():  # one row per block
        sizes[r["_block"]] = r["n"]

    def draw(block: pa.Table) -> pa.Table:
        number = block["_block"][0].as_py()
        ids, own = np.unique(block[group].to_numpy(), return_inverse=True)
        order = np.lexsort((block["part"].to_pylist(), own))
        own, block = own[order], block.take(pa.array(order))
        mean, cov = (np.array(block[c].to_pylist(), float) for c in ("mean", "cov"))
        added, train = sums(block["n"].to_numpy().astype(float), mean, cov, centre), np.array(block["part"].to_pylist()) == "train"
        out = []
        for k in range(resamples):
            drawn = np.random.default_rng([seed, k]).multinomial(count, sizes / count)[number]
            times = np.random.default_rng([seed, k, number]).multinomial(drawn, np.full(len(ids), 1 / len(ids)))[own]
            out.append(np.concatenate([times[train] @ added[train], times[~train] @ added[~train]]))
        return pa.table({"resample": pa.array(range(resamples), pa.int32()), "block": pa.array([number] * resamples, pa.int32()), "sums": pa.array(list(out), pa.list_(pa.float64()))})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for k, parts in zip(batch["resample"], batch["parts"]):
                train, test = np.sum([p["sums"] for p in parts], axis=0).reshape(2, -1)
                if train[0] > 0:
                    intercept, beta, _ = solve_elastic_net(*moments(train, centre), candidate.reg_param, candidate.elastic_net_param, candidate.fit_intercept, candidate.standardize)
                    miss = residual_mse(*moments(test, centre), intercept, beta) ** 0.5 if test[0] > 0 else None
                    found.append((k, intercept, [float(b) for b in beta], miss))
            yield pd.DataFrame(found, columns=["resample", "intercept", "coefficients", "rmse"])

    drawn = dealt.groupBy("_block").applyInArrow(draw, "resample int, block int, sums array<double>")
    parts = drawn.groupBy("resample").agg(F.sort_array(F.collect_list(F.struct("block", "sums"))).alias("parts"))
    return parts.repartition(rows.sparkSession.sparkContext.defaultParallelism).mapInPandas(fit, "resample int, intercept double, coefficients array<double>, rmse double")
