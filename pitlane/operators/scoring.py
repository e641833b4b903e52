"""Regression metrics as single aggregations.

Every metric of a scored table -- RMSE, MSE, MAE, R^2, explained variance,
residual range -- comes out of one ``agg`` (optionally per group), so a report
never scans the scored rows more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def residual(label: str = "positionOrder", prediction: str = "prediction"):
    return F.col(label).cast("double") - F.col(prediction)


def regression_metrics(scored: DataFrame, label: str = "positionOrder", prediction: str = "prediction",
                       group_cols: list[str] = (), count_name: str = "n_test") -> DataFrame:
    """count, rmse, mse, mae, r2 (NULL for a constant label) and mean residual, per group."""
    e = residual(label, prediction)
    y = F.col(label).cast("double")
    mse = F.avg(e * e)
    var_y = F.var_pop(y)
    aggs = [
        F.count(F.lit(1)).alias(count_name),
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(var_y > 0, 1 - mse / var_y).alias("r2"),
        F.avg(e).alias("mean_residual"),
    ]
    if group_cols:
        return scored.groupBy(*group_cols).agg(*aggs)
    return scored.agg(*aggs)


METRICS = ["rmse", "mse", "mae", "r2"]


def compare_predictions(rows: DataFrame, predictions: dict[str, Column], label: str = "positionOrder") -> DataFrame:
    """Metrics of several named predictions over the same rows, from one pass: model, n_test, rmse, mse, mae, r2."""
    y = F.col(label).cast("double")
    errors = [F.struct(F.avg((y - p) * (y - p)).alias("mse"), F.avg(F.abs(y - p)).alias("mae")).alias(f"_{i}")
              for i, p in enumerate(predictions.values())]
    wide = rows.agg(F.count(F.lit(1)).alias("n_test"), F.var_pop(y).alias("_spread"), *errors)
    named = [F.struct(F.lit(name).alias("model"), F.col(f"_{i}.mse").alias("mse"), F.col(f"_{i}.mae").alias("mae"))
             for i, name in enumerate(predictions)]
    return wide.select("n_test", "_spread", F.inline(F.array(*named))).select(
        "model", "n_test", F.sqrt("mse").alias("rmse"), "mse", "mae",
        F.when(F.col("_spread") > 0, 1 - F.col("mse") / F.col("_spread")).alias("r2"))


def training_summary(scored: DataFrame, n_features: int, label: str = "positionOrder",
                     prediction: str = "prediction") -> DataFrame:
    """Explained variance, R^2, adjusted R^2, residual range and degrees of freedom of a fit."""
    e = residual(label, prediction)
    y = F.col(label).cast("double")
    p = F.col(prediction)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n_train"),
        # mean((prediction - mean(label))^2) = var_pop(prediction) + (mean(prediction) - mean(label))^2
        (F.var_pop(p) + F.pow(F.avg(p) - F.avg(y), 2)).alias("explained_variance"),
        F.when(F.var_pop(y) > 0, 1 - F.avg(e * e) / F.var_pop(y)).alias("r2"),
        F.min(e).alias("min_residual"),
        F.max(e).alias("max_residual"),
    )
    n = F.col("n_train")
    dof = n - F.lit(n_features) - 1
    return stats.select(
        "n_train", "explained_variance", "r2",
        F.when(dof > 0, 1 - (1 - F.col("r2")) * (n - 1) / dof).alias("adj_r2"),
        "min_residual", "max_residual", dof.cast("bigint").alias("dof"))


def moment_residual_metrics(moments: DataFrame, intercept: float, coefficients: list[float],
                            count_name: str = "n_test") -> DataFrame:
    """Per-row residual metrics of a linear model from moment rows (``n``, ``mean``, ``cov``, label last).

    With w = (-beta, 1): mean residual = w.mean - b0 and mse = w' cov w + mean_residual^2, written
    out as built-in array arithmetic, so each group's metrics cost a few flops, not a pass over its rows.
    """
    if intercept is None:
        unknown = F.lit(None).cast("double")
        return moments.withColumns({count_name: F.col("n"), "mean_residual": unknown, "mse": unknown, "rmse": unknown})
    w = [-float(b) for b in coefficients] + [1.0]
    m = len(w)
    mean, cov = F.col("mean"), F.col("cov")
    mean_res = sum((F.lit(w[i]) * mean[i] for i in range(m)), F.lit(0.0)) - F.lit(float(intercept))
    spread = sum((F.lit(w[i] * w[j]) * cov[i * m + j] for i in range(m) for j in range(m)), F.lit(0.0))
    mse = F.greatest(spread, F.lit(0.0)) + mean_res * mean_res
    return moments.withColumns({count_name: F.col("n"), "mean_residual": mean_res, "mse": mse,
                                "rmse": F.sqrt(mse)})
