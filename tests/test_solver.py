"""The exact elastic-net solver: hand-checkable fits, optimality conditions, agreement with Spark ML."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitlane.operators.elastic_net import Candidate, fit_model, fit_tasks
from pitlane.operators.solver import residual_mse, solve_elastic_net


def moments(x: np.ndarray, y: np.ndarray):
    data = np.column_stack([x, y])
    mean = data.mean(axis=0)
    centred = data - mean
    return mean, centred.T @ centred / len(y)


def kkt_violation(x, y, b0, beta, lam, alpha, fit_intercept, weights=None):
    """Largest violation of the optimality conditions, computed from the rows themselves."""
    n, p = x.shape
    w = np.ones(p) if weights is None else weights
    sigma = y.std()
    r = y - b0 - x @ beta
    grad = x.T @ r / n - (lam * (1 - alpha) / sigma) * w * w * beta if lam * (1 - alpha) > 0 else x.T @ r / n
    l1 = lam * alpha * w
    worst = abs(r.mean()) if fit_intercept else 0.0
    for j in range(p):
        if beta[j] != 0:
            worst = max(worst, abs(grad[j] - l1[j] * np.sign(beta[j])))
        else:
            worst = max(worst, abs(grad[j]) - l1[j])
    return worst


# x = 1..4 and y = 3, 5, 7, 9: slope and intercept by hand for each penalty.
HAND_FITS = [(0.0, 0.0, 2.0, 1.0), (1.0, 0.0, 1.473003, 2.317494), (1.0, 0.5, 1.357214, 2.606965),
             (1.0, 1.0, 1.2, 3.0), (10.0, 1.0, 0.0, 6.0)]


@pytest.mark.parametrize("lam,alpha,slope,intercept", HAND_FITS)
def test_hand_checkable_fits(lam, alpha, slope, intercept):
    x = np.array([[1.0], [2.0], [3.0], [4.0]])
    y = np.array([3.0, 5.0, 7.0, 9.0])
    mean, cov = moments(x, y)
    b0, beta, _ = solve_elastic_net(mean, cov, lam, alpha, True)
    assert beta[0] == pytest.approx(slope, abs=1e-6)
    assert b0 == pytest.approx(intercept, abs=1e-6)


@settings(max_examples=60, deadline=None)
@given(seed=st.integers(0, 10_000), lam=st.sampled_from([0.01, 0.1, 1.0, 10.0]),
       alpha=st.sampled_from([0.0, 0.1, 0.5, 0.9, 1.0]), fit_intercept=st.booleans())
def test_solution_satisfies_optimality(seed, lam, alpha, fit_intercept):
    rng = np.random.default_rng(seed)
    n, p = 60, 5
    # Unscaled, uncentred features (large means, mixed spreads) like raw race columns.
    x = rng.normal(size=(n, p)) * [1, 5, 20, 0.5, 100] + [50, 30, 200, 7, 1000]
    y = x @ rng.normal(size=p) * 0.01 + rng.normal(size=n) + 10
    mean, cov = moments(x, y)
    b0, beta, _ = solve_elastic_net(mean, cov, lam, alpha, fit_intercept)
    scale = max(1.0, float(np.abs(x.T @ y).max() / n))
    assert kkt_violation(x, y, b0, beta, lam, alpha, fit_intercept) < 1e-7 * scale


def test_constant_feature_and_label():
    x = np.array([[1.0, 5.0], [2.0, 5.0], [3.0, 5.0]])
    y = np.array([1.0, 2.0, 3.0])
    mean, cov = moments(x, y)
    b0, beta, _ = solve_elastic_net(mean, cov, 0.1, 1.0, True, standardize=True)
    assert beta[1] == 0.0
    mean, cov = moments(x, np.array([4.0, 4.0, 4.0]))
    b0, beta, _ = solve_elastic_net(mean, cov, 1.0, 0.5, True)
    assert b0 == 4.0 and not beta.any()


def test_residual_mse_from_moments():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 3)) + 100
    y = rng.normal(size=40)
    beta, b0 = np.array([0.5, -0.2, 0.1]), 3.0
    mean, cov = moments(x, y)
    direct = float(np.mean((y - b0 - x @ beta) ** 2))
    assert residual_mse(mean, cov, b0, beta) == pytest.approx(direct, rel=1e-10)


def test_spark_fit_matches_rows_and_spark_ml(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rng = np.random.default_rng(11)
    x = rng.normal(size=(500, 3)) * [3, 10, 1] + [40, 200, 5]
    y = x @ [-0.3, -0.05, 0.4] + rng.normal(size=500) + 30
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    for cand in [Candidate(1.0, 1.0, True), Candidate(0.5, 0.5, True), Candidate(1.0, 0.0, True)]:
        model = fit_model(df, ["a", "b", "c"], "y", cand)
        beta = np.array(model.coefficients)
        assert kkt_violation(x, y, model.intercept, beta, cand.reg_param, cand.elastic_net_param, True) < 1e-8
        lr = LinearRegression(featuresCol="f", labelCol="y", maxIter=1000, tol=1e-14, standardization=False,
                              regParam=cand.reg_param, elasticNetParam=cand.elastic_net_param)
        ml = lr.fit(VectorAssembler(inputCols=["a", "b", "c"], outputCol="f").transform(df))
        assert np.allclose(ml.coefficients.toArray(), beta, atol=1e-5)
        assert math.isclose(ml.intercept, model.intercept, abs_tol=1e-4)


def test_folds_and_groups_from_one_aggregation(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 2)) + [10, 20]
    y = x @ [1.0, -2.0] + rng.normal(size=300)
    g = rng.integers(0, 3, size=300)
    fold = rng.integers(0, 4, size=300)
    rows = [(int(gi), int(fi), float(a), float(b), float(t)) for gi, fi, (a, b), t in zip(g, fold, x, y)]
    df = spark.createDataFrame(rows, "g int, fold int, a double, b double, y double")
    cand = Candidate(0.1, 0.5, True)
    fits = fit_tasks(df, ["a", "b"], "y", [cand], "fold", n_folds=4, group_cols=["g"]).collect()
    assert len(fits) == 12
    for r in fits:
        fit_mask = (g == r["g"]) & (fold != r["fold"])
        held = (g == r["g"]) & (fold == r["fold"])
        beta = np.array(r["coefficients"])
        assert kkt_violation(x[fit_mask], y[fit_mask], r["intercept"], beta, 0.1, 0.5, True) < 1e-8
        direct = np.mean((y[held] - r["intercept"] - x[held] @ beta) ** 2)
        assert r["eval_mse"] == pytest.approx(direct, rel=1e-9)
        assert r["n_fit"] == fit_mask.sum() and r["n_eval"] == held.sum()


def test_fit_on_no_rows_predicts_null(spark):
    model = fit_model(spark.createDataFrame([], "a double, y double"), ["a"], "y", Candidate(1.0, 1.0, True))
    assert model.coefficient_rows() == [("Intercept", None), ("a", None)]
    assert model.transform(spark.createDataFrame([(1.0,)], "a double")).first()["prediction"] is None


@pytest.mark.parametrize("fit_intercept", [True, False])
def test_nearly_equal_features_reach_the_optimum(fit_intercept):
    rng = np.random.default_rng(5)
    for gap in (1e-2, 1e-4, 1e-6):
        a = rng.standard_normal(300) + 3
        x = np.column_stack([a, a + gap * rng.standard_normal(300), rng.standard_normal(300)])
        y = x @ [1.0, -0.5, 0.3] + 0.1 * rng.standard_normal(300)
        rows, lam = np.column_stack([x, y]), 0.001
        b0, beta, _ = solve_elastic_net(rows.mean(axis=0), np.cov(rows.T, bias=True), lam, 1.0, fit_intercept)
        pull = (x - x.mean(axis=0) * fit_intercept).T @ (y - b0 - x @ beta) / 300
        off = np.where(beta != 0, np.abs(pull - lam * np.sign(beta)), np.maximum(np.abs(pull) - lam, 0))
        assert off.max() < 1e-3 * lam
