"""Race forecasts, resampled coefficients, importance and the nonlinear model, against direct computations."""

import itertools

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F
from pitlane.operators.cleaning import FEATURES, LABEL
from pitlane.operators.elastic_net import Candidate, fit_model
from pitlane.operators.importance import feature_importance
from pitlane.operators.resampling import resampled_fits
from pitlane.operators.solver import solve_elastic_net
from pitlane.plans import artifact_jobs, insight_jobs
from pitlane.plans.common import in_test, in_train, load_split_rows


def test_importance_is_the_mean_over_all_orders(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 3))
    x = np.column_stack([x, x[:, 0] * 2, np.ones(200)])  # a collinear and a constant feature
    y = x @ [1.0, 0.5, 0, 0, 0] + 0.3 * x[:, 1] * x[:, 2] + rng.normal(size=200)
    names = list("abcde")
    rows = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], [*names, "y"])

    def r2(chosen):
        design = np.column_stack([np.ones(200), x[:, list(chosen)]])
        return 1 - ((y - design @ np.linalg.lstsq(design, y, rcond=None)[0]) ** 2).mean() / y.var()

    orders = list(itertools.permutations(range(5)))
    want = [np.mean([r2(o[: o.index(k) + 1]) - r2(o[: o.index(k)]) for o in orders]) for k in range(5)]
    found = {r["feature"]: r for r in feature_importance(rows, names, "y").collect()}
    assert [found[n]["importance"] for n in names] == pytest.approx(want, abs=1e-9)
    assert [found[n]["r2_alone"] for n in names] == pytest.approx([r2([k]) for k in range(5)], abs=1e-9)
    assert found["a"]["rank"] == found["d"]["rank"] == 1 and found["e"]["importance"] == 0
    for none in (rows.where("false"), rows.withColumn("y", F.lit(1.0))):
        assert {tuple(r)[1:] for r in feature_importance(none, names, "y").collect()} == {(None, None, None)}


def test_resamples_are_fits_on_redrawn_groups(spark):
    """With two groups, every draw is one of three mixes, and each fit equals the one on that mix's rows."""
    rng = np.random.default_rng(3)
    x, group, test = rng.normal(size=(60, 2)), np.arange(60) % 2, np.arange(60) % 5 == 0
    y = x @ [2.0, 1.0] + 3 * group + rng.normal(size=60)
    rows = spark.createDataFrame([(int(g), float(a), float(b), float(v), "test" if t else "train") for g, (a, b), v, t in zip(group, x, y, test)],
                                 "g long, a double, b double, y double, split string")
    mixes = []
    for times in ([2, 0], [1, 1], [0, 2]):
        weight = np.array(times)[group]
        data = np.repeat(np.column_stack([x, y]), np.where(test, 0, weight), axis=0)
        b0, beta, _ = solve_elastic_net(data.mean(0), np.cov(data.T, bias=True), 0.5, 1.0, True, False)
        miss = np.repeat(y - b0 - x @ beta, np.where(test, weight, 0))
        mixes.append((b0, *beta, (miss**2).mean() ** 0.5))
    for block_groups in (1, 10):
        fits = resampled_fits(rows.repartition(3), ["a", "b"], "y", "g", Candidate(0.5, 1.0, True), resamples=200, block_groups=block_groups).collect()
        drawn = [min(range(3), key=lambda k: abs(mixes[k][0] - r["intercept"])) for r in fits]
        assert all((r["intercept"], *r["coefficients"], r["rmse"]) == pytest.approx(mixes[k]) for r, k in zip(fits, drawn))
        assert len(fits) == 200 and 70 < drawn.count(1) < 130 and 25 < drawn.count(0) < 75


def test_intervals(spark, sf001):
    found = {r["term"]: r for r in insight_jobs.coefficient_intervals(spark, sf001, resamples=200).collect()}
    assert list(sorted(found)) == sorted(["Intercept", *FEATURES, "rmse"])
    assert all(r["lower"] <= r["estimate"] <= r["upper"] for t, r in found.items() if t in ("Intercept", "statusId", "rmse"))
    assert found["rmse"]["share_zero"] is None and found["statusId"]["share_zero"] == 0


def test_forest_beats_the_linear_model(spark, sf001, scratch):
    scored = insight_jobs.nonlinear_position_model(spark, sf001, scratch)
    rows = load_split_rows(spark, sf001)
    linear = fit_model(in_train(rows), FEATURES, LABEL, Candidate(0.0, 0.0, True)).transform(in_test(rows))
    forest, plain = (df.agg(F.sqrt(F.avg((F.col(LABEL) - F.col("prediction")) ** 2)), F.count("*")).first() for df in (scored, linear))
    assert forest[1] == plain[1] and forest[0] <= 0.9 * plain[0]
    assert artifact_jobs.recorded_runs(spark, scratch).count() == len(insight_jobs.FOREST_SETTINGS)
    assert RandomForestRegressionModel.load(f"{scratch}/forest").getNumTrees == 40
