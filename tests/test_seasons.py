"""Forecasts, the leaderboard, enriched and cross-validated models, and jobs over empty tables."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.operators.cleaning import FEATURES
from pitlane.operators.profile import profile_text_tables
from pitlane.plans import artifact_jobs, model_jobs
from pitlane.plans.common import in_test, in_train, load_split_rows
from pitlane.sources.tables import read_table


def ridge(x, y, lam):
    """Least squares with an L2 penalty of ``lam`` over the label's spread, by the normal equations."""
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc / len(y) + lam / y.std() * np.eye(x.shape[1]), xc.T @ yc / len(y))
    return y.mean() - x.mean(0) @ beta, beta


def test_leaderboard(spark, sf001, scratch):
    board = {r["model"]: r for r in artifact_jobs.model_leaderboard(spark, sf001, scratch).collect()}
    artifact_jobs.model_leaderboard(spark, sf001, scratch)
    runs = artifact_jobs.recorded_runs(spark, scratch)
    assert len(board) == 15 == runs.count() == runs.select("run_id").distinct().count()
    train, test = (part(load_split_rows(spark, sf001)).toPandas() for part in (in_train, in_test))
    y = test["positionOrder"].to_numpy(float)
    x = np.column_stack([np.ones(len(train)), train[FEATURES].to_numpy(float)])
    beta = np.linalg.lstsq(x, train["positionOrder"].to_numpy(float), rcond=None)[0]
    for name, e in {"mean": y - train["positionOrder"].mean(), "ols": y - beta[0] - test[FEATURES].to_numpy(float) @ beta[1:]}.items():
        r = board[name]
        assert r["n_test"] == len(y) and r["mae"] == pytest.approx(abs(e).mean(), rel=1e-5)
        assert r["mse"] == pytest.approx((e**2).mean(), rel=1e-5) and r["r2"] == pytest.approx(1 - (e**2).mean() / y.var(), abs=1e-5)
    errors = [round(r["rmse"], 6) for r in board.values()]
    assert all(r["rank"] == 1 + sum(e < round(r["rmse"], 6) for e in errors) for r in board.values())


def test_enriched_model_is_optimal(spark, sf001):
    from test_solver import kkt_violation

    got = {r["term"]: r["coefficient"] for r in artifact_jobs.enriched_position_model(spark, sf001).collect()}
    rows = in_train(model_jobs.enriched_rows(spark, sf001)).toPandas()
    x, y = rows[model_jobs.ENRICHED_FEATURES].to_numpy(float), rows["positionOrder"].to_numpy(float)
    beta = np.array([got[f] for f in model_jobs.ENRICHED_FEATURES])
    e = y - got["Intercept"] - x @ beta
    slope = x.T @ e / len(y) - 0.5 / y.std() * beta
    assert abs(e.mean()) < 1e-6
    scale = x.std(0)
    assert all(abs(g - 0.5 * np.sign(b)) < 1e-6 * max(1, s) if b else abs(g) <= 0.5 + 1e-6 for g, b, s in zip(slope, beta, scale))


def test_cross_validated_winner_predicts_test_rows(spark, sf001):
    got = model_jobs.cv_best_predictions(spark, sf001).toPandas()
    chosen = artifact_jobs.cross_validated_search(spark, sf001).where("chosen").first()
    assert set(got["reg_param"]) == {chosen["reg_param"]} and set(got["elastic_net_param"]) == {chosen["elastic_net_param"]}
    test = in_test(load_split_rows(spark, sf001)).toPandas()
    assert sorted(got["resultId"]) == sorted(test["resultId"])
    model = model_jobs.fit_on_train(load_split_rows(spark, sf001), model_jobs.Candidate(
        chosen["reg_param"], chosen["elastic_net_param"], chosen["fit_intercept"]))
    want = dict(zip(test["resultId"], model.intercept + test[FEATURES].to_numpy(float) @ np.array(model.coefficients)))
    assert np.allclose(got["prediction"], [want[i] for i in got["resultId"]], atol=1e-8)


def test_lines_without_an_id_are_kept(spark, odd, scratch):
    results = read_table(spark, odd, "results").withColumn("resultId", F.when(F.col("driverId") != "1", F.col("resultId")))
    path = os.path.join(scratch, "results")
    for _ in range(2):
        artifact_jobs.upsert_results(results, path, buckets=4)
    kept = artifact_jobs.sinks.read_merged(spark, f"{path}-unkeyed", lambda rows: rows.distinct())
    assert kept.count() == results.where("try_cast(resultId as double) is null").distinct().count() > 0


def test_text_profile(spark):
    rows = [("a", "\\N"), ("a", ""), (" a", None), ("A", "x")]
    full, empty = spark.createDataFrame(rows, "p string, q string"), spark.createDataFrame([], "r string")
    got = {tuple(r) for r in profile_text_tables({"full": full, "empty": empty}).select(
        "table_name", "position", "column_name", "n_rows", "n_null", "n_sentinel", "n_distinct").collect()}
    assert got == {("full", 1, "p", 4, 0, 0, 3), ("full", 2, "q", 4, 2, 1, 2), ("empty", 1, "r", 0, 0, 0, 0)}


def test_text_profile_has_more_tasks_for_longer_tables(spark, capsys):
    tables = {name: spark.range(0, 1000, 1, tasks).selectExpr("string(id)", "'x' AS same") for name, tasks in (("a", 30), ("b", 13))}
    found = profile_text_tables(tables)
    assert sorted(tuple(r)[3:] for r in found.select("table_name", "position", "column_name", "n_rows", "n_distinct").collect()) == [(1000, 1), (1000, 1), (1000, 1000), (1000, 1000)]
    found.explain()
    assert re.search(r"hashpartitioning\(table_name#\d+, position#\d+, value#\d+, 43\)", capsys.readouterr().out)
