"""Model jobs checked against brute force on the collected rows (the test tables are small).

Each fitted model must satisfy the optimality conditions of its objective on
the raw rows, and every reported metric must equal a direct computation.
"""

import hashlib
import math

import numpy as np
import pytest

from pitlane.operators.cleaning import FEATURES
from pitlane.plans import artifact_jobs, model_jobs, results_jobs
from pitlane.plans.common import load_split_rows
from test_solver import kkt_violation


def _bucket(seed: str, key: int, n: int = 10000) -> int:
    return int(hashlib.md5(f"{seed}{key}".encode()).hexdigest()[:8], 16) % n


@pytest.fixture(scope="module")
def rows(spark, sf001):
    data = load_split_rows(spark, sf001).select("resultId", "positionOrder", *FEATURES).collect()
    ids = np.array([r["resultId"] for r in data])
    x = np.array([[float(r[f]) for f in FEATURES] for r in data])
    y = np.array([float(r["positionOrder"]) for r in data])
    train = np.array([_bucket("12345:", i) < 9000 for i in ids])
    return ids, x, y, train


def _coef(df):
    out = {r["term"]: r["coefficient"] for r in df.collect()}
    return out["Intercept"], np.array([out[f] for f in FEATURES])


@pytest.mark.parametrize("job,lam,alpha,intercept", [
    (model_jobs.fit_elastic_net, 1.0, 0.5, True), (model_jobs.fit_ridge, 1.0, 0.0, True),
    (model_jobs.fit_ols, 0.0, 0.0, True), (model_jobs.fit_no_intercept_lasso, 1.0, 1.0, False),
])
def test_fits_are_optimal(spark, sf001, rows, job, lam, alpha, intercept):
    _, x, y, train = rows
    b0, beta = _coef(job(spark, sf001))
    if not intercept:
        assert b0 == 0.0
    assert kkt_violation(x[train], y[train], b0, beta, lam, alpha, intercept) < 1e-7


def test_standardized_fit_is_optimal(spark, sf001, rows):
    _, x, y, train = rows
    b0, beta = _coef(model_jobs.fit_standardized(spark, sf001))
    w = x[train].std(axis=0)
    assert kkt_violation(x[train], y[train], b0, beta, 0.3, 1.0, True, weights=w) < 1e-7


def test_baseline_metrics_by_hand(spark, sf001, rows):
    from pitlane.plans.artifact_jobs import lasso_position_baseline

    _, x, y, train = rows
    b0, beta = _coef(model_jobs._fit_coefficients(spark, sf001, model_jobs.BASELINE))
    assert kkt_violation(x[train], y[train], b0, beta, 1.0, 1.0, True) < 1e-7
    e = y[~train] - b0 - x[~train] @ beta
    summary = lasso_position_baseline(spark, sf001).first()
    assert summary["n_train"] == train.sum() and summary["n_test"] == (~train).sum()
    assert summary["rmse"] == pytest.approx(math.sqrt(np.mean(e * e)), rel=1e-9)
    m = model_jobs.eval_metrics(spark, sf001).first()
    assert m["mae"] == pytest.approx(np.mean(np.abs(e)), rel=1e-9)
    assert m["r2"] == pytest.approx(1 - np.mean(e * e) / y[~train].var(), rel=1e-9)
    s = model_jobs.eval_summary(spark, sf001).first()
    et = y[train] - b0 - x[train] @ beta
    assert s["min_residual"] == pytest.approx(et.min()) and s["max_residual"] == pytest.approx(et.max())
    assert s["dof"] == train.sum() - 7
    pred = b0 + x[train] @ beta
    assert s["explained_variance"] == pytest.approx(np.mean((pred - y[train].mean()) ** 2), rel=1e-9)


def test_holdout_search_by_brute_force(spark, sf001, rows):
    ids, x, y, train = rows
    got = {(r["reg_param"], r["fit_intercept"], r["elastic_net_param"]): r
           for r in artifact_jobs.grid_search_holdout(spark, sf001).collect()}
    assert len(got) == 88
    val = np.array([_bucket("7:", i) >= 9000 for i in ids]) & train
    fit = train & ~val
    coefs = {(r["reg_param"], r["fit_intercept"], r["elastic_net_param"]): r
             for r in model_jobs.zero_coefficient_counts(spark, sf001).collect()}
    sub = model_jobs.grid_submodel_coefficients(spark, sf001).collect()
    assert len(sub) == 616
    best, best_key = None, None
    for lam in [0.01, 0.1, 1.0, 10.0]:
        for fi in [False, True]:
            for a in [i / 10 for i in range(11)]:
                key = (lam, fi, a)
                terms = {r["term"]: r["coefficient"] for r in sub if (r["reg_param"], r["fit_intercept"],
                                                                       r["elastic_net_param"]) == key}
                b0, beta = terms["Intercept"], np.array([terms[f] for f in FEATURES])
                assert kkt_violation(x[fit], y[fit], b0, beta, lam, a, fi) < 1e-6
                e = y[val] - b0 - x[val] @ beta
                rmse = math.sqrt(np.mean(e * e))
                assert got[key]["validation_rmse"] == pytest.approx(rmse, rel=1e-8)
                assert coefs[key]["n_zero"] == int(np.sum(np.abs(beta) < 1e-9))
                if best is None or round(rmse, 10) < round(best, 10):
                    best, best_key = rmse, key
    assert [k for k, r in got.items() if r["chosen"]] == [best_key]


def test_cross_validation_by_brute_force(spark, sf001, rows):
    ids, x, y, train = rows
    res = artifact_jobs.cross_validated_search(spark, sf001).collect()
    assert len(res) == 50 and sum(r["chosen"] for r in res) == 1
    folds = np.array([_bucket("fold12345:", i, 10) for i in ids])
    # Spot-check three candidates, fitting each fold with the exact solver on raw rows.
    from pitlane.operators.solver import solve_elastic_net

    for r in res[:3]:
        rmses = []
        for k in range(10):
            f = train & (folds != k)
            h = train & (folds == k)
            data = np.column_stack([x[f], y[f]])
            mean = data.mean(axis=0)
            cov = (data - mean).T @ (data - mean) / f.sum()
            b0, beta, _ = solve_elastic_net(mean, cov, r["reg_param"], r["elastic_net_param"], r["fit_intercept"])
            rmses.append(math.sqrt(np.mean((y[h] - b0 - x[h] @ beta) ** 2)))
        assert r["avg_rmse"] == pytest.approx(np.mean(rmses), rel=1e-8)


def test_sweep_and_path(spark, sf001, rows):
    _, x, y, train = rows
    sweep = artifact_jobs.mixing_sweep_runs(spark, sf001).collect()
    assert sorted(r["elastic_net_param"] for r in sweep) == [i / 10 for i in range(11)]
    path = model_jobs.regularization_path(spark, sf001).collect()
    assert len(path) == 42
    for lam in model_jobs.PATH_PENALTIES:
        terms = {r["term"]: r["coefficient"] for r in path if r["reg_param"] == lam}
        beta = np.array([terms[f] for f in FEATURES])
        assert kkt_violation(x[train], y[train], terms["Intercept"], beta, lam, 1.0, True) < 1e-7


def test_predictions_cover_every_row(spark, sf001, rows):
    ids, x, y, train = rows
    pred = model_jobs.predict_positions(spark, sf001).collect()
    assert len(pred) == len(ids)
    assert all(abs(r["residual"] - (r["positionOrder"] - r["prediction"])) < 1e-9 for r in pred)
    by_driver = model_jobs.residuals_by_driver(spark, sf001).collect()
    assert sum(r["n_test"] for r in by_driver) == (~train).sum()


def test_random_split_proportion(spark, sf001):
    r = results_jobs.random_split_fraction(spark, sf001).first()
    assert r["n_train"] + r["n_test"] == r["n_rows"]
    assert abs(r["n_test"] - 0.1 * r["n_rows"]) <= 4 * math.sqrt(0.09 * r["n_rows"]) + 1


def test_per_season_models_are_optimal(spark, sf001, rows):
    from pitlane.sources.tables import read_table

    _, x, y, train = rows
    years = {r["raceId"]: r["year"] for r in read_table(spark, sf001, "races").collect()}
    season = np.array([years.get(int(r), -1) for r in x[:, FEATURES.index("raceId")]])
    coefs = model_jobs.per_season_models(spark, sf001).collect()
    fitted = {r["year"] for r in coefs}
    expected = {int(yr) for yr in np.unique(season[train]) if yr != -1 and np.sum(train & (season == yr)) >= 7}
    assert fitted == expected
    for yr in fitted:
        terms = {r["term"]: r["coefficient"] for r in coefs if r["year"] == yr}
        beta = np.array([terms[f] for f in FEATURES])
        m = train & (season == yr)
        assert kkt_violation(x[m], y[m], terms["Intercept"], beta, 1.0, 1.0, True) < 1e-7


def test_learning_curve_by_brute_force(spark, sf001, rows):
    from pitlane.operators.solver import solve_elastic_net

    ids, x, y, train = rows
    tenth = np.array([_bucket("12345:", i) // 1000 for i in ids])
    got = {r["train_tenths"]: r for r in model_jobs.learning_curve(spark, sf001).collect()}
    assert sorted(got) == list(range(1, 10))
    test = tenth == 9
    for k, r in got.items():
        f = tenth < k
        data = np.column_stack([x[f], y[f]])
        mean = data.mean(axis=0)
        cov = (data - mean).T @ (data - mean) / f.sum()
        b0, beta, _ = solve_elastic_net(mean, cov, 1.0, 1.0, True)
        assert kkt_violation(x[f], y[f], b0, beta, 1.0, 1.0, True) < 1e-7
        assert r["n_fit"] == f.sum() and r["n_eval"] == test.sum()
        assert r["test_rmse"] == pytest.approx(math.sqrt(np.mean((y[test] - b0 - x[test] @ beta) ** 2)), rel=1e-9)


def test_cv_fold_metrics_average_to_search(spark, sf001):
    folds = model_jobs.cv_fold_metrics(spark, sf001).collect()
    assert len(folds) == 500
    means = {}
    for r in folds:
        means.setdefault((r["fit_intercept"], r["reg_param"], r["elastic_net_param"]), []).append(r["rmse"])
    for r in artifact_jobs.cross_validated_search(spark, sf001).collect():
        assert r["avg_rmse"] == pytest.approx(np.mean(means[(r["fit_intercept"], r["reg_param"],
                                                             r["elastic_net_param"])]), rel=1e-12)


def test_residuals_by_constructor_cover_test_rows(spark, sf001, rows):
    _, _, _, train = rows
    got = model_jobs.residuals_by_constructor(spark, sf001).collect()
    assert sum(r["n_test"] for r in got) == (~train).sum()


def test_sweep_coefficients_are_optimal(spark, sf001, rows):
    _, x, y, train = rows
    got = model_jobs.sweep_coefficients(spark, sf001).collect()
    assert len(got) == 77
    for a in [i / 10 for i in range(11)]:
        terms = {r["term"]: r["coefficient"] for r in got if r["elastic_net_param"] == a}
        beta = np.array([terms[f] for f in FEATURES])
        assert kkt_violation(x[train], y[train], terms["Intercept"], beta, 1.0, a, True) < 1e-7


def test_ten_iteration_sweep_against_optimum(spark, sf001):
    rows = model_jobs.lasso_ten_iterations(spark, sf001).collect()
    assert len(rows) == 77
    # Pure L2 is solved directly by the library, so ten iterations already reach the optimum there.
    ridge = [r for r in rows if r["elastic_net_param"] == 0.0]
    assert all(r["abs_gap"] < 1e-8 * max(1.0, abs(r["coefficient_optimum"])) for r in ridge)
    assert all(r["abs_gap"] == abs(r["coefficient_stopped"] - r["coefficient_optimum"]) for r in rows)


def test_grid_winner_refit_and_test_score(spark, sf001, rows):
    from pitlane.plans import artifact_jobs

    _, x, y, train = rows
    got = artifact_jobs.grid_best_test_score(spark, sf001).first()
    chosen = [r for r in artifact_jobs.grid_search_holdout(spark, sf001).collect() if r["chosen"]][0]
    assert (got["reg_param"], got["fit_intercept"], got["elastic_net_param"]) == \
        (chosen["reg_param"], chosen["fit_intercept"], chosen["elastic_net_param"])
    from pitlane.operators.solver import solve_elastic_net

    data = np.column_stack([x[train], y[train]])
    mean = data.mean(axis=0)
    cov = (data - mean).T @ (data - mean) / train.sum()
    b0, beta, _ = solve_elastic_net(mean, cov, got["reg_param"], got["elastic_net_param"], got["fit_intercept"])
    assert kkt_violation(x[train], y[train], b0, beta, got["reg_param"], got["elastic_net_param"],
                         got["fit_intercept"]) < 1e-7
    e = y[~train] - b0 - x[~train] @ beta
    assert got["test_rmse"] == pytest.approx(math.sqrt(np.mean(e * e)), rel=1e-9)


@pytest.mark.parametrize("job,key", [(model_jobs.residuals_by_driver, "driverId"),
                                     (model_jobs.rmse_by_season, "year"),
                                     (model_jobs.residuals_by_status, "finish_class"),
                                     (model_jobs.residuals_by_constructor, "constructorId")])
def test_breakdowns_match_row_scoring(spark, sf001, job, key):
    from pitlane.operators.joins import with_finish_class
    from pitlane.operators.scoring import regression_metrics
    from pitlane.plans.common import fit_on_train, in_test
    from pitlane.sources.tables import read_table

    rows = load_split_rows(spark, sf001, extra_types={"constructorId": "bigint"})
    rows = rows.join(read_table(spark, sf001, "races").select("raceId", "year"), "raceId", "left")
    rows = with_finish_class(rows, read_table(spark, sf001, "finish_status"))
    direct = {r[key]: r for r in regression_metrics(fit_on_train(rows).transform(in_test(rows)),
                                                    group_cols=[key]).collect()}
    got = {r[key]: r for r in job(spark, sf001).collect()}
    assert set(got) == set(direct)
    for k, r in got.items():
        assert r["n_test"] == direct[k]["n_test"]
        assert r["rmse"] == pytest.approx(direct[k]["rmse"], rel=1e-9, abs=1e-9)
        if "mean_residual" in r:
            assert r["mean_residual"] == pytest.approx(direct[k]["mean_residual"], rel=1e-9, abs=1e-9)
