"""Position-model jobs: fits, scoring, evaluation, sweeps, searches and breakdowns.

Each job reads the ``results`` table (and side tables where needed) from a
folder and returns one DataFrame.  All fits go through the moment engine in
``pitlane.operators.elastic_net``: one scan reduces the rows, the exact solver
runs on the executors, and only coefficients come back to be turned into a
scoring expression.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.cleaning import FEATURES, LABEL
from pitlane.operators.elastic_net import (
    Candidate, ElasticNetModel, coefficient_table, fit_tasks, grid, mixing_values, model_from_fit, moment_bundle, rank_candidates,
    solve_tasks, zero_features)
from pitlane.operators.scoring import regression_metrics, training_summary
from pitlane.operators.splits import with_fold, with_holdout_role
from pitlane.plans.common import BASELINE, fit_on_train, load_split_rows, in_test, in_train
from pitlane.operators.moments import bundle_parts
from pitlane.sources.tables import read_table

# The 88-candidate grid of the hold-out search, in grid order (last varies fastest).
HOLDOUT_GRID = dict(reg_params=[0.01, 0.1, 1.0, 10.0], fit_intercepts=[False, True], mixings=mixing_values(10))
# The 50-candidate grid of the cross-validated search.
CV_GRID = dict(fit_intercepts=[True, False], reg_params=[0.001, 0.01, 0.1, 1.0, 10.0],
               mixings=[0.0, 0.25, 0.5, 0.75, 1.0])
CV_FOLDS = 10
# Penalties traced by the regularization path.
PATH_PENALTIES = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]


def baseline_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The baseline lasso fitted on train and scored on test from one pass over the rows (one result row)."""
    bundle = moment_bundle(load_split_rows(spark, base_dir), FEATURES, LABEL, "split")
    return solve_tasks(bundle, [BASELINE], fit_parts=["train"], eval_parts=["test"])


def _fit_coefficients(spark: SparkSession, base_dir: str, candidate: Candidate) -> DataFrame:
    rows = load_split_rows(spark, base_dir)
    fits = fit_tasks(in_train(rows), FEATURES, LABEL, [candidate], F.lit("all"))
    return coefficient_table(fits, FEATURES, [])


def fit_elastic_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named coefficients of the mixed-penalty fit (penalty 1, mixing 0.5, intercept)."""
    return _fit_coefficients(spark, base_dir, Candidate(1.0, 0.5, True))


def fit_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named coefficients of the pure L2 fit (penalty 1, intercept)."""
    return _fit_coefficients(spark, base_dir, Candidate(1.0, 0.0, True))


def fit_ols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named coefficients of the unpenalized least-squares fit with an intercept."""
    return _fit_coefficients(spark, base_dir, Candidate(0.0, 0.0, True))


def fit_standardized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasso (penalty 0.3) whose L1 weights are the features' spreads; coefficients on the original scale."""
    return _fit_coefficients(spark, base_dir, Candidate(0.3, 1.0, True, standardize=True))


def fit_no_intercept_lasso(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasso through the origin (penalty 1), solved to the exact optimum."""
    return _fit_coefficients(spark, base_dir, Candidate(1.0, 1.0, False))


def predict_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model row scored by the baseline lasso, with its split side and residual."""
    rows = load_split_rows(spark, base_dir)
    model = fit_on_train(rows)
    pred = model.prediction()
    return rows.select("resultId", "split", LABEL, pred.alias("prediction"),
                       (F.col(LABEL) - pred).alias("residual"))


def eval_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-set RMSE, MSE, MAE and R^2 of the baseline lasso (one row)."""
    rows = load_split_rows(spark, base_dir)
    model = fit_on_train(rows)
    scored = model.transform(in_test(rows))
    return regression_metrics(scored).select("n_test", "rmse", "mse", "mae", "r2")


def eval_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training summary of the baseline lasso (one row)."""
    rows = load_split_rows(spark, base_dir)
    model = fit_on_train(rows)
    return training_summary(model.transform(in_train(rows)), len(FEATURES))


def mixing_sweep(rows: DataFrame, reg_param: float = 1.0, fit_intercept: bool = True,
                 mixings: list[float] | None = None) -> DataFrame:
    """Fit one model per mixing value on train and score each on test, all from one moment pass."""
    mixings = mixing_values(10) if mixings is None else mixings
    cands = [Candidate(reg_param, a, fit_intercept) for a in mixings]
    fits = fit_tasks(rows, FEATURES, LABEL, cands, "split", fit_parts=["train"], eval_parts=["test"])
    n_zero = F.size(F.filter("coefficients", lambda b: b == 0)).cast("int")
    return fits.select("candidate", "elastic_net_param", "reg_param", "fit_intercept",
                       F.sqrt("eval_mse").alias("rmse"), n_zero.alias("n_zero"), "intercept", "coefficients",
                       "n_fit", "sweeps", "n_eval", "eval_mse")


def holdout_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moments of the fitting slice, the validation slice and the test side, from one pass over the rows.

    The two train slices together are all training rows, so the winner's refit
    and its test score need no further pass either.
    """
    rows = with_holdout_role(load_split_rows(spark, base_dir))
    part = F.when(F.col("split") == "test", F.lit("test")).otherwise(F.col("role"))
    return moment_bundle(rows, FEATURES, LABEL, part)


HOLDOUT_TRAIN_PARTS = ["fit", "validation"]


def holdout_fits_from(bundle: DataFrame) -> DataFrame:
    """Every grid candidate fitted on the fitting slice and scored on the validation slice."""
    fits = solve_tasks(bundle, grid(**HOLDOUT_GRID), fit_parts=["fit"], eval_parts=["validation"])
    return rank_candidates(fits.withColumn("validation_rmse", F.sqrt("eval_mse")), "validation_rmse")


def holdout_fits(spark: SparkSession, base_dir: str) -> DataFrame:
    return holdout_fits_from(holdout_bundle(spark, base_dir))


def refit_winner(bundle: DataFrame, results: DataFrame, train_parts: list[str]):
    """The chosen candidate refitted on all train parts of the bundle and scored on its test part.

    Without rows to choose by, the model has no parameters and predicts NULL.
    """
    best = results.where("chosen").first()
    if best is None:
        return ElasticNetModel(FEATURES, None, [None] * len(FEATURES), None, None, None, LABEL, {"eval_mse": None})
    winner = Candidate(best["reg_param"], best["elastic_net_param"], best["fit_intercept"])
    refit = solve_tasks(bundle, [winner], fit_parts=train_parts, eval_parts=["test"]).first()
    return model_from_fit(refit, FEATURES, LABEL)


def grid_submodel_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every grid candidate's fitted coefficients as rows keyed by candidate and term."""
    fits = holdout_fits(spark, base_dir)
    return coefficient_table(fits, FEATURES, ["reg_param", "fit_intercept", "elastic_net_param"])


def zero_coefficient_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grid candidate: how many and which features its fit sets to zero."""
    fits = holdout_fits(spark, base_dir)
    zeros = zero_features(fits, FEATURES)
    return fits.select("reg_param", "fit_intercept", "elastic_net_param",
                       F.size(zeros).cast("int").alias("n_zero"), zeros.alias("zero_features"))


def cv_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moments of each training fold and of the test side, from one pass over the rows."""
    rows = with_fold(load_split_rows(spark, base_dir), CV_FOLDS)
    part = F.when(F.col("split") == "test", F.lit("test")).otherwise(F.col("fold").cast("string"))
    return moment_bundle(rows, FEATURES, LABEL, part)


CV_TRAIN_PARTS = [str(k) for k in range(CV_FOLDS)]


def cv_candidates() -> list[Candidate]:
    return grid(CV_GRID["reg_params"], CV_GRID["fit_intercepts"], CV_GRID["mixings"],
                order=("fit_intercept", "reg_param", "elastic_net_param"))


def cv_results_from(bundle: DataFrame) -> DataFrame:
    """Mean held-out RMSE over ten folds for each of the 50 candidates, with the winner marked."""
    fits = solve_tasks(bundle, cv_candidates(), n_folds=CV_FOLDS)
    per_cand = fits.groupBy("candidate", "fit_intercept", "reg_param", "elastic_net_param").agg(
        F.avg(F.sqrt("eval_mse")).alias("avg_rmse"))
    return rank_candidates(per_cand, "avg_rmse")


def cv_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return cv_results_from(cv_bundle(spark, base_dir))


def cv_best_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-row predictions of the cross-validated winner refitted on all train rows."""
    bundle = cv_bundle(spark, base_dir).checkpoint()
    model = refit_winner(bundle, cv_results_from(bundle), CV_TRAIN_PARTS)
    return in_test(load_split_rows(spark, base_dir)).select(
        "resultId", LABEL, model.prediction().alias("prediction"),
        F.lit(model.reg_param).alias("reg_param"), F.lit(model.fit_intercept).alias("fit_intercept"),
        F.lit(model.elastic_net_param).alias("elastic_net_param"))


def regularization_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasso coefficients at growing penalties, with a flag for those at zero."""
    rows = in_train(load_split_rows(spark, base_dir))
    cands = [Candidate(lam, 1.0, True) for lam in PATH_PENALTIES]
    fits = fit_tasks(rows, FEATURES, LABEL, cands, F.lit("all"))
    table = coefficient_table(fits, FEATURES, ["reg_param"])
    return table.withColumn("is_zero", F.abs("coefficient") < 1e-9)


def _season_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    races = read_table(spark, base_dir, "races").select("raceId", "year")
    return load_split_rows(spark, base_dir).join(races, "raceId", "left")


def per_season_models(spark: SparkSession, base_dir: str, min_rows: int = 7) -> DataFrame:
    """A baseline lasso per season (seasons with at least ``min_rows`` train rows)."""
    rows = in_train(_season_rows(spark, base_dir)).where(F.col("year").isNotNull())
    fits = fit_tasks(rows, FEATURES, LABEL, [BASELINE], F.lit("all"), group_cols=["year"])
    return coefficient_table(fits.where(F.col("n_fit") >= min_rows), FEATURES, ["year"])


def test_breakdown(rows: DataFrame, group_col: str) -> DataFrame:
    """Baseline lasso test errors per value of ``group_col``, from one pass over the rows.

    A rollup over (split, group) yields, in one aggregation, the moments of the
    whole training side (which fit the model) and of each group's test rows
    (which score it); the per-group metrics are then column arithmetic on those
    moments.  No group's rows are ever gathered in one place.
    """
    from pitlane.operators.moments import moment_aggregates
    from pitlane.operators.scoring import moment_residual_metrics

    moments = rows.rollup("split", group_col).agg(*moment_aggregates([*FEATURES, LABEL]),
                                                  F.grouping_id().alias("_level")).persist()
    try:
        train = moments.where((F.col("_level") == 1) & (F.col("split") == "train")).withColumn("part", F.lit("train"))
        model = model_from_fit(solve_tasks(bundle_parts(train), [BASELINE]).first(), FEATURES, LABEL)
        per_group = moments.where((F.col("_level") == 0) & (F.col("split") == "test"))
        return moment_residual_metrics(per_group, model.intercept, model.coefficients) \
            .select(group_col, "n_test", "rmse", "mean_residual").checkpoint()
    finally:
        moments.unpersist()


def rmse_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    races = read_table(spark, base_dir, "races").select("raceId", "year")
    rows = load_split_rows(spark, base_dir).join(races, "raceId", "left")
    return test_breakdown(rows, "year").select("year", "n_test", "rmse")


def residuals_by_driver(spark: SparkSession, base_dir: str) -> DataFrame:
    return test_breakdown(load_split_rows(spark, base_dir), "driverId")


def residuals_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    from pitlane.operators.joins import with_finish_class

    status = read_table(spark, base_dir, "finish_status")
    rows = with_finish_class(load_split_rows(spark, base_dir), status)
    return test_breakdown(rows, "finish_class")


# Features of the enriched model: the results' own columns plus joined pace, stops and age.
ENRICHED_FEATURES = ["laps", "fastestLapSpeed", "statusId", "avg_lap_ms", "n_stops", "age_years"]


def enriched_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    from pitlane.plans.lap_jobs import result_features

    from pitlane.functions.text import lenient_integer
    from pitlane.operators.splits import with_split

    results = read_table(spark, base_dir, "results")
    joined = result_features(spark, base_dir, extra_columns={
        "laps": lenient_integer("laps", "int"),
        "fastestLapSpeed": lenient_integer("fastestLapSpeed", "int"),
        "statusId": lenient_integer("statusId", "int")}, results=results)
    rows = joined.na.drop(subset=["resultId", LABEL, *ENRICHED_FEATURES])
    return with_split(rows).drop("bucket")


def lasso_ten_iterations(spark: SparkSession, base_dir: str, max_iter: int = 10, parallelism: int = 4) -> DataFrame:
    """The mixing sweep (penalty 1, mixing 0 to 1; mixing 1 is the baseline lasso) as a solver stopped
    after ten iterations fits it, beside the exact optimum, per mixing value and term.

    The stopped fits use Spark ML's LinearRegression (OWL-QN for L1 penalties)
    on unscaled features, one distributed fit per mixing value over the same
    persisted training rows; the optimum comes from the moment engine.  The gap
    column shows what stopping early costs.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = load_split_rows(spark, base_dir)
    train = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(in_train(rows)) \
        .select("features", LABEL).persist()
    try:
        lr = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                              maxIter=max_iter, regParam=1.0, standardization=False)
        mixings = mixing_values(10)

        def fit(alpha: float) -> list[float]:
            model = lr.copy({lr.elasticNetParam: alpha}).fit(train)
            return [float(model.intercept)] + [float(b) for b in model.coefficients.toArray()]

        # The fits are independent distributed jobs; submitting a few at once keeps executors busy,
        # as the library's own tuning classes do with their parallelism setting.
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            stopped = dict(zip(mixings, pool.map(fit, mixings)))
    finally:
        train.unpersist()
    terms = F.array(*[F.lit(t) for t in ["Intercept", *FEATURES]])
    table = spark.createDataFrame([(a, v) for a, v in stopped.items()],
                                  "elastic_net_param double, stopped array<double>")
    exact = mixing_sweep(rows).select("elastic_net_param", F.concat(F.array("intercept"), "coefficients")
                                      .alias("optimum"))
    zipped = F.arrays_zip(terms.alias("term"), F.col("stopped").alias("coefficient_stopped"),
                          F.col("optimum").alias("coefficient_optimum"))
    out = table.join(exact, "elastic_net_param").select("elastic_net_param", F.inline(zipped))
    return out.withColumn("abs_gap", F.abs(F.col("coefficient_stopped") - F.col("coefficient_optimum")))


def cv_fold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out RMSE of every candidate of the ten-fold search on every fold, with fit and held-out sizes.

    The spread behind each candidate's mean: a candidate that wins on average
    but is erratic across folds shows it here.
    """
    fits = solve_tasks(cv_bundle(spark, base_dir), cv_candidates(), n_folds=CV_FOLDS)
    return fits.select("fit_intercept", "reg_param", "elastic_net_param", "fold", "n_fit", "n_eval",
                       F.sqrt("eval_mse").alias("rmse"))


# Training-set sizes of the learning curve, as tenths of the hash buckets (the test side is the last tenth).
LEARNING_TENTHS = list(range(1, 10))


def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of the baseline lasso trained on growing slices of the training rows.

    Rows are grouped by tenths of their split bucket; slice k trains on the
    first k tenths (all inside the training side) and every slice is scored on
    the same test tenth.  All nine fits come from one moment aggregation.
    """
    rows = load_split_rows(spark, base_dir, keep_bucket=True)
    tenth = F.floor(F.col("bucket") / 1000).cast("int")
    schedule = [(k, [str(j) for j in range(k)], ["9"]) for k in LEARNING_TENTHS]
    fits = fit_tasks(rows, FEATURES, LABEL, [BASELINE], tenth, schedule=schedule)
    return fits.select(F.col("fold").alias("train_tenths"), "n_fit", "n_eval",
                       F.sqrt("eval_mse").alias("test_rmse"))


def residuals_by_constructor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test errors of the baseline lasso per constructor (team), to see which cars the model misjudges."""
    rows = load_split_rows(spark, base_dir, extra_types={"constructorId": "bigint"})
    return test_breakdown(rows, "constructorId")


def sweep_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named coefficients of every mixing-sweep model (penalty 1, intercept), as rows keyed by mixing and term."""
    sweep = mixing_sweep(load_split_rows(spark, base_dir))
    return coefficient_table(sweep, FEATURES, ["elastic_net_param"])
