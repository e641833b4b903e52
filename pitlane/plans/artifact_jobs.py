"""Jobs that keep what they compute: run records, saved models, CSV artifacts and merged tables.

Every job takes an output folder (``out_dir``); the ``(spark, base_dir)``
forms pick a fresh folder under the session's shared checkpoint folder.  Run
records go to one table per output folder, partitioned by experiment and
keyed by parameters, so rerunning a job replaces its records instead of
duplicating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.functions.text import lenient_double, lenient_integer
from pitlane.operators import cleaning
from pitlane.operators.cleaning import FEATURES, LABEL
from pitlane.operators.elastic_net import Candidate, ElasticNetModel, mixing_values, model_from_fit, solve_tasks
from pitlane.operators.moments import merge_parts
from pitlane.operators.scoring import METRICS, compare_predictions
from pitlane.plans import model_jobs
from pitlane.plans.common import fit_on_train, in_test, load_split_rows
from pitlane.plans import sqlparts as _q
from pitlane.sources import sinks
from pitlane.sources.models import coefficient_frame, load_model, save_model, save_named_models
from pitlane.sources.storage import fresh_dir
from pitlane.sources.tables import RESULT_ALL, RESULT_SELECTED, read_table

EXPERIMENT = "elastic-net-position"
RUN_KEY = ["experiment", "run_name", "reg_param", "elastic_net_param", "fit_intercept"]


# What only some runs have: other kinds of models' parameters as JSON, and how well predicted orders agree with actual ones.
OPTIONAL_RUN_COLUMNS = {"settings": "string", "rank_correlation": "double"}


def run_id_column() -> F.Column:
    """A stable run id derived from the experiment, the run's name and its parameters."""
    text = F.concat_ws("|", F.col("experiment"), F.col("run_name"), F.format_number(F.col("reg_param"), 6),
                       F.format_number(F.col("elastic_net_param"), 6), F.col("fit_intercept").cast("string"))
    return F.substring(F.sha2(text, 256), 1, 32)


def recorded_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current run records under ``out_dir``."""
    return sinks.read_run_table(spark, f"{out_dir}/runs", RUN_KEY)


def record_runs(runs: DataFrame, out_dir: str) -> None:
    """Merge run records (experiment, parameters, metrics, ...) into ``out_dir``/runs."""
    for column, kind in OPTIONAL_RUN_COLUMNS.items():
        if column not in runs.columns:
            runs = runs.withColumn(column, F.lit(None).cast(kind))
    records = runs.withColumn("run_id", run_id_column()).select(
        "experiment", "run_id", "run_name", "reg_param", "elastic_net_param", "fit_intercept", "n_test", *METRICS, "model_path",
        *OPTIONAL_RUN_COLUMNS)
    sinks.write_run_table(records, f"{out_dir}/runs", RUN_KEY)


def keep_models(test_rows: DataFrame, models: dict[str, tuple[str, ElasticNetModel]], out_dir: str,
                experiment: str = EXPERIMENT) -> DataFrame:
    """Save models and record a run for each, with all metrics over ``test_rows`` from one pass.

    ``models`` maps the id under which a model is saved to its run's name and the
    model.  Returns the records of these runs.
    """
    spark = test_rows.sparkSession
    path = f"{out_dir}/models"
    save_named_models(spark, {saved: model for saved, (_, model) in models.items()}, path)
    scores = compare_predictions(test_rows, {saved: model.prediction() for saved, (_, model) in models.items()})
    runs = spark.createDataFrame(
        [(saved, experiment, name, model.reg_param, model.elastic_net_param, model.fit_intercept, f"{path}#{saved}")
         for saved, (name, model) in models.items()],
        "model string, experiment string, run_name string, reg_param double, elastic_net_param double, "
        "fit_intercept boolean, model_path string")
    runs = runs.join(scores, "model").checkpoint()
    record_runs(runs, out_dir)
    return runs


def baseline_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Clean, split, fit the baseline lasso and score the test rows; keep coefficients, model and run."""
    fit = model_jobs.baseline_fit(spark, base_dir).first()
    model = model_from_fit(fit, FEATURES, LABEL)
    keep_models(in_test(load_split_rows(spark, base_dir)), {"baseline": ("baseline", model)}, out_dir)
    sinks.export_csv(coefficient_frame(spark, f"{out_dir}/models", "baseline").coalesce(1), f"{out_dir}/coefficients")
    rmse = fit["eval_mse"] ** 0.5 if fit["eval_mse"] is not None else None
    return spark.createDataFrame([(fit["n_fit"], fit["n_eval"], rmse)], "n_train bigint, n_test bigint, rmse double")


def lasso_position_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The baseline job end to end: one row of n_train, n_test and test RMSE."""
    return baseline_job(spark, base_dir, fresh_dir(spark, "baseline"))


def model_save_reload(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the baseline, save it, load it back and score the test rows with the loaded copy."""
    out_dir = out_dir or fresh_dir(spark, "model-save-reload")
    rows = load_split_rows(spark, base_dir)
    path = f"{out_dir}/baseline-model"
    save_model(spark, fit_on_train(rows), path)
    loaded = load_model(spark, path)
    return in_test(rows).select("resultId", LABEL, loaded.prediction().alias("prediction"))


SCORED_SCHEMA = "resultId bigint, positionOrder int, prediction double, residual double"


def scored_rows_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the baseline's scored test rows and coefficients as headed CSV; return the rows read back."""
    out_dir = out_dir or fresh_dir(spark, "scored-rows")
    rows = load_split_rows(spark, base_dir)
    model = fit_on_train(rows)
    pred = model.prediction()
    scored = in_test(rows).select("resultId", LABEL, pred.alias("prediction"),
                                    (F.col(LABEL) - pred).alias("residual"))
    sinks.export_csv(scored, f"{out_dir}/scored_rows")
    coefs = spark.createDataFrame([(i, t, v) for i, (t, v) in enumerate(model.coefficient_rows())],
                                  "position int, term string, coefficient double")
    sinks.export_csv(coefs.coalesce(1).orderBy("position").select("term", "coefficient"),
                     f"{out_dir}/coefficients")
    return sinks.read_csv_artifact(spark, f"{out_dir}/scored_rows", SCORED_SCHEMA)


def sweep_job(spark: SparkSession, base_dir: str, out_dir: str, experiment: str = EXPERIMENT) -> DataFrame:
    """The mixing sweep: all fits from one moment pass, every model saved by one write, one run record each.

    Returns the sweep's fit results with their run ids (checkpointed, so later reads do not refit).
    """
    rows = load_split_rows(spark, base_dir)
    fits = model_jobs.mixing_sweep(rows).withColumn("experiment", F.lit(experiment)).withColumn(
        "run_name", F.format_string("sweep alpha=%.1f", F.col("elastic_net_param"))) \
        .withColumn("run_id", run_id_column()).checkpoint()
    models = {f"sweep-{fit['candidate']:02d}": (fit["run_name"], model_from_fit(fit, FEATURES, LABEL))
              for fit in fits.collect()}  # one row per mixing value
    keep_models(in_test(rows), models, out_dir, experiment)
    return fits


def mixing_sweep_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eleven fits with saved models and run records; returns each fit's parameters, RMSE and zero count."""
    fits = sweep_job(spark, base_dir, fresh_dir(spark, "mixing-sweep"))
    return fits.select("elastic_net_param", "reg_param", "fit_intercept", "rmse", "n_zero")


def run_record_append(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the sweep twice into one run table; the table keeps one record per run."""
    out_dir = out_dir or fresh_dir(spark, "run-records")
    sweep_job(spark, base_dir, out_dir)
    sweep_job(spark, base_dir, out_dir)
    return recorded_runs(spark, out_dir).where(F.col("experiment") == EXPERIMENT).select(
        "experiment", "run_id", "reg_param", "elastic_net_param", "fit_intercept", "rmse")


def grid_search_job(spark: SparkSession, base_dir: str, out_dir: str, keep_candidates: bool = True) -> DataFrame:
    """Hold-out search from one pass over the rows: every candidate's coefficients kept, the winner refitted on
    all train rows, scored on the test rows, saved and recorded."""
    bundle = model_jobs.holdout_bundle(spark, base_dir).checkpoint()
    fits = model_jobs.holdout_fits_from(bundle).checkpoint()
    if keep_candidates:
        model_jobs.coefficient_table(fits, FEATURES, ["reg_param", "fit_intercept", "elastic_net_param"]) \
            .write.mode("overwrite").parquet(f"{out_dir}/candidate_coefficients")
    model = model_jobs.refit_winner(bundle, fits, model_jobs.HOLDOUT_TRAIN_PARTS)
    keep_models(in_test(load_split_rows(spark, base_dir)), {"grid-winner": ("grid winner", model)}, out_dir, "grid-search")
    return fits


def grid_search_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    fits = grid_search_job(spark, base_dir, fresh_dir(spark, "grid-search"))
    return fits.select("reg_param", "fit_intercept", "elastic_net_param", "validation_rmse", "chosen")


def grid_best_test_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hold-out winner refitted on all train rows: its parameters and test RMSE, as recorded with the run."""
    out_dir = fresh_dir(spark, "grid-best")
    grid_search_job(spark, base_dir, out_dir, keep_candidates=False)
    runs = recorded_runs(spark, out_dir).where(F.col("experiment") == "grid-search")
    return runs.select("reg_param", "fit_intercept", "elastic_net_param", F.col("rmse").alias("test_rmse"))


def cross_validated_search(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten-fold search from one pass over the rows; the winner is refitted on all train rows, its test
    predictions written and its parameters and test RMSE recorded."""
    out_dir = out_dir or fresh_dir(spark, "cross-validation")
    bundle = model_jobs.cv_bundle(spark, base_dir).checkpoint()
    results = model_jobs.cv_results_from(bundle).checkpoint()
    model = model_jobs.refit_winner(bundle, results, model_jobs.CV_TRAIN_PARTS)
    test_rows = in_test(load_split_rows(spark, base_dir))
    test_rows.select("resultId", LABEL, model.prediction().alias("prediction")) \
        .write.mode("overwrite").parquet(f"{out_dir}/test_predictions")
    keep_models(test_rows, {"cv-winner": ("cv winner", model)}, out_dir, "cross-validation")
    return results.select("fit_intercept", "reg_param", "elastic_net_param", "avg_rmse", "chosen")


def enriched_position_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The enriched model's coefficients; its test metrics are recorded with the run."""
    out_dir = out_dir or fresh_dir(spark, "enriched-model")
    rows = model_jobs.enriched_rows(spark, base_dir).checkpoint()  # the joins behind them run once
    model = fit_on_train(rows, Candidate(1.0, 0.5, True), model_jobs.ENRICHED_FEATURES)
    keep_models(in_test(rows), {"enriched": ("enriched", model)}, out_dir, "enriched-position")
    return coefficient_frame(spark, f"{out_dir}/models", "enriched")


def model_leaderboard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All models of the project and the mean position as a naive guess, ranked by their error on the test rows.

    Each model is saved and has a run record.  Metrics and ranks are NULL without test rows.
    """
    out_dir = out_dir or fresh_dir(spark, "leaderboard")
    parts = model_jobs.holdout_bundle(spark, base_dir).checkpoint()
    folds = model_jobs.cv_bundle(spark, base_dir).checkpoint()
    train = model_jobs.HOLDOUT_TRAIN_PARTS
    n_train, mean, _ = merge_parts([p for p in parts.first()["parts"] if p["part"] in train])
    candidates = {"ols": Candidate(0.0, 0.0, True)} | {f"mixing_{a}": Candidate(1.0, a, True) for a in mixing_values(10)}
    fits = {fit["candidate"]: fit for fit in solve_tasks(parts, list(candidates.values()), fit_parts=train).collect()}
    models = {
        "mean": ElasticNetModel(FEATURES, float(mean[-1]) if n_train else None, [0.0] * len(FEATURES), None, None, None),
        **{name: model_from_fit(fits[i], FEATURES, LABEL) for i, name in enumerate(candidates)},
        "grid": model_jobs.refit_winner(parts, model_jobs.holdout_fits_from(parts), train),
        "cross_validated": model_jobs.refit_winner(folds, model_jobs.cv_results_from(folds), model_jobs.CV_TRAIN_PARTS),
    }
    runs = keep_models(in_test(load_split_rows(spark, base_dir)), {name: (name, m) for name, m in models.items()},
                       out_dir, "leaderboard")
    rank = F.rank().over(Window.orderBy(F.round("rmse", 6)))  # fifteen rows
    return runs.select("model", "reg_param", "elastic_net_param", "fit_intercept", "n_test", *METRICS,
                       F.when(F.col("rmse").isNotNull(), rank).alias("rank"))


# --- ingest and upsert -------------------------------------------------------------------------

def ingest_results(results: DataFrame, out_dir: str) -> dict:
    """Typed table of readable timed lines plus a quarantine of unreadable ones, with line counts.

    Raises if any of the ten selected columns is missing.  The typed table and
    the quarantine (raw text plus the first failing column) are written under
    ``out_dir``; counts of read, dropped, quarantined and written lines are
    written beside them and returned.
    """
    missing = [c for c in RESULT_SELECTED if c not in results.columns]
    if missing:
        raise ValueError(f"results lack columns: {missing}")
    spark = results.sparkSession
    timed = F.coalesce(F.col("fastestLapTime") != F.lit(cleaning.SENTINEL), F.lit(False))
    readable = F.lit(True)
    for c in cleaning.INGEST_ORDER:
        readable = readable & lenient_integer(F.col(c), cleaning.RESULT_TYPES[c]).isNotNull()
    seen = Observation()  # counts the lines that the first write reads
    observed = results.observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(~timed).alias("dropped"),
                               F.count_if(timed & ~readable).alias("quarantined"), F.count_if(timed & readable).alias("written"))
    cleaning.classify_for_ingest(observed).where(F.col("failing_column").isNull()).select(*cleaning.INGEST_ORDER) \
        .write.mode("overwrite").parquet(f"{out_dir}/typed")
    cleaning.classify_for_ingest(results).where(F.col("failing_column").isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in RESULT_SELECTED], "failing_column") \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counts = {k: int(seen.get[k]) for k in ("read", "dropped", "quarantined", "written")}
    spark.createDataFrame(list(counts.items()), "stage string, lines bigint").coalesce(1) \
        .write.mode("overwrite").parquet(f"{out_dir}/counts")
    return counts


def results_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "results-ingest")
    ingest_results(read_table(spark, base_dir, "results"), out_dir)
    return spark.read.parquet(f"{out_dir}/typed")


UPSERT_TYPES = {"resultId": "bigint", "raceId": "bigint", "driverId": "bigint", "constructorId": "bigint",
                "grid": "int", "positionOrder": "int", "laps": "int", "statusId": "int"}
UPSERT_COLUMNS = ["resultId", "raceId", "driverId", "constructorId", "grid", "positionOrder", "points",
                  "laps", "statusId"]


def upsert_rows(results: DataFrame) -> DataFrame:
    """Typed upsert rows with the priority that decides between lines sharing a resultId.

    A disqualification line (statusId text '2') wins; further ties go to the
    greatest tuple of the eighteen raw texts (NULL lowest).
    """
    priority = F.struct(F.coalesce(F.col("statusId") == "2", F.lit(False)).alias("dsq"),
                        F.struct(*[F.col(c) for c in RESULT_ALL]).alias("raw"))
    typed = {c: lenient_integer(F.col(c), t) for c, t in UPSERT_TYPES.items()}
    typed["points"] = lenient_double(F.col("points"))
    return results.select(*[typed[c].alias(c) for c in UPSERT_COLUMNS], priority.alias("_priority"))


def reduce_upserts(rows: DataFrame) -> DataFrame:
    cols = [c for c in rows.columns if c not in ("resultId", sinks.BUCKET)]
    best = F.max_by(F.struct(*cols), F.col("_priority")).alias("r")  # keeps _priority, so rows can be reduced again
    return rows.groupBy("resultId", sinks.BUCKET).agg(best).select("resultId", sinks.BUCKET, "r.*")


def corrected_results(results: DataFrame) -> DataFrame:
    """The current typed line of each resultId among raw results lines."""
    rows = upsert_rows(results).where(F.col("resultId").isNotNull()).withColumn(sinks.BUCKET, F.lit(0))
    return reduce_upserts(rows).select(*UPSERT_COLUMNS)


def corrected_lines(results: DataFrame) -> DataFrame:
    """The raw line behind the current one of each resultId."""
    rows = upsert_rows(results).where(F.col("resultId").isNotNull())
    return rows.groupBy("resultId").agg(F.max("_priority").alias("p")).select("p.raw.*")


def upsert_results(results: DataFrame, path: str, buckets: int = 64) -> None:
    """Merge results lines into the table at ``path`` keyed by resultId.

    Lines without a readable id can't be merged; they are kept, each once, in a
    table of their own at ``path``-unkeyed.
    """
    rows = upsert_rows(results).where(F.col("resultId").isNotNull())
    sinks.merge_into(rows, path, ["resultId"], reduce_upserts, buckets)
    unkeyed = results.where(lenient_integer(F.col("resultId"), "bigint").isNull()).select(*RESULT_ALL)
    sinks.merge_into(unkeyed, f"{path}-unkeyed", RESULT_ALL, DataFrame.distinct, buckets)


def upserted_results(spark: SparkSession, path: str) -> DataFrame:
    """The current line of each resultId merged into ``path``."""
    return sinks.read_merged(spark, path, reduce_upserts).select(*UPSERT_COLUMNS)


def results_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all results lines into an empty keyed table, then merge them again (a rerun)."""
    path = f"{out_dir or fresh_dir(spark, 'results-upsert')}/results"
    results = read_table(spark, base_dir, "results")
    upsert_results(results, path)
    upsert_results(results, path)
    return upserted_results(spark, path)


# --- expected results, stated as DuckDB SQL over the same tables ------------------------------

RESULTS_INGEST_SQL = (
    f"WITH {_q.CLEAN_RESULTS_CTE} SELECT * FROM clean WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND "
    "resultId IS NOT NULL AND positionOrder IS NOT NULL AND points IS NOT NULL AND laps IS NOT NULL AND "
    "fastestLap IS NOT NULL AND fastestLapSpeed IS NOT NULL AND statusId IS NOT NULL")


def _upsert_sql() -> str:
    order = ", ".join(f"raw_{c} DESC NULLS LAST" for c in RESULT_ALL)
    typed = ", ".join([
        f"{_q.lenient_int('resultId', 'BIGINT')} AS resultId", f"{_q.lenient_int('raceId', 'BIGINT')} AS raceId",
        f"{_q.lenient_int('driverId', 'BIGINT')} AS driverId",
        f"{_q.lenient_int('constructorId', 'BIGINT')} AS constructorId", f"{_q.lenient_int('grid')} AS grid",
        f"{_q.lenient_int('positionOrder')} AS positionOrder", f"{_q.lenient_double('points')} AS points",
        f"{_q.lenient_int('laps')} AS laps", f"{_q.lenient_int('statusId')} AS statusId"])
    return (f"WITH t AS (SELECT {typed}, coalesce(statusId = '2', false) AS dsq, "
            f"{', '.join(f'{c} AS raw_{c}' for c in RESULT_ALL)} "
            f"FROM results), r AS (SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY dsq DESC, {order}) "
            "AS rn FROM t WHERE resultId IS NOT NULL) SELECT resultId, raceId, driverId, constructorId, grid, "
            "positionOrder, points, laps, statusId FROM r WHERE rn = 1")


RESULTS_UPSERT_SQL = _upsert_sql()
