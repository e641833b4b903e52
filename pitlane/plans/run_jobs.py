"""Jobs over exported model-run records: current runs, rankings, comparisons and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import runs
from pitlane.sources import sinks
from pitlane.sources.storage import fresh_dir
from pitlane.sources.sinks import keep_report
from pitlane.plans import sqlparts as _q
from pitlane.sources.tables import read_table


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.current_runs(read_table(spark, base_dir, "run_log"))


def run_log_latest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the exported records into a current-run table keyed by run_id, twice (a rerun), and return it."""
    path = f"{out_dir or fresh_dir(spark, 'run-log')}/current_runs"
    log = read_table(spark, base_dir, "run_log")
    merge_run_log(log, path)
    merge_run_log(log, path)
    return sinks.read_merged(spark, path, runs.reduce_current).select(*runs.RUN_COLUMNS)


def merge_run_log(run_log: DataFrame, path: str, buckets: int = 16) -> None:
    """Merge exported run records into the current-run table at ``path``."""
    sinks.merge_into(runs.typed_runs(run_log), path, ["run_id"], runs.reduce_current, buckets)


def _finished(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _current(spark, base_dir)
    return cur.where((F.col("status") == "FINISHED") & F.col("rmse").isNotNull())


def best_runs(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` finished runs with the lowest RMSE per experiment (ties by run_id)."""
    top = runs.top_k_per_group(_finished(spark, base_dir), ["experiment_id"],
                               [F.col("rmse").asc(), F.col("run_id").asc()], k, salt_key="run_id")
    return top.select("experiment_id", "rank", "run_id", "rmse", "reg_param", "elastic_net_param",
                      "fit_intercept")


def run_param_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = ["experiment_id", "reg_param", "elastic_net_param", "fit_intercept"]
    return _finished(spark, base_dir).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("rmse").alias("mean_rmse"), F.min("rmse").alias("min_rmse"))


def run_coefficients_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept (position 0) and named coefficients (positions 1..k) of each recorded run."""
    cur = _current(spark, base_dir).where(F.col("coefficients").isNotNull())
    intercept = F.struct(F.lit(0).alias("pos"), F.lit("Intercept").alias("name"),
                         F.col("intercept").alias("value"))
    pairs = F.transform(runs.coefficient_pairs(cur), lambda p, i: F.struct(
        (i + 1).alias("pos"), p["name"].alias("name"), p["value"].alias("value")))
    rows = cur.select("run_id", F.inline(F.concat(F.array(intercept), pairs)))
    return rows.select("run_id", F.col("pos").cast("int").alias("position"), F.col("name").alias("term"),
                       F.col("value").alias("coefficient"))


def run_zero_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: paired features, how many coefficients are exactly zero and their names."""
    cur = _current(spark, base_dir).where(F.col("coefficients").isNotNull())
    pairs = runs.coefficient_pairs(cur)
    zeros = F.transform(F.filter(pairs, lambda p: p["value"] == 0), lambda p: p["name"])
    return cur.select("run_id", F.size(pairs).cast("int").alias("n_features"),
                      F.size(zeros).cast("int").alias("n_zero"), zeros.alias("zero_features"))


def run_metric_consistency(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failed metric checks of current runs, written as a validation report and read back."""
    return keep_report(runs.failed_checks(_current(spark, base_dir)), out_dir, "run_metric_consistency")


def experiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _current(spark, base_dir)
    st = F.col("status")
    return cur.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(st == "FINISHED").alias("n_finished"),
        F.count_if(st == "FAILED").alias("n_failed"),
        F.count_if(st == "RUNNING").alias("n_running"),
        F.min(F.when(st == "FINISHED", F.col("rmse"))).alias("best_rmse"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"))


# --- expected results, stated as DuckDB SQL over the same tables ------------------------------

RUN_LOG_LATEST_SQL = f"WITH {_q.CURRENT_RUNS_CTE} SELECT * FROM cur"

BEST_RUNS_SQL = (
    f"WITH {_q.CURRENT_RUNS_CTE}, f AS (SELECT *, CAST(row_number() OVER (PARTITION BY experiment_id "
    "ORDER BY rmse, run_id) AS INTEGER) AS rank FROM cur WHERE status = 'FINISHED' AND rmse IS NOT NULL) "
    "SELECT experiment_id, rank, run_id, rmse, reg_param, elastic_net_param, fit_intercept FROM f WHERE rank <= 3")

RUN_PARAM_COMPARISON_SQL = (
    f"WITH {_q.CURRENT_RUNS_CTE} SELECT experiment_id, reg_param, elastic_net_param, fit_intercept, "
    "count(*) AS n_runs, avg(rmse) AS mean_rmse, min(rmse) AS min_rmse FROM cur WHERE status = 'FINISHED' "
    "AND rmse IS NOT NULL GROUP BY experiment_id, reg_param, elastic_net_param, fit_intercept")

_PAIRS = (
    "k AS (SELECT run_id, intercept, coefficients, feature_cols, least(len(coefficients), len(feature_cols)) "
    "AS n FROM cur WHERE coefficients IS NOT NULL), "
    "p AS (SELECT run_id, i, feature_cols[i] AS term, coefficients[i] AS coefficient FROM k, "
    "LATERAL (SELECT unnest(generate_series(1, n)) AS i))")

RUN_COEFFICIENTS_LONG_SQL = (
    f"WITH {_q.CURRENT_RUNS_CTE}, {_PAIRS} SELECT run_id, 0 AS position, 'Intercept' AS term, "
    "intercept AS coefficient FROM k UNION ALL SELECT run_id, CAST(i AS INTEGER), term, coefficient FROM p")

RUN_ZERO_COEFFICIENTS_SQL = (
    f"WITH {_q.CURRENT_RUNS_CTE}, {_PAIRS}, z AS (SELECT run_id, list(term ORDER BY i) AS names, count(*) AS n "
    "FROM p WHERE coefficient = 0 GROUP BY run_id) SELECT k.run_id, CAST(k.n AS INTEGER) AS n_features, "
    "CAST(coalesce(z.n, 0) AS INTEGER) AS n_zero, coalesce(z.names, []) AS zero_features FROM k "
    "LEFT JOIN z ON k.run_id = z.run_id")

RUN_METRIC_CONSISTENCY_SQL = (
    f"WITH {_q.CURRENT_RUNS_CTE} "
    "SELECT run_id, 'mse_rmse' AS \"check\" FROM cur WHERE mse IS NOT NULL AND rmse IS NOT NULL AND "
    "abs(mse - rmse * rmse) > 1e-6 * greatest(1.0, mse) "
    "UNION ALL SELECT run_id, 'finished_without_rmse' FROM cur WHERE status = 'FINISHED' AND rmse IS NULL "
    "UNION ALL SELECT run_id, 'length_mismatch' FROM cur WHERE coefficients IS NOT NULL AND "
    "len(coefficients) <> len(feature_cols) "
    "UNION ALL SELECT run_id, 'ends_before_start' FROM cur WHERE end_time < start_time")

EXPERIMENT_SUMMARY_SQL = (
    f"WITH {_q.CURRENT_RUNS_CTE} SELECT experiment_id, count(*) AS n_runs, "
    "count(*) FILTER (WHERE status = 'FINISHED') AS n_finished, count(*) FILTER (WHERE status = 'FAILED') "
    "AS n_failed, count(*) FILTER (WHERE status = 'RUNNING') AS n_running, "
    "min(rmse) FILTER (WHERE status = 'FINISHED') AS best_rmse, min(start_time) AS first_start, "
    "max(end_time) AS last_end FROM cur GROUP BY experiment_id")
