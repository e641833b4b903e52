"""Reduction and reading of exported model-run records.

An experiment store exports each run one or more times: exact repeats, and a
``RUNNING`` run exported again once it ends.  The current record of a run is
chosen by a total order -- a record with an end time beats one without, then
the latest end time, then FINISHED over FAILED over RUNNING -- with a keyed
window, so the reduction is safe to re-apply to its own output (merging
batches in any order gives one table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.text import lenient_double

STATUS_RANK = {"FINISHED": 3, "FAILED": 2, "RUNNING": 1}

RUN_COLUMNS = ["run_id", "experiment_id", "run_name", "reg_param", "elastic_net_param", "fit_intercept",
               "max_iter", "status", "rmse", "mse", "mae", "r2", "intercept", "coefficients",
               "feature_cols", "start_time", "end_time"]


def status_rank(c: Column) -> Column:
    expr = F.lit(0)
    for name, rank in STATUS_RANK.items():
        expr = F.when(c == name, F.lit(rank)).otherwise(expr)
    return expr


def record_priority() -> list[Column]:
    """Order of a run's records with its current record first.

    A record with an end time beats one without, then the latest end time, then
    FINISHED over FAILED over RUNNING.  Records still tied should be copies; if
    they are not, the one that carries an RMSE (then the lower RMSE) wins, so
    the choice never depends on row order.
    """
    end = F.col("end_time")
    return [end.isNotNull().desc(), end.desc_nulls_last(), status_rank(F.col("status")).desc(),
            F.col("rmse").isNotNull().desc(), F.col("rmse").asc()]


def parse_bool(c: Column) -> Column:
    t = F.lower(F.trim(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_int(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def typed_runs(run_log: DataFrame) -> DataFrame:
    """Parameters parsed from their logged text; unreadable text becomes NULL."""
    return run_log.withColumns({
        "reg_param": lenient_double(F.col("reg_param")),
        "elastic_net_param": lenient_double(F.col("elastic_net_param")),
        "fit_intercept": parse_bool(F.col("fit_intercept")),
        "max_iter": parse_int(F.col("max_iter")),
    })


def _first_per_run(rows: DataFrame, partition: list[str]) -> DataFrame:
    # A run has a handful of exported records, so one shuffle by run and one sort pick the current one.
    w = Window.partitionBy(*partition).orderBy(*record_priority())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_runs(run_log: DataFrame) -> DataFrame:
    """One current, typed record per run_id."""
    return typed_runs(_first_per_run(run_log.select(*RUN_COLUMNS), ["run_id"]))


def reduce_current(rows: DataFrame) -> DataFrame:
    """Keep each run's current record; rows may carry extra grouping columns (such as a storage bucket)."""
    extra = [c for c in rows.columns if c not in RUN_COLUMNS]
    return _first_per_run(rows, ["run_id", *extra]).select("run_id", *extra, *[c for c in RUN_COLUMNS if c != "run_id"])


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    salt_buckets: int = 64, salt_key: str | None = None) -> DataFrame:
    """Top ``k`` rows per group by ``order``, with a ``rank`` column (1 = best).

    Two stages keep a hot group out of a single task: first the top k within
    (group, salt) where salt spreads a group's rows over ``salt_buckets``
    partitions, then the top k among those survivors (at most
    k * salt_buckets rows per group).
    """
    # The salt comes from the row's own values, so a retried task assigns the same salt.
    salted_by = [F.col(salt_key)] if salt_key else [F.col(c) for c in df.columns]
    salt = F.pmod(F.xxhash64(*salted_by), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)
    return ranked.drop("_salt", "_r")


def coefficient_pairs(runs: DataFrame) -> Column:
    """(name, value) pairs of feature_cols and coefficients up to the shorter length."""
    k = F.least(F.size("coefficients"), F.size("feature_cols"))
    return F.arrays_zip(F.slice("feature_cols", 1, k).alias("name"),
                        F.slice("coefficients", 1, k).alias("value"))


def failed_checks(runs: DataFrame) -> DataFrame:
    """One row per run and failed consistency check."""
    mse, rmse = F.col("mse"), F.col("rmse")
    checks = F.array(
        F.when(mse.isNotNull() & rmse.isNotNull()
               & (F.abs(mse - rmse * rmse) > 1e-6 * F.greatest(F.lit(1.0), mse)), F.lit("mse_rmse")),
        F.when((F.col("status") == "FINISHED") & rmse.isNull(), F.lit("finished_without_rmse")),
        F.when(F.col("coefficients").isNotNull()
               & (F.size("coefficients") != F.size("feature_cols")), F.lit("length_mismatch")),
        F.when(F.col("end_time") < F.col("start_time"), F.lit("ends_before_start")),
    )
    exploded = runs.select("run_id", F.explode(checks).alias("check"))
    return exploded.where(F.col("check").isNotNull())
