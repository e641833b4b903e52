"""Jobs over the raw results lines: profiling, audits, previews, features and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.text import lap_time_millis, lenient_integer
from pitlane.functions.times import format_epoch
from pitlane.operators import cleaning
from pitlane.operators.joins import with_finish_class
from pitlane.operators.profile import describe_columns
from pitlane.operators.splits import (FOLD_SEED, TEST_SEED, TRAIN_BUCKETS, VALIDATION_SEED, random_split)
from pitlane.functions.hashing import md5_bucket
from pitlane.sources.sinks import keep_report
from pitlane.plans import sqlparts as _q
from pitlane.sources.tables import RESULT_ALL, read_table


def _results(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "results")


def results_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of the nine cleaned columns, rounded to four places."""
    clean = cleaning.clean_results(_results(spark, base_dir))
    return describe_columns(clean, ["raceId", "driverId", "resultId", "positionOrder", "points", "laps",
                                    "fastestLap", "fastestLapSpeed", "statusId"])


def label_feature_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.label_feature_frame(_results(spark, base_dir))


def complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.complete_rows(_results(spark, base_dir))


def results_cast_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well each column converts, written to ``out_dir`` (that of the ingest, beside its typed table) and read back."""
    return keep_report(cleaning.cast_audit(_results(spark, base_dir)), out_dir, "cast_audit")


def results_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.results_preview(_results(spark, base_dir))


def results_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.duplicate_report(_results(spark, base_dir))


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.feature_matrix(_results(spark, base_dir))


def _result_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    ids = _results(spark, base_dir).select(lenient_integer("resultId", "bigint").alias("resultId"))
    return ids.where(F.col("resultId").isNotNull()).distinct()


def train_test_split(spark: SparkSession, base_dir: str, seed: int = 12345) -> DataFrame:
    """Every distinct result id with its hash bucket and side of the 90/10 split."""
    bucket = md5_bucket("resultId", f"{seed}:")
    return _result_ids(spark, base_dir).select(
        "resultId", bucket.alias("bucket"),
        F.when(bucket < TRAIN_BUCKETS, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def fold_assignment(spark: SparkSession, base_dir: str, n_folds: int = 10) -> DataFrame:
    """Each training id's validation role and cross-validation fold."""
    ids = _result_ids(spark, base_dir).where(md5_bucket("resultId", TEST_SEED) < TRAIN_BUCKETS)
    return ids.select(
        "resultId",
        F.when(md5_bucket("resultId", VALIDATION_SEED) >= TRAIN_BUCKETS, F.lit("validation"))
        .otherwise(F.lit("fit")).alias("role"),
        md5_bucket("resultId", FOLD_SEED, n_folds).alias("fold"))


def random_split_fraction(spark: SparkSession, base_dir: str, seed: int = 12345) -> DataFrame:
    """Row counts of a seeded per-row 90/10 split of the model rows."""
    rows = random_split(cleaning.model_rows(_results(spark, base_dir)), 0.1, seed)
    is_test = F.col("split") == "test"
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~is_test).cast("bigint").alias("n_train"),
                    F.count_if(is_test).cast("bigint").alias("n_test"))


def fastest_lap_millis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's fastest-lap text and its value in milliseconds."""
    return _results(spark, base_dir).select(
        "resultId", "fastestLapTime", lap_time_millis("fastestLapTime").alias("fastest_lap_ms"))


def fastest_lap_clock_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's fastest-lap time as whole seconds since 1970 (UTC) and as that instant's mm:ss.SSSSSS clock text."""
    seconds = F.expr("fastest_lap_ms div 1000")
    return fastest_lap_millis(spark, base_dir).select(
        "resultId", "fastestLapTime", seconds.alias("epoch_seconds"),
        # The text has no hours, so the second of the hour is enough and no time is too long for a timestamp.
        format_epoch(seconds % 3600, "mm:ss.SSSSSS").alias("clock_text"))


def status_label_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean lines with their finishing-status text and coarse finish class."""
    raw = cleaning.drop_sentinel(_results(spark, base_dir))
    rows = raw.select(lenient_integer("resultId", "bigint").alias("resultId"),
                      lenient_integer("statusId", "int").alias("statusId"))
    labelled = with_finish_class(rows, read_table(spark, base_dir, "finish_status"))
    return labelled.select("resultId", "statusId", "status", "finish_class")


# --- expected results, stated as DuckDB SQL over the same tables ------------------------------

_PROFILED = ["raceId", "driverId", "resultId", "positionOrder", "points", "laps", "fastestLap",
             "fastestLapSpeed", "statusId"]

RESULTS_PROFILE_SQL = _q.profile_sql(_q.CLEAN_RESULTS_CTE, "clean", _PROFILED)

LABEL_FEATURE_FRAME_SQL = (
    f"WITH {_q.CLEAN_RESULTS_CTE} SELECT positionOrder AS label, laps AS feature1, fastestLap AS feature2, "
    "fastestLapSpeed AS feature3, statusId AS feature4, driverId AS feature5, raceId AS feature6 FROM clean")

COMPLETE_ROWS_SQL = (
    "SELECT raceId, driverId, resultId, positionOrder, points, laps, fastestLap, fastestLapTime, "
    "fastestLapSpeed, statusId FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND "
    "resultId IS NOT NULL AND positionOrder IS NOT NULL AND points IS NOT NULL AND laps IS NOT NULL AND "
    "fastestLap IS NOT NULL AND fastestLapTime IS NOT NULL AND fastestLapSpeed IS NOT NULL AND "
    "statusId IS NOT NULL")


def _cast_audit_sql() -> str:
    parts = []
    for c in RESULT_ALL:
        v = _q.lenient_int(c, "BIGINT")
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS n_lines, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {c} = {_q.SENTINEL_SQL}) AS n_sentinel, "
            f"count(*) FILTER (WHERE {v} IS NOT NULL) AS n_integer, "
            f"count(*) FILTER (WHERE {v} IS NOT NULL AND regexp_matches(trim({c}), '[.][0-9]*[1-9]')) "
            f"AS n_truncated, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> {_q.SENTINEL_SQL} AND {v} IS NULL) "
            f"AS n_unreadable FROM results")
    return " UNION ALL ".join(parts)


RESULTS_CAST_AUDIT_SQL = _cast_audit_sql()

RESULTS_PREVIEW_SQL = (
    f"WITH {_q.CLEAN_RESULTS_CTE} SELECT resultId, raceId, driverId, positionOrder, points, laps, fastestLap, "
    "fastestLapSpeed, statusId FROM clean ORDER BY resultId NULLS FIRST, raceId NULLS FIRST, driverId NULLS FIRST, "
    "positionOrder NULLS FIRST, points NULLS FIRST, laps NULLS FIRST, fastestLap NULLS FIRST, "
    "fastestLapSpeed NULLS FIRST, statusId NULLS FIRST LIMIT 20")


def _duplicate_sql() -> str:
    cols = ", ".join(RESULT_ALL)
    return (f"WITH v AS (SELECT {cols}, count(*) AS n FROM results GROUP BY {cols}) "
            "SELECT resultId, CAST(sum(n) AS BIGINT) AS n_lines, count(*) AS n_versions FROM v "
            "GROUP BY resultId HAVING sum(n) >= 2")


RESULTS_DUPLICATE_REPORT_SQL = _duplicate_sql()

FEATURE_MATRIX_SQL = (
    f"WITH {_q.MODEL_ROWS_CTE} SELECT resultId, positionOrder AS label, "
    "[CAST(laps AS DOUBLE), CAST(fastestLap AS DOUBLE), CAST(fastestLapSpeed AS DOUBLE), "
    "CAST(statusId AS DOUBLE), CAST(driverId AS DOUBLE), CAST(raceId AS DOUBLE)] AS features FROM model")

_IDS_CTE = (f"ids AS (SELECT DISTINCT {_q.lenient_int('resultId', 'BIGINT')} AS resultId FROM results), "
            "kept AS (SELECT resultId FROM ids WHERE resultId IS NOT NULL)")

TRAIN_TEST_SPLIT_SQL = (
    f"WITH {_IDS_CTE} SELECT resultId, {_q.md5_bucket('resultId', '12345:')} AS bucket, "
    f"CASE WHEN {_q.md5_bucket('resultId', '12345:')} < 9000 THEN 'train' ELSE 'test' END AS split FROM kept")

FOLD_ASSIGNMENT_SQL = (
    f"WITH {_IDS_CTE} SELECT resultId, CASE WHEN {_q.md5_bucket('resultId', '7:')} >= 9000 THEN 'validation' "
    f"ELSE 'fit' END AS role, {_q.md5_bucket('resultId', 'fold12345:', 10)} AS fold FROM kept "
    f"WHERE {_q.md5_bucket('resultId', '12345:')} < 9000")

FASTEST_LAP_MILLIS_SQL = (
    f"SELECT resultId, fastestLapTime, {_q.lap_ms('fastestLapTime')} AS fastest_lap_ms FROM results")

STATUS_LABEL_JOIN_SQL = (
    f"WITH c AS (SELECT {_q.lenient_int('resultId', 'BIGINT')} AS resultId, {_q.lenient_int('statusId')} AS "
    f"statusId FROM results WHERE fastestLapTime <> {_q.SENTINEL_SQL}) "
    "SELECT c.resultId, c.statusId, s.status, CASE WHEN c.statusId IS NULL OR s.status IS NULL THEN 'unknown' "
    "WHEN c.statusId = 1 THEN 'finished' WHEN c.statusId = 2 THEN 'disqualified' "
    "WHEN starts_with(s.status, '+') THEN 'lapped' ELSE 'retired' END AS finish_class "
    "FROM c LEFT JOIN finish_status s ON c.statusId = s.statusId")

FASTEST_LAP_CLOCK_TEXT_SQL = (
    f"WITH t AS (SELECT resultId, fastestLapTime, {_q.lap_ms('fastestLapTime')} // 1000 AS s FROM results) "
    "SELECT resultId, fastestLapTime, s AS epoch_seconds, lpad(CAST(s // 60 % 60 AS VARCHAR), 2, '0') || ':' || "
    "lpad(CAST(s % 60 AS VARCHAR), 2, '0') || '.000000' AS clock_text FROM t")
