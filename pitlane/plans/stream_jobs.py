"""Streaming jobs run to completion over the feed files, returning their final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.plans import sqlparts as _q
from pitlane.sources.storage import fresh_dir
from pitlane.streaming import feeds


def lap_times_stream_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = feeds.run_lap_stream(spark, base_dir, out_dir or fresh_dir(spark, "lap-stream"), derived=())
    return feeds.read_lap_state(spark, out_dir).select(
        "raceId", "driverId", "lap", "position", "time", "milliseconds", "crossed_at", "recorded_at")


def lap_stream_race_progress(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = feeds.run_lap_stream(spark, base_dir, out_dir or fresh_dir(spark, "lap-stream"),
                                   derived=("race_progress",))
    return spark.read.parquet(f"{out_dir}/race_progress").select(
        "raceId", "driverId", "laps_completed", "timed_laps", "total_ms", "last_crossed_at")


def lap_stream_windowed_pace(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = feeds.run_lap_stream(spark, base_dir, out_dir or fresh_dir(spark, "lap-stream"),
                                   derived=("windowed_pace",))
    return spark.read.parquet(f"{out_dir}/windowed_pace").select("raceId", "window_start", "n_laps", "avg_ms")


def lap_stream_late_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    path = feeds.run_late_rows_stream(spark, base_dir, out_dir or fresh_dir(spark, "late-rows"))
    return spark.read.parquet(path)


def pit_stops_stream_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    path = feeds.run_pit_stream(spark, base_dir, out_dir or fresh_dir(spark, "pit-stream"))
    return feeds.read_pit_stops(spark, path).select("raceId", "driverId", "stop", "lap", "time", "duration",
                                           "milliseconds")


def lap_stream_silent_cars(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cars that stayed away from the line for more than three minutes while their race went on."""
    out_dir = feeds.run_silence_stream(spark, base_dir, out_dir or fresh_dir(spark, "silent-cars"))
    return feeds.read_silences(spark, out_dir).select("raceId", "driverId", "silent_from", "last_lap", "resumed_at")


# --- expected results, stated as DuckDB SQL over the same tables ------------------------------

LAP_STREAM_RACE_PROGRESS_SQL = (
    f"WITH {_q.CURRENT_LAPS_CTE} SELECT c.raceId, c.driverId, max(c.lap) AS laps_completed, "
    "count(c.ms) AS timed_laps, CAST(sum(c.ms) AS BIGINT) AS total_ms, max(a.last_crossed_at) AS last_crossed_at "
    "FROM cur c JOIN allrows a ON c.raceId = a.raceId AND c.driverId = a.driverId AND c.lap = a.lap "
    "GROUP BY c.raceId, c.driverId")

LAP_STREAM_WINDOWED_PACE_SQL = (
    f"WITH {_q.CURRENT_LAPS_CTE} SELECT raceId, to_timestamp(floor(epoch(crossed_at) / 600) * 600) AS window_start, "
    "count(*) AS n_laps, avg(ms) AS avg_ms FROM cur GROUP BY ALL")

LAP_STREAM_LATE_ROWS_SQL = (
    "SELECT raceId, driverId, lap, crossed_at, recorded_at, "
    "CAST(floor((epoch_us(recorded_at) - epoch_us(crossed_at)) / 1000000) AS BIGINT) AS delay_seconds "
    "FROM lap_times WHERE epoch_us(recorded_at) - epoch_us(crossed_at) > 3600000000")

PIT_STOPS_STREAM_MERGE_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY lap DESC NULLS LAST, "
    "time DESC NULLS LAST, duration DESC NULLS LAST, milliseconds DESC NULLS LAST) AS rn FROM pit_stops) "
    "SELECT raceId, driverId, stop, lap, time, duration, milliseconds FROM r WHERE rn = 1")

LAP_STREAM_SILENT_CARS_SQL = (
    "WITH c AS (SELECT raceId, driverId, crossed_at, max(lap) AS lap FROM lap_times GROUP BY ALL), "
    "n AS (SELECT raceId, driverId, crossed_at AS silent_from, "
    "max(lap) OVER (PARTITION BY raceId, driverId ORDER BY crossed_at) AS last_lap, "
    "lead(crossed_at) OVER (PARTITION BY raceId, driverId ORDER BY crossed_at) AS resumed_at, "
    "max(crossed_at) OVER (PARTITION BY raceId) AS race_end FROM c) "
    "SELECT raceId, driverId, silent_from, last_lap, resumed_at FROM n WHERE race_end > silent_from + INTERVAL 180 SECONDS "
    "AND (resumed_at IS NULL OR resumed_at > silent_from + INTERVAL 180 SECONDS)")
