"""Jobs over the lap timing feed, pit stops and the car-and-race joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.text import duration_millis, format_lap_millis, lap_time_millis, lenient_integer
from pitlane.functions.times import completed_years, millis_between
from pitlane.operators import laps
from pitlane.operators.cleaning import drop_sentinel
from pitlane.operators.joins import driver_age_at_races, pit_stops_per_car
from pitlane.operators.profile import describe_columns
from pitlane.sources.sinks import keep_report
from pitlane.plans import sqlparts as _q
from pitlane.sources.tables import read_table


def _laps(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lap_times")


def lap_times_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five statistics of lap number, running position and lap milliseconds over every feed row."""
    return describe_columns(_laps(spark, base_dir), ["lap", "position", "milliseconds"])


def driver_race_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Laps, mean and best current lap time per driver and race."""
    pace = laps.car_pace(laps.current_laps(_laps(spark, base_dir), together=laps.CAR_KEY))
    return pace.select("raceId", "driverId", "n_laps", "avg_lap_ms", "best_lap_ms")


def best_lap_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each car's best current lap per race, also as m:ss.SSS text."""
    pace = laps.car_pace(laps.current_laps(_laps(spark, base_dir), together=laps.CAR_KEY)).where(F.col("best_lap_ms").isNotNull())
    return pace.select("raceId", "driverId", "best_lap_ms", format_lap_millis("best_lap_ms").alias("best_lap_text"))


def lap_time_text_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed rows whose lap-time text and milliseconds disagree (repeats as they occur), written and read back."""
    rows = _laps(spark, base_dir).withColumn("parsed_ms", lap_time_millis("time"))
    ms, parsed = F.col("milliseconds"), F.col("parsed_ms")
    bad = (ms.isNotNull() & (parsed.isNull() | (parsed != ms))) | (ms.isNull() & parsed.isNotNull())
    found = rows.where(bad).select("raceId", "driverId", "lap", "recorded_at", "time", "milliseconds", "parsed_ms")
    return keep_report(found, out_dir, "lap_time_text_audit")


def position_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    current = laps.current_laps(_laps(spark, base_dir), with_position=True, together=["raceId"])
    return laps.position_audit(current)


def stint_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Laps, mean lap time and tyre wear of every stint, the laps of a car between two pit stops."""
    current = laps.current_laps(_laps(spark, base_dir), together=laps.CAR_KEY)
    return laps.stints(current, read_table(spark, base_dir, "pit_stops"))


def pit_stop_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return pit_stops_per_car(read_table(spark, base_dir, "pit_stops"))


def pit_duration_millis(spark: SparkSession, base_dir: str) -> DataFrame:
    stops = read_table(spark, base_dir, "pit_stops")
    return stops.select("raceId", "driverId", "stop", "duration", duration_millis("duration").alias("duration_ms"))


def drivers_lap_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver attributes on every lap row (inner equi-join on driverId; the key once, first)."""
    drivers = read_table(spark, base_dir, "drivers").select(
        "driverId", "driverRef", "code", "forename", "surname", "nationality")
    lap_rows = _laps(spark, base_dir).select("driverId", "raceId", "lap", "position", "time", "milliseconds")
    return drivers.join(lap_rows, on=["driverId"], how="inner")


def _car_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    res = read_table(spark, base_dir, "results").select(
        lenient_integer("raceId", "bigint").alias("raceId"),
        lenient_integer("driverId", "bigint").alias("driverId"))
    return res.na.drop().distinct()


def driver_age_at_race(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each driver's age in completed years on the day of each race they entered."""
    return driver_age_at_races(_car_pairs(spark, base_dir), read_table(spark, base_dir, "races"),
                               read_table(spark, base_dir, "drivers"))


def fastest_lap_consistency(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Written and read back: results whose fastest-lap time differs from (or is missing in) the feed's fastest current lap."""
    res = read_table(spark, base_dir, "results").select(
        lenient_integer("raceId", "bigint").alias("raceId"),
        lenient_integer("driverId", "bigint").alias("driverId"),
        lap_time_millis("fastestLapTime").alias("results_ms")).na.drop().distinct()
    best = laps.current_laps(_laps(spark, base_dir), together=laps.CAR_KEY).groupBy("raceId", "driverId").agg(
        F.min("ms").alias("laps_ms"))
    joined = res.join(best, ["raceId", "driverId"], "left")
    found = joined.where(F.col("laps_ms").isNull() | (F.col("laps_ms") != F.col("results_ms"))).select(
        "raceId", "driverId", "results_ms", "laps_ms")
    return keep_report(found, out_dir, "fastest_lap_consistency")


def result_features(spark: SparkSession, base_dir: str, extra_columns: dict[str, Column] | None = None,
                    results: DataFrame | None = None) -> DataFrame:
    """Clean results lines with lap pace, pit stops and driver age joined at the car-and-race grain."""
    results = read_table(spark, base_dir, "results") if results is None else results
    extra = extra_columns or {}
    clean = drop_sentinel(results).select(
        lenient_integer("resultId", "bigint").alias("resultId"),
        lenient_integer("raceId", "bigint").alias("raceId"),
        lenient_integer("driverId", "bigint").alias("driverId"),
        lenient_integer("positionOrder", "int").alias("positionOrder"),
        *[c.alias(n) for n, c in extra.items()])
    pace = laps.car_pace(laps.current_laps(_laps(spark, base_dir), together=laps.CAR_KEY)).select("raceId", "driverId", "avg_lap_ms")
    stops = pit_stops_per_car(read_table(spark, base_dir, "pit_stops")).select(
        "raceId", "driverId", "n_stops", "total_pit_ms")
    # Races and drivers are dimensions (one row per key): joining them per line cannot
    # multiply rows, and Catalyst broadcasts them when their measured size allows.
    race_dates = read_table(spark, base_dir, "races").select("raceId", F.col("date").alias("race_date"))
    births = read_table(spark, base_dir, "drivers").select("driverId", "dob")
    joined = (clean.join(pace, ["raceId", "driverId"], "left")
              .join(stops, ["raceId", "driverId"], "left")
              .join(race_dates, "raceId", "left")
              .join(births, "driverId", "left"))
    return joined.select("resultId", "raceId", "driverId", "positionOrder", "avg_lap_ms",
                         F.coalesce(F.col("n_stops"), F.lit(0).cast("bigint")).alias("n_stops"),
                         "total_pit_ms", completed_years("dob", "race_date").alias("age_years"), *extra.keys())


def result_features_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    return result_features(spark, base_dir)


def lap_ms_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of current lap times per circuit (exact counts)."""
    current = laps.current_laps(_laps(spark, base_dir)).where(F.col("ms").isNotNull())
    races = read_table(spark, base_dir, "races").select("raceId", "circuitId")
    joined = current.join(races, "raceId", "inner")
    q = F.percentile_approx("ms", [0.5, 0.9], accuracy)
    return joined.groupBy("circuitId").agg(F.count(F.lit(1)).alias("n_laps"), q.alias("q")).select(
        "circuitId", "n_laps", F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p90_ms"))


def distinct_drivers_approx(spark: SparkSession, base_dir: str, log2_registers: int = 14) -> DataFrame:
    """Approximate number of distinct drivers with laps in each season (HyperLogLog sketch; small counts are exact)."""
    races = read_table(spark, base_dir, "races").select("raceId", "year")
    joined = _laps(spark, base_dir).select("raceId", "driverId").join(races, "raceId", "inner")
    return joined.groupBy("year").agg(F.hll_sketch_estimate(F.hll_sketch_agg("driverId", log2_registers)).alias("n_drivers"))


def feed_delay_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of arrival delay per race (exact row counts)."""
    rows = _laps(spark, base_dir).select("raceId", millis_between("recorded_at", "crossed_at").alias("delay_ms"))
    q = F.percentile_approx("delay_ms", [0.5, 0.99], accuracy)
    return rows.groupBy("raceId").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q")).select(
        "raceId", "n_rows", F.col("q")[0].cast("bigint").alias("p50_delay_ms"),
        F.col("q")[1].cast("bigint").alias("p99_delay_ms"))


# --- expected results, stated as DuckDB SQL over the same tables ------------------------------

LAP_TIMES_PROFILE_SQL = _q.profile_sql("", "lap_times", ["lap", "position", "milliseconds"])

DRIVER_RACE_PACE_SQL = (
    f"WITH {_q.CURRENT_LAPS_CTE} SELECT raceId, driverId, count(*) AS n_laps, avg(ms) AS avg_lap_ms, "
    "min(ms) AS best_lap_ms FROM cur GROUP BY raceId, driverId")

BEST_LAP_TEXT_SQL = (
    f"WITH {_q.CURRENT_LAPS_CTE}, b AS (SELECT raceId, driverId, min(ms) AS best_lap_ms FROM cur "
    "GROUP BY raceId, driverId) SELECT raceId, driverId, best_lap_ms, "
    "CAST(best_lap_ms // 60000 AS VARCHAR) || ':' || lpad(CAST((best_lap_ms % 60000) // 1000 AS VARCHAR), 2, '0') "
    "|| '.' || lpad(CAST(best_lap_ms % 1000 AS VARCHAR), 3, '0') AS best_lap_text FROM b "
    "WHERE best_lap_ms IS NOT NULL")

LAP_TIME_TEXT_AUDIT_SQL = (
    f"WITH p AS (SELECT raceId, driverId, lap, recorded_at, time, milliseconds, {_q.lap_ms('time')} AS parsed_ms "
    "FROM lap_times) SELECT * FROM p WHERE (milliseconds IS NOT NULL AND (parsed_ms IS NULL OR "
    "parsed_ms <> milliseconds)) OR (milliseconds IS NULL AND parsed_ms IS NOT NULL)")

POSITION_AUDIT_SQL = (
    f"WITH {_q.CURRENT_LAPS_CTE}, c AS (SELECT raceId, driverId, lap, recorded_position, "
    "sum(CASE WHEN lap >= 1 THEN ms END) OVER (PARTITION BY raceId, driverId ORDER BY lap "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_ms, "
    "sum(CASE WHEN lap >= 1 AND ms IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY raceId, driverId "
    "ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS timed FROM cur), "
    "k AS (SELECT *, CAST(row_number() OVER (PARTITION BY raceId, lap ORDER BY cum_ms, driverId) AS INTEGER) "
    "AS computed_position FROM c WHERE timed = lap AND cum_ms IS NOT NULL) "
    "SELECT raceId, driverId, lap, recorded_position, computed_position FROM k "
    "WHERE recorded_position IS NULL OR recorded_position <> computed_position")

STINT_PACE_SQL = (
    f"WITH {_q.CURRENT_LAPS_CTE}, stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops WHERE lap IS NOT NULL), "
    "n AS (SELECT c.raceId, c.driverId, c.lap, c.ms, "
    "(SELECT count(*) FROM stops s WHERE s.raceId = c.raceId AND s.driverId = c.driverId AND s.lap < c.lap) AS before, "
    "EXISTS (SELECT 1 FROM stops s WHERE s.raceId = c.raceId AND s.driverId = c.driverId AND s.lap = c.lap) AS stops "
    "FROM cur c) SELECT raceId, driverId, CAST(before + 1 AS INTEGER) AS stint, min(lap) AS first_lap, "
    "max(lap) AS last_lap, count(*) AS n_laps, avg(ms) FILTER (NOT stops) AS avg_lap_ms, "
    "CASE WHEN count(ms) FILTER (NOT stops) > 1 THEN regr_slope(ms, lap) FILTER (NOT stops) END AS wear_ms_per_lap "
    "FROM n GROUP BY raceId, driverId, before")

PIT_STOP_SUMMARY_SQL = (
    "WITH s AS (SELECT raceId, driverId, stop, max(milliseconds) AS ms FROM pit_stops GROUP BY ALL) "
    "SELECT raceId, driverId, count(*) AS n_stops, CAST(sum(ms) AS BIGINT) AS total_pit_ms, "
    "max(ms) AS longest_stop_ms FROM s GROUP BY raceId, driverId")

PIT_DURATION_MILLIS_SQL = (
    f"SELECT raceId, driverId, stop, duration, {_q.duration_ms('duration')} AS duration_ms FROM pit_stops")

DRIVERS_LAP_JOIN_SQL = (
    "SELECT d.driverId, d.driverRef, d.code, d.forename, d.surname, d.nationality, l.raceId, l.lap, "
    "l.position, l.time, l.milliseconds FROM drivers d JOIN lap_times l ON d.driverId = l.driverId")

_PAIRS_CTE = (f"pairs AS (SELECT DISTINCT {_q.lenient_int('raceId', 'BIGINT')} AS raceId, "
              f"{_q.lenient_int('driverId', 'BIGINT')} AS driverId FROM results), "
              "kept AS (SELECT * FROM pairs WHERE raceId IS NOT NULL AND driverId IS NOT NULL)")

DRIVER_AGE_AT_RACE_SQL = (
    f"WITH {_PAIRS_CTE} SELECT k.raceId, k.driverId, r.date AS race_date, {_q.age_years('d.dob', 'r.date')} "
    "AS age_years FROM kept k LEFT JOIN races r ON k.raceId = r.raceId LEFT JOIN drivers d "
    "ON k.driverId = d.driverId")

FASTEST_LAP_CONSISTENCY_SQL = (
    f"WITH {_q.CURRENT_LAPS_CTE}, b AS (SELECT raceId, driverId, min(ms) AS laps_ms FROM cur GROUP BY ALL), "
    f"r AS (SELECT DISTINCT {_q.lenient_int('raceId', 'BIGINT')} AS raceId, "
    f"{_q.lenient_int('driverId', 'BIGINT')} AS driverId, {_q.lap_ms('fastestLapTime')} AS results_ms "
    "FROM results), k AS (SELECT * FROM r WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND "
    "results_ms IS NOT NULL) SELECT k.raceId, k.driverId, k.results_ms, b.laps_ms FROM k LEFT JOIN b "
    "ON k.raceId = b.raceId AND k.driverId = b.driverId WHERE b.laps_ms IS NULL OR b.laps_ms <> k.results_ms")

RESULT_FEATURES_JOINED_SQL = (
    f"WITH {_q.CURRENT_LAPS_CTE}, "
    f"c AS (SELECT {_q.lenient_int('resultId', 'BIGINT')} AS resultId, {_q.lenient_int('raceId', 'BIGINT')} "
    f"AS raceId, {_q.lenient_int('driverId', 'BIGINT')} AS driverId, {_q.lenient_int('positionOrder')} "
    f"AS positionOrder FROM results WHERE fastestLapTime <> {_q.SENTINEL_SQL}), "
    "pace AS (SELECT raceId, driverId, avg(ms) AS avg_lap_ms FROM cur GROUP BY ALL), "
    "s AS (SELECT raceId, driverId, stop, max(milliseconds) AS ms FROM pit_stops GROUP BY ALL), "
    "st AS (SELECT raceId, driverId, count(*) AS n_stops, CAST(sum(ms) AS BIGINT) AS total_pit_ms FROM s "
    "GROUP BY ALL) SELECT c.resultId, c.raceId, c.driverId, c.positionOrder, pace.avg_lap_ms, "
    "coalesce(st.n_stops, 0) AS n_stops, st.total_pit_ms, "
    f"{_q.age_years('d.dob', 'r.date')} AS age_years FROM c "
    "LEFT JOIN pace ON c.raceId = pace.raceId AND c.driverId = pace.driverId "
    "LEFT JOIN st ON c.raceId = st.raceId AND c.driverId = st.driverId "
    "LEFT JOIN races r ON c.raceId = r.raceId LEFT JOIN drivers d ON c.driverId = d.driverId")


def driver_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per driver and race entered: race date and finishing position (the best of repeated lines).

    The position is NULL where no line has a readable one; the start still counts.
    """
    res = read_table(spark, base_dir, "results").select(
        lenient_integer("raceId", "bigint").alias("raceId"),
        lenient_integer("driverId", "bigint").alias("driverId"),
        lenient_integer("positionOrder", "int").alias("positionOrder"))
    starts = res.na.drop(subset=["raceId", "driverId"]).groupBy("raceId", "driverId").agg(F.min("positionOrder").alias("position"))
    races = read_table(spark, base_dir, "races").select("raceId", F.col("date").alias("race_date"))
    return starts.join(races, "raceId", "inner")


def driver_form(spark: SparkSession, base_dir: str, days: int = 365) -> DataFrame:
    """Each start with the driver's number of starts and mean finishing position over the preceding ``days``.

    A trailing window in time, computed as a bucketed range join: each start
    looks up the same driver's starts in its own ``days``-long date bucket and
    the previous one (each prior start is copied into its bucket and the next),
    keeping those strictly before it and at most ``days`` days back.  The join
    key is (driver, bucket), so a driver who enters every race is spread over
    many buckets instead of sitting whole in one task, and each bucket holds a
    bounded stretch of races.
    """
    starts = driver_starts(spark, base_dir)
    day = F.unix_date("race_date")
    probe = starts.select("driverId", "raceId", "race_date",
                          F.floor(day / days).cast("bigint").alias("bucket"))
    prior = starts.select("driverId", F.col("race_date").alias("prior_date"), F.col("position").alias("prior_pos"),
                          F.explode(F.array(F.floor(day / days).cast("bigint"),
                                            F.floor(day / days).cast("bigint") + 1)).alias("bucket"))
    window_ok = (F.col("prior_date") < F.col("race_date")) & \
        (F.date_diff(F.col("race_date"), F.col("prior_date")) <= days)
    pairs = probe.join(prior, ["driverId", "bucket"], "inner").where(window_ok)
    form = pairs.groupBy("driverId", "raceId").agg(F.count(F.lit(1)).alias("n_prior_starts"),
                                                   F.avg("prior_pos").alias("prior_mean_position"))
    return probe.join(form, ["driverId", "raceId"], "left").select(
        "raceId", "driverId", "race_date",
        F.coalesce(F.col("n_prior_starts"), F.lit(0).cast("bigint")).alias("n_prior_starts"),
        "prior_mean_position")
