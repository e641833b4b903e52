"""Shared pieces of the DuckDB SQL that states what each job is expected to return.

The jobs themselves run on Spark; these snippets are only used to write the
independent SQL statement of a job's result, against which tests compare it.
"""

from __future__ import annotations

SENTINEL_SQL = "'\\N'"
NUMBER_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
LAP_RE = "([0-9]+):([0-5][0-9])[.]([0-9]{1,3})"
SECONDS_RE = "([0-9]+)[.]([0-9]{1,3})"
TIME_RE = "([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])"


def lenient_int(c: str, t: str = "INTEGER") -> str:
    """Integer part of trimmed number text, NULL when unreadable or out of range."""
    x = f"trim({c})"
    return (f"(CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') THEN TRY_CAST("
            f"(CASE WHEN {x} LIKE '-%' THEN '-' ELSE '' END) || "
            f"coalesce(nullif(regexp_extract({x}, '^[+-]?([0-9]*)', 1), ''), '0') AS {t}) END)")


def lenient_double(c: str) -> str:
    x = f"trim({c})"
    return f"(CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') THEN TRY_CAST({x} AS DOUBLE) END)"


def lap_ms(c: str) -> str:
    x = f"trim({c})"
    return (f"(CASE WHEN regexp_full_match({x}, '{LAP_RE}') THEN "
            f"TRY_CAST(regexp_extract({x}, '^([0-9]+):', 1) AS BIGINT) * 60000 + "
            f"CAST(regexp_extract({x}, ':([0-9][0-9])[.]', 1) AS BIGINT) * 1000 + "
            f"CAST(rpad(regexp_extract({x}, '[.]([0-9]+)$', 1), 3, '0') AS BIGINT) END)")


def duration_ms(c: str) -> str:
    x = f"trim({c})"
    return (f"(CASE WHEN regexp_full_match({x}, '{SECONDS_RE}') THEN "
            f"TRY_CAST(regexp_extract({x}, '^([0-9]+)[.]', 1) AS BIGINT) * 1000 + "
            f"CAST(rpad(regexp_extract({x}, '[.]([0-9]+)$', 1), 3, '0') AS BIGINT) ELSE {lap_ms(c)} END)")


def md5_bucket(key: str, seed: str, n: int = 10000) -> str:
    return f"CAST(('0x' || substr(md5('{seed}' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT % {n} AS INTEGER)"


def start_epoch(date: str = "date", time: str = "time") -> str:
    return (f"(CASE WHEN regexp_full_match({time}, '{TIME_RE}') THEN "
            f"CAST(({date} - DATE '1970-01-01') AS BIGINT) * 86400 + "
            f"CAST(substr({time}, 1, 2) AS BIGINT) * 3600 + CAST(substr({time}, 4, 2) AS BIGINT) * 60 + "
            f"CAST(substr({time}, 7, 2) AS BIGINT) END)")


def age_years(dob: str, on: str) -> str:
    return (f"CAST(year({on}) - year({dob}) - CASE WHEN month({on}) * 100 + day({on}) < "
            f"month({dob}) * 100 + day({dob}) THEN 1 ELSE 0 END AS INTEGER)")


# Typed model columns of a clean results line.
CLEAN_RESULT_COLUMNS = (
    f"{lenient_int('raceId', 'BIGINT')} AS raceId, {lenient_int('driverId', 'BIGINT')} AS driverId, "
    f"{lenient_int('resultId', 'BIGINT')} AS resultId, {lenient_int('positionOrder')} AS positionOrder, "
    f"{lenient_int('points')} AS points, {lenient_int('laps')} AS laps, "
    f"{lenient_int('fastestLap')} AS fastestLap, {lenient_int('fastestLapSpeed')} AS fastestLapSpeed, "
    f"{lenient_int('statusId')} AS statusId")

CLEAN_RESULTS_CTE = f"clean AS (SELECT {CLEAN_RESULT_COLUMNS} FROM results WHERE fastestLapTime <> {SENTINEL_SQL})"

MODEL_ROWS_CTE = (CLEAN_RESULTS_CTE + ", model AS (SELECT * FROM clean WHERE resultId IS NOT NULL AND "
                  "positionOrder IS NOT NULL AND laps IS NOT NULL AND fastestLap IS NOT NULL AND "
                  "fastestLapSpeed IS NOT NULL AND statusId IS NOT NULL AND driverId IS NOT NULL AND "
                  "raceId IS NOT NULL)")

# Current lap rows: latest arrival per lap, smallest non-NULL time (and position) among its rows.
CURRENT_LAPS_CTE = (
    "latest AS (SELECT raceId, driverId, lap, max(recorded_at) AS recorded_at FROM lap_times GROUP BY ALL), "
    "cur AS (SELECT l.raceId, l.driverId, l.lap, min(l.milliseconds) AS ms, min(l.position) AS recorded_position, "
    "max(l.crossed_at) AS crossed_at FROM lap_times l JOIN latest m ON l.raceId = m.raceId AND "
    "l.driverId = m.driverId AND l.lap = m.lap AND l.recorded_at = m.recorded_at GROUP BY ALL), "
    "allrows AS (SELECT raceId, driverId, lap, max(crossed_at) AS last_crossed_at FROM lap_times GROUP BY ALL)")

# Current run records, typed.
CURRENT_RUNS_CTE = (
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY end_time IS NOT NULL DESC, "
    "end_time DESC NULLS LAST, CASE status WHEN 'FINISHED' THEN 3 WHEN 'FAILED' THEN 2 WHEN 'RUNNING' THEN 1 "
    "ELSE 0 END DESC, rmse IS NOT NULL DESC, rmse ASC) AS rn FROM run_log), "
    f"cur AS (SELECT run_id, experiment_id, run_name, {lenient_double('reg_param')} AS reg_param, "
    f"{lenient_double('elastic_net_param')} AS elastic_net_param, "
    "CASE lower(trim(fit_intercept)) WHEN 'true' THEN true WHEN 'false' THEN false END AS fit_intercept, "
    "CASE WHEN regexp_full_match(trim(max_iter), '[+-]?[0-9]+') THEN TRY_CAST(trim(max_iter) AS INTEGER) END "
    "AS max_iter, status, rmse, mse, mae, r2, intercept, coefficients, feature_cols, start_time, end_time "
    "FROM ranked WHERE rn = 1)")


def profile_sql(source_cte: str, source: str, columns: list[str]) -> str:
    """Five rounded statistics per column, as rows named by summary."""
    stats = {"count": "CAST(count({c}) AS DOUBLE)", "mean": "avg({c})", "stddev": "stddev_samp({c})",
             "min": "CAST(min({c}) AS DOUBLE)", "max": "CAST(max({c}) AS DOUBLE)"}
    parts = []
    for name, tmpl in stats.items():
        cols = ", ".join(f"round({tmpl.format(c=c)}, 4) AS {c}" for c in columns)
        parts.append(f"SELECT '{name}' AS summary, {cols} FROM {source}")
    prefix = f"WITH {source_cte} " if source_cte else ""
    return prefix + " UNION ALL ".join(parts)
