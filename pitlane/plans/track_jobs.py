"""Jobs over the cars' crossings of the line: gaps, overtakes and slowed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import track
from pitlane.operators.laps import current_laps
from pitlane.plans import sqlparts as _q
from pitlane.sources.tables import read_table


def gap_to_car_ahead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every crossing's gap to the car ahead on the track and to the lap's first car."""
    return track.gaps(track.current_crossings(read_table(spark, base_dir, "lap_times")))


def overtakes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each car passed others and was passed in each race."""
    return track.overtakes(track.current_crossings(read_table(spark, base_dir, "lap_times")))


def slow_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of laps on which the whole field was slowed, as behind a safety car."""
    current = current_laps(read_table(spark, base_dir, "lap_times"), together=["raceId"])
    return track.slow_periods(current, read_table(spark, base_dir, "pit_stops"))


# --- expected results, stated as DuckDB SQL over the same tables ------------------------------

CROSSINGS_CTE = (
    "x AS (SELECT raceId, driverId, lap, min(crossed_at) AS seen_at FROM lap_times l WHERE recorded_at = "
    "(SELECT max(recorded_at) FROM lap_times m WHERE m.raceId = l.raceId AND m.driverId = l.driverId AND m.lap = l.lap) GROUP BY ALL)")

GAP_TO_CAR_AHEAD_SQL = (
    f"WITH {CROSSINGS_CTE}, a AS (SELECT c.raceId, c.driverId, c.lap, c.seen_at, max((o.seen_at, o.driverId, o.lap)) AS ahead FROM x c "
    "LEFT JOIN x o ON o.raceId = c.raceId AND o.driverId <> c.driverId AND (o.seen_at, o.driverId, o.lap) < (c.seen_at, c.driverId, c.lap) GROUP BY ALL) "
    "SELECT raceId, driverId, lap, ahead[2] AS ahead_driver_id, CAST(floor((epoch_us(seen_at) - epoch_us(ahead[1])) / 1000) AS BIGINT) AS gap_ms, "
    "CAST(floor((epoch_us(seen_at) - epoch_us(min(seen_at) OVER (PARTITION BY raceId, lap))) / 1000) AS BIGINT) AS leader_gap_ms FROM a")

OVERTAKES_SQL = (
    f"WITH {CROSSINGS_CTE}, p AS (SELECT n.raceId, n.lap, n.driverId, n.seen_at AS now_at, t.seen_at AS then_at FROM x n JOIN x t "
    "ON t.raceId = n.raceId AND t.driverId = n.driverId AND t.lap = n.lap - 1), "
    "o AS (SELECT a.raceId, a.driverId AS by_driver, b.driverId AS passed FROM p a JOIN p b ON a.raceId = b.raceId AND a.lap = b.lap "
    "AND (b.then_at, b.driverId) < (a.then_at, a.driverId) AND (a.now_at, a.driverId) < (b.now_at, b.driverId)), "
    "c AS (SELECT DISTINCT raceId, driverId FROM x) SELECT raceId, driverId, "
    "(SELECT count(*) FROM o WHERE o.raceId = c.raceId AND by_driver = c.driverId) AS made, "
    "(SELECT count(*) FROM o WHERE o.raceId = c.raceId AND passed = c.driverId) AS suffered FROM c")

SLOW_PERIODS_SQL = (
    f"WITH {_q.CURRENT_LAPS_CTE}, t AS (SELECT raceId, lap, ms FROM cur c WHERE ms IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pit_stops s "
    "WHERE s.raceId = c.raceId AND s.driverId = c.driverId AND s.lap = c.lap)), "
    "r AS (SELECT raceId, median(ms) AS race_median_ms FROM t GROUP BY raceId), "
    "s AS (SELECT raceId, lap, median(ms) AS lap_ms, race_median_ms FROM t JOIN r USING (raceId) GROUP BY ALL "
    "HAVING 10 * median(ms) > 12 * race_median_ms), "
    "n AS (SELECT *, lap - row_number() OVER (PARTITION BY raceId ORDER BY lap) AS run FROM s) "
    "SELECT raceId, min(lap) AS first_lap, max(lap) AS last_lap, race_median_ms, avg(lap_ms) AS slow_ms FROM n GROUP BY raceId, run, race_median_ms")
