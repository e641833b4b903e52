"""Reduction of the lap timing feed to its current rows, and per-car lap statistics.

The feed repeats rows, sends late rows and corrects laps with later arrivals.
The current row of a lap is the one with the latest ``recorded_at``; among
equally late rows the smallest non-NULL lap time (and, separately, running
position) wins.  The rule picks by a total order, so it is associative and
idempotent: streams apply it batch by batch (to old state plus new rows) with
the same final result as one pass over everything.  A lap key holds only a
few rows, so one shuffle by key and one sort (a window) reduce the feed; a
hot driver is spread over its races and laps and never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAP_KEY = ["raceId", "driverId", "lap"]
CAR_KEY = ["raceId", "driverId"]


def latest_first(ms: str = "milliseconds") -> list[Column]:
    """Order of a lap's rows with its current row first: latest arrival, then smallest time.

    The remaining keys only make the choice among identical-looking rows deterministic.
    """
    m = F.col(ms)
    return [F.col("recorded_at").desc(), m.isNull().asc(), m.asc(), F.col("crossed_at").desc(),
            F.col("position").desc_nulls_last(), F.col("time").desc_nulls_last()]


def current_laps(lap_times: DataFrame, with_position: bool = False, together: list[str] | None = None) -> DataFrame:
    """One current row per (raceId, driverId, lap).

    Columns: key, recorded_at, crossed_at, ms (smallest non-NULL milliseconds
    among the latest rows), position and time from that same row, and
    ``last_crossed_at`` (latest crossing over all the lap's rows).  With
    ``with_position``: ``recorded_position``, the smallest non-NULL position
    among the latest rows.

    A lap key holds a handful of rows (repeats and corrections), so the rows are
    shuffled once by key and sorted once; every window below shares that order
    (one ordering is a prefix of the other), and a key can never be hot.

    ``together`` names key columns (a race, or a race and car) whose rows later
    steps need in one place: the feed is then shuffled by them, once for all
    steps.  A race has some thousand laps, so such a group stays small as well.
    """
    if together:
        lap_times = lap_times.repartition(*together)
    by_lap = Window.partitionBy(*LAP_KEY)
    ranked = lap_times.select(
        *LAP_KEY, "recorded_at", "crossed_at", "position", "time", F.col("milliseconds").alias("ms"),
        F.row_number().over(by_lap.orderBy(*latest_first("milliseconds"))).alias("_rank"),
        F.max("crossed_at").over(by_lap).alias("last_crossed_at"),
        *([F.min("position").over(by_lap.orderBy(F.col("recorded_at").desc()).rangeBetween(0, 0))
           .alias("recorded_position")] if with_position else []))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def car_pace(current: DataFrame) -> DataFrame:
    """Per (raceId, driverId): number of laps, mean and best current lap time."""
    return current.groupBy(*CAR_KEY).agg(
        F.count(F.lit(1)).alias("n_laps"),
        F.avg("ms").alias("avg_lap_ms"),
        F.min("ms").alias("best_lap_ms"),
    )


def race_progress(current: DataFrame, along: list[str] = ()) -> DataFrame:
    """Per car: highest lap, timed laps, total time and latest crossing over all its rows.

    Columns in ``along`` depend on the race and are carried along.
    """
    return current.groupBy(*along, *CAR_KEY).agg(
        F.max("lap").alias("laps_completed"),
        F.count("ms").alias("timed_laps"),
        F.sum("ms").alias("total_ms"),
        F.max("last_crossed_at").alias("last_crossed_at"),
    )


def windowed_pace(current: DataFrame, minutes: int = 10, along: list[str] = ()) -> DataFrame:
    """Laps and mean time per race and ``minutes``-long event-time window of crossed_at (aligned to the epoch).

    Columns in ``along`` depend on the race and are carried along.
    """
    w = F.window("crossed_at", f"{minutes} minutes")
    return current.groupBy(*along, "raceId", w.alias("w")).agg(
        F.count(F.lit(1)).alias("n_laps"), F.avg("ms").alias("avg_ms")
    ).select(*along, "raceId", F.col("w.start").alias("window_start"), "n_laps", "avg_ms")


def position_audit(current: DataFrame) -> DataFrame:
    """Laps where the feed's running position disagrees with one recomputed from cumulative times.

    cum(k) of a car is the sum of its lap times over laps 1..k, NULL when any of
    those laps is missing or untimed.  The recomputed position at (race, lap k)
    ranks the cars with a cum(k) by (cum, driverId).  Both windows are bounded
    by a race's laps and cars, so no partition grows with the feed.
    """
    by_car = Window.partitionBy(*CAR_KEY).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    timed = ((F.col("lap") >= 1) & F.col("ms").isNotNull()).cast("int")
    cum = current.select(
        *LAP_KEY, "recorded_position",
        F.sum(F.when(F.col("lap") >= 1, F.col("ms"))).over(by_car).alias("cum_ms"),
        F.sum(timed).over(by_car).alias("timed_upto"))
    complete = cum.where((F.col("timed_upto") == F.col("lap")) & F.col("cum_ms").isNotNull())
    by_lap = Window.partitionBy("raceId", "lap").orderBy("cum_ms", "driverId")
    ranked = complete.withColumn("computed_position", F.row_number().over(by_lap).cast("int"))
    return ranked.where(F.col("recorded_position").isNull()
                        | (F.col("recorded_position") != F.col("computed_position"))).select(
        *LAP_KEY, F.col("recorded_position").cast("int"), "computed_position")


def stints(current: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Pace and wear per (raceId, driverId, stint), where a lap with a pit stop ends its stint.

    The lap of the stop counts as one of the stint's laps but not in its mean time
    and its slope of lap time over lap number.  Stops on laps that the feed lacks
    end a stint too.
    """
    stops = pit_stops.select(*[F.col(c).cast(current.schema[c].dataType) for c in LAP_KEY]).na.drop().distinct()
    both = current.select(*LAP_KEY, "ms", F.lit(True).alias("_timed")).join(stops.withColumn("_stop", F.lit(1)), LAP_KEY, "full")
    earlier = Window.partitionBy(*CAR_KEY).orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    numbered = both.withColumn("stint", (F.coalesce(F.sum("_stop").over(earlier), F.lit(0)) + 1).cast("int"))
    running = F.when(F.col("_stop").isNull(), F.col("ms").cast("double"))
    return numbered.where("_timed").groupBy(*CAR_KEY, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("n_laps"),
        F.avg(running).alias("avg_lap_ms"), F.regr_slope(running, F.col("lap").cast("double")).alias("wear_ms_per_lap"))
