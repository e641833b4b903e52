"""What happens on the track: gaps between cars, overtakes, slowed fields and cars that fall silent.

All of it works on crossings of the line.  Rows are shuffled once, by race; a race has some
thousand laps, so that no task holds more than a few races at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.laps import CAR_KEY, LAP_KEY


def current_crossings(lap_times: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """One row per lap of the feed with its ``crossed_at``: the earliest among the lap's latest arrivals.

    A longer feed gets more tasks, each with whole races of about ``rows_per_task`` rows, so that their sorts stay small.
    """
    tasks = max(lap_times.sparkSession.sparkContext.defaultParallelism, lap_times.count() // rows_per_task + 1)
    latest = Window.partitionBy(*LAP_KEY).orderBy(F.desc("recorded_at"), "crossed_at")
    rows = lap_times.repartition(tasks, "raceId").select(*LAP_KEY, "crossed_at", F.row_number().over(latest).alias("_rank"))
    return rows.where("_rank = 1").drop("_rank")


def gaps(crossings: DataFrame) -> DataFrame:
    """Each crossing's gap to the car that crossed last before it, lapped or not, and to the first car on the same lap.

    A car alone on the track may cross several times in a row; all of these follow
    the car that crossed before the first of them.
    """
    in_order = Window.partitionBy("raceId").orderBy("crossed_at", "driverId", "lap")
    before = F.struct(F.lag("driverId").over(in_order).alias("driver"), F.lag("crossed_at").over(in_order).alias("at"))
    rows = crossings.withColumn("_before", before)
    another = F.when(~F.col("_before.driver").eqNullSafe(F.col("driverId")), F.col("_before"))
    ahead = F.last(another, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    first = F.min("crossed_at").over(Window.partitionBy("raceId", "lap"))

    def millis_since(at) -> F.Column:
        return F.floor((F.unix_micros("crossed_at") - F.unix_micros(at)) / 1000).cast("bigint")

    return rows.withColumn("_ahead", ahead).select(
        *LAP_KEY, F.col("_ahead.driver").alias("ahead_driver_id"), millis_since("_ahead.at").alias("gap_ms"), millis_since(first).alias("leader_gap_ms"))


def greater_before(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, how many earlier rows of its group have a greater value.

    Splits the values bit by bit from the highest: a row is outdone by the earlier ones that agree
    in all higher bits and have the next one set where it has not.
    """
    counts, bits = np.zeros(len(values), np.int64), int(values.max(initial=0)).bit_length()
    for bit in range(bits - 1, -1, -1):
        block = (group << bits | values) >> (bit + 1)
        order = np.argsort(block, kind="stable")
        one = values[order] >> bit & 1
        seen = np.cumsum(one) - one
        first = np.searchsorted(block[order], block[order])
        counts[order] += np.where(one == 0, seen - seen[first], 0)
    return counts


def overtakes(crossings: DataFrame) -> DataFrame:
    """Per car and race, how often it came to lie ahead of another car from one lap to the next, and how often it was passed."""

    def count(rows: pa.Table) -> pa.Table:
        driver, lap = rows["driverId"].to_numpy(), rows["lap"].to_numpy().astype(np.int64)
        at = rows["crossed_at"].cast(pa.int64()).to_numpy()
        by = np.lexsort((lap, driver))
        pair = np.flatnonzero((driver[by][1:] == driver[by][:-1]) & (lap[by][1:] == lap[by][:-1] + 1))
        then, now = by[pair], by[pair + 1]  # a car's crossings on two laps in a row
        group = lap[now] - lap.min()
        places = []
        for when in (then, now):  # the cars' order on either lap
            order = np.lexsort((driver[when], at[when], group))
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order)) - np.searchsorted(group[order], group[order])
            places.append(place)
        order = np.lexsort((places[0], group))
        # Cars that were ahead and are now behind were passed by this one; the change of place tells the rest.
        made = np.zeros(len(now), np.int64)
        made[order] = greater_before(group[order], places[1][order])
        suffered = made - places[0] + places[1]
        cars, car = np.unique(driver, return_inverse=True)
        own = car[now]
        return pa.table({"raceId": pa.array(np.full(len(cars), rows["raceId"][0].as_py())), "driverId": pa.array(cars),
                         "made": np.bincount(own, made, len(cars)).astype(np.int64), "suffered": np.bincount(own, suffered, len(cars)).astype(np.int64)})

    return crossings.groupBy("raceId").applyInArrow(count, "raceId bigint, driverId bigint, made bigint, suffered bigint")


def slow_periods(current: DataFrame, pit_stops: DataFrame, factor: float = 1.2) -> DataFrame:
    """Runs of lap numbers on which the median car took more than ``factor`` times the race's median lap.

    Laps with a pit stop and untimed laps don't count; a lap number without any other ends a run.
    """
    stops = pit_stops.select(*[F.col(c).cast(current.schema[c].dataType) for c in LAP_KEY]).distinct()
    timed = current.where("ms is not null").join(stops, LAP_KEY, "left_anti").select("raceId", "lap", "ms")
    race = timed.groupBy("raceId").agg(F.median("ms").alias("race_median_ms"))
    laps = timed.groupBy("raceId", "lap").agg(F.median("ms").alias("lap_ms")).join(race, "raceId")
    # Compared in thousandths, as decimal factors have no exact double.
    slow = laps.where(1000 * F.col("lap_ms") > round(1000 * factor) * F.col("race_median_ms"))
    run = F.col("lap") - F.row_number().over(Window.partitionBy("raceId").orderBy("lap"))
    return slow.withColumn("_run", run).groupBy("raceId", "_run", "race_median_ms").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.avg("lap_ms").alias("slow_ms")).select(
        "raceId", "first_lap", "last_lap", "race_median_ms", "slow_ms")


def silences(crossings: DataFrame, seconds: int = 180) -> DataFrame:
    """Crossings after which a car stayed away for more than ``seconds`` while another crossing of its race came later still.

    ``crossings`` has one row per ``raceId``, ``driverId`` and ``crossed_at`` with the highest ``lap`` seen there; other columns stay.
    """
    limit = F.unix_micros("silent_from") + seconds * 1_000_000
    rows = crossings.withColumnsRenamed({"crossed_at": "silent_from"})
    by_car = Window.partitionBy(*CAR_KEY).orderBy("silent_from")
    rows = rows.withColumns({"resumed_at": F.lead("silent_from").over(by_car),
                             "last_lap": F.max("lap").over(by_car.rowsBetween(Window.unboundedPreceding, 0)),
                             "_race_end": F.max("silent_from").over(Window.partitionBy("raceId"))})
    away = F.col("resumed_at").isNull() | (F.unix_micros("resumed_at") > limit)
    return rows.where(away & (F.unix_micros("_race_end") > limit)).drop("lap", "_race_end")
