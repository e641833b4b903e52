"""Joins of results with side tables, always at the car-and-race grain.

Side tables are reduced to one row per (raceId, driverId) *before* they meet
the results, so a join can never multiply result rows, and the shuffles carry
per-car aggregates rather than raw lap rows.  Dimension tables (status codes,
drivers, races) are left to Catalyst: it broadcasts them when their measured
size is under the broadcast threshold and falls back to a shuffle join
otherwise, and adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions.times import completed_years


def finish_class(status_id: Column, status: Column) -> Column:
    """Coarse outcome of a race: finished, disqualified, lapped, retired or unknown."""
    return (F.when(status_id.isNull() | status.isNull(), F.lit("unknown"))
            .when(status_id == 1, F.lit("finished"))
            .when(status_id == 2, F.lit("disqualified"))
            .when(status.startswith("+"), F.lit("lapped"))
            .otherwise(F.lit("retired")))


def with_finish_class(df: DataFrame, finish_status: DataFrame) -> DataFrame:
    """Left-join status text on statusId and add ``finish_class``."""
    status = finish_status.select(F.col("statusId").alias("_sid"), F.col("status"))
    joined = df.join(status, df["statusId"] == status["_sid"], "left").drop("_sid")
    return joined.withColumn("finish_class", finish_class(F.col("statusId"), F.col("status")))


def pit_stops_per_car(pit_stops: DataFrame) -> DataFrame:
    """Per car and race: distinct stops, total and longest stop time (repeated deliveries count once)."""
    stops = pit_stops.groupBy("raceId", "driverId", "stop").agg(F.max("milliseconds").alias("ms"))
    return stops.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("n_stops"), F.sum("ms").alias("total_pit_ms"),
        F.max("ms").alias("longest_stop_ms"))


def driver_age_at_races(pairs: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """(raceId, driverId) pairs with the race date and the driver's age on that day."""
    r = races.select("raceId", F.col("date").alias("race_date"))
    d = drivers.select("driverId", "dob")
    joined = pairs.join(r, "raceId", "left").join(d, "driverId", "left")
    return joined.select("raceId", "driverId", "race_date",
                         completed_years(F.col("dob"), F.col("race_date")).alias("age_years"))
