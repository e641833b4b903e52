"""Race-start instants in several forms; none depends on the session time zone or the wall clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.times import (epoch_of, local_wallclock, offset_minutes, start_epoch_seconds,
                                     start_instant, start_utc_wallclock)
from pitlane.plans import sqlparts as _q
from pitlane.sources.tables import read_table

# Default as-of instant for elapsed times.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _races(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "races")


def race_start_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    return _races(spark, base_dir).select("raceId", start_instant("date", "time").alias("start_at"))


def race_start_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    return _races(spark, base_dir).select("raceId", start_epoch_seconds("date", "time").alias("start_epoch"))


def race_start_local(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race start as wall-clock time at the circuit, and the zone's offset from UTC then."""
    races = _races(spark, base_dir)
    local = local_wallclock("date", "time", "tz")
    utc = start_utc_wallclock("date", "time")
    return races.select("raceId", "tz", local.alias("local_start"),
                        offset_minutes(utc, local).alias("utc_offset_minutes"))


def seconds_since_race(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whole seconds from each race start to ``as_of`` (negative for later races)."""
    start = start_epoch_seconds("date", "time")
    return _races(spark, base_dir).select(
        "raceId", (F.lit(epoch_of(as_of)).cast("bigint") - start).alias("elapsed_seconds"))


# --- expected results, stated as DuckDB SQL over the same tables ------------------------------

RACE_START_EPOCH_SQL = f"SELECT raceId, {_q.start_epoch()} AS start_epoch FROM races"

RACE_START_TIMESTAMP_SQL = f"SELECT raceId, to_timestamp({_q.start_epoch()}) AS start_at FROM races"

SECONDS_SINCE_RACE_SQL = (
    f"SELECT raceId, {epoch_of(DEFAULT_AS_OF)} - {_q.start_epoch()} AS elapsed_seconds FROM races")
