"""Readers for the race tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Readers are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The ten columns the position model reads from a results line, in source order.
RESULT_SELECTED = [
    "raceId", "driverId", "resultId", "positionOrder", "points", "laps",
    "fastestLap", "fastestLapTime", "fastestLapSpeed", "statusId",
]

# All eighteen columns of a raw results line, in file order.
RESULT_ALL = [
    "resultId", "raceId", "driverId", "constructorId", "number", "grid", "position",
    "positionText", "positionOrder", "points", "laps", "time", "milliseconds",
    "fastestLap", "rank", "fastestLapTime", "fastestLapSpeed", "statusId",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(base_dir, name))


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed results CSV with every column as text, as the raw file is.

    No type inference: types are imposed later by the lenient conversions, so a
    stray value never changes the schema of a whole column.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in RESULT_ALL])
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=False,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv_tables(spark: SparkSession, paths: dict[str, str], header: bool = True) -> dict[str, DataFrame]:
    """Read several headed CSV files as all-text tables, one DataFrame per name.

    Quotes inside a quoted text are doubled; it may hold line breaks, and spaces at its ends stay.
    """
    return {name: spark.read.csv(path, header=header, escape='"', multiLine=True, ignoreLeadingWhiteSpace=False,
                                 ignoreTrailingWhiteSpace=False) for name, path in paths.items()}
