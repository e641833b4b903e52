"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitlane.sources.storage import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    This cuts the lineage at a copy every executor can read, so a lost
    executor never forces the work before it to run again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand Python 1000 rows at a time, unless set otherwise.

    Whole documents are large rows; Spark's 10,000 of them can fill a worker's memory.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if df.sparkSession.conf.get(setting) == "10000":
        df.sparkSession.conf.set(setting, "1000")
    return df


def return_memory() -> None:
    """Give a worker's unused memory back to the system; workers outlive tasks and otherwise keep their peak."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
        trim(0)
