"""Writing results: key-merged tables, partitioned run tables, saved models and CSV artifacts.

Merged tables are Parquet datasets with a folder for each merged batch, partitioned
by a hash bucket of the key.  A merge only adds a folder, and readers take the
folders whose write has ended and reduce their rows per key with an associative,
idempotent rule.  So nothing is ever overwritten, a merge that is cut short leaves the
table as it was, and merging the same rows again changes no row.  From time to time the
rows of all folders are written as one, which names the folders that it stands for; a
merge that runs meanwhile adds a folder that is not among them, and so stays.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.functions.hashing import key_bucket
from pitlane.sources.storage import fresh_dir, shared_root

BUCKET = "_bucket"


REPLACED = "replaced-by"  # holds, for each compacted batch, the names of those that it stands for


def _batches(spark: SparkSession, path: str) -> list[str]:
    """The table's complete batches, oldest first, without those that a compacted one stands for."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(x.getPath().getName() for x in fs.listStatus(root)) if fs.exists(root) else []
    done = [n for n in names if n.startswith("batch=") and fs.exists(root.suffix(f"/{n}/_SUCCESS"))]
    whole = [n for n in done if "-whole-" in n]
    # A compacted batch without its list, cut short or still being written, is left out.
    listed = [n for n in whole if fs.exists(root.suffix(f"/{REPLACED}/{n}/_SUCCESS"))]
    gone = {r["name"] for r in spark.read.schema("name string").json([f"{path}/{REPLACED}/{n}" for n in listed]).collect()} if listed else set()
    return [n for n in done if n not in gone and (n in listed or n not in whole)]


def read_merged(spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame],
                buckets: list[int] | None = None) -> DataFrame:
    """The current rows of the merged table at ``path``, of some buckets only if given."""
    return _reduced(spark, path, _batches(spark, path), reduce, buckets)


def _reduced(spark: SparkSession, path: str, names: list[str], reduce: Callable[[DataFrame], DataFrame],
             buckets: list[int] | None = None) -> DataFrame:
    names = [n for n in names if "-empty-" not in n] or names[:1]
    rows = spark.read.option("basePath", path).parquet(*[f"{path}/{n}" for n in names]).drop("batch")
    return reduce(rows if buckets is None else rows.where(F.col(BUCKET).isin(buckets)))


def merge_into(updates: DataFrame, path: str, key_cols: list[str],
               reduce: Callable[[DataFrame], DataFrame], buckets: int = 64,
               bucket_cols: list[str] | None = None, compact_after: int = 30, partition_cols: tuple[str, ...] = ()) -> list[int]:
    """Merge ``updates`` into the table at ``path``; return the buckets that they touch.

    ``reduce`` maps rows of the table's shape (bucket column included) to one
    row per key and must be associative and idempotent.  ``bucket_cols``
    (default: the key) decides which rows share a bucket, so derived tables
    can be rebuilt per bucket.  A table keeps its number of buckets.  After
    ``compact_after`` batches their reduced rows are written as one.  Any number of
    writers may merge at once.  ``partition_cols`` partition the folders above the bucket.
    """
    spark = updates.sparkSession
    names = _batches(spark, path)
    if names and (held := int(names[0].split("-")[2])) != buckets:
        raise ValueError(f"the table has {held} buckets, not {buckets}")

    def write(rows: DataFrame, kind: str) -> str:
        folder = f"{path}/batch={time.time_ns():020d}-{kind}-{buckets}-{uuid.uuid4().hex[:8]}"
        out = rows.coalesce(1).write if kind == "empty" else rows.hint("rebalance", BUCKET).write.partitionBy(*partition_cols, BUCKET)
        out.parquet(folder)
        return folder

    fresh = updates.withColumn(BUCKET, key_bucket(bucket_cols or key_cols, buckets))
    if fresh.isEmpty():
        if not names:  # one file without rows keeps the columns of a table that is still empty
            write(reduce(fresh), "empty")
        return []
    added = write(reduce(fresh), "new")
    if len(names) >= compact_after:
        whole = write(_reduced(spark, path, names, reduce), "whole")
        spark.createDataFrame([(n,) for n in names], "name string").coalesce(1).write.json(f"{path}/{REPLACED}/{whole.rsplit('/', 1)[1]}")
    return sorted(r[0] for r in spark.read.schema(f"{BUCKET} int").parquet(added).select(BUCKET).distinct().collect())


def write_buckets(df: DataFrame, path: str) -> None:
    """Overwrite the buckets present in ``df`` (which carries the bucket column), leaving the others.

    A rebalance by bucket keeps each bucket's rows together, so a bucket comes
    out as a few files, while adaptive execution splits a bucket that holds a
    hot share of the rows over several tasks instead of one.
    """
    (df.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def rewrite_buckets(derived: DataFrame, path: str) -> None:
    """Overwrite the buckets present in ``derived``; it must be rebuilt from another table, not from ``path``."""
    write_buckets(derived, path)


def latest_runs(key_cols: list[str]) -> Callable[[DataFrame], DataFrame]:
    """The rule of a run table: of the records with equal ``key_cols``, the one merged last."""

    def reduce(rows: DataFrame) -> DataFrame:
        latest = Window.partitionBy(*key_cols).orderBy(F.desc("merged_at"), F.desc(F.xxhash64(*rows.columns)))
        return rows.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank")

    return reduce


def write_run_table(runs: DataFrame, path: str, key_cols: list[str], partition_col: str = "experiment") -> None:
    """Merge run records into a table partitioned by experiment; a rerun's record replaces the one with the same key."""
    shared_root(runs.sparkSession)
    merge_into(runs.withColumn("merged_at", F.lit(time.time_ns())), path, key_cols, latest_runs(key_cols), 1, partition_cols=(partition_col,))


def read_run_table(spark: SparkSession, path: str, key_cols: list[str]) -> DataFrame:
    """The current record of every run."""
    return read_merged(spark, path, latest_runs(key_cols)).drop(BUCKET, "merged_at")


def export_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV artifact (one folder of part files)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv_artifact(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)


def keep_report(rows: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write a validation report to ``out_dir``/``name`` (default: a fresh shared folder) and read it back."""
    path = f"{out_dir or fresh_dir(rows.sparkSession, name)}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
