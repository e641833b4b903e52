"""Column profiles: count, mean, sample standard deviation, minimum and maximum.

One global aggregation computes all statistics of all columns (partial
aggregation on every task, a single tiny merge), then ``stack`` lays them out
as five rows named by ``summary``, each value a double rounded half away from
zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = ["count", "mean", "stddev", "min", "max"]


def describe_columns(df: DataFrame, columns: list[str], places: int | None = 4) -> DataFrame:
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    if places is not None:
        wide = wide.select(*[F.round(F.col(n), places).alias(n) for n in wide.columns])
    rows = ", ".join(
        f"'{s}', " + ", ".join(f"`{c}__{s}`" for c in columns) for s in STATISTICS)
    names = ", ".join(f"`{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(STATISTICS)}, {rows}) AS (summary, {names})")


def count_texts(batches: Iterator[pa.RecordBatch], rows_at_once: int = 250_000, bytes_at_once: int = 64_000_000) -> Iterator[pa.RecordBatch]:
    """Each column's different texts with their numbers, for some rows at a time; empty texts count as NULL."""
    held: list[pa.RecordBatch] = []

    def counted() -> Iterator[pa.RecordBatch]:
        for i, column in enumerate(pa.Table.from_batches(held).columns, 1):
            texts = pc.if_else(pc.equal(column, ""), None, column).value_counts()
            yield pa.RecordBatch.from_pydict({"position": pa.array([i] * len(texts), pa.int32()), "value": texts.field("values"), "n": texts.field("counts")})

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows_at_once or sum(b.nbytes for b in held) >= bytes_at_once:
            yield from counted()
            held.clear()
    if held:
        yield from counted()


def profile_text_tables(tables: dict[str, DataFrame], sentinel: str = "\\N") -> DataFrame:
    """Rows, NULLs, sentinels and distinct texts of every column of all-text tables; empty texts count as NULL.

    Equal texts of a column are counted before they are shuffled, so a frequent
    one costs no more than a rare one.  As many tasks compare the texts as read
    them, so that each one's part stays the same in longer tables.  A table
    without rows has counts of zero.
    """
    counted, columns = [], []
    for name, df in tables.items():
        columns += [(name, i, c) for i, c in enumerate(df.columns, 1)]
        counted.append(df.mapInArrow(count_texts, "position int, value string, n long").select(F.lit(name).alias("table_name"), "*"))
    key = ["table_name", "position", "value"]
    tasks = max(1, sum(df.rdd.getNumPartitions() for df in tables.values()))
    texts = reduce(DataFrame.union, counted).repartition(tasks, *key).groupBy(*key).agg(F.sum("n").alias("n"))
    found = texts.groupBy("table_name", "position").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
        F.sum(F.when(F.col("value") == sentinel, F.col("n"))).alias("n_sentinel"), F.count("value").alias("n_distinct"))
    every = texts.sparkSession.createDataFrame(columns, "table_name string, position int, column_name string")
    return every.join(found, ["table_name", "position"], "left").na.fill(0)
