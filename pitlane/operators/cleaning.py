"""Cleaning of raw results lines: selection, the untimed-row filter and lenient casts.

A raw results line holds every field as text.  The position model keeps lines
whose fastest-lap time is present (neither the ``\\N`` marker nor NULL),
converts the model columns with the lenient integer rule and drops rows that
still miss a value.  Everything is one projection and filter chain, which
Catalyst fuses into the Parquet scan (column pruning plus a pushed filter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions.text import SENTINEL, has_fraction_digits, lenient_integer
from pitlane.sources.tables import RESULT_ALL, RESULT_SELECTED

# Types of the nine model columns after cleaning.
RESULT_TYPES = {
    "raceId": "bigint", "driverId": "bigint", "resultId": "bigint",
    "positionOrder": "int", "points": "int", "laps": "int",
    "fastestLap": "int", "fastestLapSpeed": "int", "statusId": "int",
}

LABEL = "positionOrder"
# The six model features, in the order the model packs them.
FEATURES = ["laps", "fastestLap", "fastestLapSpeed", "statusId", "driverId", "raceId"]


def select_columns(df: DataFrame, names: list[str] = RESULT_SELECTED) -> DataFrame:
    return df.select(*names)


def drop_sentinel(df: DataFrame, column: str = "fastestLapTime", sentinel: str = SENTINEL) -> DataFrame:
    """Drop rows whose ``column`` is the missing marker; NULLs fail the comparison and go too."""
    return df.where(F.col(column) != F.lit(sentinel))


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Replace each named text column by its lenient integer value in one projection."""
    return df.withColumns({c: lenient_integer(F.col(c), t) for c, t in types.items()})


def drop_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    return df.na.drop(how="any", subset=subset)


def clean_results(results: DataFrame, extra_types: dict[str, str] | None = None) -> DataFrame:
    """Timed lines with the nine model columns converted; repeated lines stay separate rows.

    ``extra_types`` converts further raw columns the same way and keeps them.
    """
    extra = extra_types or {}
    cols = [*RESULT_SELECTED, *[c for c in extra if c not in RESULT_SELECTED]]
    typed = cast_columns(drop_sentinel(select_columns(results, cols)), {**RESULT_TYPES, **extra})
    return typed.select("raceId", "driverId", "resultId", "positionOrder", "points", "laps",
                        "fastestLap", "fastestLapSpeed", "statusId", *[c for c in extra if c not in RESULT_TYPES])


def model_rows(results: DataFrame, label: str = LABEL, features: list[str] = FEATURES,
               extra_types: dict[str, str] | None = None) -> DataFrame:
    """Clean rows with a key, a label and every feature present."""
    return drop_nulls(clean_results(results, extra_types), ["resultId", label, *features])


def complete_rows(results: DataFrame) -> DataFrame:
    """Raw lines with a value (any text, the marker included) in all ten selected columns."""
    return drop_nulls(select_columns(results))


def label_feature_frame(results: DataFrame) -> DataFrame:
    """Clean rows renamed to a generic label and numbered features."""
    c = clean_results(results)
    names = {"label": LABEL, **{f"feature{i + 1}": f for i, f in enumerate(FEATURES)}}
    return c.select(*[F.col(src).alias(dst) for dst, src in names.items()])


def feature_matrix(results: DataFrame) -> DataFrame:
    """Each model row's features packed, in model order, into an array of doubles."""
    rows = model_rows(results)
    return rows.select("resultId", F.col(LABEL).alias("label"),
                       F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"))


def preview(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stable order (NULLs first); a top-k, not a full sort."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def results_preview(results: DataFrame, n: int = 20) -> DataFrame:
    c = clean_results(results).select("resultId", "raceId", "driverId", "positionOrder", "points",
                                      "laps", "fastestLap", "fastestLapSpeed", "statusId")
    return preview(c, c.columns, n)


def cast_audit(results: DataFrame, columns: list[str] = RESULT_ALL) -> DataFrame:
    """How every column's texts fare under the lenient 64-bit conversion, one row per column.

    One aggregation pass computes all counts for all columns, then a ``stack``
    turns the single wide row into one row per column.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_lines")]
    for c in columns:
        col = F.col(c)
        value = lenient_integer(col, "bigint")
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(col == F.lit(SENTINEL)).alias(f"{c}__sentinel"),
            F.count_if(value.isNotNull()).alias(f"{c}__integer"),
            F.count_if(value.isNotNull() & has_fraction_digits(col)).alias(f"{c}__truncated"),
            F.count_if(col.isNotNull() & (col != F.lit(SENTINEL)) & value.isNull()).alias(f"{c}__unreadable"),
        ]
    wide = results.agg(*aggs)
    parts = ", ".join(
        f"'{c}', n_lines, `{c}__null`, `{c}__sentinel`, `{c}__integer`, `{c}__truncated`, `{c}__unreadable`"
        for c in columns)
    return wide.selectExpr(
        f"stack({len(columns)}, {parts}) AS (column_name, n_lines, n_null, n_sentinel, n_integer, "
        "n_truncated, n_unreadable)")


def duplicate_report(results: DataFrame, key: str = "resultId", columns: list[str] = RESULT_ALL) -> DataFrame:
    """Keys on two or more lines: line count and number of distinct versions (NULL equals NULL).

    Two aggregations: first collapse identical lines (grouping treats NULLs as
    equal), then count versions per key.  Both are partial aggregations, so a
    key repeated on many lines never lands whole in one task.
    """
    versions = results.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(key).agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_versions"))
    return per_key.where(F.col("n_lines") >= 2).select(
        F.col(key), F.col("n_lines").cast("bigint"), F.col("n_versions").cast("bigint"))


# The order of the nine converted columns when naming a line's first failing column.
INGEST_ORDER = ["raceId", "driverId", "resultId", "positionOrder", "points", "laps",
                "fastestLap", "fastestLapSpeed", "statusId"]


def first_failing_column(columns: list[str]) -> Column:
    """Name of the first converted column that is NULL, or NULL when all are present."""
    expr = F.lit(None).cast("string")
    for c in reversed(columns):
        expr = F.when(F.col(c).isNull(), F.lit(c)).otherwise(expr)
    return expr


def classify_for_ingest(results: DataFrame) -> DataFrame:
    """Timed lines converted, each tagged with its first failing column (NULL when readable)."""
    timed = drop_sentinel(results)
    typed = timed.select(
        *[F.col(c).alias(f"raw_{c}") for c in RESULT_SELECTED],
        *[lenient_integer(F.col(c), RESULT_TYPES[c]).alias(c) for c in INGEST_ORDER])
    return typed.withColumn("failing_column", first_failing_column(INGEST_ORDER))
