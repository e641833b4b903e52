"""Shared steps of the position-model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.cleaning import FEATURES, LABEL, model_rows
from pitlane.operators.elastic_net import Candidate, ElasticNetModel, fit_model
from pitlane.operators.splits import with_split
from pitlane.sources.tables import read_table

# The project's baseline: a lasso with penalty 1 and an intercept on unscaled features.
BASELINE = Candidate(reg_param=1.0, elastic_net_param=1.0, fit_intercept=True)


def split_rows(results: DataFrame, extra_types: dict[str, str] | None = None, keep_bucket: bool = False) -> DataFrame:
    """Model rows with the reproducible 90/10 ``split`` column (and its hash ``bucket`` if asked)."""
    rows = with_split(model_rows(results, extra_types=extra_types))
    return rows if keep_bucket else rows.drop("bucket")


def load_split_rows(spark: SparkSession, base_dir: str, extra_types: dict[str, str] | None = None,
                    keep_bucket: bool = False) -> DataFrame:
    return split_rows(read_table(spark, base_dir, "results"), extra_types, keep_bucket)


def in_train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def in_test(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "test")


def fit_on_train(rows: DataFrame, candidate: Candidate = BASELINE, features: list[str] = FEATURES,
                 label: str = LABEL) -> ElasticNetModel:
    return fit_model(in_train(rows), features, label, candidate)
