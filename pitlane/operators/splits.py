"""Train/test, validation and fold assignment.

The default split is a key hash (see ``pitlane.functions.hashing``): it needs
no sort or shuffle, is the same however the data is partitioned, and keeps
lines that share a key on the same side.  ``random_split`` is the seeded
per-row coin flip for tables without a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions.hashing import md5_bucket

TEST_SEED = "12345:"        # seed text of the outer train/test split
VALIDATION_SEED = "7:"      # seed text of the validation slice inside train
FOLD_SEED = "fold12345:"    # seed text of the cross-validation folds
TRAIN_BUCKETS = 9000        # buckets below this (of 10000) are the larger side


def is_train(key: str = "resultId", seed_text: str = TEST_SEED) -> Column:
    return md5_bucket(key, seed_text) < TRAIN_BUCKETS


def with_split(df: DataFrame, key: str = "resultId", seed_text: str = TEST_SEED) -> DataFrame:
    """Add ``bucket`` and ``split`` ('train' or 'test') from the key hash."""
    bucket = md5_bucket(key, seed_text)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < TRAIN_BUCKETS, F.lit("train")).otherwise(F.lit("test")))


def with_holdout_role(df: DataFrame, key: str = "resultId", seed_text: str = VALIDATION_SEED) -> DataFrame:
    """Add ``role``: 'validation' for the hashed slice of train, 'fit' for the rest."""
    return df.withColumn("role", F.when(md5_bucket(key, seed_text) >= TRAIN_BUCKETS, F.lit("validation"))
                         .otherwise(F.lit("fit")))


def with_fold(df: DataFrame, n_folds: int = 10, key: str = "resultId", seed_text: str = FOLD_SEED) -> DataFrame:
    return df.withColumn("fold", md5_bucket(key, seed_text, n_folds))


def random_split(df: DataFrame, test_fraction: float = 0.1, seed: int = 12345) -> DataFrame:
    """Seeded per-row split: each row goes to test with probability ``test_fraction``."""
    return df.withColumn("split", F.when(F.rand(seed) < test_fraction, F.lit("test")).otherwise(F.lit("train")))
