"""Splits do not depend on partitioning; job folders live under the session's shared checkpoint folder."""

from pyspark.sql import functions as F

from pitlane.operators.cleaning import model_rows
from pitlane.operators.splits import with_fold, with_holdout_role, with_split
from pitlane.sources.storage import fresh_dir, shared_root
from pitlane.sources.tables import read_table


def _assign(df):
    return sorted(tuple(r) for r in with_fold(with_holdout_role(with_split(df))).select(
        "resultId", "split", "role", "fold").collect())


def test_split_is_partitioning_invariant(spark, odd):
    rows = model_rows(read_table(spark, odd, "results"))
    one = _assign(rows.coalesce(1))
    many = _assign(rows.repartition(7, F.rand(3)))
    assert one == many
    # Lines sharing a key always fall on the same side.
    sides = {}
    for rid, split, _, _ in one:
        assert sides.setdefault(rid, split) == split


def test_split_proportions(spark, sf001):
    rows = with_split(model_rows(read_table(spark, sf001, "results")))
    share = rows.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert 0.05 < share < 0.15


def test_fresh_dirs_are_unique_and_shared(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
