"""The sorts of a long timing feed."""

from pitlane.operators.track import current_crossings


def test_long_feeds_get_more_tasks(spark):
    feed = spark.range(3000).selectExpr("id % 100 raceId", "id % 7 driverId", "int(id) lap", "timestamp_seconds(id) crossed_at", "timestamp_seconds(id) recorded_at")
    crossings = current_crossings(feed, rows_per_task=100)
    assert crossings.rdd.getNumPartitions() == 31 and crossings.count() == 3000
