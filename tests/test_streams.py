"""Feed streams: the final tables do not depend on batching, restarts or replays."""

import os

import pyarrow.parquet as pq

from pitlane.operators import laps
from pitlane.plans import stream_jobs
from pitlane.sources.tables import read_table
from pitlane.streaming import feeds


def _split_files(source: str, folder: str, name: str, parts: int) -> list[str]:
    """Write the table's rows, in file order, as ``parts`` Parquet files named name-<i>.parquet."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


STATE = ["raceId", "driverId", "lap", "milliseconds", "recorded_at", "crossed_at"]


def test_lap_stream_is_batch_invariant(spark, odd, scratch):
    feed_dir = os.path.join(scratch, "feed")
    _split_files(os.path.join(odd, "lap_times.parquet"), feed_dir, "lap_times", 5)
    out = feeds.run_lap_stream(spark, feed_dir, os.path.join(scratch, "out"), file_glob="lap_times-*.parquet",
                               max_files_per_trigger=1, buckets=8)
    batch = laps.current_laps(read_table(spark, odd, "lap_times")).withColumnRenamed("ms", "milliseconds")
    state = feeds.read_lap_state(spark, out)
    assert _rows(state, STATE) == _rows(batch, STATE)
    progress = laps.race_progress(laps.current_laps(read_table(spark, odd, "lap_times")))
    cols = ["raceId", "driverId", "laps_completed", "timed_laps", "total_ms", "last_crossed_at"]
    assert _rows(spark.read.parquet(f"{out}/race_progress"), cols) == _rows(progress, cols)
    pace = laps.windowed_pace(laps.current_laps(read_table(spark, odd, "lap_times")))
    pcols = ["raceId", "window_start", "n_laps"]
    assert _rows(spark.read.parquet(f"{out}/windowed_pace"), pcols) == _rows(pace, pcols)


def test_lap_stream_restart_and_replay(spark, odd, scratch):
    staged = os.path.join(scratch, "staged")
    files = _split_files(os.path.join(odd, "lap_times.parquet"), staged, "lap_times", 4)
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    out = os.path.join(scratch, "out")
    for path in files[:2]:
        os.link(path, os.path.join(feed_dir, os.path.basename(path)))
    feeds.run_lap_stream(spark, feed_dir, out, file_glob="lap_times-*.parquet", buckets=8)
    for path in files[2:]:
        os.link(path, os.path.join(feed_dir, os.path.basename(path)))
    feeds.run_lap_stream(spark, feed_dir, out, file_glob="lap_times-*.parquet", buckets=8)
    batch = laps.current_laps(read_table(spark, odd, "lap_times")).withColumnRenamed("ms", "milliseconds")
    first = _rows(feeds.read_lap_state(spark, out), STATE)
    assert first == _rows(batch, STATE)
    # A restart with nothing new is a no-op; replaying every row (as after a lost batch) changes nothing.
    feeds.run_lap_stream(spark, feed_dir, out, file_glob="lap_times-*.parquet", buckets=8)
    replay = feeds.lap_batch_merger(out, buckets=8)
    replay(read_table(spark, odd, "lap_times"), 99)
    assert _rows(feeds.read_lap_state(spark, out), STATE) == first


def test_pit_stream_absorbs_repeats(spark, odd, scratch):
    feed_dir = os.path.join(scratch, "pits")
    _split_files(os.path.join(odd, "pit_stops.parquet"), feed_dir, "pit_stops", 3)
    path = feeds.run_pit_stream(spark, feed_dir, os.path.join(scratch, "out"), file_glob="pit_stops-*.parquet",
                                max_files_per_trigger=1, buckets=4)
    got = feeds.read_pit_stops(spark, path)
    key = ["raceId", "driverId", "stop"]
    assert got.count() == got.select(*key).distinct().count()
    assert got.select(*key).distinct().count() == read_table(spark, odd, "pit_stops").select(*key).distinct().count()


def test_late_rows_exactly_once(spark, odd, scratch):
    feed_dir = os.path.join(scratch, "feed")
    _split_files(os.path.join(odd, "lap_times.parquet"), feed_dir, "lap_times", 3)
    out = os.path.join(scratch, "out")
    path = feeds.run_late_rows_stream(spark, feed_dir, out, file_glob="lap_times-*.parquet",
                                      max_files_per_trigger=1)
    feeds.run_late_rows_stream(spark, feed_dir, out, file_glob="lap_times-*.parquet")
    expected = feeds.late_rows(read_table(spark, odd, "lap_times"))
    cols = ["raceId", "driverId", "lap", "crossed_at", "recorded_at", "delay_seconds"]
    assert _rows(spark.read.parquet(path), cols) == _rows(expected, cols)
    assert all(r[0] > 3600 for r in spark.read.parquet(path).select("delay_seconds").collect())


def test_streams_read_folders_of_part_files(spark, odd, scratch):
    base = os.path.join(scratch, "base")
    for name in ("lap_times", "pit_stops"):
        _split_files(os.path.join(odd, f"{name}.parquet"), os.path.join(base, f"{name}.parquet"), "part", 2)
    for job in (stream_jobs.lap_times_stream_merge, stream_jobs.lap_stream_race_progress,
                stream_jobs.lap_stream_windowed_pace, stream_jobs.lap_stream_late_rows, stream_jobs.pit_stops_stream_merge):
        one, many = job(spark, odd), job(spark, base)
        assert one.count() and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_silences_are_reported_early_and_corrected(spark, scratch):
    feed_dir, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")

    def arrive(*crossings):
        """Rows of (driver, lap, seconds after the start), made up for the test."""
        rows = spark.createDataFrame([(1, d, lap, t) for d, lap, t in crossings], "raceId long, driverId long, lap int, t long")
        rows = rows.selectExpr("raceId", "driverId", "lap", "cast(null as int) as position", "'' as time", "0L as milliseconds",
                               "timestamp_seconds(t) as crossed_at", "timestamp_seconds(t) as recorded_at")
        rows.coalesce(1).write.mode("append").parquet(feed_dir)
        feeds.run_silence_stream(spark, scratch, out, file_glob="fee[d]", buckets=4)
        found = feeds.read_silences(spark, out).selectExpr("driverId", "unix_seconds(silent_from)", "last_lap", "unix_seconds(resumed_at)")
        return sorted(map(tuple, found.collect()), key=str)

    assert arrive((1, 1, 90), (2, 1, 95), (1, 2, 180)) == []
    assert arrive((1, 3, 276)) == [(2, 95, 1, None)]  # the race goes on without car 2
    assert arrive((2, 2, 275), (2, 2, 275)) == []  # a late row: it was there after exactly 180 seconds
    assert arrive((1, 4, 600), (2, 3, 900)) == [(1, 276, 3, 600), (1, 600, 4, None), (2, 275, 2, 900)]
