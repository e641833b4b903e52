"""Race-start conversions and the lap merge on small rows built here."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pitlane.plans import race_jobs, stream_jobs


def _races(folder, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "raceId": pa.array([r[0] for r in rows], pa.int64()),
        "date": pa.array([r[1] for r in rows], pa.date32()),
        "time": pa.array([r[2] for r in rows], pa.string()),
        "tz": pa.array([r[3] for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, "races.parquet"))


def test_local_start_follows_daylight_saving(spark, scratch):
    # Made-up races for the test, with a missing start time and an invalid zone name.
    _races(scratch, [
        (1, dt.date(2021, 7, 4), "12:00:00", "Europe/London"),
        (2, dt.date(2021, 1, 10), "12:00:00", "Europe/London"),
        (3, dt.date(2021, 3, 28), "00:30:00", "Europe/London"),   # before the spring change at 01:00 UTC
        (4, dt.date(2021, 3, 28), "01:30:00", "Europe/London"),   # after it
        (5, dt.date(2021, 7, 4), "12:00:00", "Asia/Kolkata"),
        (6, dt.date(2021, 7, 4), "12:00:00", "Mars/Olympus"),     # not a zone name
        (7, dt.date(2021, 7, 4), "\\N", "Europe/London"),
    ])
    got = {r["raceId"]: r for r in race_jobs.race_start_local(spark, scratch).collect()}
    assert got[1]["utc_offset_minutes"] == 60 and got[1]["local_start"] == dt.datetime(2021, 7, 4, 13, 0)
    assert got[2]["utc_offset_minutes"] == 0
    assert got[3]["utc_offset_minutes"] == 0 and got[4]["utc_offset_minutes"] == 60
    assert got[5]["utc_offset_minutes"] == 330 and got[5]["local_start"] == dt.datetime(2021, 7, 4, 17, 30)
    assert got[6]["local_start"] is None and got[6]["utc_offset_minutes"] is None
    assert got[7]["local_start"] is None


def test_seconds_since_race_uses_as_of_instant(spark, scratch):
    _races(scratch, [(1, dt.date(2026, 12, 31), "23:59:00", "UTC"), (2, dt.date(2027, 1, 2), "00:00:00", "UTC")])
    got = {r[0]: r[1] for r in race_jobs.seconds_since_race(spark, scratch).collect()}
    assert got == {1: 60, 2: -86400}


def test_lap_merge_keeps_current_rows(spark, odd, scratch):
    merged = stream_jobs.lap_times_stream_merge(spark, odd, os.path.join(scratch, "out"))
    key = ["raceId", "driverId", "lap"]
    assert merged.count() == merged.select(*key).distinct().count()
    import duckdb

    con = duckdb.connect()
    want = con.execute(
        f"WITH t AS (SELECT * FROM read_parquet('{odd}/lap_times.parquet')), "
        "m AS (SELECT raceId, driverId, lap, max(recorded_at) AS rec FROM t GROUP BY ALL) "
        "SELECT t.raceId, t.driverId, t.lap, min(t.milliseconds) FROM t JOIN m ON t.raceId = m.raceId AND "
        "t.driverId = m.driverId AND t.lap = m.lap AND t.recorded_at = m.rec GROUP BY ALL").fetchall()
    got = [tuple(r) for r in merged.select(*key, "milliseconds").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_zoned_epoch_is_inverse_of_local_start(spark):
    from pyspark.sql import functions as F

    from pitlane.functions.times import zoned_epoch_seconds

    # Made-up wall-clock times for the test.
    rows = [(dt.datetime(2021, 7, 4, 13, 0), "Europe/London"), (dt.datetime(2021, 1, 10, 12, 0), "Europe/London"),
            (dt.datetime(2021, 7, 4, 17, 30), "Asia/Kolkata"), (dt.datetime(2021, 7, 4, 12, 0), "Mars/Olympus")]
    df = spark.createDataFrame(rows, "local timestamp_ntz, tz string")
    got = [r[0] for r in df.select(zoned_epoch_seconds(F.col("local"), F.col("tz"))).collect()]
    noon_utc = int(dt.datetime(2021, 7, 4, 12, 0, tzinfo=dt.timezone.utc).timestamp())
    assert got == [noon_utc, int(dt.datetime(2021, 1, 10, 12, 0, tzinfo=dt.timezone.utc).timestamp()), noon_utc, None]
