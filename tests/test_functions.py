"""Column functions on small rows built here, odd values included."""

import datetime as dt

import pytest

from pitlane.functions.hashing import md5_bucket
from pitlane.functions.text import duration_millis, format_lap_millis, lap_time_millis, lenient_integer
from pitlane.functions.times import completed_years, local_wallclock, start_epoch_seconds

# Made-up texts for the test: clean, padded, signed, fractional, junk and out-of-range values.
LENIENT_CASES = [
    ("218.9", 218), ("-4.9", -4), (" 7 ", 7), ("+3", 3), ("4.", 4), ("2147483647.9", 2147483647),
    (".5", 0), ("-.5", 0), ("0.99999999999999999999", 0), ("007", 7),
    ("1e3", None), ("1:27.452", None), ("2147483648", None), ("NaN", None), ("-", None), ("\\N", None),
    ("", None), ("n/a", None), (None, None),
]


def _one_column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_lenient_integer_matches_table(spark):
    df = _one_column(spark, [v for v, _ in LENIENT_CASES])
    got = [r[0] for r in df.select(lenient_integer("s", "int")).collect()]
    assert got == [e for _, e in LENIENT_CASES]


def test_lenient_integer_64_bit_range(spark):
    df = _one_column(spark, ["2147483648", "9223372036854775807", "9223372036854775808", "-12.7"])
    got = [r[0] for r in df.select(lenient_integer("s", "bigint")).collect()]
    assert got == [2147483648, 9223372036854775807, None, -12]


@pytest.mark.parametrize("text,ms", [
    ("1:27.452", 87452), ("01:27.452", 87452), ("61:27.452", 3687452), ("1:27.4", 87400),
    (" 1:27.45 ", 87450), ("1:60.000", None), ("\\N", None), ("", None), (None, None), ("1:27", None),
    ("1:27.4521", None),
])
def test_lap_time_millis(spark, text, ms):
    assert _one_column(spark, [text]).select(lap_time_millis("s")).first()[0] == ms


@pytest.mark.parametrize("text,ms", [
    ("23.456", 23456), (" 23.4 ", 23400), ("16:44.718", 1004718), ("\\N", None), (None, None), ("abc", None),
])
def test_duration_millis(spark, text, ms):
    assert _one_column(spark, [text]).select(duration_millis("s")).first()[0] == ms


def test_format_round_trip(spark):
    values = [0, 999, 60000, 87452, 3687452, None]
    df = spark.createDataFrame([(v,) for v in values], "ms bigint")
    rows = df.select(format_lap_millis("ms").alias("t")).select("t", lap_time_millis("t")).collect()
    assert [r[0] for r in rows] == ["0:00.000", "0:00.999", "1:00.000", "1:27.452", "61:27.452", None]
    assert [r[1] for r in rows] == values


def test_completed_years_leap_day(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2001, 2, 28), 0), (dt.date(2000, 2, 29), dt.date(2001, 3, 1), 1),
            (dt.date(2000, 2, 29), dt.date(2004, 2, 29), 4), (dt.date(1990, 6, 15), dt.date(2020, 6, 15), 30),
            (dt.date(1990, 6, 15), dt.date(2020, 6, 14), 29), (None, dt.date(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, "dob date, d date, expected int")
    got = df.select(completed_years("dob", "d").alias("a"), "expected").collect()
    assert all(r["a"] == r["expected"] for r in got)


def test_start_epoch_ignores_session_zone(spark):
    rows = [(dt.date(2020, 7, 5), "13:10:00"), (dt.date(1970, 1, 1), "00:00:01"), (dt.date(2020, 7, 5), "\\N"),
            (dt.date(2020, 7, 5), "24:00:00"), (dt.date(2020, 7, 5), None)]
    df = spark.createDataFrame(rows, "date date, time string")
    expected = [int(dt.datetime(2020, 7, 5, 13, 10, tzinfo=dt.timezone.utc).timestamp()), 1, None, None, None]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(start_epoch_seconds("date", "time")).collect()] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_md5_bucket_matches_python(spark):
    import hashlib

    ids = [1, 2, 170, 123456789]
    df = spark.createDataFrame([(i,) for i in ids], "k bigint")
    got = [r[0] for r in df.select(md5_bucket("k", "12345:")).collect()]
    want = [int(hashlib.md5(f"12345:{i}".encode()).hexdigest()[:8], 16) % 10000 for i in ids]
    assert got == want


def test_format_epoch_ignores_session_zone(spark):
    from pitlane.functions.times import format_epoch

    df = spark.createDataFrame([(0,), (87,), (1625400000,), (None,)], "s bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(format_epoch("s")).collect()]
            assert got == ["1970-01-01 00:00:00", "1970-01-01 00:01:27", "2021-07-04 12:00:00", None]
            assert df.select(format_epoch("s", "mm:ss")).collect()[1][0] == "01:27"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_times_that_no_number_can_hold_are_null(spark):
    texts = ["999999999999999999:27.452", "1:27.4\n", "99999999999999999999.5", "23.4\n", "1:27.4"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        lap_time_millis("t"), duration_millis("t"))
    got = [tuple(r) for r in rows.collect()]
    assert got == [(None, None), (None, None), (None, None), (None, None), (87400, 87400)]


def test_single_word_zone_names(spark):
    rows = spark.createDataFrame([("Singapore",), ("Japan",), ("GMT",), ("Nowhere",)], "tz string").selectExpr(
        "tz", "date'2020-06-01' AS d", "'12:00:00' AS t")
    hours = [r[0] and r[0].hour for r in rows.select(local_wallclock("d", "t", "tz")).collect()]
    assert hours == [20, 21, 12, None]
