"""Race-start instants, epoch seconds, local wall-clock time and ages.

Everything is computed from the date and the UTC time-of-day text with integer
arithmetic, so the results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A valid UTC time of day: hour 00-23, minute and second 00-59.
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(text: Column, i: int) -> Column:
    return F.regexp_extract(text, TIME_OF_DAY, i).cast("bigint")


def start_epoch_seconds(date_col, time_col) -> Column:
    """Whole seconds from 1970-01-01 00:00 UTC to ``date`` at UTC time ``HH:MM:SS``.

    NULL when the time text is the missing marker, NULL or not a valid time of day.
    """
    t = _col(time_col)
    secs = _part(t, 1) * 3600 + _part(t, 2) * 60 + _part(t, 3)
    return F.when(t.rlike(TIME_OF_DAY), F.unix_date(_col(date_col)).cast("bigint") * 86400 + secs)


def start_instant(date_col, time_col) -> Column:
    """The race start as a timestamp (an instant), independent of the session zone."""
    return F.timestamp_seconds(start_epoch_seconds(date_col, time_col))


def start_utc_wallclock(date_col, time_col) -> Column:
    """The race start as a UTC wall-clock timestamp without zone."""
    d, t = _col(date_col), _col(time_col)
    return F.when(t.rlike(TIME_OF_DAY), F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), _part(t, 1), _part(t, 2), _part(t, 3)))


@lru_cache(maxsize=1)
def known_zone_names() -> tuple[str, ...]:
    """Names of all time zones that the session's Java knows, such as 'Europe/Rome', 'Japan' and 'GMT'."""
    zones = SparkSession.active().sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    return tuple(sorted(str(z) for z in zones))


def local_wallclock(date_col, time_col, tz_col) -> Column:
    """Wall-clock time at the circuit for the race start; NULL for an unknown zone name."""
    tz = _col(tz_col)
    utc = start_utc_wallclock(date_col, time_col)
    return F.when(tz.isin(*known_zone_names()), F.convert_timezone(F.lit("UTC"), tz, utc))


def offset_minutes(utc_wallclock: Column, local: Column) -> Column:
    """Local minus UTC, in minutes, from two wall-clock timestamps of one instant."""
    return (F.timestamp_diff("SECOND", utc_wallclock, local) / 60).cast("int")


def zoned_epoch_seconds(local_wallclock, tz) -> Column:
    """Epoch seconds of a wall-clock time (timestamp without zone) read in zone ``tz``.

    The zone is an argument, never the session's: the wall clock is converted to
    UTC wall clock and counted from 1970-01-01 00:00 with wall-clock arithmetic.
    NULL for an unknown zone name.
    """
    z = F.lit(tz) if isinstance(tz, str) else tz
    utc = F.convert_timezone(z, F.lit("UTC"), _col(local_wallclock))
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.when(z.isin(*known_zone_names()), F.timestamp_diff("SECOND", epoch, utc))


def format_epoch(seconds, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds as UTC wall-clock text in a datetime ``pattern``, whatever the session zone."""
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.date_format(F.timestamp_add("SECOND", _col(seconds), epoch), pattern)


def epoch_of(ts: _dt.datetime) -> int:
    """Whole epoch seconds of a datetime; a naive one is read as UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return int(ts.timestamp())


def completed_years(born, on) -> Column:
    """Age in completed years on a date; a 29 February birthday counts on 1 March in common years."""
    b, d = _col(born), _col(on)
    before_birthday = (F.month(d) * 100 + F.dayofmonth(d)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def millis_between(later, earlier) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (rounded down)."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / 1000).cast("bigint")


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (rounded down)."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / 1000000).cast("bigint")
