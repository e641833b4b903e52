"""Column expressions that read numbers and durations out of raw text.

All of them are built-in Spark expressions (regular expressions, casts and
arithmetic), so they stay inside whole-stage code generation and never call
Python per row.  Unreadable text gives NULL instead of failing the job,
whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a number by the lenient conversion: optional sign, then digits
# with an optional fraction ('4.', '218.9'), or a bare fraction ('.5', '-.5').
NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# minutes:seconds.fraction, e.g. '1:27.452', '01:27.452', '61:27.4'.
LAP_TIME_TEXT = r"^([0-9]+):([0-5][0-9])[.]([0-9]{1,3})\z"

# seconds.fraction, e.g. '23.456'.
SECONDS_TEXT = r"^([0-9]+)[.]([0-9]{1,3})\z"

# The source's marker for a missing value: backslash and capital N.
SENTINEL = "\\N"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_integer(c, data_type: str = "int") -> Column:
    """Integer part (toward zero) of a trimmed number text; NULL if unreadable or out of range.

    '218.9' -> 218, '-4.9' -> -4, ' 7 ' -> 7, '+3' -> 3, '4.' -> 4, '.5' -> 0,
    '1e3' / 'NaN' / '-' / '\\N' / '' -> NULL, and a value beyond ``data_type`` -> NULL.
    """
    text = F.trim(_col(c))
    digits = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit("")),
                     F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(text.rlike(NUMBER_TEXT), whole.try_cast(data_type))


def has_fraction_digits(c) -> Column:
    """True when a number text has a nonzero digit after its decimal point."""
    return F.trim(_col(c)).rlike(r"[.][0-9]*[1-9]")


def lenient_double(c) -> Column:
    """A trimmed decimal text ('1', '1.0', '0.01', '4.', '.5') as a double; NULL otherwise."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def _fraction_millis(frac: Column) -> Column:
    # One to three fraction digits, right-padded: '4' -> 400, '45' -> 450, '452' -> 452.
    return F.rpad(frac, 3, "0").try_cast("bigint")


def lap_time_millis(c) -> Column:
    """Milliseconds of a trimmed 'm:ss.SSS' text; NULL for anything else.

    '1:27.452' and '01:27.452' -> 87452, '1:27.4' -> 87400, '61:27.452' -> 3687452,
    '1:60.000' / '\\N' / '' / NULL -> NULL, and so does a time too long for a number.  One regular expression validates the
    shape; the parts are then cut with plain substring functions.
    """
    text = F.trim(_col(c))
    rest = F.substring_index(text, ":", -1)
    minutes = F.substring_index(text, ":", 1).try_cast("bigint")
    seconds = F.substring(rest, 1, 2).try_cast("bigint")
    frac = F.substring_index(rest, ".", -1)
    value = F.try_add(F.try_multiply(minutes, F.lit(60000)), seconds * 1000 + _fraction_millis(frac))
    return F.when(text.rlike(LAP_TIME_TEXT), value)


def duration_millis(c) -> Column:
    """Milliseconds of a trimmed pit duration: 'S.f' or 'M:SS.f'; NULL otherwise."""
    text = F.trim(_col(c))
    secs = F.substring_index(text, ".", 1).try_cast("bigint")
    short = F.try_add(F.try_multiply(secs, F.lit(1000)), _fraction_millis(F.substring_index(text, ".", -1)))
    return F.when(text.rlike(SECONDS_TEXT), short).otherwise(lap_time_millis(text))


def format_lap_millis(c) -> Column:
    """Milliseconds as 'm:ss.SSS' text, minutes unpadded: 87452 -> '1:27.452'."""
    ms = _col(c).cast("bigint")
    minutes = F.floor(ms / 60000).cast("bigint")
    seconds = F.floor(F.pmod(ms, F.lit(60000)) / 1000).cast("bigint")
    millis = F.pmod(ms, F.lit(1000))
    return F.when(ms.isNotNull(), F.concat(
        minutes.cast("string"), F.lit(":"),
        F.lpad(seconds.cast("string"), 2, "0"), F.lit("."),
        F.lpad(millis.cast("string"), 3, "0")))
