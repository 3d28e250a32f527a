"""UTC time math as column expressions.

Bucketing works on epoch microseconds, so results do not depend on the session
time zone: a bucket of ``size`` starts at a whole multiple of ``size`` since
1970-01-01 00:00:00 UTC.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.config import MAX_EPOCH_SECOND

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}

# A decimal number: optional sign, digits, optional fraction. Group 1 holds the
# whole-number digits without leading zeros (at least one digit is kept).
_DECIMAL_TEXT = r"^[+-]?0*([0-9]+)(?:\.[0-9]+)?$"


def duration_us(duration: str) -> int:
    """Microseconds of a duration such as ``"2 seconds"`` or ``"1 hour"``."""
    total = 0
    for amount, unit in re.findall(r"(\d+)\s*([a-z]+?)s?\b", duration.strip().lower()):
        if unit not in _UNITS:
            raise ValueError(f"unknown unit in duration {duration!r}")
        total += int(amount) * _UNITS[unit]
    if total <= 0:
        raise ValueError(f"duration must be positive: {duration!r}")
    return total


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts: Column | str, size: str) -> Column:
    """Start of the epoch-aligned bucket of length ``size`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(duration_us(size))))


def bucket_index(us: Column, width_us: int) -> Column:
    """Exact index of the epoch-aligned bucket of ``width_us`` microseconds holding ``us``."""
    return ((us - F.pmod(us, F.lit(width_us))) / F.lit(width_us)).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1_000_000


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def plus(ts: Column | str, duration: str) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(duration_us(duration)))


def epoch_text_to_time(text: Column | str) -> Column:
    """Whole-second UTC time from epoch seconds written as decimal text.

    The fraction is truncated toward zero. Text that is not a plain decimal
    number (``soon``, ``NaN``, an ISO date, empty) and seconds outside
    0..253402300799 give null, so millisecond values give null too.
    """
    text = _col(text)
    return _seconds_to_time(text, F.regexp_extract(text, _DECIMAL_TEXT, 1))


def _seconds_to_time(text: Column, digits: Column) -> Column:
    magnitude = F.when((F.length(digits) >= 1) & (F.length(digits) <= 12), digits.cast("bigint"))
    negative = text.startswith("-") & (magnitude > 0)
    return F.timestamp_seconds(F.when(~negative & (magnitude <= MAX_EPOCH_SECOND), magnitude))


def with_epoch_time(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out`` as ``epoch_text_to_time(text)``, matching the text only once per row."""
    staged = df.withColumn("_digits", F.regexp_extract(F.col(text), _DECIMAL_TEXT, 1))
    return staged.withColumn(out, _seconds_to_time(F.col(text), F.col("_digits"))).drop("_digits")


def epoch_double_to_time(seconds: Column | str) -> Column:
    """UTC time at microsecond precision from float epoch seconds.

    Null when the value is null, NaN, infinite, negative or at least
    253402300800, so millisecond epochs give null.
    """
    seconds = _col(seconds)
    ok = (~F.isnan(seconds)) & (seconds >= 0) & (seconds < MAX_EPOCH_SECOND + 1)
    return F.timestamp_micros(F.when(ok, F.round(seconds * 1_000_000).cast("bigint")))
