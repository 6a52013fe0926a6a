"""Time expressions over epoch seconds.

Everything here is independent of the session time zone: days and hours are
computed from the epoch number itself, so results are UTC whatever the
session is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nearest_bucket(seconds, width: int = 60) -> Column:
    """Bucket number of an epoch second: seconds / width rounded to nearest, halves to even.

    With width 60 this is the nearest minute, so second 30 goes to minute 0,
    31 to 1, 90 to 2 and 150 to 2. The arithmetic is exact integer arithmetic
    (no floating division), so it is right for any bigint input.
    """
    t = _col(seconds).cast("bigint")
    w = F.lit(int(width)).cast("bigint")
    rem = F.pmod(t, w)
    quotient = F.call_function("div", t - rem, w)
    twice = rem * 2
    bump = (F.when(twice > w, F.lit(1).cast("bigint"))
            .when(twice == w, F.pmod(quotient, F.lit(2).cast("bigint")))
            .otherwise(F.lit(0).cast("bigint")))
    return quotient + bump


def epoch_to_timestamp(seconds) -> Column:
    """Epoch seconds as a UTC instant."""
    return F.timestamp_seconds(_col(seconds))


def utc_day(seconds) -> Column:
    """UTC calendar date of an epoch second (whole or fractional)."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_hour_start(seconds) -> Column:
    """Start of the UTC hour holding an epoch second, as an instant."""
    t = F.floor(_col(seconds)).cast("bigint")
    return F.timestamp_seconds(t - F.pmod(t, F.lit(SECONDS_PER_HOUR).cast("bigint")))
