"""Calendar helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC: the range a date can hold.
_FIRST_SECOND = -62135596800
_LAST_SECOND = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_from_epoch(seconds: Column | str) -> Column:
    """The UTC calendar day of epoch seconds, or NULL outside years 1 to 9999."""
    s = _col(seconds)
    days = ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(s.between(_FIRST_SECOND, _LAST_SECOND), F.date_from_unix_date(days))


def day_key(day: Column | str) -> Column:
    """A date as the integer yyyyMMdd."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_week_label(day: Column | str) -> Column:
    """ISO-8601 week-year and week, such as '2020-W53' for 2021-01-03."""
    d = _col(day)
    return F.format_string("%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))
