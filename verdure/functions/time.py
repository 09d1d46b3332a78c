"""Time-zone conversions and calendar arithmetic.

Staged tables hold UTC wall-clock times as ``timestamp_ntz``. The helpers
assume the session time zone is UTC (see :func:`verdure.session.ensure_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(c: Column | str) -> Column:
    """A zoned instant as its UTC wall-clock time (``timestamp_ntz``)."""
    return _c(c).cast("timestamp_ntz")


def wall_clock_to_utc(c: Column | str, source_zone: str) -> Column:
    """A wall-clock time read in ``source_zone``, as UTC wall-clock time.

    An ambiguous fall-back time takes the earlier instant (daylight offset); a
    time inside the spring-forward gap is read with the standard offset.
    """
    return F.convert_timezone(F.lit(source_zone), F.lit("UTC"), _c(c))


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a UTC wall-clock time."""
    return F.unix_micros(_c(c).cast("timestamp"))


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 to 10:01:00 is 1)."""
    return (F.floor(epoch_micros(end) / F.lit(60_000_000)) - F.floor(epoch_micros(start) / F.lit(60_000_000))).cast("bigint")


def hours_between_floor(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(3_600_000_000)).cast("bigint")


def days_crossed(start: Column | str, end: Column | str) -> Column:
    """Calendar dates crossed (midnights) from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or wall-clock time."""
    return F.trunc(F.to_date(_c(c)), "month")
