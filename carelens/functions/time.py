"""Time helpers that do not depend on the session time zone.

Instants (``timestamp``) are turned into UTC days, hours and seconds with
integer arithmetic on epoch microseconds, so a job gives the same answer in a
session set to any zone.  Local wall-clock values (``timestamp_ntz``) carry no
zone and are used as they are.  Everything stays inside generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_EPOCH_NTZ = dt.datetime(1970, 1, 1)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(instant: Column | str) -> Column:
    """Calendar day of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(instant)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """An instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_c(instant))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def instant_epoch_second(instant: Column | str) -> Column:
    """Whole UTC seconds since the epoch, truncating the fraction."""
    return F.floor(F.unix_micros(_c(instant)) / F.lit(_MICROS_PER_SECOND))


def wallclock_epoch_second(local: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-less wall-clock value."""
    return F.floor(wallclock_micros(local) / F.lit(_MICROS_PER_SECOND))


def wallclock_micros(local: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less wall-clock value."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), _c(local))


def utc_wallclock(instant: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(instant)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def local_date(local: Column | str) -> Column:
    """Calendar day of a wall-clock value."""
    return F.to_date(_c(local))


def iso_week_start(day: Column | str) -> Column:
    """Monday of the ISO week holding ``day``, as a date."""
    return F.trunc(_c(day), "week")


def month_start(day: Column | str) -> Column:
    return F.trunc(_c(day), "month")
