"""Run parameters: an inclusive date window."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class DateWindow:
    """Two inclusive dates that bound one rebuild of a report.

    Reports filter some inputs on the exact window and others on the window
    widened by one day at each end (``padded``), because stored dates are local
    while some derived dates are UTC.  Both ends are bound as literals, so the
    filters fold into constants and prune date-partitioned inputs.
    """

    start: dt.date
    end: dt.date

    def __init__(self, start: dt.date | str, end: dt.date | str):
        object.__setattr__(self, "start", _as_date(start))
        object.__setattr__(self, "end", _as_date(end))
        if self.end < self.start:
            raise ValueError(f"window ends before it starts: {self.start} > {self.end}")

    def padded(self, days: int = 1) -> "DateWindow":
        return DateWindow(self.start - dt.timedelta(days=days), self.end + dt.timedelta(days=days))

    def contains(self, col: Column | str) -> Column:
        """Both ends inclusive; a NULL date is outside."""
        c = F.col(col) if isinstance(col, str) else col
        return c.between(F.lit(self.start), F.lit(self.end))

    def instant_in(self, col: Column | str) -> Column:
        """An instant whose UTC day lies in the window.

        Written as a range on the raw column, so Parquet row groups are skipped
        by their statistics and the session time zone plays no part.
        """
        c = F.col(col) if isinstance(col, str) else col
        lo = F.lit(f"{self.start.isoformat()}T00:00:00Z").cast("timestamp")
        hi = F.lit(f"{(self.end + dt.timedelta(days=1)).isoformat()}T00:00:00Z").cast("timestamp")
        return (c >= lo) & (c < hi)

    def wallclock_in(self, col: Column | str) -> Column:
        """A zone-less wall-clock time whose day lies in the window."""
        c = F.col(col) if isinstance(col, str) else col
        lo = F.lit(f"{self.start.isoformat()} 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{(self.end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
        return (c >= lo) & (c < hi)

    def days(self) -> list[dt.date]:
        n = (self.end - self.start).days
        return [self.start + dt.timedelta(days=i) for i in range(n + 1)]

    def __str__(self) -> str:
        return f"[{self.start.isoformat()}, {self.end.isoformat()}]"


# Default windows of the reports, as the report definitions declare them.
REPORT_WINDOW = DateWindow("2024-07-01", "2025-01-27")
CSAT_ATTRIBUTES_WINDOW = DateWindow("2024-11-10", "2024-11-27")
FAIL_RATE_WINDOW = DateWindow("2024-07-01", "2025-02-16")
FAIL_RATE_PERIODS_WINDOW = DateWindow("2024-07-01", "2024-10-27")
