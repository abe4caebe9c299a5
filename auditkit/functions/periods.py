"""Reporting periods.

A period is a half-open range ``[start, end)`` of timestamps without a time
zone.  The bounds are plain parameters computed once, so the range tests reach
the Parquet scan as literal pushed filters.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reporting date the jobs use when the caller gives none.
DEFAULT_AS_OF = datetime(2026, 9, 30, 12, 0, 0)


def ts_literal(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal (no time zone is involved in the conversion)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def shift_months(value: datetime, months: int) -> datetime:
    """Move by whole months keeping the time of day; the day is clamped to the month's end."""
    index = value.year * 12 + (value.month - 1) + months
    year, month = divmod(index, 12)
    day = min(value.day, calendar.monthrange(year, month + 1)[1])
    return value.replace(year=year, month=month + 1, day=day)


@dataclass(frozen=True)
class Period:
    start: datetime
    end: datetime

    @classmethod
    def year_to_date(cls, as_of: datetime = DEFAULT_AS_OF) -> Period:
        """``[Jan 1 of as_of's year, as_of)``."""
        return cls(datetime(as_of.year, 1, 1), as_of)

    @classmethod
    def trailing_months(cls, as_of: datetime = DEFAULT_AS_OF, months: int = 12) -> Period:
        """``[as_of - months, as_of)``, keeping the time of day."""
        return cls(shift_months(as_of, -months), as_of)

    def contains(self, col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        return (c >= ts_literal(self.start)) & (c < ts_literal(self.end))

    @property
    def start_literal(self) -> Column:
        return ts_literal(self.start)

    @property
    def end_literal(self) -> Column:
        return ts_literal(self.end)
