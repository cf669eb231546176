"""Reporting periods and arithmetic on timezone-naive timestamps.

Logs store UTC in `timestamp_ntz` columns. Built-ins such as `date_trunc` convert these through the
session time zone, which shifts values around daylight-saving transitions. These helpers avoid that conversion.
"""

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_lit(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_lit(duration: timedelta) -> Column:
    """Create an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def floor_div_interval(interval: Column, step: timedelta) -> Column:
    """Return the number of whole `step`s in an interval."""
    return F.call_function("div", interval, interval_lit(step))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return floor_div_interval(as_column(timestamp) - timestamp_lit(EPOCH), MICROSECOND)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return floor_div_interval(
        as_column(timestamp) - timestamp_lit(EPOCH), timedelta(seconds=1)
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware `timestamp` to `timestamp_ntz` in UTC."""
    return timestamp_lit(EPOCH) + interval_lit(MICROSECOND) * F.unix_micros(timestamp)


def floor_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round `timestamp` down to an epoch-aligned multiple of `step`."""
    return as_column(timestamp) - interval_lit(MICROSECOND) * F.pmod(
        epoch_micros(timestamp), step // MICROSECOND
    )


def ceil_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round `timestamp` up to an epoch-aligned multiple of `step`."""
    return as_column(timestamp) + interval_lit(MICROSECOND) * F.pmod(
        -epoch_micros(timestamp), step // MICROSECOND
    )


def is_within_lookback(
    timestamp: ColumnOrName, now: datetime, lookback: timedelta
) -> Column:
    """Check whether `timestamp` is between `now - lookback` and `now`, inclusive."""
    return as_column(timestamp).between(
        timestamp_lit(now - lookback), timestamp_lit(now)
    )


@dataclass(frozen=True)
class Period:
    """An inclusive date range. Its filters compare the column directly to allow predicate pushdown."""

    first: date
    last: date

    @classmethod
    def last_days(cls, today: date, days: int) -> "Period":
        """Return the period covering today and the preceding `days` days."""
        return cls(today - timedelta(days=days), today)

    @classmethod
    def last_months(cls, today: date, months: int) -> "Period":
        """Return the period from the same day `months` months ago through today. The first month may be partial."""
        year, month = divmod(today.year * 12 + today.month - 1 - months, 12)
        day = min(today.day, calendar.monthrange(year, month + 1)[1])
        return cls(date(year, month + 1, day), today)

    @classmethod
    def month_to_date(cls, today: date) -> "Period":
        return cls(today.replace(day=1), today)

    @classmethod
    def quarter_to_date(cls, today: date) -> "Period":
        return cls(date(today.year, today.month - (today.month - 1) % 3, 1), today)

    @classmethod
    def year_to_date(cls, today: date) -> "Period":
        return cls(date(today.year, 1, 1), today)

    @classmethod
    def whole_month(cls, day: date) -> "Period":
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def previous_month(cls, today: date) -> "Period":
        return cls.whole_month(today.replace(day=1) - timedelta(days=1))

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the period."""
        first_month, last_month = (
            day.year * 12 + day.month - 1 for day in (self.first, self.last)
        )
        return [
            date(month // 12, month % 12 + 1, 1)
            for month in range(first_month, last_month + 1)
        ]

    def days(self) -> list[date]:
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def has_date(self, day: ColumnOrName) -> Column:
        return as_column(day).between(F.lit(self.first), F.lit(self.last))

    def has_time(self, timestamp: ColumnOrName) -> Column:
        return (as_column(timestamp) >= self.start()) & (
            as_column(timestamp) < self.end()
        )

    def start(self) -> Column:
        return timestamp_lit(self.first)

    def end(self) -> Column:
        """Return the period's exclusive end timestamp."""
        return timestamp_lit(self.last + timedelta(days=1))
