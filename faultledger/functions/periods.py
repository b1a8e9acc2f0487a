"""UTC date and time arithmetic that is independent of the session time zone.

Months are represented as *month numbers*, ``12 * year + month - 1``, so they can be grouped, subtracted and
used in window frames as plain integers. ``month_label`` formats one as a string after aggregation.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A reporting year with fewer days of data misses part of a season and is not comparable with a full year.
FULL_YEAR_DAYS = 330


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the signed, fractional time from ``start`` to ``end``, measured in ``unit``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return floor_divide(F.unix_micros(timestamp), to_micros(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def month_number(timestamp: Column | str) -> Column:
    """Return the UTC month number of a timestamp."""
    day = utc_date(timestamp)
    return F.year(day) * 12 + F.month(day) - 1


def month_label(month: Column) -> Column:
    """Format a month number as a string such as ``2024-04``."""
    return F.format_string("%04d-%02d", floor_divide(month, 12), month % 12 + 1)


def month_start(month: Column) -> Column:
    """Return the start timestamp of a month number."""
    first_day = F.make_date(
        floor_divide(month, 12).cast("int"), month % 12 + 1, F.lit(1)
    )
    return F.timestamp_micros(F.unix_date(first_day) * to_micros(DAY))


def reporting_year(month: Column) -> Column:
    """Return the April-to-March reporting year of a month number, labelled by the year it ends in."""
    return floor_divide(month + 9, 12).cast("int")


def days_covered(year: Column, first_date: Column, last_date: Column) -> Column:
    """Count the days of a reporting year between ``first_date`` and ``last_date``, inclusive."""
    year_start = F.make_date(year - 1, F.lit(4), F.lit(1))
    year_end = F.make_date(year, F.lit(3), F.lit(31))
    return (
        F.date_diff(F.least(year_end, last_date), F.greatest(year_start, first_date))
        + 1
    ).cast("long")


def run_timestamp(timestamp: datetime | None = None) -> Column:
    """Return a timestamp literal shared by all rows of a run, defaulting to the current time."""
    return F.lit(timestamp or datetime.now(UTC))


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


@dataclass(frozen=True)
class Period:
    """A range of whole UTC months, from month number ``first`` to ``last`` inclusive."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError("a period cannot end before it begins")

    @classmethod
    def of(cls, first: str, last: str) -> Self:
        """Create a period from two month labels such as ``2024-04``."""
        months = (datetime.strptime(label, "%Y-%m") for label in (first, last))
        return cls(*(month.year * 12 + month.month - 1 for month in months))

    @classmethod
    def reporting_year(cls, year: int) -> Self:
        """Create the period from April of the previous year to March of ``year``."""
        return cls.of(f"{year - 1}-04", f"{year}-03")

    @property
    def start(self) -> datetime:
        """The start timestamp of the period (inclusive)."""
        return _month_start_datetime(self.first)

    @property
    def end(self) -> datetime:
        """The end timestamp of the period (exclusive)."""
        return _month_start_datetime(self.last + 1)

    def contains(self, timestamp: Column) -> Column:
        """Return a simple range predicate that Spark can push down to a Parquet scan."""
        return (timestamp >= F.lit(self.start)) & (timestamp < F.lit(self.end))


def _month_start_datetime(month: int) -> datetime:
    return datetime(month // 12, month % 12 + 1, 1, tzinfo=UTC)
