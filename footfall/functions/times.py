"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` as a UTC datetime."""
    return datetime.combine(day, time(), UTC)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration. Unlike a day interval, it is unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the bucket index since the Unix epoch. ``width`` must be a whole number of seconds."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def week_start(day: Column | str) -> Column:
    """Return the Monday of a date's week."""
    return F.date_sub(day, F.weekday(day))
