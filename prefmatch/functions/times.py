"""Date and time arithmetic in UTC, independent of the session and system time zones."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime) -> Column:
    return F.lit(in_utc(moment))


def start_of_day(day: date) -> Column:
    return timestamp_literal(datetime.combine(day, time.min))


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / (SECONDS_PER_HOUR * 1e6)
