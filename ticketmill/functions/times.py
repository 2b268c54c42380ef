"""Parsing and arithmetic for ticket timestamps. The session time zone is UTC (see `session.REQUIRED_CONF`)."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketmill.rules import CREATED_AT_FORMAT

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Spark's parsers also accept signed years, year 0 and a lowercase "t", none of which the export format uses.
_EXPORT_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# Any longer duration would end after the year 9999, regardless of its start time.
_MAX_OPEN_HOURS = 10_000 * 366 * 24

# With Monday as day 0, the Unix epoch falls on day 3 (Thursday) and days 0-4 are business days.
_EPOCH_WEEKDAY = 3
_WORKDAYS_PER_WEEK = 5


def parse_timestamp(text: Column, fmt: str = CREATED_AT_FORMAT) -> Column:
    """Parse `text` as a timestamp, returning null unless it is valid and matches `fmt` exactly."""
    if fmt == CREATED_AT_FORMAT:
        return F.when(text.rlike(_EXPORT_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    return F.try_to_timestamp(text, F.lit(fmt))


def timestamp_lit(value: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are interpreted as UTC rather than the system time zone."""
    return F.lit(value if value.tzinfo else value.replace(tzinfo=UTC))


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def hours_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / (SECONDS_PER_HOUR * 1e6)


def open_seconds(hours: Column) -> Column:
    """Return a ticket's open duration, rounded to the nearest second, or null if it never closes."""
    return F.when(
        (hours > 0) & (hours < _MAX_OPEN_HOURS),
        F.round(hours * SECONDS_PER_HOUR).cast("long"),
    )


def cumulative_business_seconds(
    epoch_seconds: Column, open_hour: int, close_hour: int
) -> Column:
    """Return the running total of business seconds at a Unix timestamp.

    Business hours run from `open_hour` to `close_hour`, Monday to Friday. Subtract two results to get the
    business seconds between their timestamps, however far apart they are.
    """
    days = F.floor(epoch_seconds / SECONDS_PER_DAY) + _EPOCH_WEEKDAY
    weekday = F.pmod(days, 7)
    workday_seconds = (close_hour - open_hour) * SECONDS_PER_HOUR
    seconds_since_open = F.greatest(
        F.pmod(epoch_seconds, SECONDS_PER_DAY) - open_hour * SECONDS_PER_HOUR, F.lit(0)
    )
    seconds_today = F.when(
        weekday < _WORKDAYS_PER_WEEK,
        F.least(seconds_since_open, F.lit(workday_seconds)),
    ).otherwise(0)
    return (
        F.floor(days / 7) * _WORKDAYS_PER_WEEK
        + F.least(weekday, F.lit(_WORKDAYS_PER_WEEK))
    ) * workday_seconds + seconds_today
