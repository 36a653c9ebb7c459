"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    lit,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    weekday,
    weekofyear,
)

EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400


def iso_week(date_col: Column | str) -> Column:
    """Return the ISO 8601 week number, from 1 to 53."""
    return weekofyear(date_col).cast("bigint")


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return (weekday(date_col) + 1).cast("bigint")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in days."""
    return datediff(end, start).cast("bigint")


def timestamp_to_date(timestamp_col: str) -> Column:
    """Cast a ``timestamp_ntz`` column to a date."""
    return col(timestamp_col).cast("date")


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to ``timestamp_ntz``. Plain ``lit`` would apply a time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def descending_time_key(timestamp_col: str) -> Column:
    """Return a sort key that orders a ``timestamp_ntz`` column descending, for use in a struct."""
    return -_interval_since_epoch(timestamp_col)


def ntz_to_utc_timestamp(timestamp_col: str) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC. Watermarks require a time-zone-aware timestamp."""
    return timestamp_seconds(_interval_since_epoch(timestamp_col).cast("decimal(18,6)"))


def utc_midnight(date_col: str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def utc_timestamp_to_ntz(timestamp_col: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(EPOCH) + expr(
        "INTERVAL '0.000001' SECOND"
    ) * unix_micros(timestamp_col)


def _interval_since_epoch(timestamp_col: str) -> Column:
    return col(timestamp_col) - timestamp_ntz_literal(EPOCH)
