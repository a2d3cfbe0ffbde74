"""Event time and calendar period helpers. All use UTC, regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    rpad,
    timestamp_add,
    timestamp_seconds,
    translate,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

_DATE_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
_OFFSET = r"[+-]([01]\d|2[0-3]):[0-5]\d"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def parse_event_time(column: str = "event_time") -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    return expr(f"""CASE
            WHEN {column} RLIKE r'{_DATE_TIME}\\z' THEN try_cast({column} || 'Z' AS timestamp)
            WHEN {column} RLIKE r'{_DATE_TIME}Z\\z' THEN try_cast({column} AS timestamp)
            WHEN {column} RLIKE r'{_DATE_TIME}{_OFFSET}\\z'
                THEN try_cast(left({column}, length({column}) - 6) || 'Z' AS timestamp)
                    - try_cast(right({column}, 6) AS INTERVAL HOUR TO MINUTE)
        END""")


def format_event_time(timestamp: Column | str) -> Column:
    """Format a timestamp for event payloads: no time zone, and a six-digit fraction unless it is zero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    text = translate(timestamp_ntz.cast("string"), " ", "T")
    return when(unix_micros(timestamp) % 1_000_000 == 0, text).otherwise(
        rpad(text, 26, "0")
    )


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of a timestamp's epoch-aligned tumbling window, at whole-second precision."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_day(timestamp), "month")


def start_of_day(day: Column | date) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(lit(day)).cast("bigint") * SECONDS_PER_DAY)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
