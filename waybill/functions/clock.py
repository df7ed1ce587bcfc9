"""UTC date and timestamp functions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000

# The format used by nearly all sources, which Spark can cast directly.
_CANONICAL_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
# All accepted formats: separators, seconds, fraction and offset are optional.
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
_MIN_TIMESTAMP = "TIMESTAMP '0001-01-01 00:00:00Z'"
_MAX_TIMESTAMP = "TIMESTAMP '9999-12-31 23:59:59.999999Z'"


def iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; null if malformed or out of range.

    A plain cast would also accept a year-only value, a time-only value or a zone name, and would
    interpret a timestamp without an offset in the session time zone.
    """
    extended_format = regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$70$8"
    )
    with_seconds = replace(extended_format, lit(":."), lit(":00."))
    with_offset = regexp_replace(with_seconds, r"(\.\d+)\z", "$1Z")
    canonical = when(text.rlike(_CANONICAL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_offset
    )
    timestamp = canonical.try_cast("timestamp")
    return when(
        timestamp.between(expr(_MIN_TIMESTAMP), expr(_MAX_TIMESTAMP)), timestamp
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / SECONDS_PER_DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC for a date. Filters on this value are pushed down to the Parquet scan."""
    return datetime.combine(day, time.min, UTC)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Unlike a day interval, this is unaffected by session time zone DST."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` after truncating both to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return :func:`seconds_between` in fractional hours, the unit of all modelled durations."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def exact_hours_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional hours at microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def day_range(start: date, end: date) -> list[date]:
    """List the dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return [start + timedelta(days=offset) for offset in range((end - start).days)]
