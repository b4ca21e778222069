"""UTC timestamp arithmetic with microsecond precision, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    overlay,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from jobflow.functions.identifiers import matches_fully

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_WITH_OFFSET = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:\d\d)"


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(epoch_micros(dt)))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset, truncated to microseconds. Return null for any other input."""
    seconds_pos = len("yyyy-MM-ddTHH:mm") + 1
    has_seconds = substring(text, seconds_pos, 1) == ":"
    with_seconds = when(has_seconds, text).otherwise(
        overlay(text, lit(":00"), seconds_pos, 0)
    )
    return when(
        matches_fully(text, _ISO_WITH_OFFSET), with_seconds.try_cast("timestamp")
    )


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, or null if either is null or ``end`` precedes ``start``."""
    return when(col(end) >= col(start), seconds_between(start, end))


def total_seconds(micros: Column) -> Column:
    """Sum microseconds as decimals to avoid rounding and overflow, then convert to seconds."""
    return F.sum(micros.cast("decimal(20,0)")).cast("double") / MICROS_PER_SECOND


def window_start(timestamp: Column | str, window_seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``timestamp``."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, window_seconds))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)
