"""Event time parsing and UTC date arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The ISO-8601 format nearly all producers use, and the general format, which captures local time and UTC offset.
_CANONICAL_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\+00:00\z"
_ISO_8601_PATTERN = r"^ *(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?)(?:Z|([+-]\d\d(?::?\d\d)?))? *\z"


def _parse_naive_as_utc(timestamp_str: Column) -> Column:
    """Parse a naive timestamp string as UTC, avoiding the much higher cost of a per-row time zone lookup."""
    since_epoch = timestamp_str.try_cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return timestamp_seconds(since_epoch.cast("decimal(18, 6)"))


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset. Return null for any other input.

    A plain cast is unsuitable: it accepts a bare year or time of day, and assumes the session time zone.
    """
    local_time, offset = (
        regexp_extract(text, _ISO_8601_PATTERN, group) for group in (1, 2)
    )
    local_epoch = concat(lit("1970-01-01T00:00:00UTC"), offset).try_cast("timestamp")
    fast_path = when(
        text.rlike(_CANONICAL_TIMESTAMP_PATTERN),
        _parse_naive_as_utc(substring_index(text, "+", 1)),
    )
    return fast_path.otherwise(
        add_micros(_parse_naive_as_utc(local_time), unix_micros(local_epoch))
    )


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of `step`."""
    return value - pmod(value, lit(step))


def floor_time(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of `interval_micros` microseconds."""
    return timestamp_micros(floor_to(unix_micros(timestamp), interval_micros))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def utc_midnight(day: date) -> datetime:
    """Return the start of a UTC date. Unlike `utc_date`, filtering on it allows Parquet predicate pushdown."""
    return datetime.combine(day, time.min, UTC)


def utc_today() -> date:
    return datetime.now(UTC).date()
