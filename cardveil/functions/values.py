"""Strict string parsing, and timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    pmod,
    regexp_replace,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000

# Preserve microsecond precision in JSON; the default formats truncate to milliseconds.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_COMPACT_TIMESTAMP_PATTERN = (
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})\z"
)


def parse_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_compact_timestamp(text: Column) -> Column:
    """Strictly parse a ``yyyyMMddHHmmss`` timestamp, returning null if invalid."""
    return when(
        text.rlike(_COMPACT_TIMESTAMP_PATTERN),
        parse_time(
            regexp_replace(text, _COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
        ),
    )


def parse_compact_date(text: Column) -> Column:
    """Strictly parse a ``yyyyMMdd`` date, returning null if invalid."""
    return parse_compact_timestamp(concat(text, lit("000000"))).cast("date")


def parse_amount(text: Column) -> Column:
    """Parse an integer amount in minor units of up to 12 digits, returning null if invalid."""
    return when(text.rlike(r"\A-?[0-9]{1,12}\z"), text.try_cast("bigint"))


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, discarding any time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC."""
    return _epoch() + _microsecond() * unix_micros(timestamp)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed between two ``timestamp_ntz`` values."""
    return call_function("div", end - start, _microsecond())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed between two ``timestamp_ntz`` values, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def period_start(timestamp: Column, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    return timestamp - _microsecond() * pmod(
        micros_between(_epoch(), timestamp), lit(seconds * MICROS_PER_SECOND)
    )


def _epoch() -> Column:
    return timestamp_literal(datetime(1970, 1, 1))


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")
