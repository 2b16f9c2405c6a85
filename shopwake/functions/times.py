"""UTC date and time arithmetic. Uses epoch values, so results are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

MICROS_PER_SECOND = 1_000_000

# The Unix epoch is a Thursday, three days after the start of the week.
_EPOCH_WEEK_OFFSET = 3 * DAY


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def elapsed(start: Column | str, end: Column | str, unit_seconds: int = 1) -> Column:
    """Return the time from ``start`` to ``end`` in units of ``unit_seconds``, rounded down."""
    return floor_div(
        unix_micros(end) - unix_micros(start), unit_seconds * MICROS_PER_SECOND
    )


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period of length ``period_seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(period_seconds * MICROS_PER_SECOND))
    )


def week_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to Monday 00:00 of its week."""
    return add_seconds(
        period_start(add_seconds(timestamp, _EPOCH_WEEK_OFFSET), WEEK),
        -_EPOCH_WEEK_OFFSET,
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), DAY * MICROS_PER_SECOND).cast("int")
    )


def ceil_millis(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to epoch milliseconds, rounding up, for exact comparison with commit times."""
    return -floor_div(-unix_micros(timestamp), 1000)
