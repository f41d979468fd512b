"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def moment(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Return integer microseconds since the Unix epoch.

    Uses subtraction because ``timestamp_diff`` converts through the session time zone and is off
    by an hour for timestamps in a daylight saving gap.
    """
    elapsed = timestamp - moment("1970-01-01")
    return F.call_function("div", elapsed, F.expr("INTERVAL 1 MICROSECOND"))


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch, including the fractional part."""
    return epoch_micros(timestamp) / MICROS_PER_SECOND


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), moment("1970-01-01")
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(timestamp.cast("date"), "month")
