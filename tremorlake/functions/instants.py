"""Timestamp parsing and bucketing using integer Unix epoch time (UTC)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
    unix_millis,
    when,
)

SECOND_MILLIS = 1_000
HOUR_MILLIS = 3_600 * SECOND_MILLIS
DAY_MILLIS = 24 * HOUR_MILLIS
WEEK_MILLIS = 7 * DAY_MILLIS
SECOND_MICROS = 1_000_000

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z"


def parse_instant(text: Column) -> Column:
    """Milliseconds of a time like 2019-03-04T05:06:07.089Z; null for other forms or no such day."""
    return when(text.rlike(_TIMESTAMP_PATTERN), unix_millis(text.try_cast("timestamp")))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains `timestamp`."""
    return floor_div(unix_micros(timestamp), bucket_seconds * SECOND_MICROS)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, 86_400).cast("int"))
