"""Helpers for timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted format is yyyy-MM-dd HH:mm:ss.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def parse_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp. Other formats and invalid dates return null."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return fractional seconds from `start` to `end`."""
    return (end - start).cast("decimal(18,6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours between two second-precision timestamps."""
    return (end - start).cast("long") / SECONDS_PER_HOUR


def days_between(start: Column, end: Column) -> Column:
    """Return 24-hour periods between second-precision timestamps, rounded down (an hour before `start` is -1)."""
    return F.floor((end - start).cast("long") / SECONDS_PER_DAY).cast("int")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a second-precision timestamp to seconds since the Unix epoch."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")


def hour_key(timestamp: Column) -> Column:
    """Return the timestamp's hour as an integer key in yyyyMMddHH format."""
    date_key = (
        F.year(timestamp).cast("long") * 10000
        + F.month(timestamp) * 100
        + F.dayofmonth(timestamp)
    )
    return date_key * 100 + F.hour(timestamp)
