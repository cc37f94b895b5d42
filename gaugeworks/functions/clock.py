"""Timestamp arithmetic. Durations are in seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of `period_seconds` since the Unix epoch."""
    return F.floor(F.unix_seconds(time) / period_seconds)


def day_number(time: Column | str) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return period_number(time, DAY)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(period_index * period_seconds)


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return period_start(period_number(time, HOUR), HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
