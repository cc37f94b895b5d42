"""Time series extraction, and time-based chunking to avoid skew in window functions.

A series has at most one point per second. A window partitioned by series and a *chunk* of a few
days therefore has a bounded size, regardless of the station's history or reporting frequency.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.clock import DAY, HOUR, period_number
from gaugeworks.functions.numeric import is_finite
from gaugeworks.operators.cleaning import filter_sensor
from gaugeworks.schema import POINT_KEY, SERIES_KEY

CHUNK_SECONDS = 4 * DAY
HOURLY_CHUNK_SECONDS = 128 * DAY


def get_series_points(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by series and timestamp, keeping the largest finite `value`."""
    valid_readings = readings.dropna(subset=SERIES_KEY).filter(
        is_finite(F.col("value"))
    )
    return valid_readings.groupBy(POINT_KEY).agg(F.max("value").alias("value"))


def get_rain_points(readings: DataFrame) -> DataFrame:
    """Return rain gauge points, excluding negative values, which indicate sensor faults."""
    return get_series_points(filter_sensor(readings).filter(F.col("value") >= 0))


def get_positive_rain_points(readings: DataFrame) -> DataFrame:
    """Return rain points above 0. Most readings are 0 and need not be shuffled for totals."""
    return get_series_points(filter_sensor(readings).filter(F.col("value") > 0))


def assign_chunks(df: DataFrame) -> DataFrame:
    """Add the `chunk` that each row's `observed_at` falls in."""
    return df.withColumn("chunk", period_number("observed_at", CHUNK_SECONDS))


def assign_overlapping_chunks(
    df: DataFrame, before: int = 0, after: int = 0, length: int = CHUNK_SECONDS
) -> DataFrame:
    """Assign rows to chunks, padding each `chunk` with `before` and `after` seconds of overlap.

    Rows in the overlap are replicated so that window frames can extend past chunk boundaries.
    Filter on `is_own` afterwards to drop the copies.
    """
    seconds = F.unix_seconds("observed_at")
    chunks = F.sequence(
        F.floor((seconds - after) / length), F.floor((seconds + before) / length)
    )
    exploded = df.withColumn("chunk", F.explode(chunks))
    return exploded.withColumn(
        "is_own", F.col("chunk") == period_number("observed_at", length)
    )


def with_hourly_lags(
    hourly: DataFrame, keys: Sequence[str], lags: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Add lag columns `<column>_<k>` with the column's value exactly `k` hours earlier.

    Expects one row per key and hour, with `observed_at` truncated to the hour. The lag is null
    if the earlier hour is missing.
    """
    lookback_seconds = max(max(offsets) for offsets in lags.values()) * HOUR
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy("hour_number")
    lag_columns = {
        f"{column}_{k}": F.first(column).over(chunk_window.rangeBetween(-k, -k))
        for column, offsets in lags.items()
        for k in offsets
    }
    return (
        assign_overlapping_chunks(
            hourly, before=lookback_seconds, length=HOURLY_CHUNK_SECONDS
        )
        .withColumn("hour_number", period_number("observed_at", HOUR))
        .withColumns(lag_columns)
        .filter("is_own")
        .drop("chunk", "is_own", "hour_number")
    )
