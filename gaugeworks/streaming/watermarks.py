"""Event-time watermarks for late data handling and state eviction.

Each watermark function adds an `event_time` column. A stateful operator keyed on this column
drops rows and evicts state older than the watermark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is_after_epoch(timestamp: Column | str) -> Column:
    """Clamp to just after the epoch, as the initial watermark would drop pre-1970 readings as late."""
    return F.greatest(timestamp, F.timestamp_seconds(F.lit(1)))


def stream_watermark(readings: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Add a watermark that lags the latest reading by `delay`."""
    with_event_time = readings.withColumn("event_time", _is_after_epoch("observed_at"))
    return with_event_time.withWatermark("event_time", delay)


def guarded_watermark(readings: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Like `stream_watermark`, but a reading cannot advance the watermark past its arrival time.

    Otherwise, one station with its clock years ahead would make all subsequent readings late.
    A future-dated reading is still aggregated and checked for lateness by its reported timestamp.
    """
    capped = readings.withColumn("event_time", F.least("observed_at", "received_at"))
    watermarked = capped.withWatermark("event_time", delay)
    watermark_metadata = watermarked.schema["event_time"].metadata
    reported_time = _is_after_epoch("observed_at").alias(
        "event_time", metadata=watermark_metadata
    )
    return watermarked.select(*readings.columns, reported_time)
