"""The consumer: aggregate a topic into mean precipitation per hour and department."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.sources.scratch import new_scratch_path
from gaugeworks.sources.topic import read_topic_stream
from gaugeworks.streaming import hourly
from gaugeworks.streaming.sinks import TRIGGER_INTERVAL


def consume_to_table(
    spark: SparkSession,
    topic: str,
    folder: str,
    trigger: str | None = TRIGGER_INTERVAL,
    starting_offsets: str = "latest",
    watermark_delay: str = hourly.WATERMARK_DELAY,
    guard_clock_skew: bool = False,
    max_per_batch: int | None = None,
) -> DataFrame:
    """Stream updates to the hourly table in `folder` until stopped, then return the table.

    With `trigger=None`, the consumer stops after processing all available messages.
    `watermark_delay` and `guard_clock_skew` control when an hourly window closes; see
    `aggregate_hourly_precipitation`. The watermark advances between micro-batches, so
    rate-limiting a backlog with `max_per_batch` can make some of its readings late.
    """
    messages = read_topic_stream(spark, topic, starting_offsets, max_per_batch)
    table = hourly.start_hourly_precipitation(
        messages, folder, trigger, watermark_delay, guard_clock_skew
    )
    return table.finish().drop("last_run")


def consume_to_console(
    spark: SparkSession,
    topic: str,
    trigger: str | None = TRIGGER_INTERVAL,
    starting_offsets: str = "latest",
    watermark_delay: str = hourly.WATERMARK_DELAY,
    guard_clock_skew: bool = False,
    max_per_batch: int | None = None,
) -> None:
    """Print updated hourly windows until stopped. Each call starts from a new checkpoint."""
    messages = read_topic_stream(spark, topic, starting_offsets, max_per_batch)
    checkpoint_dir = new_scratch_path(spark, "console")
    query = hourly.emit_hourly_precipitation(
        messages, checkpoint_dir, None, trigger, watermark_delay, guard_clock_skew
    )
    query.awaitTermination()
