"""Mean precipitation per hour and department, streamed from the topic or backfilled in batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeworks.functions.clock import day_number
from gaugeworks.operators.cleaning import filter_sensor
from gaugeworks.operators.joins import join_null_safe
from gaugeworks.operators.messages import decode_rain_readings
from gaugeworks.session import overridden
from gaugeworks.sources.keyed_table import SUMMARY_DAYS, KeyedTable
from gaugeworks.streaming.sinks import (
    TRIGGER_INTERVAL,
    LiveTable,
    start_update_sink,
    table_path,
    upsert_into_table,
)
from gaugeworks.streaming.watermarks import guarded_watermark, stream_watermark

WATERMARK_DELAY = "10 minutes"
KEY = ["window_start", "department"]
SCHEMA = (
    "window_start timestamp, window_end timestamp, department string, "
    "avg_precipitation double, n bigint, last_run int"
)

# To support chained aggregations, Spark filters late rows using the previous batch's watermark.
# There is only one aggregation here, so a window can close as soon as the watermark passes it.
_SINGLE_STATEFUL_OPERATOR_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def aggregate_hourly_precipitation(
    readings: DataFrame,
    width: str = "1 hour",
    delay: str = WATERMARK_DELAY,
    guard_clocks: bool = False,
) -> DataFrame:
    """Compute the mean and count of precipitation readings per time window and department.

    In streaming, a window closes once a precipitation reading is `delay` past its end; other
    sensors do not advance the watermark. In batch, no rows are dropped as late.

    A single future-dated reading therefore closes every earlier window. With `guard_clocks`, a
    reading cannot advance the watermark beyond its own `received_at`.
    """
    rain = filter_sensor(readings).withColumn("period", F.window("observed_at", width))
    group_keys = [
        F.col("period.start").alias("window_start"),
        F.col("period.end").alias("window_end"),
        "department",
    ]
    if readings.isStreaming:
        rain = (guarded_watermark if guard_clocks else stream_watermark)(rain, delay)
        group_keys.append(F.window("event_time", width))
    means = rain.groupBy(*group_keys).agg(
        F.avg("value").alias("avg_precipitation"), F.count("*").alias("n")
    )
    return means.drop("window")


def _aggregate_messages(messages: DataFrame, **options) -> DataFrame:
    return aggregate_hourly_precipitation(
        decode_rain_readings(messages, ["department"]), **options
    )


def start_hourly_precipitation(
    messages: DataFrame,
    folder: str,
    trigger: str | None = TRIGGER_INTERVAL,
    delay: str = WATERMARK_DELAY,
    guard_clocks: bool = False,
    run: int = 1,
) -> LiveTable:
    """Stream upserts into the hourly table, setting `last_run` to `run` on changed rows."""
    updates = _aggregate_messages(messages, delay=delay, guard_clocks=guard_clocks)
    table = get_hourly_table(messages.sparkSession, folder)
    with overridden(messages.sparkSession, _SINGLE_STATEFUL_OPERATOR_CONF):
        return upsert_into_table(
            updates.withColumn("last_run", F.lit(run)), table, folder, trigger
        )


def emit_hourly_precipitation(
    messages: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    trigger: str | None = TRIGGER_INTERVAL,
    delay: str = WATERMARK_DELAY,
    guard_clocks: bool = False,
) -> StreamingQuery:
    """Pass each trigger's updated hourly aggregates to `on_batch`, or print them to the console."""
    updates = _aggregate_messages(messages, delay=delay, guard_clocks=guard_clocks)
    with overridden(messages.sparkSession, _SINGLE_STATEFUL_OPERATOR_CONF):
        return start_update_sink(updates, on_batch, checkpoint, trigger)


def find_undercounted_hours(hourly: DataFrame, messages: DataFrame) -> DataFrame:
    """Find hours to backfill, where the stream counted fewer readings than the topic contains."""
    expected_counts = _aggregate_messages(messages).drop("avg_precipitation")
    actual_counts = hourly.select(*KEY, F.col("n").alias("counted"))
    return (
        join_null_safe(expected_counts, actual_counts, KEY, "left")
        .withColumn("n_lost", F.col("n") - F.coalesce("counted", F.lit(0)))
        .filter(F.col("n_lost") > 0)
        .drop("counted")
    )


def get_hourly_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the hourly table shared by the streaming job and the backfill."""
    schema = StructType.fromDDL(SCHEMA)
    day = day_number("window_start")
    return KeyedTable(
        spark, table_path(folder), schema, KEY, day, days_per_partition=SUMMARY_DAYS
    )


def backfill_hourly_precipitation(readings: DataFrame, folder: str) -> DataFrame:
    """Overwrite the hours covered by the given clean readings and return the updated table.

    Backfilled rows have a null `last_run`. Stop any stream writing to the same folder first.
    """
    table = get_hourly_table(readings.sparkSession, folder)
    hourly = aggregate_hourly_precipitation(readings).withColumn(
        "last_run", F.lit(None).cast("int")
    )
    table.replace(hourly, scope=["window_start"])
    return table.read()
