"""Streaming jobs that run until all available messages in the stored topic are processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators.messages import to_messages
from gaugeworks.plans import inputs
from gaugeworks.programs.consumer import consume_to_table
from gaugeworks.sources import tables
from gaugeworks.sources.scratch import new_scratch_path
from gaugeworks.sources.topic import publish_to_topic
from gaugeworks.streaming import dew_point, rain, readings, silences
from gaugeworks.streaming.sinks import append_to_table


def _run_stream_to_completion(
    start, spark: SparkSession, data_dir: str, *lookups: DataFrame
) -> DataFrame:
    messages = tables.read_message_stream(spark, data_dir)
    return start(
        messages, *lookups, new_scratch_path(spark, "stream"), trigger=None
    ).finish()


def stream_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist every message on arrival, to keep it beyond the broker's retention period."""
    raw_messages = _run_stream_to_completion(append_to_table, spark, data_dir)
    return raw_messages.withColumn(
        "payload", F.make_valid_utf8(F.col("payload").cast("string"))
    )


def stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's typed, complete readings into an append-only table.

    Each valid message is appended once, even if late, so downstream jobs need not decode JSON.
    """
    return _run_stream_to_completion(readings.start_clean_readings, spark, data_dir)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages rejected by cleaning to a dead-letter table, with the rejection reason.

    Each is stored once with its payload, to prevent silent data loss and allow replay.
    """
    return _run_stream_to_completion(readings.start_dead_letters, spark, data_dir)


def stream_hourly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer to compute mean precipitation per hour and department.

    Each row is the latest update for its hour and department. Redelivered messages are not
    deduplicated.
    """
    output_dir = new_scratch_path(spark, "stream")
    return consume_to_table(
        spark, tables.topic_location(data_dir), output_dir, trigger=None
    )


def replay_hourly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a new topic, and run the consumer on it.

    Exercises the streaming pipeline end to end on historical data. All messages are available at
    the start, so none is late.
    """
    topic = new_scratch_path(spark, "topic")
    publish_to_topic(to_messages(tables.read_observations(spark, data_dir)), topic)
    return consume_to_table(
        spark, topic, new_scratch_path(spark, "stream"), trigger=None
    )


def stream_deduplicated_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily sensor report from the topic, deduplicating redelivered readings.

    Provides the current day's statistics with the batch report's logic, without waiting for the
    export.
    """
    return _run_stream_to_completion(readings.start_daily_sensor_stats, spark, data_dir)


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each live reading outside its sensor's percentile band.

    Bands come from the archive and are fixed when the stream starts. `side` indicates whether the
    reading was low or high.
    """
    bands = inputs.bands(spark, data_dir)
    return _run_stream_to_completion(
        readings.start_outlier_alerts, spark, data_dir, bands
    )


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading for each station and sensor.

    Returns one row per series, for a dashboard of current conditions. Late and future-dated
    readings do not overwrite it.
    """
    return _run_stream_to_completion(readings.start_latest_readings, spark, data_dir)


def stream_heavy_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each gauge and three-hour window with at least 20 mm of rain.

    Serves as a flash-flood warning. Windows slide hourly, and alerts are emitted while the window
    is still open.
    """
    return _run_stream_to_completion(rain.start_heavy_rain_alerts, spark, data_dir)


def stream_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each gauge's rainfall into events separated by more than six dry hours.

    Returns one row per event, including ongoing ones, with its start, end, total and peak.
    """
    return _run_stream_to_completion(rain.start_rain_events, spark, data_dir)


def stream_station_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when stations stop sending for more than three hours, and when they resume.

    Ongoing outages are reported with a null `resumed_at`, so maintenance can respond to them.
    """
    return _run_stream_to_completion(silences.start_station_silences, spark, data_dir)


def stream_dew_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dew point for each station and timestamp with both temperature and humidity.

    The two arrive as separate messages, in any order. A temperature near the dew point indicates
    a risk of fog.
    """
    specs = tables.sensor_specs(spark, data_dir)
    return _run_stream_to_completion(dew_point.start_dew_point, spark, data_dir, specs)
