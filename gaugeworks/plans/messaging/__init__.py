"""Jobs that publish observations to the topic, read them back and audit message delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators import clocks, delivery, messages, repair
from gaugeworks.plans import inputs
from gaugeworks.programs.producer import publish_export
from gaugeworks.schema import MESSAGE_ID_COLUMNS, POINT_KEY, READING_COLUMNS, SERIES_KEY
from gaugeworks.sources import tables, topic
from gaugeworks.sources.scratch import new_scratch_path
from gaugeworks.streaming.hourly import aggregate_hourly_precipitation


def _decode_payloads(encoded: DataFrame) -> DataFrame:
    """Return each message's JSON payload and decoded fields, as a consumer would read them."""
    leading_columns = [*POINT_KEY, "value", "value_text"]
    return messages.decode_messages(encoded).select(
        F.col("payload").cast("string").alias("message"),
        *leading_columns,
        *(name for name in READING_COLUMNS if name not in leading_columns),
    )


def normalize_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archive's values to numbers where possible, keeping the rest as text."""
    return messages.normalize_value(tables.read_observations(spark, data_dir))


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the archive for publishing by normalising values and replacing NaN with null."""
    return messages.nan_to_null(normalize_value(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each archive row as a JSON message."""
    encoded = messages.encode_messages(nan_to_null(spark, data_dir))
    return encoded.select(F.col("payload").cast("string").alias("message"))


def publish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a new topic, and return the decoded fields read back from it."""
    destination = new_scratch_path(spark, "topic")
    topic.publish_to_topic(
        messages.to_messages(tables.read_observations(spark, data_dir)), destination
    )
    return _decode_payloads(topic.read_topic(spark, destination)).drop("message")


def publish_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the CSV export, and return the messages read back from the topic.

    Every data line becomes one message. Each row contains the JSON payload and decoded fields,
    with non-numeric values in `value_text`.
    """
    destination = new_scratch_path(spark, "topic")
    publish_export(spark, tables.export_location(data_dir), destination)
    return _decode_payloads(topic.read_topic(spark, destination))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the 13 fields of every stored message. Unparseable fields become null.

    No message is dropped, so this is useful for inspecting what producers actually sent.
    """
    decoded = messages.decode_messages(tables.read_messages(spark, data_dir))
    return decoded.select(*MESSAGE_ID_COLUMNS, *READING_COLUMNS)


def repair_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead letters whose only defects are a quoted number or a malformed timestamp.

    Returns one row per recovered reading, with the applied fixes in `repairs`. The `resend`
    command publishes them.
    """
    return repair.repair_dead_letters(
        messages.get_dead_letters(tables.read_messages(spark, data_dir))
    )


def topic_hourly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly precipitation from the stored topic in batch, so no late data is dropped."""
    rain_readings = messages.decode_rain_readings(
        tables.read_messages(spark, data_dir), ["department"]
    )
    return aggregate_hourly_precipitation(rain_readings)


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings found only in the archive or only in the topic, per station and day.

    Explains discrepancies between streaming and batch results, and counts the duplicates that a
    stream would double-count.
    """
    live_df = messages.clean_messages(tables.read_messages(spark, data_dir), SERIES_KEY)
    return delivery.batch_stream_reconciliation(
        inputs.load_valid_for_grouping(spark, data_dir), live_df
    )


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rain readings that arrived after their hourly window closed, for four watermark delays.

    Returns one row per delay and department, for tuning the consumer's watermark.
    """
    rain_readings = messages.decode_rain_readings(
        tables.read_messages(spark, data_dir), ["department"]
    )
    return delivery.watermark_loss_audit(rain_readings)


def message_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of message arrival delay per operator and day.

    Identifies operators with slow connections. Counts and the maximum are exact; percentiles are
    approximated with a sketch.
    """
    live_df = messages.clean_messages(tables.read_messages(spark, data_dir), ["entity"])
    return delivery.message_delay_percentiles(live_df)


def clock_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a station's clock was set ahead or reset, with the clock offset.

    Compares event time with arrival time for each message in both topics, to identify loggers
    that need servicing and periods with unreliable timestamps.
    """
    live_df = messages.clean_messages(
        tables.read_all_messages(spark, data_dir), ["station_code"]
    )
    return clocks.clock_fault_episodes(live_df)
