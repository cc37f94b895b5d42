"""Read and write topics of unkeyed messages.

A topic is addressed as `kafka://host:port[,host:port]/name`, or by the path of a Parquet folder
when there is no broker. In both cases, messages follow `MESSAGE_SCHEMA`.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugeworks.schema import MESSAGE_SCHEMA
from gaugeworks.session import configure
from gaugeworks.sources import files

BROKER_SCHEME = "kafka://"

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

# Messages are small on disk but costly to decode, so use small row groups to keep files splittable.
_ROW_GROUP_BYTES = 2 * 1024 * 1024


def get_broker_options(topic: str, name_option: str) -> dict[str, str]:
    """Build Kafka options from a topic URL. `name_option` differs between readers and writers."""
    servers, _, name = topic.removeprefix(BROKER_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {BROKER_SCHEME}host:port/name, got {topic!r}.")
    return {"kafka.bootstrap.servers": servers, name_option: name}


def from_broker_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("payload"),
    )


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    starting_offsets: str = "latest",
    max_per_batch: int | None = None,
) -> DataFrame:
    """Subscribe to a topic.

    A Kafka topic is read from `starting_offsets` (latest by default); a folder is read from its
    first file. `max_per_batch` limits micro-batch size, in messages for Kafka and files for a folder.
    """
    reader = configure(spark).readStream
    if topic.startswith(BROKER_SCHEME):
        options = get_broker_options(topic, "subscribe") | {
            "startingOffsets": starting_offsets
        }
        if max_per_batch:
            options["maxOffsetsPerTrigger"] = str(max_per_batch)
        return from_broker_records(reader.format("kafka").options(**options).load())

    if max_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_per_batch)
    if files.is_file(spark, topic):
        # The file source requires a directory or glob, so express a single file as a glob.
        folder, slash, name = files.escape_glob(topic).rpartition("/")
        topic = f"{folder}{slash}{{{name}}}"
    return reader.schema(MESSAGE_SCHEMA).parquet(topic)


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Read all messages currently in a topic as a batch."""
    reader = configure(spark).read
    if topic.startswith(BROKER_SCHEME):
        options = get_broker_options(topic, "subscribe")
        return from_broker_records(reader.format("kafka").options(**options).load())
    return reader.schema(MESSAGE_SCHEMA).parquet(topic)


def publish_to_topic(messages: DataFrame, topic: str) -> None:
    """Publish each row's `payload`. Tasks write in parallel, so order is not guaranteed.

    Blocks until every message is written, and raises if any write fails.
    """
    if topic.startswith(BROKER_SCHEME):
        options = get_broker_options(topic, "topic") | {"kafka.acks": "all"}
        records = messages.select(F.col("payload").alias("value"))
        records.write.format("kafka").options(**options).mode("append").save()
        return

    spark = messages.sparkSession
    write_metrics = Observation()
    start_offset = _get_next_offset(spark, topic)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    with_offsets = messages.select(
        F.spark_partition_id().cast("bigint").alias("topic_partition"),
        (row_index + start_offset).alias("topic_offset"),
        F.current_timestamp().alias("received_at"),
        "payload",
    ).observe(write_metrics, F.max(F.col("topic_offset") + 1).alias("next"))
    files.make_append_writer(with_offsets).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    ).parquet(topic)
    marker_path = _high_water_mark_path(spark, topic)
    if not files.exists(spark, marker_path):
        files.write_text(
            spark, marker_path, str(write_metrics.get["next"] or start_offset)
        )


def _high_water_mark_path(spark: SparkSession, folder: str) -> str:
    """Return the next-offset marker path. A marker is valid only until the topic's files change."""
    return f"{folder}/_next_offset/{files.count(spark, f'{files.escape_glob(folder)}/*.parquet')}"


def _get_next_offset(spark: SparkSession, folder: str) -> int:
    """Return the next offset, scanning the topic only if the last writer left no marker file."""
    if not files.exists(spark, folder):
        return 0
    marker_path = _high_water_mark_path(spark, folder)
    if files.exists(spark, marker_path):
        return int(files.read_text(spark, marker_path))
    return (
        read_topic(spark, folder).agg(F.max(F.col("topic_offset") + 1)).first()[0] or 0
    )
