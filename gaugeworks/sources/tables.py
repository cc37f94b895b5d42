"""Readers for the source tables, stored as `<name>.parquet` files or folders in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import schema
from gaugeworks.session import configure
from gaugeworks.sources.sizing import repartition_if_oversized, tune_task_size
from gaugeworks.sources.topic import read_topic, read_topic_stream


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, table_schema: str
) -> DataFrame:
    return (
        configure(spark).read.schema(table_schema).parquet(table_path(data_dir, name))
    )


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive (one row of raw strings per reading) and tune the session's task size."""
    tune_task_size(spark, table_path(data_dir, "observations"))
    return _read_table(spark, data_dir, "observations", schema.RAW_SCHEMA)


def read_observations_for_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive with bounded partition sizes, regardless of its file layout."""
    return repartition_if_oversized(
        read_observations(spark, data_dir), table_path(data_dir, "observations")
    )


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw readings reissued by operators, with each revision's number and timestamp."""
    return _read_table(spark, data_dir, "observation_revisions", schema.REVISION_SCHEMA)


def sensor_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quantity, unit conversion and physical limits of each sensor type."""
    return _read_table(spark, data_dir, "sensor_specs", schema.SPEC_SCHEMA)


def export_location(data_dir: str) -> str:
    """Return the path of the CSV export, stored as a table with one row per line."""
    return table_path(data_dir, "export_lines")


def topic_location(data_dir: str) -> str:
    """Return the path of the stored topic."""
    return table_path(data_dir, "topic_messages")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages from the stored topic."""
    return read_topic(spark, topic_location(data_dir))


def read_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the stored topic and the field loggers' topic."""
    logger_messages = read_topic(spark, table_path(data_dir, "logger_messages"))
    return read_messages(spark, data_dir).union(logger_messages)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored topic as a stream."""
    return read_topic_stream(spark, topic_location(data_dir))
