"""Jobs that read and clean raw rows. Each step is a separate job so it can be inspected alone."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.operators import cleaning
from gaugeworks.plans import inputs
from gaugeworks.sources import csv_export, tables


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export into one raw table, regardless of each file's column order.

    Returns one row per data line, with its `file_id` and the 13 fields as unmodified strings, so
    that codes keep their leading zeros.
    """
    return csv_export.scan_csv(spark, tables.export_location(data_dir))


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive's values as numbers. Unparseable values become null."""
    return cleaning.parse_number(tables.read_observations(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive's timestamps. Unparseable timestamps become null."""
    return cleaning.parse_timestamp(tables.read_observations(spark, data_dir))


def cast_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the archive's coordinates to numbers. Unparseable coordinates become null."""
    return cleaning.cast_coordinates(tables.read_observations(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive and drop rows with a missing timestamp or value."""
    parsed = cleaning.parse_observations(tables.read_observations(spark, data_dir))
    return cleaning.drop_incomplete(parsed)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year, month, day and hour columns to the valid rows."""
    return cleaning.add_calendar_parts(inputs.load_valid(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid rows that are identical after parsing."""
    return cleaning.dedup_rows(inputs.load_valid_for_grouping(spark, data_dir))


def filter_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the clean readings to precipitation sensors."""
    return cleaning.filter_sensor(inputs.load_clean(spark, data_dir))


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning pipeline: parse, drop incomplete rows, deduplicate, add calendar parts.

    These rows are the input to every report. Readings that differ only in formatting are
    deduplicated, while conflicting values for the same timestamp are all kept.
    """
    return cleaning.clean_observations(
        tables.read_observations_for_grouping(spark, data_dir)
    )
