"""Data quality and sensor health checks."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.operators import (
    clipping,
    column_types,
    outliers,
    quality,
    quantities,
    repair,
    series,
    trailing,
)
from gaugeworks.operators.points import get_series_points
from gaugeworks.plans import inputs
from gaugeworks.schema import SERIES_KEY
from gaugeworks.sources import csv_export, tables


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export file's column types and report codes that those types would corrupt.

    Returns one row per file and header column, for detecting schema drift.
    """
    export = csv_export.read_export(spark, tables.export_location(data_dir))
    return column_types.infer_column_types(export.headers, export.records)


def station_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rows removed by cleaning, by station and reason.

    Returns one row per station code, to identify the sources of bad data.
    """
    return quality.build_station_quality_scorecard(
        tables.read_observations_for_grouping(spark, data_dir)
    )


def repair_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected readings with repairable timestamps and check them against the archive.

    Many unparseable timestamps are only misformatted. Rows with the status `new` fill real gaps in
    their series.
    """
    return repair.repair_rejected_rows(tables.read_observations(spark, data_dir))


def decimal_comma_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit values with a decimal comma, which cleaning parses as much larger numbers.

    Returns one row per operator, sensor and unit, to show which exports need another number format.
    """
    return quality.audit_decimal_commas(tables.read_observations(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which a sensor reported conflicting values.

    Deduplication does not remove these, so the reports count them all. Returns one row per series
    and timestamp.
    """
    return quality.conflicting_readings(inputs.load_clean(spark, data_dir, SERIES_KEY))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each label's spelling variants to the most frequent one.

    Variants in case, accents or whitespace split report groups and are missed by the precipitation
    filter.
    """
    return quality.find_label_variants(tables.read_observations(spark, data_dir))


def range_and_spike_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect physically impossible readings and isolated spikes.

    Returns one row per faulty value. A percentile band cannot distinguish these from real extremes.
    """
    specs = tables.sensor_specs(spark, data_dir)
    return quantities.detect_range_and_spike_faults(
        inputs.load_valid_for_grouping(spark, data_dir), specs
    )


def time_of_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that are outliers for their sensor at that time of day.

    A value that is normal for the network can be anomalous for a mountain station at night.
    """
    return outliers.detect_time_of_day_outliers(inputs.load_points(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a sensor reported a constant value.

    A stuck sensor passes all range checks. Returns one row per run of at least six hours and six
    points.
    """
    return series.stuck_sensor_runs(inputs.load_points(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sensor's outages relative to its usual reporting interval.

    Returns one row per gap, with the readings before and after it and the missing reading count.
    """
    return series.detect_reporting_gaps(inputs.load_points(spark, data_dir))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of expected readings received per sensor and month.

    Shows which monthly statistics are reliable and whether operators meet their targets. A
    station's aliases are merged under its smallest code.
    """
    return series.compute_monthly_completeness(
        get_series_points(inputs.load_valid_with_canonical_codes(spark, data_dir))
    )


def trimmed_daily_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily sensor report with outliers excluded.

    A single error code such as -999 would otherwise skew a day's statistics. `n_outliers` counts
    the excluded readings.
    """
    return outliers.compute_trimmed_daily_sensor_stats(
        inputs.load_clean(spark, data_dir, ["sensor"])
    )


def trailing_percentile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile bands per sensor and day over a trailing seven-day window.

    The window accounts for seasonality; an all-time band would flag an entire wet season.
    Percentiles are approximated with a sketch.
    """
    return trailing.compute_trailing_percentile_bands(
        inputs.load_clean(spark, data_dir, ["sensor"])
    )


def sigma_clipped_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' normal range by sigma clipping until no outliers remain.

    Unlike a percentile band, this excludes nothing from a series that has no outliers.
    """
    return clipping.sigma_clipped_bands(inputs.load_points(spark, data_dir))
