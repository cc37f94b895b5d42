"""The eight standard reports, and the percentile bands used by the outlier report."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.operators import cleaning, outliers, reports
from gaugeworks.plans import inputs
from gaugeworks.programs.batch_reports import run_batch_reports, make_csv_report_sink
from gaugeworks.schema import READING_COLUMNS
from gaugeworks.sources import tables
from gaugeworks.sources.scratch import new_scratch_path


def batch_reports_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch program on the CSV export, and return the union of its reports.

    The first rows of each report are also written as CSV. In the result, `report` is the report
    number (2 to 8), no groups are truncated, and columns that a report does not use are null.
    """
    report_sink = make_csv_report_sink(new_scratch_path(spark, "reports"))
    return run_batch_reports(spark, tables.export_location(data_dir), report_sink)


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest clean readings.

    Gives a deterministic preview of the cleaned data. Readings from reset clocks sort first.
    """
    earliest_rows = reports.get_earliest_rows(tables.read_observations(spark, data_dir))
    return reports.build_preview(cleaning.clean_observations(earliest_rows))


def daily_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min, max, standard deviation and count per day and sensor.

    Gives a daily network overview, aggregating all stations and units of a sensor description.
    """
    return reports.compute_daily_sensor_stats(
        inputs.load_clean(spark, data_dir, ["sensor"])
    )


def daily_report_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty rows of the daily sensor report in display order."""
    return reports.ordered_head(
        daily_sensor_stats(spark, data_dir), reports.DAY_AND_SENSOR
    )


def monthly_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min, max and count per month and department, across all sensors.

    Shows where and when readings were taken. Quantities are aggregated together without unit
    conversion; `monthly_quantity_stats` separates them.
    """
    return reports.compute_monthly_department_stats(
        inputs.load_clean(spark, data_dir, ["department"])
    )


def precipitation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by mean precipitation reading, in descending order.

    The metric is a per-reading mean that includes zeros, not a total.
    """
    clean_df = inputs.load_clean(spark, data_dir, ["sensor", "department"])
    return reports.rank_departments_by_precipitation(clean_df).drop("n")


def percentile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1st and 99th percentiles for each sensor.

    These are the outlier detection thresholds. Both are observed values, never interpolated.
    """
    return inputs.bands(spark, data_dir)


def attach_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean reading to its sensor's percentile band."""
    readings = inputs.load_clean(spark, data_dir).select(READING_COLUMNS)
    return outliers.attach_bands(readings, inputs.bands(spark, data_dir))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean reading with its percentile band and an outlier flag.

    Useful for inspecting or excluding individual readings. Readings without a sensor have no band
    and no flag.
    """
    return outliers.flag_outliers(attach_bands(spark, data_dir))


def outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's rate of readings outside its percentile band.

    About 2% is normal. A much lower rate means that many readings equal a threshold, such as the
    zeros from dry rain gauges.
    """
    return outliers.compute_outlier_rates(
        inputs.load_clean(spark, data_dir, ["sensor"])
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts before and after cleaning, and the share removed.

    Returns one row, for detecting a bad input batch. Invalid and duplicate rows both count as
    removed.
    """
    raw_df = tables.read_observations(spark, data_dir)
    return reports.build_cleaning_summary(
        raw_df, inputs.load_clean(spark, data_dir, labels=[])
    )


def top_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sensors with the most clean readings.

    Shows which sensors dominate the archive. Ties are broken by description in ascending order.
    """
    return reports.top_sensors(inputs.load_clean(spark, data_dir, ["sensor"]))


def sensor_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent (sensor, unit) pairs.

    Helps identify sensors that report in more than one unit.
    """
    return reports.get_top_sensor_unit_pairs(
        inputs.load_clean(spark, data_dir, ["sensor", "unit"])
    )
