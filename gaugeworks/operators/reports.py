"""Summary reports over clean readings.

Statistics are per reading and ignore units. Null keys form their own groups, and ties are
broken by the grouping keys, nulls first, so that every report is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.numeric import percent, value_statistics
from gaugeworks.operators.cleaning import (
    filter_sensor,
    has_value,
    parse_number,
    parse_timestamp,
)
from gaugeworks.schema import CALENDAR_DAY_COLUMNS, MEASUREMENT_COLUMNS

PREVIEW_COLUMNS = [*MEASUREMENT_COLUMNS, "sensor", "department", "municipality"]
DAY_AND_SENSOR = [*CALENDAR_DAY_COLUMNS, "sensor"]
MONTH_AND_DEPARTMENT = ["year", "month", "department"]


def ordered_head(
    report: DataFrame, order: Sequence[Column | str], n: int = 20
) -> DataFrame:
    """Return the first `n` rows in the given order. Each task keeps only its local top `n`."""
    return report.orderBy(*order).limit(n)


def build_preview(clean_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the `PREVIEW_COLUMNS` of the `n` earliest readings."""
    return ordered_head(clean_df.select(PREVIEW_COLUMNS), PREVIEW_COLUMNS, n)


def get_earliest_rows(raw_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the raw rows at the `n` earliest valid timestamps, so a preview need only clean those.

    Each distinct string is parsed once. The few variants of each timestamp, which differ only in
    case, are then collected into a filter that is pushed down to the scan.
    """
    distinct_strings = (
        parse_number(raw_df).filter(has_value()).select("observed_at").distinct()
    )
    earliest = (
        parse_timestamp(distinct_strings.withColumn("written", F.col("observed_at")))
        .filter(F.isnotnull("observed_at"))
        .groupBy("observed_at")
        .agg(F.collect_list("written").alias("spellings"))
        .transform(ordered_head, ["observed_at"], n)
    )
    earliest_strings = [
        text for row in earliest.select("spellings").collect() for text in row.spellings
    ]
    return raw_df.filter(F.col("observed_at").isin(earliest_strings))


def compute_grouped_statistics(
    readings: DataFrame, keys: Sequence[str], stddev: bool = True
) -> DataFrame:
    """Compute the mean, min, max, count and optional sample standard deviation per group."""
    return readings.groupBy(*keys).agg(*value_statistics(F.col("value"), stddev))


def compute_pooled_statistics(
    partial_stats: DataFrame, keys: Sequence[str], stddev: bool = True
) -> DataFrame:
    """Merge partial `compute_grouped_statistics` results by `keys`. Expects few rows per group."""
    n, mean = F.col("n"), F.col("avg_value")
    within_sum_squares = F.when(n > 1, (n - 1) * F.col("stddev_value") ** 2).otherwise(
        0
    )
    group_window = Window.partitionBy(*keys)
    mean_delta = mean - F.sum(n * mean).over(group_window) / F.sum(n).over(group_window)
    combined_stddev = F.sqrt(F.try_divide(F.sum("squares"), F.sum(n) - 1)).alias(
        "stddev_value"
    )
    return (
        partial_stats.withColumn("squares", within_sum_squares + n * mean_delta**2)
        .groupBy(*keys)
        .agg(
            (F.sum(n * mean) / F.sum(n)).alias("avg_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            *([combined_stddev] if stddev else []),
            F.sum(n).alias("n"),
        )
    )


def report_epoch_day() -> Column:
    """Convert the `year`, `month` and `day` columns to days since the Unix epoch."""
    return F.unix_date(F.make_date(*CALENDAR_DAY_COLUMNS))


def compute_daily_sensor_stats(clean_df: DataFrame) -> DataFrame:
    """Compute statistics per day and sensor description across all stations."""
    return compute_grouped_statistics(clean_df, DAY_AND_SENSOR).orderBy(DAY_AND_SENSOR)


def compute_monthly_department_stats(clean_df: DataFrame) -> DataFrame:
    """Compute statistics per month and department across all sensors."""
    monthly_stats = compute_grouped_statistics(
        clean_df, MONTH_AND_DEPARTMENT, stddev=False
    )
    return monthly_stats.orderBy(MONTH_AND_DEPARTMENT)


def rank_departments_by_precipitation(clean_df: DataFrame) -> DataFrame:
    """Rank departments by mean precipitation, highest first, with the reading count `n`."""
    means = compute_grouped_statistics(filter_sensor(clean_df), ["department"]).select(
        "department", F.col("avg_value").alias("avg_precipitation_mm"), "n"
    )
    return means.orderBy(F.desc("avg_precipitation_mm"), "department")


def build_cleaning_summary(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Build a one-row summary of raw, clean and removed (invalid or duplicate) row counts."""
    tagged = raw_df.select(F.lit(True).alias("is_raw")).union(
        clean_df.select(F.lit(False))
    )
    counts = tagged.agg(
        F.count_if("is_raw").alias("n_raw"),
        F.count_if(~F.col("is_raw")).alias("n_clean"),
    )
    return with_removal_stats(counts)


def with_removal_stats(counts: DataFrame) -> DataFrame:
    """Add the number and percentage of removed rows, derived from `n_raw` and `n_clean`."""
    n_removed = F.col("n_raw") - F.col("n_clean")
    return counts.withColumns(
        {"n_removed": n_removed, "pct_removed": percent(n_removed, F.col("n_raw"))}
    )


def count_readings(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the readings (`n`) per group."""
    return readings.groupBy(*keys).agg(F.count("*").alias("n"))


def get_largest_groups(readings: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the `k` groups with the most readings, largest first."""
    return ordered_head(count_readings(readings, keys), [F.desc("n"), *keys], k)


def top_sensors(clean_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` sensor descriptions with the most readings."""
    return get_largest_groups(clean_df, ["sensor"], k)


def get_top_sensor_unit_pairs(clean_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent pairs of sensor description and unit."""
    return get_largest_groups(clean_df, ["sensor", "unit"], k)
