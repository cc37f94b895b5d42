"""Time series quality checks and transformations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.clock import HOUR, period_start, seconds_between
from gaugeworks.functions.labels import PRECIPITATION
from gaugeworks.functions.numeric import percent
from gaugeworks.operators.clocks import drop_outlier_dates
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.points import (
    assign_chunks,
    assign_overlapping_chunks,
    get_series_points,
)
from gaugeworks.operators.ranks import compute_modes
from gaugeworks.schema import POINT_KEY, SERIES_KEY
from gaugeworks.sources.scratch import checkpoint


def stuck_sensor_runs(
    points: DataFrame,
    min_points: int = 6,
    min_hours: int = 6,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Detect long runs of a constant value. Runs of 0 are excluded, as dry gauges produce them.

    Run segments are found per chunk. Only those that touch a chunk boundary or already meet the
    minimum duration are merged, a handful per chunk. Each segment is derived from its first and
    last point, since grouping by segment would keep nearly one aggregation entry per point.
    """
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy("observed_at")
    value = F.col("value")
    row_number = F.col("place")
    next_value = F.col("following")
    window_columns = {
        "place": F.row_number().over(chunk_window),
        "changed": ~value.eqNullSafe(F.lag(value).over(chunk_window)),
        "following": F.lead(value).over(chunk_window),
    }

    def get_segment_start(column: str) -> Column:
        running_window = chunk_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.max(F.when(F.col("changed"), F.col(column))).over(running_window)

    meets_min_duration = seconds_between("run_start", "run_end") >= min_hours * HOUR
    is_first_segment = F.col("n") == row_number
    segments = (
        assign_chunks(points)
        .withColumns(window_columns)
        .withColumns(
            {
                "run_start": get_segment_start("observed_at"),
                "n": row_number - get_segment_start("place") + 1,
            }
        )
        .withColumnRenamed("observed_at", "run_end")
        .filter(
            ~value.eqNullSafe(next_value)
            & (is_first_segment | next_value.isNull() | meets_min_duration)
        )
    )

    series_window = Window.partitionBy(*keys).orderBy("run_start")
    continues_run = is_first_segment & value.eqNullSafe(
        F.lag(value).over(series_window)
    )
    return (
        segments.withColumn("starts_run", ~continues_run)
        .withColumn("run", F.count_if("starts_run").over(series_window))
        .groupBy(*keys, "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.max(value).alias("value"),
            F.sum("n").alias("n"),
        )
        .filter(meets_min_duration & (F.col("n") >= min_points) & (value != 0))
        .drop("run")
    )


def compute_intervals(points: DataFrame) -> DataFrame:
    """Compute `gap_start`, `gap_end` and `seconds` between consecutive points of each series."""
    chunked = assign_chunks(points.select(POINT_KEY)).withColumnRenamed(
        "observed_at", "gap_end"
    )
    chunk_window = Window.partitionBy(*SERIES_KEY, "chunk").orderBy("gap_end")
    within_chunks = chunked.withColumn("gap_start", F.lag("gap_end").over(chunk_window))
    across_chunks = (
        chunked.groupBy(*SERIES_KEY, "chunk")
        .agg(F.min("gap_end").alias("gap_end"), F.max("gap_end").alias("last"))
        .withColumn(
            "gap_start",
            F.lag("last").over(Window.partitionBy(SERIES_KEY).orderBy("chunk")),
        )
        .drop("last")
    )
    seconds = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return (
        within_chunks.unionByName(across_chunks)
        .filter(F.col("gap_start").isNotNull())
        .select(*SERIES_KEY, "gap_start", "gap_end", seconds.alias("seconds"))
    )


def compute_intervals_from_daily_times(daily_times: DataFrame) -> DataFrame:
    """Compute intervals from `collect_times_by_day` output, shuffling only each day's endpoints."""
    n_intervals = F.size("times") - 1
    pairs = F.arrays_zip(
        F.slice("times", 1, n_intervals), F.slice("times", 2, n_intervals)
    )
    within_days = daily_times.select(
        *SERIES_KEY, F.inline(pairs).alias("gap_start", "gap_end")
    )
    previous_time = F.lag("last").over(Window.partitionBy(SERIES_KEY).orderBy("first"))
    across_days = daily_times.select(
        *SERIES_KEY, previous_time.alias("gap_start"), "first"
    ).dropna(subset="gap_start")
    seconds = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return within_days.union(across_days).withColumn("seconds", seconds)


def infer_reporting_intervals(intervals: DataFrame) -> DataFrame:
    """Infer `step_seconds` as each series' most frequent interval, choosing the shortest on ties."""
    return compute_modes(intervals, SERIES_KEY, ["seconds"]).withColumnRenamed(
        "seconds", "step_seconds"
    )


def detect_reporting_gaps(points: DataFrame, tolerance: int = 3) -> DataFrame:
    """Detect outages: intervals longer than `tolerance` times the series' most frequent interval."""
    intervals = checkpoint(compute_intervals(points))
    return (
        join_lookup(intervals, infer_reporting_intervals(intervals), SERIES_KEY)
        .filter(F.col("seconds") > tolerance * F.col("step_seconds"))
        .withColumn("n_missing", F.ceil(F.col("seconds") / F.col("step_seconds")) - 1)
        .drop("seconds")
    )


def compute_monthly_completeness(points: DataFrame) -> DataFrame:
    """Compute the percentage of expected readings received, per series and month with data.

    Time is bucketed by the series' reporting interval. One reading is expected per bucket from the
    series' first point to its last, so outages count anywhere in the month, and extra readings in
    a bucket do not offset missing ones. Outlier dates from a faulty clock do not extend that
    range. Single-point series have no interval and are omitted.
    """
    points = drop_outlier_dates(checkpoint(points.select(POINT_KEY)))
    epoch_seconds = F.unix_seconds("observed_at")
    month_start = F.col("month_start")

    def to_bucket(seconds: Column) -> Column:
        return F.floor(seconds / F.col("step_seconds"))

    monthly_stats = (
        join_lookup(
            points, infer_reporting_intervals(compute_intervals(points)), SERIES_KEY
        )
        .groupBy(
            *SERIES_KEY,
            "step_seconds",
            F.trunc("observed_at", "month").alias("month_start"),
        )
        .agg(
            F.min(epoch_seconds).alias("first"),
            F.max(epoch_seconds).alias("last"),
            F.count_distinct(to_bucket(epoch_seconds)).alias("n_filled"),
        )
    )
    series_window = Window.partitionBy(SERIES_KEY)
    range_start = F.greatest(
        F.min("first").over(series_window), F.unix_timestamp(month_start)
    )
    range_end = F.least(
        F.max("last").over(series_window),
        F.unix_timestamp(F.add_months(month_start, 1)) - 1,
    )
    return monthly_stats.select(
        *SERIES_KEY,
        F.year(month_start).alias("year"),
        F.month(month_start).alias("month"),
        "step_seconds",
        (to_bucket(range_end) - to_bucket(range_start) + 1).alias("n_expected"),
        "n_filled",
    ).withColumn("pct_complete", percent(F.col("n_filled"), F.col("n_expected")))


def resample_hourly(readings: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Resample each series to whole hours, interpolating linearly across short gaps.

    Precipitation sensors (matched case-insensitively) are excluded, because their values are
    accumulations rather than instantaneous measurements.
    """
    max_gap_seconds = max_gap_hours * HOUR
    points = get_series_points(
        readings.filter(~F.col("sensor").rlike(f"(?iu){PRECIPITATION}"))
    )
    chunk_window = Window.partitionBy(*SERIES_KEY, "chunk").orderBy("start")
    segments = (
        assign_overlapping_chunks(points, after=max_gap_seconds)
        .withColumn("start", F.unix_seconds("observed_at"))
        .withColumns(
            {
                "end": F.lead("start").over(chunk_window),
                "end_value": F.lead("value").over(chunk_window),
            }
        )
        .filter("is_own")
    )

    # Each point covers the hours from its timestamp (inclusive) to the next point's (exclusive).
    start = F.col("start")
    end = F.col("end")
    value = F.col("value")
    first_hour = F.ceil(start / HOUR)
    last_hour = F.floor(
        F.when(end - start <= max_gap_seconds, end - 1).otherwise(start) / HOUR
    )
    elapsed = F.col("hour") * HOUR - start
    interpolated_value = value + (F.col("end_value") - value) * (
        elapsed / (end - start)
    )
    return (
        segments.filter(first_hour <= last_hour)
        .withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .select(
            *SERIES_KEY,
            period_start(F.col("hour"), HOUR).alias("grid_time"),
            F.when(elapsed > 0, interpolated_value).otherwise(value).alias("value"),
            (elapsed > 0).alias("interpolated"),
        )
    )
