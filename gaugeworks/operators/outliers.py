"""Outlier detection using percentile bands and median absolute deviation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.numeric import percent, round6, value_statistics
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.ranks import (
    compute_medians,
    percentile_rank,
    locate_ranks,
    value_counts,
    get_values_at_ranks,
)
from gaugeworks.operators.reports import DAY_AND_SENSOR
from gaugeworks.operators.skew import MAX_WINDOW_ROWS, transform_by_group_size
from gaugeworks.schema import POINT_KEY, SERIES_KEY
from gaugeworks.sources.scratch import checkpoint, materialize_to_parquet

LOW, HIGH = 0.01, 0.99

_SERIES_BLOCK_KEY = [*SERIES_KEY, "block"]


def compute_percentile_bands(
    readings: DataFrame,
    key: str = "sensor",
    lower: float = LOW,
    upper: float = HIGH,
    accuracy: int | None = None,
) -> DataFrame:
    """Compute `p01` and `p99` per key: the values at ranks ceil(lower * n) and ceil(upper * n).

    Sensors have a finite resolution, so value counts are cheap and the bands are exact.
    For high-cardinality values, pass `accuracy` to use a single-pass sketch with a rank error
    of at most n / accuracy.
    """
    if accuracy is None:
        ranks = {"p01": percentile_rank(lower), "p99": percentile_rank(upper)}
        return get_values_at_ranks(
            checkpoint(value_counts(readings, [key])), [key], ranks
        ).drop("n")
    band = F.percentile_approx("value", [lower, upper], accuracy)
    return readings.groupBy(key).agg(band[0].alias("p01"), band[1].alias("p99"))


def attach_bands(
    readings: DataFrame, bands: DataFrame, key: str = "sensor"
) -> DataFrame:
    """Left join readings to their bands. Readings with a null key are kept without a band."""
    return join_lookup(readings, bands, [key], "left")


def flag_outliers(readings_with_bands: DataFrame) -> DataFrame:
    """Add `is_outlier`: 1 if the value is strictly outside its band, 0 if inside or without one."""
    is_in_band = F.coalesce(
        F.col("value").between(F.col("p01"), F.col("p99")), F.lit(True)
    )
    return readings_with_bands.withColumn("is_outlier", (~is_in_band).cast("int"))


def with_sensor_bands(readings: DataFrame) -> DataFrame:
    """Add each sensor's band to its readings, materializing them first to avoid recomputation."""
    readings = materialize_to_parquet(readings, "readings")
    return attach_bands(readings, compute_percentile_bands(readings))


def count_outliers(
    counts: DataFrame, lower: float = LOW, upper: float = HIGH
) -> DataFrame:
    """Compute the outlier count and percentage per sensor from checkpointed `value_counts`.

    The counts are derived from the ranks of the band's bounds, which avoids joining readings
    to their bands.
    """
    lower_rank = percentile_rank(lower)
    upper_rank = percentile_rank(upper)
    total = F.col("total")
    last_rank = F.col("last_rank")
    n_below = F.min(F.when(last_rank >= lower_rank(total), last_rank - F.col("n")))
    n_above = F.max(F.when(last_rank >= upper_rank(total), total - last_rank))
    n_outliers = F.when(F.col("sensor").isNotNull(), n_below + n_above).otherwise(0)
    return (
        locate_ranks(counts, ["sensor"], [lower_rank, upper_rank])
        .groupBy("sensor")
        .agg(n_outliers.alias("n_outliers"), F.max(total).alias("n"))
        .withColumn("pct_outliers", percent(F.col("n_outliers"), F.col("n")))
    )


def compute_outlier_rates(
    clean_readings: DataFrame, lower: float = LOW, upper: float = HIGH
) -> DataFrame:
    """Compute the outlier count and percentage per sensor, sorted by descending percentage."""
    counts = checkpoint(value_counts(clean_readings, ["sensor"]))
    return count_outliers(counts, lower, upper).orderBy(
        F.desc("pct_outliers"), "sensor"
    )


def compute_trimmed_daily_sensor_stats(clean_readings: DataFrame) -> DataFrame:
    """Compute daily sensor statistics excluding outliers, along with the outlier count."""
    flagged = flag_outliers(
        with_sensor_bands(clean_readings.select(*DAY_AND_SENSOR, "value"))
    )
    inlier_value = F.when(F.col("is_outlier") == 0, F.col("value"))
    return flagged.groupBy(DAY_AND_SENSOR).agg(
        *value_statistics(inlier_value), F.sum("is_outlier").alias("n_outliers")
    )


def detect_time_of_day_outliers(
    points: DataFrame,
    block_hours: int = 3,
    min_points: int = 10,
    max_score: float = 5.0,
    window_limit: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Detect points that are outliers for their series and time of day.

    `score` is the deviation from the median of the series' `block` of hours, divided by the
    block's median absolute deviation, `mad`. Blocks with too few points or no spread are skipped.

    Blocks of at most `window_limit` points compute both medians in a window with one shuffle.
    Larger blocks stay distributed and compute the same exact medians from value counts.
    """
    blocks = points.withColumn(
        "block", (F.hour("observed_at") / block_hours).cast("int")
    )
    score = F.try_divide(F.col("value") - F.col("median_value"), "mad")
    return (
        transform_by_group_size(
            blocks,
            _SERIES_BLOCK_KEY,
            _with_mad_by_window,
            _with_mad_by_counts,
            window_limit,
        )
        .filter((F.col("n") >= min_points) & (F.col("mad") > 1e-6))
        .select(
            *POINT_KEY, "value", "block", "median_value", "mad", score.alias("score")
        )
        .filter(round6(F.abs("score")) > max_score)
    )


def _with_mad_by_window(points: DataFrame) -> DataFrame:
    block_window = Window.partitionBy(_SERIES_BLOCK_KEY)
    with_median = points.withColumns(
        {
            "n": F.count("*").over(block_window),
            "median_value": F.median("value").over(block_window),
        }
    )
    abs_deviation = F.abs(F.col("value") - F.col("median_value"))
    return with_median.withColumn("mad", F.median(abs_deviation).over(block_window))


def _with_mad_by_counts(points: DataFrame) -> DataFrame:
    counts = checkpoint(value_counts(points, _SERIES_BLOCK_KEY))
    medians = compute_medians(counts, _SERIES_BLOCK_KEY, "median_value").drop("n")
    abs_deviation = F.abs(F.col("value") - F.col("median_value"))
    deviations = join_lookup(counts, medians, _SERIES_BLOCK_KEY).withColumn(
        "value", abs_deviation
    )
    block_stats = compute_medians(
        deviations, [*_SERIES_BLOCK_KEY, "median_value"], "mad"
    )
    return join_lookup(points, block_stats, _SERIES_BLOCK_KEY)
