"""Sigma clipping: estimate the normal range of a series by iteratively removing outliers."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.operators.joins import (
    broadcast_if_small,
    join_lookup,
    estimate_table_bytes,
)
from gaugeworks.operators.ranks import compute_medians, value_counts
from gaugeworks.operators.skew import MAX_WINDOW_ROWS, transform_by_group_size
from gaugeworks.schema import SERIES_KEY
from gaugeworks.sources.scratch import checkpoint, checkpoint_with_metrics

# Keeps floating-point error from clipping the points of a constant series.
_TOLERANCE = 1e-6

_STAT_COLUMNS = [
    "n_kept",
    "rounds",
    "avg_value",
    "stddev_value",
    "min_value",
    "max_value",
]


def sigma_clipped_bands(
    points: DataFrame,
    sigmas: float = 3.0,
    max_rounds: int = 10,
    window_limit: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Compute per-series statistics of the points that remain after iterative sigma clipping.

    Each round permanently removes the points more than `sigmas` population standard deviations
    from the mean of the remaining points. `rounds` counts the rounds that removed any.

    Clipping runs on value counts. Series with at most `window_limit` distinct values go through
    all rounds after one shuffle. Larger ones stay distributed across partitions and are
    re-aggregated in each round.
    """
    clip_small_series, clip_large_series = (
        partial(clip, sigmas=sigmas, max_rounds=max_rounds)
        for clip in (_clip_in_window, _clip_by_bounds)
    )
    bands = transform_by_group_size(
        value_counts(points, SERIES_KEY),
        SERIES_KEY,
        clip_small_series,
        clip_large_series,
        window_limit,
    )
    return bands.select(*SERIES_KEY, F.col("total").alias("n"), *_STAT_COLUMNS)


def _clip_in_window(counts: DataFrame, sigmas: float, max_rounds: int) -> DataFrame:
    """Clip with window functions, marking each value with the round that removes it."""
    series_window = Window.partitionBy(SERIES_KEY)
    value = F.col("value")
    removed_in = F.col("removed_in")
    retained_count = F.when(removed_in.isNull(), F.col("n"))
    deviation = value - F.col("mean")
    mean, variance = (
        F.sum(retained_count * term).over(series_window)
        / F.sum(retained_count).over(series_window)
        for term in (value, deviation * deviation)
    )

    def with_moments(values: DataFrame) -> DataFrame:
        return values.withColumn("mean", mean).withColumn("variance", variance)

    values = with_moments(counts.withColumn("removed_in", F.lit(None).cast("int")))
    is_outlier = F.abs(deviation) > sigmas * F.sqrt("variance") + _TOLERANCE
    for round_number in range(1, max_rounds + 1):
        removal_round = F.coalesce(removed_in, F.when(is_outlier, round_number))
        values = with_moments(values.withColumn("removed_in", removal_round))

    retained_value = F.when(removed_in.isNull(), value)
    return values.groupBy(SERIES_KEY).agg(
        F.sum("n").alias("total"),
        F.sum(retained_count).alias("n_kept"),
        F.coalesce(F.max(removed_in), F.lit(0)).alias("rounds"),
        F.max("mean").alias("avg_value"),
        F.sqrt(F.max("variance")).alias("stddev_value"),
        F.min(retained_value).alias("min_value"),
        F.max(retained_value).alias("max_value"),
    )


def _clip_by_bounds(counts: DataFrame, sigmas: float, max_rounds: int) -> DataFrame:
    """Clip by narrowing each series' bounds, since its remaining values always form an interval."""
    counts = checkpoint(counts)
    medians = compute_medians(counts, SERIES_KEY, "centre").withColumnRenamed(
        "n", "total"
    )
    remaining = join_lookup(counts, medians.withColumn("rounds", F.lit(0)), SERIES_KEY)

    max_deviation = sigmas * F.col("stddev_value") + _TOLERANCE
    low = F.col("avg_value") - max_deviation
    high = F.col("avg_value") + max_deviation
    has_outliers = (F.col("min_value") < low) | (F.col("max_value") > high)
    for _ in range(max_rounds):
        stats = _compute_statistics(remaining)
        stats, metrics = checkpoint_with_metrics(
            stats, unsettled=F.count_if(has_outliers), size=estimate_table_bytes(stats)
        )
        if metrics["unsettled"] == 0:
            return stats.drop("centre")
        bounds = stats.select(
            *(*SERIES_KEY, "total", "centre"),
            (F.col("rounds") + has_outliers.cast("int")).alias("rounds"),
            F.greatest("min_value", low).alias("low"),
            F.least("max_value", high).alias("high"),
        )
        with_bounds = counts.join(
            broadcast_if_small(bounds, metrics["size"]), SERIES_KEY
        )
        remaining = with_bounds.filter(
            F.col("value").between(F.col("low"), F.col("high"))
        )
    return _compute_statistics(remaining).drop("centre")


def _compute_statistics(remaining: DataFrame) -> DataFrame:
    """Compute statistics in one pass, centring on the median for a numerically stable variance."""
    n = F.col("n")
    offset = F.col("value") - F.col("centre")
    mean_offset = F.sum(n * offset) / F.sum(n)
    mean_square = F.sum(n * offset * offset) / F.sum(n)
    return remaining.groupBy(*SERIES_KEY, "total", "centre", "rounds").agg(
        F.sum(n).alias("n_kept"),
        (F.col("centre") + mean_offset).alias("avg_value"),
        F.sqrt(
            F.greatest(F.nanvl(mean_square - mean_offset**2, mean_square), F.lit(0.0))
        ).alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
