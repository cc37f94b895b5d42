"""Trailing-window aggregates built from one small sketch per day.

Readings are aggregated once. Only the daily sketches are replicated to the windows that include
them, so a longer window needs no extra pass over the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.reports import count_readings

# A KLL sketch of this size has a rank error of at most about 0.04%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8000

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def _explode_trailing_windows(daily_df: DataFrame, window_days: int) -> DataFrame:
    """Explode each row over `window_days` days from its own, with the day offset in `age`."""
    exploded = daily_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    return exploded.withColumn("day", F.date_add("day", "age"))


def compute_trailing_percentile_bands(
    clean_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute approximate trailing-window percentiles per sensor and day with readings."""
    daily_sketches = clean_df.groupBy(
        "sensor", F.to_date("observed_at").alias("day")
    ).agg(
        F.count("*").alias("n"),
        F.kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    band = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(quantiles.values()))
    )
    return (
        _explode_trailing_windows(daily_sketches, window_days)
        .groupBy("sensor", "day")
        .agg(F.min("age").alias("age"), F.sum("n").alias("n"), band.alias("band"))
        .filter(F.col("age") == 0)
        .withColumns(
            {name: F.col("band")[index] for index, name in enumerate(quantiles)}
        )
        .drop("age", "band")
    )


def estimate_active_stations(
    valid_df: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct stations in each trailing window, per department and day with readings."""
    dated = valid_df.filter(F.col("station_code").isNotNull()).withColumn(
        "day", F.to_date("observed_at")
    )
    # Hash the codes first because the sketch ignores empty strings.
    station_sketch = F.hll_sketch_agg(F.xxhash64("station_code"), _DISTINCT_SKETCH_BITS)
    daily_sketches = (
        count_readings(dated, ["department", "day", "station_code"])
        .groupBy("department", "day")
        .agg(F.sum("n").alias("n"), station_sketch.alias("sketch"))
    )
    age = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        ).alias(f"stations_{days}d")
        for days in window_sizes
    )
    return (
        _explode_trailing_windows(daily_sketches, max(window_sizes))
        .groupBy("department", "day")
        .agg(F.sum(F.when(age == 0, F.col("n"))).alias("n_rows"), *estimates)
        .filter(F.col("n_rows").isNotNull())
    )
