"""Hourly anomalies: the deviation of a series from its own baseline for that hour of the day.

Stations differ in elevation and exposure, so their raw values are not comparable. Their anomalies
are, because nearby stations experience the same weather.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.clock import HOUR, period_number
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.neighbours import NEIGHBOUR_KEYS, find_nearest_series
from gaugeworks.schema import SERIES_KEY

CHANNEL_KEYS = [*SERIES_KEY, "quantity"]
QUANTITY_DAY_KEYS = ["station_code", "quantity", "day"]


def is_additive() -> Column:
    """Return whether a row's quantity accumulates over time rather than being instantaneous."""
    return F.col("quantity") == "precipitation"


def to_hourly_rates(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Convert additive values to hourly rates, making different reporting intervals comparable."""
    value = F.col("base_value")
    rate = F.when(is_additive(), value * HOUR / F.col("step_seconds")).otherwise(value)
    return join_lookup(readings, intervals, SERIES_KEY).withColumn("base_value", rate)


def period_hours() -> Column:
    """Return the reporting interval `step_seconds` rounded to whole hours, with a minimum of 1."""
    return F.greatest(F.round(F.col("step_seconds") / HOUR), F.lit(1)).cast("long")


def explode_covered_hours() -> Column:
    """Explode to one row per covered hour; additive values cover the interval ending at `hour`."""
    first_hour = F.col("hour") - F.when(is_additive(), period_hours() - 1).otherwise(0)
    return F.explode(F.sequence(first_hour, "hour"))


def compute_hourly_anomalies(rates: DataFrame, despike: bool = False) -> DataFrame:
    """Compute the baseline (`usual`) and `anomaly` per series, quantity and epoch `hour`.

    `rates` is the output of `to_hourly_rates`. The precipitation baseline is always 0. `freedom` is
    the degrees-of-freedom factor: the fraction of an anomaly that remains after it contributes to
    its own baseline. With `despike`, an hour that differs from its hour-of-day median by more than
    the sensor's `max_step` gets a null anomaly and is excluded from the baseline. Window partitions
    hold one row per day, regardless of the reporting interval.
    """
    hour_window = Window.partitionBy(*CHANNEL_KEYS, "hour_of_day")
    value = F.col("value")
    limit_aggs = [F.max("max_step").alias("limit")] if despike else []
    hourly = (
        rates.groupBy(
            *CHANNEL_KEYS,
            "step_seconds",
            period_number("observed_at", HOUR).alias("hour")
        )
        .agg(F.avg("base_value").alias("value"), *limit_aggs)
        .withColumn("hour_of_day", F.pmod("hour", F.lit(24)))
    )
    if despike:
        is_spike = F.abs(value - F.median(value).over(hour_window)) > F.col("limit")
        hourly = hourly.withColumn(
            "value", F.when(is_spike, None).otherwise(value)
        ).drop("limit")
    leverage = F.try_divide(F.lit(1), F.count(value).over(hour_window))
    with_baseline = hourly.withColumns(
        {
            "usual": F.when(is_additive(), 0.0).otherwise(
                F.avg(value).over(hour_window)
            ),
            "freedom": F.when(is_additive(), 1.0).otherwise(1 - leverage),
        }
    )
    return with_baseline.withColumn("anomaly", value - F.col("usual")).drop("value")


def explode_day_slots(hourly: DataFrame) -> DataFrame:
    """Apply `explode_covered_hours` and split each hour into an epoch `day` and a `slot` (0-23)."""
    slot_columns = {"day": F.floor(F.col("at") / 24), "slot": F.pmod("at", F.lit(24))}
    exploded = hourly.withColumn("at", explode_covered_hours())
    return exploded.withColumns(
        {name: col.cast("int") for name, col in slot_columns.items()}
    ).drop("at")


def build_daily_profiles(anomalies: DataFrame) -> DataFrame:
    """Aggregate anomalies per series and `day` into hourly `highest`, `total` and `n` arrays.

    Series are joined in this form, so that joins shuffle one row per day instead of one per hour.
    An hour has multiple anomalies only where accumulation intervals overlap.
    """
    slots = [F.when(F.col("slot") == slot, F.col("anomaly")) for slot in range(24)]
    agg_funcs = {"highest": F.max, "total": F.sum, "n": F.count}
    return (
        explode_day_slots(anomalies)
        .repartition(*CHANNEL_KEYS, "day")
        .groupBy(*CHANNEL_KEYS, "day")
        .agg(
            *(
                F.array(*map(agg_func, slots)).alias(name)
                for name, agg_func in agg_funcs.items()
            )
        )
    )


def compute_regional_anomalies(
    profiles: DataFrame, positions: DataFrame, k: int = 5, radius_km: float = 300.0
) -> DataFrame:
    """Compute hourly `regional` anomalies and `n_neighbours` per station, quantity and day.

    `profiles` is the output of `build_daily_profiles`. The regional anomaly is the median over the
    `k` nearest series at other stations, which makes it robust to one faulty neighbour. It is null
    for hours with no neighbour data.
    """
    series = profiles.select(CHANNEL_KEYS).distinct().join(positions, "station_code")
    join_keys = [*NEIGHBOUR_KEYS, "quantity"]
    neighbour_profiles = profiles.select(*CHANNEL_KEYS, "day", F.struct("highest", "n"))
    medians_udf = F.arrow_udf(
        _hourly_medians, "regional array<double>, n_neighbours array<bigint>"
    )
    return (
        find_nearest_series(series, k, radius_km, within=["quantity"])
        .join(neighbour_profiles.toDF(*join_keys, "day", "profile"), join_keys)
        .groupBy(QUANTITY_DAY_KEYS)
        .agg(F.collect_list("profile").alias("near"))
        .withColumn("hourly", medians_udf("near"))
        .select(*QUANTITY_DAY_KEYS, "hourly.*")
    )


def _hourly_medians(near: pa.Array) -> pa.Array:
    """Compute the hourly median of `highest` and sum of `n` for each short list of profiles."""
    sizes = near.value_lengths().to_numpy()
    has_profile = np.arange(sizes.max(initial=1)) < sizes[:, None]
    highest = np.full((*has_profile.shape, 24), np.nan)
    n = np.zeros((*has_profile.shape, 24), np.int64)
    highest[has_profile], n[has_profile] = (
        field.flatten().to_numpy(zero_copy_only=False).reshape(-1, 24)
        for field in near.flatten().flatten()
    )
    highest.sort(axis=1)
    n_valid = (n > 0).sum(axis=1, keepdims=True)
    lower, upper = (
        np.take_along_axis(highest, (n_valid - shift) // 2, axis=1) for shift in (1, 0)
    )

    offsets = np.arange(len(near) + 1, dtype=np.int32) * 24
    hourly = [
        pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), from_pandas=True))
        for values in (lower / 2 + upper / 2, n.sum(axis=1))
    ]
    return pa.StructArray.from_arrays(hourly, ["regional", "n_neighbours"])
