"""Detect sensors whose readings gradually drift from those of nearby stations."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.parsing import evaluate_once
from gaugeworks.models.anomalies import (
    CHANNEL_KEYS,
    QUANTITY_DAY_KEYS,
    to_hourly_rates,
    build_daily_profiles,
    compute_hourly_anomalies,
    is_additive,
    compute_regional_anomalies,
)
from gaugeworks.operators.clocks import (
    find_outlier_days,
    collect_times_by_day,
    exclude_days,
)
from gaugeworks.operators.series import (
    compute_intervals_from_daily_times,
    infer_reporting_intervals,
)
from gaugeworks.schema import SERIES_KEY
from gaugeworks.sources.scratch import checkpoint

# Minimum drift that warrants a site visit, in base units (millimetres per hour for precipitation).
TOLERANCES = {
    "temperature": 1.0,
    "humidity": 8.0,
    "pressure": 2.0,
    "wind_speed": 1.5,
    "river_level": 1.0,
    "precipitation": 0.5,
}


def sensor_drift_detection(
    plausible: DataFrame,
    positions: DataFrame,
    reported: DataFrame | None = None,
    tolerances: Mapping[str, float] = TOLERANCES,
    min_days: int = 4,
    min_rain_days: int = 8,
    min_score: float = 6.0,
) -> DataFrame:
    """Return each series' drift status, start date, rate and total drift as of its last day.

    A series is `drifting` if a ramp fitted to its daily offsets is significant (`score` is the
    slope's t-statistic) and exceeds the quantity's tolerance. It is `shifted` if a step change,
    such as a relocation, fits even better, and `disputed` if it mostly had a single neighbour,
    since either could be at fault. Otherwise it is `steady`.

    If a series cannot be evaluated, its status gives the reason: `no_plausible_readings` despite
    being in `reported`, `no_position`, `no_neighbours` with overlapping readings, or `too_few_days`
    of overlap.

    A ramp must last at least `min_days`, or `min_rain_days` for precipitation, since one local
    storm can make a gauge an outlier for days. `plausible` is read several times, so it should be
    materialized first.
    """
    readings = plausible.select(*CHANNEL_KEYS, "observed_at", "base_value").dropna()
    daily_times = checkpoint(collect_times_by_day(readings))
    positions = checkpoint(positions)
    outlier_days = checkpoint(find_outlier_days(daily_times))
    valid_readings = exclude_days(readings, outlier_days)
    intervals = infer_reporting_intervals(
        compute_intervals_from_daily_times(
            exclude_days(daily_times, outlier_days, "first")
        )
    )
    profiles = checkpoint(
        build_daily_profiles(
            compute_hourly_anomalies(to_hourly_rates(valid_readings, intervals))
        )
    )
    offsets = compute_daily_offsets(
        profiles, compute_regional_anomalies(profiles, positions)
    )
    ramps = fit_ramps(offsets, F.when(is_additive(), min_rain_days).otherwise(min_days))

    tolerance = F.create_map(*map(F.lit, chain(*tolerances.items())))[F.col("quantity")]
    is_significant = (F.col("score") >= min_score) & (
        F.abs("total_drift") >= F.zeroifnull(tolerance)
    )
    status = (
        F.when(F.isnull("quantity"), "no_plausible_readings")
        .when(F.isnull("latitude"), "no_position")
        .when(F.isnull("n_days"), "no_neighbours")
        .when(F.isnull("score"), "too_few_days")
        .when(~is_significant, "steady")
        .when(F.col("n_neighbours") < 1.5, "disputed")
        .when(F.col("is_gradual"), "drifting")
        .otherwise("shifted")
    )
    return (
        (readings if reported is None else reported)
        .select(SERIES_KEY)
        .dropna()
        .distinct()
        .join(readings.select(CHANNEL_KEYS).distinct(), SERIES_KEY, "left")
        .join(positions, "station_code", "left")
        .join(ramps, CHANNEL_KEYS, "left")
        .withColumn("drifting_since", F.when(is_significant, F.col("drifting_since")))
        .select(
            *CHANNEL_KEYS,
            status.alias("status"),
            *ramps.drop(*CHANNEL_KEYS, "is_gradual").columns,
        )
    )


def compute_daily_offsets(profiles: DataFrame, regional: DataFrame) -> DataFrame:
    """Compute the `offset` of each series' anomaly from the regional anomaly per epoch `day`.

    All hours with at least one neighbour are included. Instantaneous quantities use the daily
    median, which is robust to spikes. Precipitation uses the mean, since most hours are dry at
    every station.
    """
    n, hours = F.col("n"), F.col("hours")

    def compare_to_regional(slot: Column) -> Column:
        return F.struct(
            (F.col("total")[slot] - n[slot] * F.col("regional")[slot]).alias("offset"),
            (n[slot] * F.col("n_neighbours")[slot]).alias("n_neighbours"),
            n[slot].alias("n"),
        )

    def sum_field(name: str) -> Column:
        return F.aggregate(hours[name], F.lit(0.0), lambda acc, value: acc + value)

    slots = F.transform(F.sequence(F.lit(0), F.lit(23)), compare_to_regional)
    valid_slots = F.filter(slots, lambda hour: hour["offset"].isNotNull())
    lower, upper = (
        F.get(hours, F.shiftright(F.size(hours) - shift, 1))["offset"]
        for shift in (1, 0)
    )
    offset = F.when(is_additive(), sum_field("offset") / sum_field("n")).otherwise(
        lower / 2 + upper / 2
    )
    n_neighbours = sum_field("n_neighbours") / sum_field("n")
    return (
        profiles.join(regional, QUANTITY_DAY_KEYS)
        .select(
            *CHANNEL_KEYS,
            "day",
            evaluate_once(F.sort_array(valid_slots)).alias("hours"),
        )
        .filter(F.size(hours) > 0)
        .select(
            *CHANNEL_KEYS,
            "day",
            offset.alias("offset"),
            n_neighbours.alias("n_neighbours"),
        )
    )


def fit_ramps(offsets: DataFrame, min_days: Column | int) -> DataFrame:
    """Fit a constant followed by a linear ramp to each series by least squares.

    Every day followed by at least `min_days` more is a candidate change point. Running sums over
    the later days evaluate each candidate in constant time, so the cost is linear in the number of
    days. The ramp columns are null if there are too few days for any candidate.
    """
    series_window = Window.partitionBy(CHANNEL_KEYS)
    later_window = series_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    age = F.col("age")
    y = F.col("y")
    n = F.col("n_days")
    n_later = F.col("n_later")
    centred = offsets.withColumns(
        {
            "last_day": F.max("day").over(series_window),
            "n_days": F.count("*").over(series_window),
            "y": F.col("offset") - F.avg("offset").over(series_window),
            "variation": F.var_pop("offset").over(series_window)
            * F.count("*").over(series_window),
        }
    ).withColumn("age", (F.col("last_day") - F.col("day")).cast("double"))

    def sum_later(term: Column) -> Column:
        return F.sum(term).over(later_window)

    # The ramp regressor x is 0 up to the change point, then the number of days since that point.
    count = F.count("*").over(later_window)
    sums = centred.withColumns(
        {
            "n_later": count,
            "x": count * age - sum_later(age),
            "xx": count * age**2 - 2 * age * sum_later(age) + sum_later(age**2),
            "xy": age * sum_later(y) - sum_later(age * y),
            "step_fit": sum_later(y) ** 2 / (count * (1 - count / n)),
        }
    )
    slope = F.col("xy") / (F.col("xx") - F.col("x") ** 2 / n)
    ramp = F.struct(
        (slope * F.col("xy")).alias("ramp_fit"),
        "day",
        slope.alias("drift_per_day"),
        (slope * age).alias("total_drift"),
    )
    residual_ss = F.greatest(F.col("variation") - F.col("ramp.ramp_fit"), F.lit(1e-12))
    return (
        sums.groupBy(*CHANNEL_KEYS, "last_day", "n_days")
        .agg(
            F.max(F.when(n_later >= min_days, ramp)).alias("ramp"),
            F.max("step_fit").alias("step_fit"),
            F.max("variation").alias("variation"),
            F.avg("n_neighbours").alias("n_neighbours"),
        )
        .select(
            *CHANNEL_KEYS,
            F.date_from_unix_date("ramp.day").alias("drifting_since"),
            F.date_from_unix_date("last_day").alias("last_day"),
            "ramp.drift_per_day",
            "ramp.total_drift",
            F.sqrt(F.col("ramp.ramp_fit") * (n - 2) / residual_ss).alias("score"),
            "n_days",
            "n_neighbours",
            (F.col("ramp.ramp_fit") > F.col("step_fit")).alias("is_gradual"),
        )
    )
