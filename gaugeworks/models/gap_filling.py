"""Imputation of the hourly values that a sensor missed during a long outage.

A series' anomaly is regressed on these predictors: the regional anomaly of the same quantity, and
the mean anomaly of the station's other sensors of each quantity. Predictors can be missing too, so
there is one regression per series and set of predictors available for a missing hour. It is fitted
on all the hours in which the series and at least those predictors have values.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.clock import HOUR, period_number, period_start
from gaugeworks.models.anomalies import (
    CHANNEL_KEYS,
    QUANTITY_DAY_KEYS,
    to_hourly_rates,
    build_daily_profiles,
    compute_hourly_anomalies,
    explode_day_slots,
    is_additive,
    period_hours,
    compute_regional_anomalies,
)
from gaugeworks.operators.clocks import (
    find_outlier_days,
    collect_times_by_day,
    exclude_days,
)
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.quantities import LEVEL_QUANTITIES
from gaugeworks.operators.ranks import compute_modes
from gaugeworks.operators.series import (
    compute_intervals_from_daily_times,
    infer_reporting_intervals,
)
from gaugeworks.schema import POINT_KEY, SERIES_KEY
from gaugeworks.sources.scratch import checkpoint, materialize_to_parquet

QUANTITIES = [*LEVEL_QUANTITIES, "precipitation"]
PREDICTORS = ["neighbours", *QUANTITIES]

# Keeps a regression stable when two predictors are nearly collinear.
_RIDGE_PENALTY = 1e-3

# Weight, in hours, of the quantity's pooled variance as a prior for each fit's variance.
_POOLED_HOURS = 2


def neighbour_gap_filling(
    plausible: DataFrame,
    positions: DataFrame,
    reported: DataFrame | None = None,
    min_gap_hours: int = 3,
    min_training_hours: int = 24,
) -> DataFrame:
    """Return an `estimate` in base units and its standard `uncertainty` per series and missing hour.

    An outage is a run of at least `min_gap_hours` hours, with no upper limit, in which a series
    has no row in `reported`, by default the plausible readings. Outlier dates from a faulty clock
    do not create outages. A series that reports less than hourly gets one estimate per missed
    reading, every `period_hours`; for rain, an estimate is the total over that period.

    `witnesses` lists the predictors used; with none, the estimate is the series' baseline for that
    hour of the day. A series without any plausible reading has no unit and gets no estimates.
    """
    times = (plausible if reported is None else reported).select(POINT_KEY).dropna()
    days = checkpoint(collect_times_by_day(times).withColumn("n", F.size("times")))
    intervals = compute_intervals_from_daily_times(
        exclude_days(days, find_outlier_days(days), "first")
    )
    reporting_intervals = checkpoint(infer_reporting_intervals(intervals))
    rates = to_hourly_rates(plausible, reporting_intervals)
    anomalies = materialize_to_parquet(
        compute_hourly_anomalies(rates, despike=True).dropna(subset="anomaly"),
        "anomalies",
    )
    channels = compute_modes(anomalies, SERIES_KEY, ["quantity", "step_seconds"])
    profiles = checkpoint(build_daily_profiles(anomalies))
    predictor_profiles = checkpoint(
        _build_predictor_profiles(
            profiles, compute_regional_anomalies(profiles, positions)
        )
    )
    missing_hours = _find_missing_hours(
        join_lookup(intervals, channels, SERIES_KEY), min_gap_hours
    )
    missing_hours = checkpoint(
        _add_period_predictors(missing_hours, predictor_profiles)
    )
    observed_hours = anomalies.select(*CHANNEL_KEYS, "step_seconds", "hour", "anomaly")
    fits = _fit_regressions(
        _add_predictors(observed_hours, predictor_profiles),
        missing_hours,
        min_training_hours,
    )
    fitted = missing_hours.join(fits, [*CHANNEL_KEYS, "present"])
    return fitted.join(_compute_daily_cycles(anomalies), CHANNEL_KEYS).select(
        *CHANNEL_KEYS, *_estimate_columns()
    )


def _estimate_columns() -> list[Column]:
    anomaly = sum(
        term * F.col("weights")[i] for i, term in enumerate(_regression_terms())
    )
    predictor_names = (
        F.when(F.getbit("used", F.lit(i)) == 1, name)
        for i, name in enumerate(PREDICTORS)
    )
    # If a series never reported at this hour of the day, use its mean and increase the uncertainty.
    baseline = F.try_element_at("cycle", F.pmod("hour", F.lit(24)))
    prediction = F.coalesce(baseline, "cycle_mean") + anomaly
    n = F.col("n_hours")
    n_weights = F.bit_count("used") + 1
    dof_per_sample = F.col("freedom")
    dof = F.greatest(n * dof_per_sample - n_weights, F.lit(0)) + _POOLED_HOURS
    residual_variance = (
        F.col("residual") + _POOLED_HOURS * F.col("pooled_variance")
    ) / dof
    variance = residual_variance * (2 - dof_per_sample + n_weights / n)
    variance += F.when(baseline.isNull(), F.col("cycle_variance")).otherwise(0)
    scale = F.when(is_additive(), period_hours()).otherwise(1)
    return [
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        (
            F.when(is_additive() & (prediction < 0), 0.0).otherwise(prediction) * scale
        ).alias("estimate"),
        (F.sqrt(variance) * scale).alias("uncertainty"),
        F.concat_ws(",", *predictor_names).alias("witnesses"),
        F.col("gap_hours"),
        period_hours().alias("period_hours"),
    ]


def _find_missing_hours(intervals: DataFrame, min_gap_hours: int) -> DataFrame:
    """Return the hours of each outage in which the series was expected to report."""
    start_hour = period_number("gap_start", HOUR)
    end_hour = period_number("gap_end", HOUR)
    first = start_hour + period_hours()
    last = end_hour - F.ceil(period_hours() / 2)
    return (
        intervals.withColumn("gap_hours", end_hour - start_hour - 1)
        .where((F.col("gap_hours") >= min_gap_hours) & (first <= last))
        .withColumn("hour", F.explode(F.sequence(first, last, period_hours())))
        .select(*CHANNEL_KEYS, "step_seconds", "hour", "gap_hours")
        .withColumn("anomaly", F.lit(None).cast("double"))
    )


def _compute_daily_cycles(anomalies: DataFrame) -> DataFrame:
    """Compute each series' hour-of-day baselines and its quantity's network-wide pooled variance."""
    by_hour = anomalies.groupBy(*CHANNEL_KEYS, "hour_of_day").agg(
        F.max("usual").alias("usual"), F.max("freedom").alias("freedom")
    )
    cycles = by_hour.groupBy(CHANNEL_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("hour_of_day", "usual"))).alias(
            "cycle"
        ),
        F.avg("usual").alias("cycle_mean"),
        F.var_pop("usual").alias("cycle_variance"),
        F.avg("freedom").alias("freedom"),
    )
    anomaly_variance = F.try_divide(F.sum(F.col("anomaly") ** 2), F.sum("freedom"))
    pooled_variance = F.coalesce(anomaly_variance, F.var_pop("usual")).alias(
        "pooled_variance"
    )
    return join_lookup(
        cycles, anomalies.groupBy("quantity").agg(pooled_variance), ["quantity"]
    )


def _build_predictor_profiles(profiles: DataFrame, regional: DataFrame) -> DataFrame:
    """Map each quantity to its hourly `total`, `n` and `regional`, per station and day."""
    sums = (
        F.array(*(F.sum(F.col(name)[slot]) for slot in range(24))).alias(name)
        for name in ("total", "n")
    )
    entry = F.struct("quantity", F.struct("total", "n", "regional"))
    return (
        profiles.groupBy(QUANTITY_DAY_KEYS)
        .agg(*sums)
        .join(regional, QUANTITY_DAY_KEYS, "full")
        .groupBy("station_code", "day")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("around"))
    )


def _add_predictors(hours: DataFrame, predictor_profiles: DataFrame) -> DataFrame:
    """Add the predictor columns and `present` bitmask. Only multi-hour values are re-aggregated."""
    is_multi_hour = is_additive() & (period_hours() > 1)
    single_hour = _explode_hourly_predictors(
        hours.where(~is_multi_hour), predictor_profiles
    ).withColumn("present", _predictor_bitmask())
    return single_hour.unionByName(
        _add_period_predictors(hours.where(is_multi_hour), predictor_profiles)
    )


def _add_period_predictors(
    hours: DataFrame, predictor_profiles: DataFrame
) -> DataFrame:
    """Add `present` and the mean of each predictor that covers over half of a value's period."""
    means = (
        F.when(2 * F.count(name) > F.count("*"), F.avg(name)).alias(name)
        for name in PREDICTORS
    )
    periods = (
        _explode_hourly_predictors(hours, predictor_profiles)
        .groupBy(*hours.columns)
        .agg(*means)
    )
    return periods.withColumn("present", _predictor_bitmask())


def _explode_hourly_predictors(
    hours: DataFrame, predictor_profiles: DataFrame
) -> DataFrame:
    """Explode each value into one row per hour that it covers, with a column per predictor."""

    def get_profile_value(quantity: Column, field: str) -> Column:
        return F.try_element_at("around", quantity)[field][F.col("slot")]

    def average_other_sensors(quantity: Column) -> Column:
        own_anomaly = F.when(F.col("quantity") == quantity, F.col("anomaly"))
        total = get_profile_value(quantity, "total") - F.coalesce(
            own_anomaly, F.lit(0.0)
        )
        return F.try_divide(
            total,
            get_profile_value(quantity, "n") - own_anomaly.isNotNull().cast("int"),
        )

    joined = explode_day_slots(hours).join(
        predictor_profiles.hint("merge"), ["station_code", "day"], "left"
    )
    return joined.select(
        *hours.columns,
        get_profile_value(F.col("quantity"), "regional").alias("neighbours"),
        *(
            average_other_sensors(F.lit(quantity)).alias(quantity)
            for quantity in QUANTITIES
        ),
    )


def _predictor_bitmask() -> Column:
    """Return a bitmask of the non-null predictors."""
    return sum(
        F.col(name).isNotNull().cast("int") * (1 << i)
        for i, name in enumerate(PREDICTORS)
    )


def _regression_terms() -> list[Column]:
    return [F.lit(1.0), *(F.coalesce(name, F.lit(0.0)) for name in PREDICTORS)]


def _fit_regressions(
    training: DataFrame, missing_hours: DataFrame, min_training_hours: int
) -> DataFrame:
    """Fit a regression per series and `present` bitmask, giving `used`, `weights` and `residual`.

    Hours are aggregated to sums of products per predictor set, of which there are at most 128.
    A set with too few training hours falls back to the neighbours alone, or to the intercept only.
    """
    pairs = list(
        combinations_with_replacement([*_regression_terms(), F.col("anomaly")], 2)
    )
    sums = training.groupBy(*CHANNEL_KEYS, F.col("present").alias("seen")).agg(
        *(F.sum(a * b).alias(f"sum_{i}") for i, (a, b) in enumerate(pairs))
    )
    present, used = F.col("present"), F.col("used")
    candidate_masks = F.array_distinct(
        F.array(present, present.bitwiseAND(1), F.lit(0))
    )
    solve_udf = F.pandas_udf(
        _solve_normal_equations, "weights array<double>, residual double"
    )
    return (
        missing_hours.select(*CHANNEL_KEYS, "present")
        .distinct()
        .withColumn("used", F.explode(candidate_masks))
        .join(sums, CHANNEL_KEYS)
        .where(F.col("seen").bitwiseAND(used) == used)
        .groupBy(*CHANNEL_KEYS, "present", "used")
        .agg(F.array(*(F.sum(f"sum_{i}") for i in range(len(pairs)))).alias("sums"))
        .where((F.col("sums")[0] >= min_training_hours) | (used == 0))
        .groupBy(*CHANNEL_KEYS, "present")
        .agg(F.max(used).alias("used"), F.max_by("sums", used).alias("sums"))
        .withColumn("fit", solve_udf("sums", "used"))
        .select(
            *CHANNEL_KEYS, "present", "used", "fit.*", F.col("sums")[0].alias("n_hours")
        )
    )


def _solve_normal_equations(sums: pd.Series, used: pd.Series) -> pd.DataFrame:
    """Solve a batch of normal equations. Unused predictors get a weight of 0."""
    n_terms = len(PREDICTORS) + 1
    rows, columns = np.triu_indices(n_terms + 1)
    products = np.zeros((len(sums), n_terms + 1, n_terms + 1))
    products[:, rows, columns] = products[:, columns, rows] = np.stack(sums.to_list())

    active = ((used.to_numpy()[:, None] * 2 + 1) >> np.arange(n_terms)) & 1
    xtx = products[:, :n_terms, :n_terms] * active[:, :, None] * active[:, None, :]
    xty = products[:, :n_terms, n_terms] * active
    weights = np.linalg.solve(
        xtx + np.eye(n_terms) * (_RIDGE_PENALTY * xtx + 1e-9), xty[..., None]
    )[..., 0]

    residual = np.maximum(
        products[:, n_terms, n_terms] - (weights * xty).sum(axis=1), 0
    )
    return pd.DataFrame({"weights": list(weights), "residual": residual})
