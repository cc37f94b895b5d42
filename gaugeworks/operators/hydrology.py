"""Hydrology metrics: river response to rainfall, high-water episodes and daily water balance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.clock import DAY, HOUR, hour_start
from gaugeworks.functions.meteo import evapotranspiration_mm, extraterrestrial_radiation
from gaugeworks.functions.numeric import correlation, round6
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.points import (
    HOURLY_CHUNK_SECONDS,
    assign_overlapping_chunks,
    with_hourly_lags,
)
from gaugeworks.operators.quantities import SENSOR_TYPE_KEY, when_quantity
from gaugeworks.operators.ranks import (
    percentile_rank,
    value_counts,
    get_values_at_ranks,
)
from gaugeworks.operators.spans import merge_spans
from gaugeworks.sources.scratch import checkpoint


def rain_to_river_lag(
    readings: DataFrame, max_lag: int = 12, min_pairs: int = 24
) -> DataFrame:
    """Correlate hourly rainfall with the later rise in river level, per station and hourly lag."""
    hourly = (
        readings.filter(F.col("station_code").isNotNull())
        .groupBy("station_code", hour_start("observed_at").alias("observed_at"))
        .agg(
            round6(F.avg(when_quantity("precipitation", "base_value"))).alias("rain"),
            F.avg(when_quantity("river_level", "base_value")).alias("level"),
        )
    )
    lags = range(max_lag + 1)
    lagged_rain = F.posexplode(F.array(*(f"rain_{lag}" for lag in lags))).alias(
        "lag_hours", "rain"
    )
    return (
        with_hourly_lags(hourly, ["station_code"], {"level": [1], "rain": lags})
        .withColumn("rise", round6(F.col("level") - F.col("level_1")))
        .select("station_code", "rise", lagged_rain)
        .filter(F.col("rise").isNotNull() & F.col("rain").isNotNull())
        .groupBy("station_code", "lag_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            correlation(F.col("rain"), F.col("rise")).alias("correlation"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )


def river_high_water(
    readings: DataFrame, quantile: float = 0.9, max_gap_hours: int = 3
) -> DataFrame:
    """Detect high-water episodes and return each with its peak level and antecedent rainfall.

    An hour is high if its maximum level exceeds `threshold_m`, the given `quantile` of the
    station's hourly maximums. High hours at most `max_gap_hours` apart are merged into an episode.
    `rain_24h_mm` is the station's rainfall in the 24 hours ending with the first peak hour.
    """
    hourly = (
        _aggregate_per_sensor(readings, hour_start("observed_at").alias("observed_at"))
        .groupBy("station_code", "observed_at")
        .agg(F.max(when_quantity("river_level", "highest")).alias("value"), _rain_mm())
    )
    chunk_window = Window.partitionBy("station_code", "chunk").orderBy(
        F.unix_seconds("observed_at")
    )
    levels = checkpoint(
        assign_overlapping_chunks(hourly, before=DAY, length=HOURLY_CHUNK_SECONDS)
        .withColumn(
            "rain_24h_mm",
            F.sum("rain_mm").over(chunk_window.rangeBetween(HOUR - DAY, 0)),
        )
        .filter(F.col("is_own") & F.isnotnull("value"))
        .select("station_code", "observed_at", "value", "rain_24h_mm")
    )
    thresholds = get_values_at_ranks(
        value_counts(levels, ["station_code"]),
        ["station_code"],
        {"threshold_m": percentile_rank(quantile)},
    )
    high_water_hours = (
        join_lookup(levels, thresholds, ["station_code"])
        .filter(F.col("value") > F.col("threshold_m"))
        .withColumns(dict.fromkeys(["first_hour", "last_hour"], F.col("observed_at")))
    )
    peak = F.min(F.struct(-F.col("value"), "observed_at", "rain_24h_mm"))
    aggregations = [
        F.count("*").alias("n_hours"),
        F.max("threshold_m").alias("threshold_m"),
        F.max("value").alias("peak_m"),
        peak["observed_at"].alias("peak_hour"),
        peak["rain_24h_mm"].alias("rain_24h_mm"),
    ]
    max_gap = max_gap_hours * HOUR
    return merge_spans(
        high_water_hours,
        ["station_code"],
        "first_hour",
        "last_hour",
        max_gap,
        aggregations,
    )


def daily_water_balance(
    readings: DataFrame, positions: DataFrame, min_hours: int = 18
) -> DataFrame:
    """Compute rainfall minus evapotranspiration per station and day, as a drought indicator.

    A day needs temperature readings in at least `min_hours` distinct hours to capture its extremes.
    Stations without a position are excluded. The balance is null if there are no rain readings.
    """
    hours_covered = F.bit_count(F.bit_or(when_quantity("temperature", "hours")))
    radiation = extraterrestrial_radiation(F.col("latitude"), F.col("day"))
    evapotranspiration = evapotranspiration_mm(
        F.col("min_temperature"), F.col("max_temperature"), radiation
    )
    return (
        _aggregate_per_sensor(readings, F.to_date("observed_at").alias("day"))
        .groupBy("station_code", "day")
        .agg(
            F.min(when_quantity("temperature", "lowest")).alias("min_temperature"),
            F.max(when_quantity("temperature", "highest")).alias("max_temperature"),
            _rain_mm(),
            hours_covered.alias("covered"),
        )
        .filter(F.col("covered") >= min_hours)
        .join(positions.select("station_code", "latitude"), "station_code")
        .withColumn("evapotranspiration_mm", evapotranspiration)
        .withColumn("balance_mm", F.col("rain_mm") - F.col("evapotranspiration_mm"))
        .drop("covered", "latitude")
    )


def _aggregate_per_sensor(readings: DataFrame, period: Column) -> DataFrame:
    """Compute min, max and sum per sensor and period. `hours` is a bitmask of observed hours."""
    return readings.groupBy("station_code", period, "quantity", *SENSOR_TYPE_KEY).agg(
        F.min("base_value").alias("lowest"),
        F.max("base_value").alias("highest"),
        F.sum("base_value").alias("total"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("observed_at"))).alias(
            "hours"
        ),
    )


def _rain_mm() -> Column:
    """Aggregate station rainfall as the maximum total of its gauges, to avoid double counting."""
    return F.max(when_quantity("precipitation", "total")).alias("rain_mm")
