"""Convert readings to a base unit per physical quantity and validate them against sensor limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.clock import HOUR, hour_start, seconds_between
from gaugeworks.functions.numeric import round6, value_statistics
from gaugeworks.operators.cleaning import dedup_rows
from gaugeworks.operators.points import assign_overlapping_chunks
from gaugeworks.schema import POINT_KEY

# Instantaneous quantities, which are averaged. Precipitation accumulates, so it is summed.
LEVEL_QUANTITIES = ["temperature", "humidity", "pressure", "wind_speed", "river_level"]
SENSOR_TYPE_KEY = ["sensor", "unit"]


def with_base_values(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Join the sensor specs and add the unit-converted `base_value` and an `is_plausible` flag.

    Readings without a spec are kept and marked implausible. The specs are broadcast because they
    are a manually maintained lookup with one row per sensor type and do not grow with the readings.
    """
    base_value = round6(F.col("value") * F.col("unit_factor") + F.col("unit_shift"))
    in_range = F.col("base_value").between(F.col("min_valid"), F.col("max_valid"))
    return (
        readings.join(F.broadcast(specs), SENSOR_TYPE_KEY, "left")
        .withColumn("base_value", base_value)
        .withColumn("is_plausible", F.coalesce(in_range, F.lit(False)))
    )


def when_quantity(quantity: str, column: str) -> Column:
    """Return `column` for rows of the given quantity, and null otherwise."""
    return F.when(F.col("quantity") == quantity, F.col(column))


def get_plausible_readings(
    valid_df: DataFrame, specs: DataFrame, *quantities: str
) -> DataFrame:
    """Return deduplicated, plausible readings for the given quantities (all by default).

    Other sensors are filtered out before deduplication to keep them out of its shuffle.
    The only label columns retained are the codes, the sensor and the unit.
    """
    deduped = dedup_rows(
        filter_by_quantity(valid_df, specs, *quantities),
        [*POINT_KEY, "value", *SENSOR_TYPE_KEY],
    )
    return with_base_values(deduped, specs).filter("is_plausible")


def filter_by_quantity(df: DataFrame, specs: DataFrame, *quantities: str) -> DataFrame:
    """Keep rows whose sensor measures one of `quantities`, or any quantity if none is given.

    The few sensor descriptions are collected into a filter, which unlike a join is pushed down.
    """
    if quantities:
        specs = specs.filter(F.col("quantity").isin(*quantities))
    return df.filter(F.col("sensor").isin([spec.sensor for spec in specs.collect()]))


def compute_monthly_quantity_stats(clean_df: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute statistics of plausible base values per month, department and quantity.

    `n_excluded` counts implausible readings. Those without a spec are grouped under a null quantity.
    """
    is_plausible = F.col("is_plausible")
    return (
        with_base_values(clean_df, specs)
        .groupBy("year", "month", "department", "quantity", "base_unit")
        .agg(
            *value_statistics(F.when(is_plausible, F.col("base_value")), stddev=False),
            F.count_if(~is_plausible).alias("n_excluded"),
        )
    )


def pivot_hourly_station_weather(plausible_df: DataFrame) -> DataFrame:
    """Pivot readings to one row per station and hour, with a column per quantity.

    Instantaneous quantities are averaged over all of the station's sensors. Precipitation is the
    maximum per-sensor total, so that co-located gauges are not double-counted.
    """
    per_sensor = (
        plausible_df.filter(F.col("station_code").isNotNull())
        .withColumn("hour_start", hour_start("observed_at"))
        .groupBy("station_code", "hour_start", "quantity", "sensor")
        .agg(F.sum("base_value").alias("total"), F.count("*").alias("n"))
    )

    def compute_mean(quantity: str) -> Column:
        return F.sum(when_quantity(quantity, "total")) / F.sum(
            when_quantity(quantity, "n")
        )

    return per_sensor.groupBy("station_code", "hour_start").agg(
        *(compute_mean(quantity).alias(quantity) for quantity in LEVEL_QUANTITIES),
        F.max(when_quantity("precipitation", "total")).alias("precipitation"),
        F.sum("n").alias("n"),
    )


def detect_range_and_spike_faults(
    valid_df: DataFrame, specs: DataFrame, max_gap_hours: int = 2
) -> DataFrame:
    """Return faulty values, labelled `range` (physically impossible) or `spike` (isolated outlier).

    A spike is more than the sensor's `max_step` above both of its in-range neighbours, or below
    both. Both neighbours must be within `max_gap_hours`.
    """
    return (
        _flag_faults(valid_df, specs, max_gap_hours)
        .filter(F.isnotnull("fault"))
        .drop("quantity")
    )


def get_fault_free_values(
    valid_df: DataFrame, specs: DataFrame, max_gap_hours: int = 2
) -> DataFrame:
    """Return base values that pass the range and spike checks, for metrics based on extremes."""
    return (
        _flag_faults(valid_df, specs, max_gap_hours)
        .filter(F.isnull("fault"))
        .drop("fault")
    )


def _flag_faults(
    valid_df: DataFrame, specs: DataFrame, max_gap_hours: int
) -> DataFrame:
    """Return the maximum base value and its `fault`, if any, per station, sensor type and time."""
    sensor_keys = ["station_code", *SENSOR_TYPE_KEY]
    base_value = F.col("base_value")
    max_values = (
        with_base_values(valid_df, specs)
        .filter(F.col("station_code").isNotNull() & F.col("quantity").isNotNull())
        .groupBy(
            *sensor_keys,
            "observed_at",
            "quantity",
            "min_valid",
            "max_valid",
            "max_step",
        )
        .agg(F.max(base_value).alias("base_value"))
        .withColumn(
            "in_range", base_value.between(F.col("min_valid"), F.col("max_valid"))
        )
    )
    fault = F.when(~F.col("in_range"), "range").when(F.col("is_spike"), "spike")
    return flag_spikes(max_values, [*sensor_keys, "in_range"], max_gap_hours).select(
        *sensor_keys, "quantity", "observed_at", "base_value", fault.alias("fault")
    )


def flag_spikes(
    df: DataFrame, keys: Sequence[str], max_gap_hours: int = 2
) -> DataFrame:
    """Add an `is_spike` flag based on `max_step`. Expects one `base_value` per key and timestamp."""
    max_gap_seconds = max_gap_hours * HOUR
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy("observed_at")

    def compute_delta(offset_fn):
        gap_seconds = F.abs(
            seconds_between(offset_fn("observed_at").over(chunk_window), "observed_at")
        )
        return F.when(
            gap_seconds <= max_gap_seconds,
            F.col("base_value") - offset_fn("base_value").over(chunk_window),
        )

    min_delta = round6(F.least(F.abs("before"), F.abs("after")))
    is_spike = (F.signum("before") == F.signum("after")) & (
        min_delta > F.col("max_step")
    )
    return (
        assign_overlapping_chunks(df, before=max_gap_seconds, after=max_gap_seconds)
        .withColumns({"before": compute_delta(F.lag), "after": compute_delta(F.lead)})
        .filter("is_own")
        .select(*df.columns, is_spike.alias("is_spike"))
    )
