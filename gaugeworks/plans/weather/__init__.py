"""Weather products: hourly tables, rainfall totals and extremes, maps, rivers and storms."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.operators import (
    hydrology,
    normals,
    quantities,
    rain_maps,
    rainfall,
    series,
    stations,
    storms,
)
from gaugeworks.operators.points import get_positive_rain_points
from gaugeworks.plans import inputs
from gaugeworks.schema import POSITION_COLUMNS
from gaugeworks.sources import tables


def monthly_quantity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics per department and measured quantity, in base units.

    Unlike the pooled report, this does not mix rain with pressure or Celsius with Fahrenheit.
    """
    clean = inputs.load_clean(
        spark, data_dir, ["department", *quantities.SENSOR_TYPE_KEY]
    )
    return quantities.compute_monthly_quantity_stats(
        clean, tables.sensor_specs(spark, data_dir)
    )


def daily_department_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's daily anomalies relative to its stations' normals.

    Unlike a plain mean, the anomaly is not biased when a cold or wet station joins or drops out.
    """
    clean = inputs.load_clean(spark, data_dir, ["station_code", "department"])
    departments = stations.get_most_frequent_label(clean, "department")
    return normals.compute_daily_department_anomalies(
        inputs.load_plausible(spark, data_dir), departments
    )


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all sensors except rain gauges to an hourly grid, interpolating short gaps.

    A shared grid makes sensors that report at different times comparable. Nothing is extrapolated.
    """
    return series.resample_hourly(inputs.load_valid_for_grouping(spark, data_dir))


def hourly_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per station and hour, with a column per quantity.

    Produces a wide table for charts and models, in base units. Missing measurements are null.
    """
    return quantities.pivot_hourly_station_weather(
        inputs.load_plausible(spark, data_dir)
    )


def daily_gauge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-to-date rainfall totals for each gauge.

    A per-reading mean does not give these accumulated amounts. Days without readings have no row.
    """
    return rainfall.compute_daily_gauge_totals(inputs.load_rain_points(spark, data_dir))


def precipitation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly precipitation at the network, basin, department and municipality levels.

    Supports drill-down in one table. `level` distinguishes a total from a group with a null label.
    """
    clean = inputs.load_clean(
        spark, data_dir, ["station_code", "sensor", *rainfall.AREA_LABELS]
    )
    return rainfall.build_precipitation_rollup(clean)


def wettest_gauge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest daily rainfall totals per department and month.

    Each row includes the gauge and the day, for use in a monthly bulletin.
    """
    clean = inputs.load_clean(spark, data_dir, ["station_code", "department"])
    departments = stations.get_most_frequent_label(clean, "department")
    points = get_positive_rain_points(inputs.load_valid_for_grouping(spark, data_dir))
    return rainfall.get_wettest_gauge_days(points, departments)


def peak_rain_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gauge's maximum rainfall over rolling windows of 1, 6 and 24 hours.

    Used to size drains and flood defences. Returns one row per gauge and duration.
    """
    return rainfall.peak_rain_intensity(inputs.load_rain_points(spark, data_dir))


def monthly_rain_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wet days, heavy-rain days, five-day maximum and longest spells per gauge and month.

    These standard climate indices distinguish steady rain from a drought with one downpour.
    """
    return rainfall.compute_monthly_rain_indices(
        inputs.load_rain_points(spark, data_dir)
    )


def neighbour_rain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each gauge's daily rainfall against its five nearest neighbours.

    A `suspect` day suggests a blocked funnel or a spurious downpour, which range checks miss.
    """
    positions = inputs.load_station_positions(spark, data_dir)
    return rain_maps.check_rain_against_neighbours(
        inputs.load_rain_points(spark, data_dir), positions
    )


def daily_rain_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily rainfall onto a 0.25-degree grid.

    Used for rainfall maps. Grid nodes without a reporting station within 50 km have no row.
    """
    positions = inputs.load_station_positions(spark, data_dir)
    return rain_maps.interpolate_daily_rain_grid(
        inputs.load_rain_points(spark, data_dir), positions
    )


def basin_daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area-weighted daily rainfall depth and volume for each river basin.

    Used as input to reservoir and river models. `area_km2` is the area covered by the stations.
    Physically impossible readings are excluded so that error codes do not inflate the totals.
    """
    registry = stations.station_registry(inputs.load_clean(spark, data_dir))
    return rain_maps.basin_daily_rainfall(
        inputs.load_plausible_rain_points(spark, data_dir), registry
    )


def rain_to_river_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rainfall with the rise in river level at lags of 0 to 12 hours, per station.

    The lag with the highest correlation is the warning lead time given by the station's own gauge.
    """
    readings = inputs.load_plausible(spark, data_dir, "precipitation", "river_level")
    return hydrology.rain_to_river_lag(readings)


def river_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-water episodes per river station, with the peak level and antecedent rainfall.

    Returns one row per episode, for estimating how much rain it takes to raise each river.
    """
    return hydrology.river_high_water(
        inputs.load_fault_free_values(spark, data_dir, "precipitation", "river_level")
    )


def daily_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily rainfall minus evapotranspiration.

    Consecutive negative days indicate drying soil. Returns one row per station and day with
    sufficient data coverage.
    """
    fault_free = inputs.load_fault_free_values(
        spark, data_dir, "precipitation", "temperature"
    )
    return hydrology.daily_water_balance(
        fault_free, inputs.load_station_positions(spark, data_dir)
    )


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rainfall connected in space and time into storms, with duration, extent and peak.

    Returns one row per system, so that a storm is counted once rather than once per gauge.
    """
    return storms.detect_storm_systems(
        inputs.load_clean(spark, data_dir, ["sensor", *POSITION_COLUMNS])
    )
