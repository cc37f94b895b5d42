"""Loaders for the archive views that jobs use as input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.operators.cleaning import clean_observations, parse_valid_readings
from gaugeworks.operators.outliers import compute_percentile_bands
from gaugeworks.operators.points import get_rain_points, get_series_points
from gaugeworks.operators.quantities import (
    filter_by_quantity,
    get_plausible_readings,
    get_fault_free_values,
)
from gaugeworks.operators.stations import (
    get_station_positions,
    canonicalize_station_codes,
)
from gaugeworks.schema import POSITION_COLUMNS
from gaugeworks.sources import tables


def load_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows with a parseable timestamp and value, including duplicates."""
    return parse_valid_readings(tables.read_observations(spark, data_dir))


def load_valid_for_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows in bounded partitions, for aggregations with nearly one group per reading."""
    return parse_valid_readings(tables.read_observations_for_grouping(spark, data_dir))


def load_valid_with_canonical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows with one canonical code per physical station."""
    return canonicalize_station_codes(load_valid(spark, data_dir))


def load_clean(
    spark: SparkSession, data_dir: str, labels: Sequence[str] | None = None
) -> DataFrame:
    """Load deduplicated valid rows with calendar parts and the given labels (all by default)."""
    return clean_observations(
        tables.read_observations_for_grouping(spark, data_dir), labels
    )


def load_plausible(spark: SparkSession, data_dir: str, *quantities: str) -> DataFrame:
    """Load physically plausible clean readings, converted to base units."""
    specs = tables.sensor_specs(spark, data_dir)
    return get_plausible_readings(
        load_valid_for_grouping(spark, data_dir), specs, *quantities
    )


def load_fault_free_values(
    spark: SparkSession, data_dir: str, *quantities: str
) -> DataFrame:
    """Load one value per sensor and timestamp in base units, excluding range and spike faults."""
    specs = tables.sensor_specs(spark, data_dir)
    return get_fault_free_values(
        filter_by_quantity(
            load_valid_for_grouping(spark, data_dir), specs, *quantities
        ),
        specs,
    )


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one value per series and timestamp."""
    return get_series_points(load_valid_for_grouping(spark, data_dir))


def load_rain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one rainfall amount per gauge and timestamp."""
    return get_rain_points(load_valid_for_grouping(spark, data_dir))


def load_plausible_rain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one physically plausible amount per gauge and timestamp, for all rain sensor types."""
    rain_readings = load_plausible(spark, data_dir, "precipitation")
    return get_series_points(
        rain_readings.withColumn("value", rain_readings.base_value)
    )


def load_station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each station's coordinates."""
    return get_station_positions(
        load_clean(spark, data_dir, ["station_code", *POSITION_COLUMNS])
    )


def bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's percentile band from the clean readings."""
    return compute_percentile_bands(load_clean(spark, data_dir, ["sensor"]))
