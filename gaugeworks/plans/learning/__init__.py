"""Jobs that fit a model to the archive and apply it."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.models import climate, drift, gap_filling, rain, temperature
from gaugeworks.operators.cleaning import dedup_rows
from gaugeworks.operators.quantities import SENSOR_TYPE_KEY, with_base_values
from gaugeworks.operators.stations import get_station_positions
from gaugeworks.plans import inputs
from gaugeworks.schema import POINT_KEY, POSITION_COLUMNS
from gaugeworks.sources import tables
from gaugeworks.sources.scratch import materialize_to_parquet


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four climate types by mean temperature and daily range.

    A department can span coast and mountains, so these clusters are better peer groups for
    comparing stations.
    """
    temperatures = inputs.load_plausible(spark, data_dir, "temperature")
    return climate.climate_clusters(climate.build_temperature_profiles(temperatures))


def rain_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rain probability per gauge and held-out hour, alongside the observed outcome.

    The model is trained on hours before `models.TRAIN_TEST_CUTOFF`, so results are out-of-sample.
    """
    return rain.rain_next_hour(inputs.load_rain_points(spark, data_dir))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast temperature three hours ahead per station and held-out hour, alongside actuals.

    The model is trained on hours before `models.TRAIN_TEST_CUTOFF`, so results are out-of-sample.
    """
    return temperature.temperature_forecast(
        inputs.load_plausible(spark, data_dir, "temperature")
    )


def sensor_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sensor's drift relative to its neighbours, with its onset and magnitude.

    Slow drift passes all per-reading checks. Sensors whose `status` is `drifting` need
    recalibration. Sensors that could not be evaluated are reported with the reason.
    """
    return drift.sensor_drift_detection(*_load_physical_station_inputs(spark, data_dir))


def neighbour_gap_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each hour or reading missed during a long sensor outage, with its uncertainty.

    Fills gaps that are too long to interpolate, including those of rain gauges. `witnesses` lists
    the sources used for each estimate.
    """
    return gap_filling.neighbour_gap_filling(
        *_load_physical_station_inputs(spark, data_dir)
    )


def _load_physical_station_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    """Load plausible readings, positions and all clean readings, using canonical station codes."""
    clean_df = dedup_rows(
        inputs.load_valid_with_canonical_codes(spark, data_dir),
        [*POINT_KEY, "value", *SENSOR_TYPE_KEY, *POSITION_COLUMNS],
    )
    clean_df = materialize_to_parquet(clean_df, "readings")
    converted = with_base_values(clean_df, tables.sensor_specs(spark, data_dir))
    return converted.filter("is_plausible"), get_station_positions(clean_df), clean_df
