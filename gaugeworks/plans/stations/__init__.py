"""Jobs that derive station network metadata from the readings."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.operators import stations, trailing
from gaugeworks.plans import inputs


def station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a station dimension table, resolving conflicting labels to the most frequent value.

    Station labels are repeated on every reading and can be inconsistent. This table provides a
    single row per station to join on.
    """
    return stations.station_registry(inputs.load_clean(spark, data_dir))


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of station renames, relocations and operator changes.

    A relocation breaks the continuity of a climate record, so each reading should be evaluated
    against the version valid on its date.
    """
    clean_df = inputs.load_clean(
        spark, data_dir, ["station_code", *stations.STATION_VERSION_COLUMNS]
    )
    return stations.build_station_history(clean_df)


def station_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that refer to the same physical station.

    Dropped leading zeros and renumbering split a station's readings across codes. `group_code`
    gives them a common key.
    """
    return stations.find_station_alias_groups(inputs.load_valid(spark, data_dir))


def active_station_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many stations in each department reported in the last 1, 7 and 30 days.

    Returns one row per department and day, for monitoring network coverage.
    """
    return trailing.estimate_active_stations(inputs.load_valid(spark, data_dir))
