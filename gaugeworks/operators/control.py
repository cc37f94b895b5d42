"""End-to-end quality control: one flag per reading, and a table of the readings that pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.clock import day_number
from gaugeworks.functions.labels import strip_leading_zeros
from gaugeworks.operators.clocks import summarize_reporting_days, add_era_flags
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.quantities import (
    SENSOR_TYPE_KEY,
    with_base_values,
    flag_spikes,
)
from gaugeworks.operators.series import stuck_sensor_runs
from gaugeworks.sources import files
from gaugeworks.sources.scratch import materialize_to_parquet

_CHANNEL_KEYS = ["station_code", *SENSOR_TYPE_KEY]
_CHANNEL_DAY_KEYS = [*_CHANNEL_KEYS, "day_number"]
_READING_SCHEMA = "station_code string, sensor string, unit string, observed_at timestamp, base_value double"


def flag_readings(valid_readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the largest `base_value` and first matching `flag` per station, sensor type and time.

    `unchecked`: the sensor has no spec. `clock`: the timestamp lies in a minor era of its channel.
    `range`: the value is physically impossible. `conflict`: the timestamp has different values.
    Among the remaining readings, `spike`: it is far from both neighbours, and `stuck`: it is part
    of a long constant run. All others are `good`. Leading zeros are stripped from station codes.
    """
    base_value = F.col("base_value")
    flag = F.col("flag")
    values = materialize_to_parquet(
        with_base_values(valid_readings.dropna(subset="station_code"), specs)
        .withColumn("station_code", strip_leading_zeros(F.col("station_code")))
        .groupBy(*_CHANNEL_KEYS, "observed_at")
        .agg(
            F.max(base_value).alias("base_value"),
            F.max("max_step").alias("max_step"),
            F.when(F.max(base_value).isNull(), "unchecked")
            .when(~F.max_by("is_plausible", base_value), "range")
            .when(F.min(base_value) != F.max(base_value), "conflict")
            .alias("flag"),
        ),
        "base-values",
    ).withColumn("day_number", day_number("observed_at"))

    days = add_era_flags(
        summarize_reporting_days(values.filter(base_value.isNotNull()), _CHANNEL_KEYS),
        _CHANNEL_KEYS,
    )
    clock_fault_days = days.filter("is_minor").select(
        *_CHANNEL_DAY_KEYS, F.lit("clock").alias("clock")
    )
    values = join_lookup(values, clock_fault_days, _CHANNEL_DAY_KEYS, "left")
    values = values.withColumn("flag", F.coalesce("clock", flag))
    remaining_flagged = _flag_spikes_and_stuck_runs(values.filter(flag.isNull()))
    columns = [*_CHANNEL_KEYS, "observed_at", "base_value", "flag"]
    return (
        values.filter(flag.isNotNull())
        .select(columns)
        .union(remaining_flagged.select(columns))
    )


def _flag_spikes_and_stuck_runs(values: DataFrame) -> DataFrame:
    """Flag spikes and stuck runs. A run lasts hours, so a channel's day overlaps only a few."""
    run_days = F.explode(F.sequence(day_number("run_start"), day_number("run_end")))
    runs = (
        stuck_sensor_runs(
            values.withColumnRenamed("base_value", "value"), keys=_CHANNEL_KEYS
        )
        .withColumn("day_number", run_days)
        .groupBy(_CHANNEL_DAY_KEYS)
        .agg(F.collect_list(F.struct("run_start", "run_end")).alias("runs"))
    )
    observed_at = F.col("observed_at")
    is_stuck = F.exists(
        "runs", lambda run: observed_at.between(run.run_start, run.run_end)
    )
    flag = F.when(F.col("is_spike"), "spike").when(is_stuck, "stuck").otherwise("good")
    with_spike_flags = flag_spikes(values, _CHANNEL_KEYS)
    return join_lookup(with_spike_flags, runs, _CHANNEL_DAY_KEYS, "left").withColumn(
        "flag", flag
    )


def publish_controlled_archive(
    valid_readings: DataFrame, specs: DataFrame, path: str
) -> DataFrame:
    """Write all flagged readings to a new directory, and return that table.

    It is partitioned by flag, so `flag=good` can be read on its own: see `load_good_readings`.
    """
    flagged = flag_readings(valid_readings, specs)
    files.write_partitioned(flagged, "flag", path)
    files.make_folder(valid_readings.sparkSession, f"{path}/flag=good")
    return valid_readings.sparkSession.read.schema(flagged.schema).parquet(path)


def load_good_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read the `flag=good` partition of the published archive, without scanning the others."""
    return spark.read.schema(_READING_SCHEMA).parquet(f"{path}/flag=good")
