"""Maintenance jobs that create stored tables and update them incrementally.

If `folder` is given, a job stores its table there and resumes from it on the next run. Otherwise
it creates a new table under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators import control, maintenance
from gaugeworks.operators.cleaning import parse_valid_readings
from gaugeworks.plans import inputs
from gaugeworks.schema import SERIES_KEY
from gaugeworks.sources import csv_export, files, tables
from gaugeworks.sources.scratch import new_scratch_path
from gaugeworks.streaming.hourly import backfill_hourly_precipitation


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Split the archive into valid and rejected rows in a new folder, and return the rejected rows.

    Rows keep their raw values and are tagged with the first rejection `reason` that applies, so
    that they can be fixed.
    """
    folder = folder or new_scratch_path(spark, "quarantine")
    _, rejected = maintenance.quarantine_rejected_rows(
        tables.read_observations(spark, data_dir), folder
    )
    return rejected


def quality_controlled_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign each reading one quality flag from all checks, and write the result to a new folder.

    Values are converted to base units. The `flag=good` partition holds only the usable readings.
    """
    folder = folder or new_scratch_path(spark, "controlled")
    specs = tables.sensor_specs(spark, data_dir)
    valid = inputs.load_valid_for_grouping(spark, data_dir)
    return control.publish_controlled_archive(valid, specs, folder)


def hourly_precipitation_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill the hourly precipitation table from the cleaned archive.

    Restores the hourly windows that the stream missed or closed too early. A rerun overwrites the
    same hours.
    """
    folder = folder or new_scratch_path(spark, "hourly")
    clean = inputs.load_clean(spark, data_dir, ["sensor", "department"])
    return backfill_hourly_precipitation(clean, folder).drop("last_run")


def incremental_csv_load(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    stored_until: str = "2026-01-01",
) -> DataFrame:
    """Seed the table with history before `stored_until`, append the export, and return new rows.

    Exports overlap, so only readings missing from the table are appended, each with its first
    `file_id`.
    """
    folder = folder or new_scratch_path(spark, "clean")
    if not files.exists(spark, f"{folder}/_SUCCESS"):
        history = (
            inputs.load_valid_for_grouping(spark, data_dir)
            .filter(F.col("observed_at") < F.to_timestamp(F.lit(stored_until)))
            .withColumn("file_id", F.lit(None).cast("bigint"))
        )
        maintenance.append_new_readings(history, folder)
    export_readings = parse_valid_readings(
        csv_export.scan_csv(spark, tables.export_location(data_dir))
    )
    table = maintenance.append_new_readings(export_readings, folder)
    return table.filter(F.col("file_id").isNotNull()).drop("observed_on")


def merge_revisions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the archive's current values, upsert the revisions, and return the table.

    The latest revision wins regardless of load order. `status` indicates whether a value was kept,
    confirmed, updated or inserted.
    """
    table = maintenance.current_values_table(
        spark, folder or new_scratch_path(spark, "values")
    )
    maintenance.create_current_values(inputs.load_points(spark, data_dir), table)
    maintenance.merge_revisions(tables.read_revisions(spark, data_dir), table)
    return table.read().drop("revised_at")


def refresh_daily_sensor_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the daily sensor report, refresh it incrementally from the revisions, and return it.

    Equivalent to a full recomputation, but rewrites only the affected days, marked `refreshed`.
    """
    table = maintenance.daily_report_table(
        spark, folder or new_scratch_path(spark, "daily-report")
    )
    maintenance.create_daily_report(
        inputs.load_clean(spark, data_dir, [*SERIES_KEY, "sensor"]), table
    )
    maintenance.refresh_daily_report(tables.read_revisions(spark, data_dir), table)
    return table.read()
