"""Incremental table maintenance. Every step is safe to rerun after an interruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.functions.clock import day_number
from gaugeworks.functions.digest import DIGEST_COLUMNS, digest
from gaugeworks.functions.numeric import is_finite
from gaugeworks.operators.cleaning import add_calendar_parts, parse_valid_readings
from gaugeworks.operators.joins import broadcast_if_small, estimate_table_bytes
from gaugeworks.operators.quality import with_rejection_reason
from gaugeworks.operators.reports import (
    DAY_AND_SENSOR,
    compute_grouped_statistics,
    report_epoch_day,
)
from gaugeworks.schema import (
    CALENDAR_DAY_COLUMNS,
    POINT_KEY,
    READING_COLUMNS,
    SERIES_KEY,
)
from gaugeworks.sources import files
from gaugeworks.sources.keyed_table import KeyedTable
from gaugeworks.sources.scratch import checkpoint_with_metrics

CURRENT_VALUES_SCHEMA = (
    "station_code string, sensor_code string, observed_at timestamp, value double, "
    "archive_value double, revision_id bigint, status string, revised_at timestamp"
)
DAILY_REPORT_SCHEMA = (
    "year int, month int, day int, sensor string, avg_value double, min_value double, "
    "max_value double, stddev_value double, n bigint, refreshed boolean"
)
_REPORT_READINGS_SCHEMA = "station_code string, sensor_code string, observed_at timestamp, sensor string, value double"


def quarantine_rejected_rows(
    raw: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows, unchanged, into a table of valid rows and a quarantine table.

    Writes the `outcome=valid` and `outcome=rejected` partitions to a new directory in one pass.
    Returns both tables; the rejected rows include a `reason` column.
    """
    spark = raw.sparkSession
    validated = with_rejection_reason(raw)
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
    files.write_partitioned(
        validated.withColumn("outcome", outcome), "outcome", output_dir
    )

    def read_partition(name: str, schema: StructType) -> DataFrame:
        path = files.make_folder(spark, f"{output_dir}/outcome={name}")
        return spark.read.schema(schema).parquet(path)

    return read_partition("valid", raw.schema), read_partition(
        "rejected", validated.schema
    )


def append_new_readings(valid_readings: DataFrame, path: str) -> DataFrame:
    """Append readings not yet in the clean table at `path`, and return the full table.

    Readings are deduplicated, keeping the lowest `file_id`. IDs are stored as strings to support
    both paths and numbers, and are cast back to the input's type (null if the cast fails).
    The table is partitioned by day; only partitions matching the incoming readings are read and
    compared by digest. On a schema mismatch, raises `ValueError` and leaves the table unchanged.
    """
    spark = valid_readings.sparkSession
    incoming = (
        valid_readings.groupBy(READING_COLUMNS)
        .agg(F.min("file_id").cast("string").alias("file_id"))
        .withColumn("observed_on", F.to_date("observed_at"))
    )
    reader = spark.read.schema(incoming.schema)
    if partition_paths := files.glob_paths(
        spark, f"{files.escape_glob(path)}/observed_on=*"
    ):
        _require_matching_schema(incoming.drop("observed_on"), partition_paths[0])
        day = F.unix_date("observed_on")
        incoming, metrics = checkpoint_with_metrics(incoming, days=F.collect_set(day))
        existing = reader.parquet(path).filter(day.isin(metrics["days"]))
        row_digest = digest(READING_COLUMNS)
        incoming = incoming.select("*", *row_digest).join(
            existing.select(row_digest), DIGEST_COLUMNS, "left_anti"
        )
    rebalanced = incoming.drop(*DIGEST_COLUMNS).hint("rebalance", "observed_on")
    files.make_append_writer(rebalanced).partitionBy("observed_on").parquet(path)
    file_id = F.col("file_id").try_cast(valid_readings.schema["file_id"].dataType)
    return reader.parquet(path).withColumn("file_id", file_id)


def _require_matching_schema(df: DataFrame, partition_path: str) -> None:
    spark = df.sparkSession
    for file in files.glob_paths(
        spark, f"{files.escape_glob(partition_path)}/*.parquet"
    )[:1]:
        if mismatches := set(spark.read.parquet(file).dtypes) ^ set(df.dtypes):
            raise ValueError(
                f"{partition_path} and the new readings differ in {sorted(mismatches)}."
            )


def get_latest_revisions(valid_revisions: DataFrame) -> DataFrame:
    """Return the latest revision per series and timestamp, by `revised_at`, then `revision_id`."""
    latest = F.max(F.struct("revised_at", "revision_id", "value", "sensor")).alias(
        "winner"
    )
    candidates = valid_revisions.dropna(subset=SERIES_KEY)
    return candidates.groupBy(POINT_KEY).agg(latest).select(*POINT_KEY, "winner.*")


def _prepare_revisions(
    valid_revisions: DataFrame,
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the latest revisions, a lookup of their keys, and the sorted affected days."""
    latest = get_latest_revisions(valid_revisions)
    days = F.collect_set(day_number("observed_at"))
    size = estimate_table_bytes(latest.select(POINT_KEY))
    latest, metrics = checkpoint_with_metrics(latest, days=days, size=size)
    return (
        latest,
        broadcast_if_small(latest.select(POINT_KEY), metrics["size"]),
        sorted(metrics["days"]),
    )


def current_values_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current values per series and timestamp, with their provenance."""
    schema = StructType.fromDDL(CURRENT_VALUES_SCHEMA)
    return KeyedTable(spark, path, schema, POINT_KEY, day_number("observed_at"))


def create_current_values(points: DataFrame, table: KeyedTable) -> None:
    """Initialize the table from the archive's points if it does not exist."""
    if table.exists():
        return
    revision_defaults = {
        "archive_value": F.col("value"),
        "revision_id": F.lit(None).cast("bigint"),
        "revised_at": F.lit(None).cast("timestamp"),
        "status": F.lit("kept"),
    }
    table.upsert(points.withColumns(revision_defaults))


def merge_revisions(revisions: DataFrame, table: KeyedTable) -> None:
    """Upsert raw revisions into the table of current values.

    Only a newer revision overwrites a row, so the merge is idempotent and order-independent.
    Only the affected days are read.
    """
    valid_revisions = parse_valid_readings(revisions).filter(is_finite(F.col("value")))
    latest, revised_keys, days = _prepare_revisions(valid_revisions)
    version = F.struct("revised_at", "revision_id")
    existing = (
        table.read(days)
        .join(revised_keys, POINT_KEY, "left_semi")
        .select(
            *POINT_KEY,
            "archive_value",
            F.when(F.col("revision_id").isNotNull(), version).alias("held"),
        )
    )
    status = (
        F.when(F.col("archive_value").isNull(), "inserted")
        .when(F.col("archive_value") == F.col("value"), "confirmed")
        .otherwise("updated")
    )
    updates = latest.join(existing, POINT_KEY, "left").filter(
        F.col("held").isNull() | (version > F.col("held"))
    )
    table.upsert(updates.withColumn("status", status))


def daily_report_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily sensor report table. `refreshed` marks days affected by revisions."""
    schema = StructType.fromDDL(DAILY_REPORT_SCHEMA)
    return KeyedTable(spark, path, schema, DAY_AND_SENSOR, report_epoch_day())


def report_readings_table(report: KeyedTable) -> KeyedTable:
    """Return the table of a report's unrevised source readings, stored by day under its path."""
    path = f"{report.path}/readings"
    schema = StructType.fromDDL(_REPORT_READINGS_SCHEMA)
    return KeyedTable(report.spark, path, schema, key=(), day=day_number("observed_at"))


def create_daily_report(clean_readings: DataFrame, table: KeyedTable) -> None:
    """Store the unrevised archive's readings and their daily report, unless the report exists."""
    if table.exists():
        return
    readings_table = report_readings_table(table)
    if not readings_table.exists():
        readings_table.upsert(clean_readings)
    report = compute_grouped_statistics(
        add_calendar_parts(readings_table.read()), DAY_AND_SENSOR
    )
    table.upsert(report.withColumn("refreshed", F.lit(False)))


def refresh_daily_report(revisions: DataFrame, table: KeyedTable) -> None:
    """Recompute the days affected by raw revisions, without reading or writing other days.

    The latest revision replaces all readings for its series and timestamp. Pass every revision
    for an affected day, not only the new ones, since it is rebuilt from the unrevised readings.
    """
    latest, revised_keys, days = _prepare_revisions(parse_valid_readings(revisions))
    unrevised = (
        report_readings_table(table)
        .read(days)
        .join(revised_keys, POINT_KEY, "left_anti")
    )
    revised = add_calendar_parts(unrevised.union(latest.select(unrevised.columns)))
    report = compute_grouped_statistics(revised, DAY_AND_SENSOR)
    table.replace(report.withColumn("refreshed", F.lit(True)), CALENDAR_DAY_COLUMNS)
