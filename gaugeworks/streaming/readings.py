"""Streaming jobs for clean readings, dead letters, latest values, outliers and daily statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.clock import MINUTE, seconds_between
from gaugeworks.operators.cleaning import (
    add_calendar_parts,
    cast_coordinates,
    digest_other_columns,
)
from gaugeworks.operators.messages import get_dead_letters, clean_messages
from gaugeworks.operators.outliers import attach_bands, flag_outliers
from gaugeworks.operators.reports import (
    DAY_AND_SENSOR,
    compute_grouped_statistics,
    compute_pooled_statistics,
    report_epoch_day,
)
from gaugeworks.schema import MEASUREMENT_COLUMNS, MESSAGE_ID_COLUMNS, SERIES_KEY
from gaugeworks.sources.keyed_table import SUMMARY_DAYS, KeyedTable
from gaugeworks.streaming.ledger import LedgerBatch, start_with_ledger
from gaugeworks.streaming.sinks import (
    TRIGGER_INTERVAL,
    LiveTable,
    append_to_table,
    table_path,
    upsert_into_table,
)


def start_clean_readings(
    messages: DataFrame, folder: str, trigger: str | None = TRIGGER_INTERVAL
) -> LiveTable:
    """Append every valid message, including late arrivals, to a table of typed readings."""
    return append_to_table(
        clean_messages(messages).drop("received_at"), folder, trigger
    )


def start_dead_letters(
    messages: DataFrame, folder: str, trigger: str | None = TRIGGER_INTERVAL
) -> LiveTable:
    """Append invalid messages and rejection reasons to a dead-letter table for repair and replay."""
    return append_to_table(get_dead_letters(messages), folder, trigger)


def start_outlier_alerts(
    messages: DataFrame,
    bands: DataFrame,
    folder: str,
    trigger: str | None = TRIGGER_INTERVAL,
) -> LiveTable:
    """Append an alert for every reading outside the fixed percentile band of its sensor."""
    readings = clean_messages(messages, ["station_code", "sensor"])
    alerts = (
        flag_outliers(attach_bands(readings, bands))
        .filter(F.col("is_outlier") == 1)
        .select(
            *MESSAGE_ID_COLUMNS,
            "station_code",
            "sensor",
            "observed_at",
            "value",
            "p01",
            "p99"
        )
        .withColumn(
            "side", F.when(F.col("value") < F.col("p01"), "low").otherwise("high")
        )
    )
    return append_to_table(alerts, folder, trigger)


def start_latest_readings(
    messages: DataFrame,
    folder: str,
    trigger: str | None = TRIGGER_INTERVAL,
    max_minutes_ahead: int = 10,
) -> LiveTable:
    """Maintain the latest reading for each series, breaking ties by latest arrival.

    Readings timestamped more than `max_minutes_ahead` after their arrival are ignored, so clock
    skew cannot block later updates. State is one row per series.
    """
    label_columns = ["sensor", "unit", "department"]
    latest_struct = F.max(
        F.struct(
            "observed_at", "received_at", *MESSAGE_ID_COLUMNS, "value", *label_columns
        )
    )
    latest = (
        clean_messages(messages, [*SERIES_KEY, *label_columns])
        .dropna(subset=SERIES_KEY)
        .filter(
            seconds_between("received_at", "observed_at") <= max_minutes_ahead * MINUTE
        )
        .groupBy(SERIES_KEY)
        .agg(latest_struct.alias("newest"))
        .select(*SERIES_KEY, "newest.*")
        .select(*SERIES_KEY, "observed_at", "value", *label_columns, "received_at")
    )
    table = KeyedTable(
        messages.sparkSession, table_path(folder), latest.schema, SERIES_KEY
    )
    return upsert_into_table(latest, table, folder, trigger)


def start_daily_sensor_stats(
    messages: DataFrame, folder: str, trigger: str | None = TRIGGER_INTERVAL
) -> LiveTable:
    """Maintain daily sensor statistics, deduplicating redelivered readings as the batch job does.

    Late readings are always included. Columns that the report does not need are stored only as a
    hash for deduplication.
    """
    parsed = cast_coordinates(clean_messages(messages)).drop(
        *MESSAGE_ID_COLUMNS, "received_at"
    )
    readings = digest_other_columns(parsed, [*MEASUREMENT_COLUMNS, "sensor"])

    def compute_daily_stats(df: DataFrame) -> DataFrame:
        return compute_grouped_statistics(add_calendar_parts(df), DAY_AND_SENSOR)

    spark = messages.sparkSession
    path = table_path(folder)
    schema = compute_daily_stats(readings).schema
    table = KeyedTable(
        spark,
        path,
        schema,
        DAY_AND_SENSOR,
        report_epoch_day(),
        days_per_partition=SUMMARY_DAYS,
    )

    def process_batch(batch: LedgerBatch) -> None:
        if not table.has_label(batch.label):
            stored_stats = table.read(batch.days()).filter(
                report_epoch_day().isin(batch.days())
            )
            partial_stats = stored_stats.unionByName(
                compute_daily_stats(batch.new_readings())
            )
            table.upsert(
                compute_pooled_statistics(partial_stats, DAY_AND_SENSOR),
                label=batch.label,
            )

    return LiveTable(
        start_with_ledger(readings, process_batch, folder, trigger), table.read
    )
