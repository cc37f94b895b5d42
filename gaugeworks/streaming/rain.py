"""Streaming heavy-rain alerts and rain events per gauge. Late readings are never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.functions.clock import HOUR, day_number, period_number
from gaugeworks.functions.numeric import is_finite, round6
from gaugeworks.operators.messages import decode_rain_readings
from gaugeworks.operators.spans import merge_spans
from gaugeworks.schema import POINT_KEY, SERIES_KEY
from gaugeworks.sources.keyed_table import KeyedTable
from gaugeworks.sources.scratch import cached
from gaugeworks.streaming.ledger import LedgerBatch, start_with_ledger
from gaugeworks.streaming.sinks import TRIGGER_INTERVAL, LiveTable, table_path

EVENT_SCHEMA = (
    "station_code string, sensor_code string, event_start timestamp, event_end timestamp, "
    "total_mm double, max_mm double, n bigint, "
    "last_run int, n_replaced bigint, previous_start timestamp"
)
_SPAN_COLUMNS = ["event_start", "event_end"]
_HISTORY_COLUMNS = ["last_run", "n_replaced", "previous_start"]


def get_positive_rain_readings(messages: DataFrame) -> DataFrame:
    """Return the gauge, timestamp and value of each message with positive, finite rainfall."""
    rain = decode_rain_readings(messages, SERIES_KEY).dropna(subset=SERIES_KEY)
    return rain.filter((F.col("value") > 0) & is_finite(F.col("value"))).select(
        *POINT_KEY, "value"
    )


def start_heavy_rain_alerts(
    messages: DataFrame,
    folder: str,
    trigger: str | None = TRIGGER_INTERVAL,
    threshold_mm: float = 20.0,
    width_hours: int = 3,
    slide: str = "1 hour",
) -> LiveTable:
    """Maintain an alert for each gauge and sliding window whose rainfall reaches the threshold.

    An alert is raised as soon as the total reaches `threshold_mm` and updated as readings arrive.
    """
    key = [*SERIES_KEY, "window_start"]

    def sum_by_window(readings: DataFrame) -> DataFrame:
        return (
            readings.groupBy(
                *SERIES_KEY, F.window("observed_at", f"{width_hours} hours", slide)
            )
            .agg(round6(F.sum("value")).alias("total_mm"), F.count("*").alias("n"))
            .select(*SERIES_KEY, "window.*", "total_mm", "n")
            .withColumnsRenamed({"start": "window_start", "end": "window_end"})
        )

    rain = get_positive_rain_readings(messages)
    day = day_number("window_start")
    table = KeyedTable(
        messages.sparkSession, table_path(folder), sum_by_window(rain).schema, key, day
    )

    def process_batch(batch: LedgerBatch) -> None:
        window_totals = sum_by_window(batch.readings_so_far(margin_hours=width_hours))
        alerts = window_totals.filter(F.col("total_mm") >= threshold_mm)
        table.upsert(alerts.join(sum_by_window(batch.new_readings()), key, "left_semi"))

    return LiveTable(
        start_with_ledger(rain, process_batch, folder, trigger), table.read
    )


def start_rain_events(
    messages: DataFrame,
    folder: str,
    trigger: str | None = TRIGGER_INTERVAL,
    dry_hours: int = 6,
    run: int | None = None,
) -> LiveTable:
    """Sessionize rainfall into one row per gauge and event, split on gaps longer than `dry_hours`.

    A streaming session window would not emit an event until the watermark had passed it. Events
    are tracked in the table instead, so open events are visible immediately and a late reading can
    move an event's start or merge two events.

    If a `run` number is given, the result also includes the last run that updated each event
    (`last_run`), how many events from earlier runs it replaced (`n_replaced`), and the earliest
    start of those events (`previous_start`).
    """
    schema = StructType.fromDDL(EVENT_SCHEMA)
    key = [*SERIES_KEY, "event_start"]
    day_bounds = map(day_number, _SPAN_COLUMNS)
    table = KeyedTable(
        messages.sparkSession, table_path(folder), schema, key, *day_bounds
    )

    def process_batch(batch: LedgerBatch) -> None:
        if not table.has_label(batch.label):
            _upsert_rain_events(batch, table, dry_hours, run or 1)

    query = start_with_ledger(
        get_positive_rain_readings(messages), process_batch, folder, trigger
    )
    return LiveTable(
        query, table.read if run else lambda: table.read().drop(*_HISTORY_COLUMNS)
    )


def _upsert_rain_events(
    batch: LedgerBatch, table: KeyedTable, dry_hours: int, run: int
) -> None:
    """Merge new readings with nearby stored events and upsert the events that changed."""
    partial_events = (
        batch.new_readings()
        .groupBy(
            *SERIES_KEY, period_number("observed_at", dry_hours * HOUR).alias("period")
        )
        .agg(
            F.min("observed_at").alias("event_start"),
            F.max("observed_at").alias("event_end"),
            F.sum("value").alias("total_mm"),
            F.max("value").alias("max_mm"),
            F.count("*").alias("n"),
        )
    )
    is_stored = F.col("last_run").isNotNull()

    def get_history_value(prior_run_value: Column, history_column: str) -> Column:
        return F.when(F.col("last_run") != run, prior_run_value).otherwise(
            F.col(history_column)
        )

    aggregations = [
        F.sum("total_mm").alias("total_mm"),
        F.max("max_mm").alias("max_mm"),
        F.sum("n").alias("n"),
        F.lit(run).alias("last_run"),
        F.zeroifnull(F.sum(get_history_value(F.lit(1), "n_replaced"))).alias(
            "n_replaced"
        ),
        F.min(get_history_value(F.col("event_start"), "previous_start")).alias(
            "previous_start"
        ),
        F.collect_list(F.when(is_stored, F.struct(*_SPAN_COLUMNS))).alias("absorbed"),
        F.bool_or(~is_stored).alias("has_grown"),
    ]
    spans = table.read(batch.days(dry_hours)).unionByName(
        partial_events, allowMissingColumns=True
    )
    events = merge_spans(
        spans, SERIES_KEY, *_SPAN_COLUMNS, dry_hours * HOUR, aggregations
    )
    with cached(events.filter("has_grown")) as updates:
        table.upsert(
            updates, updates.select(*SERIES_KEY, F.inline("absorbed")), batch.label
        )
