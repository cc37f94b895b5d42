"""Detect when stations stop and resume sending messages.

Only arrival times are used, and "now" is the latest arrival from any station. A replay therefore
finds the same silences as the live stream, and a topic outage raises no false alarms.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.functions.clock import (
    DAY,
    HOUR,
    day_number,
    period_number,
    seconds_between,
)
from gaugeworks.operators.messages import clean_messages
from gaugeworks.operators.spans import merge_spans
from gaugeworks.sources.keyed_table import KeyedTable
from gaugeworks.sources.scratch import cached
from gaugeworks.streaming.sinks import (
    TRIGGER_INTERVAL,
    LiveTable,
    checkpoint_path,
    start_update_sink,
    table_path,
)

# One row per station contact period, recording whether a silence followed and when it ended.
CONTACT_SCHEMA = (
    "station_code string, first_heard_at timestamp, last_heard_at timestamp, "
    "resumed_at timestamp, fell_silent boolean"
)
_SPAN_COLUMNS = ["first_heard_at", "last_heard_at"]

# Periods are partitioned by the day of `resumed_at`; open periods use this far-future day.
_OPEN_PERIOD_SENTINEL = 10**9


def start_station_silences(
    messages: DataFrame,
    folder: str,
    trigger: str | None = TRIGGER_INTERVAL,
    silent_hours: int = 3,
) -> LiveTable:
    """Maintain one row per silence longer than `silent_hours`; `resumed_at` is null while ongoing.

    A silence is reported as soon as other stations' messages show that the threshold has passed.
    """
    schema = StructType.fromDDL(CONTACT_SCHEMA)
    key = ["station_code", "first_heard_at"]
    day = F.coalesce(day_number("resumed_at"), F.lit(_OPEN_PERIOD_SENTINEL))
    table = KeyedTable(messages.sparkSession, table_path(folder), schema, key, day)

    def read_silences() -> DataFrame:
        ended_periods = table.read().filter("fell_silent")
        return ended_periods.select("station_code", "last_heard_at", "resumed_at")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_contact_periods(batch_df, table, silent_hours * HOUR)

    arrivals = clean_messages(messages, ["station_code"]).select(
        "station_code", "received_at"
    )
    query = start_update_sink(
        arrivals.dropna(), process_batch, checkpoint_path(folder), trigger
    )
    return LiveTable(query, read_silences)


def upsert_contact_periods(
    arrivals: DataFrame, table: KeyedTable, gap_seconds: int
) -> None:
    """Merge arrivals into the stored contact periods. Idempotent and order-independent.

    Periods that closed before these arrivals are not read, and only stations that have new
    arrivals or have just timed out are rewritten.
    """
    new_spans = (
        arrivals.groupBy("station_code", period_number("received_at", gap_seconds))
        .agg(
            F.min("received_at").alias(_SPAN_COLUMNS[0]),
            F.max("received_at").alias(_SPAN_COLUMNS[1]),
        )
        .select("station_code", *_SPAN_COLUMNS)
    )
    with cached(new_spans):
        start_micros, end_micros = map(F.unix_micros, _SPAN_COLUMNS)
        batch_start, batch_end = new_spans.agg(
            F.min(start_micros), F.max(end_micros)
        ).first()
        if batch_start is None:
            return
        resumed_at = F.col("resumed_at")
        recent = table.read(
            range(batch_start // (DAY * 1_000_000), _OPEN_PERIOD_SENTINEL + 1)
        )
        candidates = recent.filter(
            resumed_at.isNull() | (resumed_at > _timestamp_literal(batch_start))
        )
        stored_end = candidates.agg(F.max(end_micros)).first()[0]
        now = _timestamp_literal(
            batch_end if stored_end is None else max(batch_end, stored_end)
        )
        is_silent = seconds_between("last_heard_at", now) > gap_seconds
        timed_out = candidates.filter(is_silent & ~F.col("fell_silent"))
        changed_stations = new_spans.select("station_code").union(
            timed_out.select("station_code")
        )
        affected = candidates.join(changed_stations, "station_code", "left_semi")

        spans = affected.select(new_spans.columns).union(new_spans)
        station_window = Window.partitionBy("station_code").orderBy("first_heard_at")
        contacts = merge_spans(
            spans, ["station_code"], *_SPAN_COLUMNS, gap_seconds
        ).withColumns(
            {
                "resumed_at": F.lead("first_heard_at").over(station_window),
                "fell_silent": is_silent,
            }
        )
        table.upsert(contacts, superseded=affected)


def _timestamp_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))
