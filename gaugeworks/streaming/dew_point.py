"""Compute dew points from temperature and humidity readings that arrive as separate messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.clock import day_number
from gaugeworks.functions.meteo import dew_point
from gaugeworks.operators.messages import clean_messages
from gaugeworks.operators.quantities import (
    SENSOR_TYPE_KEY,
    when_quantity,
    with_base_values,
)
from gaugeworks.sources.keyed_table import KeyedTable
from gaugeworks.streaming.ledger import LedgerBatch, start_with_ledger
from gaugeworks.streaming.sinks import TRIGGER_INTERVAL, LiveTable, table_path

_KEY = ["station_code", "observed_at"]
_INPUT_QUANTITIES = ["temperature", "humidity"]


def start_dew_point(
    messages: DataFrame,
    specs: DataFrame,
    folder: str,
    trigger: str | None = TRIGGER_INTERVAL,
) -> LiveTable:
    """Maintain the dew point for each station and timestamp with both temperature and humidity.

    Inputs are paired through the ledger instead of a stream-stream join, so the topic is read once,
    duplicates cannot fan out, and the two readings may arrive arbitrarily far apart.
    """
    quantity = F.col("quantity")
    is_input = (quantity == "temperature") | (quantity == "humidity") & (
        F.col("base_value") > 0
    )
    readings = (
        with_base_values(
            clean_messages(messages, ["station_code", *SENSOR_TYPE_KEY]), specs
        )
        .filter(F.col("station_code").isNotNull() & F.col("is_plausible") & is_input)
        .select(*_KEY, "quantity", "base_value")
    )
    schema = _compute_dew_points(readings).schema
    day = day_number("observed_at")
    table = KeyedTable(messages.sparkSession, table_path(folder), schema, _KEY, day)

    def process_batch(batch: LedgerBatch) -> None:
        affected = batch.readings_so_far().join(batch.new_readings(), _KEY, "left_semi")
        table.upsert(_compute_dew_points(affected))

    return LiveTable(
        start_with_ledger(readings, process_batch, folder, trigger), table.read
    )


def _compute_dew_points(readings: DataFrame) -> DataFrame:
    return (
        readings.groupBy(_KEY)
        .agg(
            *(
                F.max(when_quantity(name, "base_value")).alias(name)
                for name in _INPUT_QUANTITIES
            )
        )
        .dropna(subset=_INPUT_QUANTITIES)
        .withColumn("dew_point", dew_point(*map(F.col, _INPUT_QUANTITIES)))
    )
