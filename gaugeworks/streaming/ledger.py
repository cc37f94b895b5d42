"""Stream deduplication backed by a ledger table instead of the streaming state store.

Watermarked state has to drop late data. The ledger stores every distinct reading, partitioned by
day and sorted by hour, so readings may arrive arbitrarily late and out of order, while each
micro-batch reads only the hours that its own readings fall in.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.clock import HOUR, day_number, period_number
from gaugeworks.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    estimate_table_bytes,
)
from gaugeworks.sources.keyed_table import KeyedTable
from gaugeworks.sources.scratch import cached
from gaugeworks.streaming.sinks import checkpoint_path, start_update_sink


@dataclass(frozen=True)
class LedgerBatch:
    """A micro-batch recorded in the ledger. Replaying the batch yields the same data."""

    ledger: KeyedTable
    batch_id: int
    hours: list[int]

    @property
    def label(self) -> str:
        """Idempotency key for this batch's writes, used to detect replays."""
        return f"batch{self.batch_id}"

    def days(self, margin_hours: int = 0) -> list[int]:
        """Return the sorted days covered by the batch's hours, plus or minus `margin_hours`."""
        return sorted({hour // 24 for hour in self._hours(margin_hours)})

    def new_readings(self) -> DataFrame:
        """Return the distinct readings first seen in this batch."""
        return (
            self._entries(0)
            .filter(F.col("batch") == self.batch_id)
            .drop("hour", "batch")
        )

    def readings_so_far(self, margin_hours: int = 0) -> DataFrame:
        """Return all distinct readings, new or existing, within `margin_hours` of the batch's hours."""
        return self._entries(margin_hours).drop("hour", "batch")

    def _hours(self, margin: int) -> Iterable[int]:
        return {
            hour + offset
            for hour in self.hours
            for offset in range(-margin, margin + 1)
        }

    def _entries(self, margin: int) -> DataFrame:
        hours_sql = ", ".join(map(str, self._hours(margin)))
        return self.ledger.read(self.days(margin)).filter(f"hour IN ({hours_sql})")


def start_with_ledger(
    readings: DataFrame,
    on_batch: Callable[[LedgerBatch], None],
    folder: str,
    trigger: str | None,
) -> StreamingQuery:
    """Deduplicate readings on all columns into the ledger, passing non-empty batches to `on_batch`.

    Duplicates are first removed map-side, so a heavily repeated message does not create a hot key.
    """
    entries = readings.select(period_number("observed_at", HOUR).alias("hour"), "*")
    schema = entries.withColumn("batch", F.lit(0).cast("bigint")).schema
    spark = readings.sparkSession
    day = day_number("observed_at")
    ledger = KeyedTable(spark, f"{folder}/ledger", schema, key=(), day=day)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as deduped:
            hours, size = deduped.agg(
                F.collect_set("hour"), estimate_table_bytes(deduped)
            ).first()
            if not hours:
                return
            batch = LedgerBatch(ledger, batch_id, hours)
            if not ledger.has_label(batch.label):
                join_keys = readings.columns
                incoming = broadcast_if_small(deduped, size)
                duplicates = join_null_safe(
                    batch.readings_so_far(), incoming, join_keys, "left_semi"
                )
                new_rows = join_null_safe(
                    deduped,
                    broadcast_if_small(duplicates, size),
                    join_keys,
                    "left_anti",
                )
                new_entries = new_rows.withColumn(
                    "batch", F.lit(batch_id).cast("bigint")
                )
                ledger.upsert(new_entries, label=batch.label)
        on_batch(batch)

    return start_update_sink(entries, process_batch, checkpoint_path(folder), trigger)
