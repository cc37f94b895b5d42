"""Sessionisation: activity spans whose consecutive timestamps are at most a given gap apart.

Two timestamps in the same gap-sized time bucket always belong to the same span. Callers therefore
pre-aggregate to one span per key and bucket, which leaves only a few spans per day even for hot
keys. Merging is order-independent, so stored spans can be merged incrementally with new ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    gap_seconds: int,
    aggregations: Sequence[Column] = (),
) -> DataFrame:
    """Merge each key's spans that overlap or are within `gap_seconds`, applying `aggregations`."""
    duration_seconds = (F.unix_micros(end_column) - F.unix_micros(start_column)).cast(
        "decimal(18, 0)"
    ) / 1_000_000
    session = F.session_window(
        start_column, F.make_interval(secs=duration_seconds + gap_seconds)
    )
    merged = spans.groupBy(*keys, session).agg(
        F.min(start_column).alias(start_column),
        F.max(end_column).alias(end_column),
        *aggregations,
    )
    return merged.drop("session_window")
