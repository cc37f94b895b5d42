"""Clock fault detection: outlier dates in the archive, and fault episodes on the topic.

An *era* is a run of readings without a gap of more than a year. A clock that is reset or set
years ahead puts a few readings into a separate era.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    day_number,
    period_number,
    seconds_between,
)
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.spans import merge_spans
from gaugeworks.schema import SERIES_KEY
from gaugeworks.sources.scratch import checkpoint

YEAR = 365 * DAY
MINOR_ERA_PERCENT = 5
MIN_ERA_DAYS = 7


def summarize_reporting_days(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `first` and `last` timestamp and the row count `n` per key and `day_number`."""
    return rows.groupBy(*keys, day_number("observed_at").alias("day_number")).agg(
        F.min("observed_at").alias("first"),
        F.max("observed_at").alias("last"),
        F.count("*").alias("n"),
    )


def add_era_flags(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the era flags `is_minor` and `is_sustained` to the output of `summarize_reporting_days`.

    A minor era holds under 5% of its key's rows. A sustained one is the largest, or is not minor
    and has rows on seven days or more. The windows hold one row per day.
    """
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("day_number")
    era_window = Window.partitionBy(*keys, "era")
    n_in_era = F.col("n_in_era")
    has_enough_data = ~F.col("is_minor") & (F.col("days_in_era") >= MIN_ERA_DAYS)
    return (
        days.withColumn(
            "opens_era",
            seconds_between(F.lag("last").over(ordered_window), "first") > YEAR,
        )
        .withColumn("era", F.count_if("opens_era").over(ordered_window))
        .withColumns(
            {
                "n_in_era": F.sum("n").over(era_window),
                "days_in_era": F.count("*").over(era_window),
            }
        )
        .withColumn(
            "is_minor", 100 * n_in_era < MINOR_ERA_PERCENT * F.sum("n").over(key_window)
        )
        .withColumn(
            "is_sustained",
            (n_in_era == F.max(n_in_era).over(key_window)) | has_enough_data,
        )
    )


def collect_times_by_day(readings: DataFrame) -> DataFrame:
    """Summarize each series like `summarize_reporting_days`, adding the sorted distinct `times`.

    A day has at most one timestamp per second, so the row size is bounded.
    """
    keys = [*SERIES_KEY, "day_number"]
    times = F.col("times")
    return (
        readings.select(
            *SERIES_KEY, "observed_at", day_number("observed_at").alias("day_number")
        )
        .repartition(*keys)
        .groupBy(keys)
        .agg(
            F.sort_array(F.collect_set("observed_at")).alias("times"),
            F.count("*").alias("n"),
        )
        .withColumns({"first": times[0], "last": F.element_at(times, -1)})
    )


def drop_outlier_dates(readings: DataFrame) -> DataFrame:
    """Keep the readings that lie in a sustained era of the whole network, and then of their series.

    An outage of any length between two sustained eras drops no rows. `readings` is read twice.
    """
    return exclude_days(
        readings,
        find_outlier_days(checkpoint(summarize_reporting_days(readings, SERIES_KEY))),
    )


def find_outlier_days(days: DataFrame) -> DataFrame:
    """Return each series' reporting days outside sustained eras. `days` is read several times."""
    network_days = days.groupBy("day_number").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n").alias("n"),
    )
    network_flags = add_era_flags(network_days, []).select(
        "day_number", F.col("is_sustained").alias("served")
    )
    days = join_lookup(days, network_flags, ["day_number"])
    keys = [*SERIES_KEY, "day_number"]
    series_outliers = add_era_flags(days.filter("served"), SERIES_KEY).filter(
        ~F.col("is_sustained")
    )
    return (
        days.filter(~F.col("served")).select(keys).union(series_outliers.select(keys))
    )


def exclude_days(
    rows: DataFrame, days: DataFrame, time_column: str = "observed_at"
) -> DataFrame:
    """Drop the rows whose `time_column` falls on a day listed in `days` for their series."""
    with_day_number = rows.withColumn("day_number", day_number(time_column))
    return join_lookup(
        with_day_number, days, [*SERIES_KEY, "day_number"], "left_anti"
    ).drop("day_number")


def clock_fault_episodes(
    live: DataFrame, max_minutes_ahead: int = 10, max_gap_hours: int = 48
) -> DataFrame:
    """Find the episodes in which a station's messages were dated `ahead` of arrival or `reset`.

    A message is reset if it is dated over a year before it arrived. An episode ends after more
    than `max_gap_hours` without the same fault. Offsets are event time minus arrival time.
    """
    offset = seconds_between("received_at", "observed_at")
    fault = F.when(offset > max_minutes_ahead * MINUTE, "ahead").when(
        offset < -YEAR, "reset"
    )
    keys = ["station_code", "fault"]
    span_columns = ["first_received_at", "last_received_at"]
    partial_episodes = (
        live.withColumn("fault", fault)
        .dropna(subset=keys)
        .groupBy(*keys, period_number("received_at", max_gap_hours * HOUR))
        .agg(
            F.min("received_at").alias(span_columns[0]),
            F.max("received_at").alias(span_columns[1]),
            F.count("*").alias("n"),
            F.min(offset).alias("least"),
            F.max(offset).alias("most"),
        )
    )
    aggregates = [
        F.sum("n").alias("n"),
        F.min("least").alias("min_offset_seconds"),
        F.max("most").alias("max_offset_seconds"),
    ]
    return merge_spans(
        partial_episodes, keys, *span_columns, max_gap_hours * HOUR, aggregates
    )
