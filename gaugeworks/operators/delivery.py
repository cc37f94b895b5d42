"""Delivery audits of the topic: late, duplicate and missing messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.clock import DAY, HOUR, MINUTE, period_number, seconds_between
from gaugeworks.functions.labels import strip_leading_zeros
from gaugeworks.functions.numeric import percent
from gaugeworks.operators.cleaning import filter_sensor
from gaugeworks.schema import POINT_KEY, SERIES_KEY
from gaugeworks.sources.scratch import checkpoint


def batch_stream_reconciliation(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Count the distinct readings found in both sources or in only one, per station and day.

    Codes are compared without leading zeros, since messages may carry them as numbers. The sources
    are unioned and aggregated, which combines duplicates before the shuffle and avoids a join.
    """

    def prepare_source(readings: DataFrame, is_live: bool) -> DataFrame:
        codes = (strip_leading_zeros(F.col(name)).alias(name) for name in SERIES_KEY)
        return readings.dropna(subset=SERIES_KEY).select(
            *codes, "observed_at", "value", F.lit(is_live).alias("is_live")
        )

    is_archived = F.col("archived")
    is_delivered = F.col("deliveries") > 0
    return (
        prepare_source(archive, False)
        .union(prepare_source(live, True))
        .groupBy(*POINT_KEY, "value")
        .agg(
            F.max(~F.col("is_live")).alias("archived"),
            F.count_if("is_live").alias("deliveries"),
        )
        .groupBy("station_code", F.to_date("observed_at").alias("day"))
        .agg(
            F.count_if(is_archived & is_delivered).alias("n_both"),
            F.count_if(~is_delivered).alias("n_archive_only"),
            F.count_if(~is_archived).alias("n_topic_only"),
            (F.sum("deliveries") - F.count_if(is_delivered)).alias("n_topic_repeats"),
        )
    )


def message_delay_percentiles(live: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Summarize the delay between observation and arrival on the topic, per operator and arrival day.

    Counts and the maximum are exact. Percentile ranks are off by at most n / accuracy.
    """
    delay = seconds_between("observed_at", "received_at")
    fractions = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    percentiles = F.percentile_approx(delay, list(fractions.values()), accuracy)
    return live.groupBy("entity", F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("n"),
        F.count_if(delay > 10 * MINUTE).alias("n_over_10min"),
        F.max(delay).alias("max_seconds"),
        *(percentiles[index].alias(name) for index, name in enumerate(fractions)),
    )


def watermark_loss_audit(
    live: DataFrame,
    delays_minutes: Sequence[int] = (10, 60, 360, 1440),
    trigger_seconds: int = 10,
) -> DataFrame:
    """Count the rain readings that the hourly stream would drop, per watermark delay and department.

    Messages are grouped by arrival time into micro-batches (`slot`). A reading is dropped if its
    hour ends at or before the maximum event time of all earlier micro-batches, minus the delay.
    """
    arrivals = checkpoint(
        filter_sensor(live)
        .groupBy(
            period_number("received_at", trigger_seconds).alias("slot"),
            ((period_number("observed_at", HOUR) + 1) * HOUR).alias("hour_end"),
            "department",
        )
        .agg(
            F.count("*").alias("n"),
            F.max(F.unix_seconds("observed_at")).alias("newest"),
        )
    )
    is_dropped = F.col("hour_end") <= F.col("mark") - F.col("delay_minutes") * MINUTE
    return (
        arrivals.join(_compute_watermarks(arrivals, DAY // trigger_seconds), "slot")
        .withColumn("delay_minutes", F.explode(F.lit(list(delays_minutes))))
        .groupBy("delay_minutes", "department")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(is_dropped, F.col("n")).otherwise(0)).alias("n_lost"),
        )
        .withColumn("pct_lost", percent(F.col("n_lost"), F.col("n")))
    )


def _compute_watermarks(arrivals: DataFrame, batches_per_day: int) -> DataFrame:
    """Compute each micro-batch's `mark`: the maximum event time of all earlier micro-batches.

    The running maximum is computed within each day in parallel. Only one row per day goes through
    the unpartitioned window that carries it across days.
    """
    batches = (
        arrivals.groupBy("slot")
        .agg(F.max("newest").alias("newest"))
        .withColumn("day", F.floor(F.col("slot") / batches_per_day))
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_days_max = (
        batches.groupBy("day")
        .agg(F.max("newest").alias("newest"))
        .select(
            "day",
            F.max("newest").over(preceding_window.orderBy("day")).alias("carried"),
        )
    )
    same_day_max = F.max("newest").over(
        preceding_window.partitionBy("day").orderBy("slot")
    )
    return batches.join(prior_days_max, "day").select(
        "slot", F.greatest(same_day_max, "carried").alias("mark")
    )
