"""Test that approximate jobs stay within their stated error bounds of exact counts and ranks."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from gaugeworks.operators import delivery, trailing
from gaugeworks.plans import catalog, messaging, quality, stations
from tests.builders import records
from tests.comparison import run_sql


def query_grouped_values(sql: str, data_dir: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in run_sql(catalog.with_shared_ctes(sql), data_dir).to_pylist():
        key, day, value = row.values()
        groups[key, day].append(value)
    return dict(groups)


def get_trailing_window_values(groups, key, day, days):
    return [
        value
        for lag in range(days)
        for value in groups.get((key, day - timedelta(lag)), [])
    ]


def assert_near_rank(value, sorted_values, percentile, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = math.ceil(relative_error * len(sorted_values))
    assert min_rank <= max_rank
    assert (
        min_rank - tolerance
        <= math.ceil(percentile * len(sorted_values) / 100)
        <= max_rank + tolerance
    )


def test_trailing_percentile_bands_are_within_error_bounds(spark, data_dir):
    groups = query_grouped_values(
        "SELECT sensor, observed_at::DATE, value FROM clean", data_dir
    )
    bands = records(quality.trailing_percentile_bands(spark, data_dir))
    assert len(bands) == len(groups)
    for band in bands:
        values = sorted(
            get_trailing_window_values(groups, band["sensor"], band["day"], 7)
        )
        assert band["n"] == len(values)
        for percentile in (1, 50, 99):
            assert_near_rank(band[f"p{percentile:02d}"], values, percentile, 0.002)


def test_active_station_estimates_are_within_error_bounds(spark, data_dir):
    groups = query_grouped_values(
        "SELECT department, observed_at::DATE, station_code FROM valid "
        "WHERE station_code IS NOT NULL",
        data_dir,
    )
    estimates = records(stations.active_station_estimates(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        assert row["n_rows"] == len(groups[row["department"], row["day"]])
        for days in (1, 7, 30):
            exact_count = len(
                set(
                    get_trailing_window_values(
                        groups, row["department"], row["day"], days
                    )
                )
            )
            assert row[f"stations_{days}d"] >= 1
            assert abs(row[f"stations_{days}d"] - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_message_delay_percentiles_are_within_error_bounds(spark, data_dir):
    groups = query_grouped_values(
        "SELECT entity, received_at::DATE, (epoch_us(received_at) - epoch_us(observed_at)) / 1e6 "
        "FROM live",
        data_dir,
    )
    summaries = records(messaging.message_delay_percentiles(spark, data_dir))
    assert len(summaries) == len(groups)
    for row in summaries:
        delays = sorted(groups[row["entity"], row["day"]])
        expected = len(delays), sum(delay > 600 for delay in delays), delays[-1]
        assert (row["n"], row["n_over_10min"], row["max_seconds"]) == expected
        for percentile in (50, 95, 99):
            assert_near_rank(row[f"p{percentile}_seconds"], delays, percentile, 0.001)


def test_sketches_stay_within_error_bounds_after_compression(spark):
    n = 300_000
    observed_at = F.timestamp_seconds(F.col("id") % 3 * 86_400)
    readings_df = spark.range(n).select(
        *(
            F.lit("x").alias(col_name)
            for col_name in ("sensor", "department", "entity")
        ),
        F.col("id").cast("string").alias("station_code"),
        F.col("id").cast("double").alias("value"),
        observed_at.alias("observed_at"),
    )
    band = records(
        trailing.compute_trailing_percentile_bands(readings_df).orderBy("day")
    )[-1]
    for percentile in (1, 50, 99):
        assert_near_rank(band[f"p{percentile:02d}"], range(n), percentile, 0.002)

    estimates = records(trailing.estimate_active_stations(readings_df).orderBy("day"))[
        -1
    ]
    assert abs(estimates["stations_1d"] / (n / 3) - 1) <= 0.05
    assert abs(estimates["stations_7d"] / n - 1) <= 0.05

    delayed_df = readings_df.withColumns(
        {
            "received_at": F.timestamp_seconds(F.lit(n)),
            "observed_at": F.timestamp_seconds(n - F.col("value")),
        }
    )
    (delay_stats,) = records(delivery.message_delay_percentiles(delayed_df))
    for percentile in (50, 95, 99):
        assert_near_rank(
            delay_stats[f"p{percentile}_seconds"], range(n), percentile, 0.001
        )
