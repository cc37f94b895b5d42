"""Test time series operators, with a focus on chunk boundaries."""

import random
import statistics
from datetime import datetime, timedelta

import pytest

from gaugeworks.operators import quantities, rainfall
from gaugeworks.operators.cleaning import parse_valid_readings
from gaugeworks.operators.clipping import sigma_clipped_bands
from gaugeworks.operators.outliers import detect_time_of_day_outliers
from gaugeworks.operators.points import (
    CHUNK_SECONDS,
    HOURLY_CHUNK_SECONDS,
    with_hourly_lags,
)
from gaugeworks.operators.series import (
    resample_hourly,
    compute_monthly_completeness,
    detect_reporting_gaps,
    stuck_sensor_runs,
)
from gaugeworks.schema import SERIES_KEY
from tests.builders import (
    POINT_SCHEMA,
    at,
    raw_row,
    make_raw_df,
    rows,
    make_series_df,
    make_specs_df,
    make_df,
)

CHUNK_HOURS = CHUNK_SECONDS // 3600


def edge(hours: float = 0, seconds: int = 0) -> datetime:
    """Return a timestamp offset from a boundary shared by both chunk sizes."""
    boundary = datetime(1970, 1, 1) + timedelta(seconds=160 * HOURLY_CHUNK_SECONDS)
    return boundary + timedelta(hours=hours, seconds=seconds)


def create_temperature_readings(spark, points):
    raw = [
        raw_row(time, str(value), sensor="TEMPERATURA", unit="°C")
        for time, value in points
    ]
    return parse_valid_readings(make_raw_df(spark, raw))


def test_stuck_run_spans_chunks_and_reporting_gaps(spark):
    times = list(
        map(edge, (-2, -1, 0, CHUNK_HOURS, 9 * CHUNK_HOURS, 9 * CHUNK_HOURS + 1))
    )
    points = [
        (edge(-3), 1),
        *((time, 5) for time in times),
        (edge(9 * CHUNK_HOURS + 2), 1),
    ]
    runs_df = stuck_sensor_runs(make_series_df(spark, points)).drop(*SERIES_KEY)
    assert rows(runs_df) == [(times[0], times[-1], 5, 6)]


def test_single_different_value_splits_stuck_run(spark):
    values = [5] * 7 + [6] + [5] * 7 + [0] * 9 + [4] * 6
    points = [(edge(hour + 1), value) for hour, value in enumerate(values)]
    runs_df = stuck_sensor_runs(make_series_df(spark, points)).drop(*SERIES_KEY)
    assert rows(runs_df) == [(edge(1), edge(7), 5, 7), (edge(9), edge(15), 5, 7)]


def test_detects_gaps_longer_than_three_reporting_intervals(spark):
    times = [edge(-6), edge(-5), edge(-4), edge(-1), edge(2, 1), edge(1002, 1)]
    gaps_df = detect_reporting_gaps(
        make_series_df(spark, [(time, 1) for time in times])
    ).drop(*SERIES_KEY)
    assert rows(gaps_df) == [
        (times[3], times[4], 3600, 3),
        (times[4], times[5], 3600, 999),
    ]


def test_completeness_splits_outage_across_months_and_ignores_extra_readings(spark):
    hours = [-6, -5, -4, -3, 2, 3, 3.25, 4]
    completeness_df = compute_monthly_completeness(
        make_series_df(spark, [(at(hour), 1.0) for hour in hours])
    )
    assert rows(completeness_df.drop(*SERIES_KEY)) == [
        (2025, 12, 3600, 6, 4, pytest.approx(400 / 6)),
        (2026, 1, 3600, 5, 3, 60),
    ]


def test_resampling_interpolates_gaps_of_at_most_three_hours(spark):
    points = [(edge(-1.5), 0), (edge(1.5), 6), (edge(4.5, 1), 9), (edge(9), 7)]
    assert rows(
        resample_hourly(create_temperature_readings(spark, points)).drop(*SERIES_KEY)
    ) == [
        (edge(-1), pytest.approx(1), True),
        (edge(0), pytest.approx(3), True),
        (edge(1), pytest.approx(5), True),
        (edge(9), 7, False),
    ]


def test_spike_detection_uses_nearby_in_range_neighbours(spark):
    points = [
        *[(edge(-2), 20), (edge(-1), -999), (edge(0), 27.1), (edge(2), 20)],
        *[(edge(3), 27), (edge(4), 20)],
        *[(edge(5), 5), (edge(7, 1), 20)],
    ]
    faults_df = quantities.detect_range_and_spike_faults(
        create_temperature_readings(spark, points), make_specs_df(spark)
    )
    assert rows(faults_df, "observed_at", "fault") == [
        (edge(-1), "range"),
        (edge(0), "spike"),
    ]


def test_peak_windows_exclude_start_and_break_ties_by_earliest_time(spark):
    points = [
        (edge(-23), 0.1),
        (edge(-0.5), 0.2),
        (edge(0), 0.1),
        (edge(1), 0.3),
        (edge(2), 0),
    ]
    assert rows(
        rainfall.peak_rain_intensity(make_series_df(spark, points)).drop(*SERIES_KEY)
    ) == [
        (1, 0.3, edge(0), 2),
        (6, 0.6, edge(1), 3),
        (24, 0.6, edge(1), 3),
    ]


def test_wet_and_dry_spells_end_at_missing_days_and_month_boundaries(spark):
    daily_totals = {-1: 30, 0: 1, 1: 20, 3: 2, 4: 0.999, 5: 0, 6: 0, 8: 0}
    points_df = make_series_df(
        spark, [(at(24 * day), mm) for day, mm in daily_totals.items()]
    )
    assert rows(rainfall.compute_monthly_rain_indices(points_df).drop(*SERIES_KEY)) == [
        (2025, 12, 1, 1, 1, 30, 30, 0, 1),
        (2026, 1, 7, 3, 1, pytest.approx(23.999), pytest.approx(23.999), 3, 2),
    ]


def test_hourly_lags_match_exact_offsets_across_chunks(spark):
    hourly_df = make_series_df(spark, [(edge(hour), hour) for hour in (-3, -1, 0)])
    lagged_df = with_hourly_lags(hourly_df, SERIES_KEY, {"value": [1, 3]})
    assert rows(lagged_df, "value", "value_1", "value_3") == [
        *[(-3, None, None), (-1, None, None), (0, -1, -3)]
    ]


def compute_clipped_stats(values, max_passes):
    retained, passes = values, 0
    while passes < max_passes:
        mean, threshold = (
            statistics.fmean(retained),
            3 * statistics.pstdev(retained) + 1e-6,
        )
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    summary = (
        statistics.fmean(retained),
        statistics.pstdev(retained),
        min(retained),
        max(retained),
    )
    return len(values), len(retained), passes, *map(pytest.approx, summary)


@pytest.mark.parametrize(
    "window_limit", [1000, 20], ids=["by window", "large series by join"]
)
def test_sigma_clipping(spark, window_limit):
    rng = random.Random(5)
    groups = {
        "constant": [0.1] * 30,
        "endless": [0.0] * 40 + [10.0**power for power in range(25)],
        "far from zero": [1e9 + rng.gauss(0, 1) for _ in range(200)] + [1e9 + 50],
        "heavy tails": [rng.gauss(0, 1) ** 5 for _ in range(300)],
        "single": [3.0],
    }
    points = [
        (name, "01", at(i), value)
        for name in groups
        for i, value in enumerate(groups[name])
    ]
    bands_df = sigma_clipped_bands(
        make_df(spark, points, POINT_SCHEMA), window_limit=window_limit
    )
    assert rows(bands_df) == [
        (name, "01", *compute_clipped_stats(values, 10))
        for name, values in groups.items()
    ]


@pytest.mark.parametrize(
    "window_limit", [1000, 20], ids=["by window", "large blocks by counts"]
)
def test_time_of_day_outliers_are_scored_against_exact_medians(spark, window_limit):
    rng = random.Random(6)
    groups = {
        "even": [round(rng.gauss(0, 1) ** 3, 1) for _ in range(60)],
        "no spread": [5.0] * 30 + [9.0],
        "odd": [rng.gauss(0, 1) for _ in range(10)] + [40.0],
        "too few": [rng.gauss(0, 1) for _ in range(8)] + [40.0],
    }
    expected = []
    for name in ("even", "odd"):
        median = statistics.median(groups[name])
        mad = statistics.median(abs(value - median) for value in groups[name])
        scores = {
            at(24 * day): (value - median) / mad
            for day, value in enumerate(groups[name])
        }
        outlier_times = (
            time for time, score in scores.items() if round(abs(score), 6) > 5
        )
        expected += [
            (name, time, pytest.approx(scores[time])) for time in outlier_times
        ]

    points = [
        (name, "01", at(24 * d), v)
        for name in groups
        for d, v in enumerate(groups[name])
    ]
    outliers_df = detect_time_of_day_outliers(
        make_df(spark, points, POINT_SCHEMA), window_limit=window_limit
    )
    assert (
        expected
        and rows(outliers_df, "station_code", "observed_at", "score") == expected
    )


@pytest.mark.parametrize("fill", [0.1, 9999999999.9, 3.4e38, 1e308])
def test_constant_fill_values_tie_exactly_and_return_earliest_peak(spark, fill):
    peaks_df = rainfall.peak_rain_intensity(
        make_series_df(spark, [(at(2 * i), fill) for i in range(40)])
    )
    assert rows(peaks_df.drop(*SERIES_KEY)) == [
        (1, fill, at(0), 1),
        (
            6,
            pytest.approx(3 * fill),
            at(4 if fill < 1e308 else 2),
            3 if fill < 1e308 else 2,
        ),
        (
            24,
            pytest.approx(12 * fill),
            at(22 if fill < 1e308 else 2),
            12 if fill < 1e308 else 2,
        ),
    ]


def test_completeness_ignores_clock_reset_timestamps(spark):
    times = [datetime(2000, 1, 1), *map(at, range(-12, 12)), datetime(2036, 1, 1)]
    completeness_df = compute_monthly_completeness(
        make_series_df(spark, [(time, 1.0) for time in times])
    )
    assert rows(completeness_df, "year", "pct_complete") == [(2025, 100), (2026, 100)]
