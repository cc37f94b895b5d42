"""Tests for comparing time series using daily profiles. All readings are synthetic."""

from gaugeworks.models.anomalies import build_daily_profiles, compute_regional_anomalies
from gaugeworks.models.drift import compute_daily_offsets
from gaugeworks.operators.clocks import collect_times_by_day
from gaugeworks.operators.series import (
    compute_intervals,
    compute_intervals_from_daily_times,
)
from tests.builders import at, rows, make_series_df, make_df

ANOMALY_SCHEMA = (
    "station_code string, sensor_code string, quantity string, step_seconds bigint, hour bigint, "
    "anomaly double"
)


def compute_profiles_and_regional_anomalies(
    spark, quantity: str, step_hours: int, **anomalies_by_station: dict
):
    """Return daily profiles and station a's regional anomalies from nearby stations' hourly anomalies."""
    hourly_rows = [
        (code, "01", quantity, step_hours * 3600, hour, anomaly)
        for code, anomalies_by_hour in anomalies_by_station.items()
        for hour, anomaly in anomalies_by_hour.items()
    ]
    position_rows = [
        (code, 4 + i / 10, -74.0) for i, code in enumerate(anomalies_by_station)
    ]
    positions_df = make_df(
        spark, position_rows, "station_code string, latitude double, longitude double"
    )
    profiles_df = build_daily_profiles(make_df(spark, hourly_rows, ANOMALY_SCHEMA))
    return profiles_df, compute_regional_anomalies(profiles_df, positions_df).filter(
        "station_code = 'a'"
    )


def test_intervals_from_daily_times_match_row_level_intervals(spark):
    series_df = make_series_df(
        spark, [(at(hour), 1.0) for hour in (5, -1, 0, 0, 23.5, 24, 300, 400, 401)]
    )
    daily_times_df = collect_times_by_day(series_df)
    assert daily_times_df.count() == 5
    assert rows(compute_intervals_from_daily_times(daily_times_df)) == rows(
        compute_intervals(series_df.distinct())
    )


def test_neighbour_anomalies_are_aggregated_into_one_row_per_day(spark):
    neighbour_anomalies = {"b": {-1: 7, 0: 1, 1: 1}, "c": {0: 2, 1: 4}, "d": {0: 90}}
    _, regional_df = compute_profiles_and_regional_anomalies(
        spark, "temperature", 1, a={0: 0}, **neighbour_anomalies
    )
    assert rows(regional_df, "day", "regional", "n_neighbours") == [
        (-1, [None] * 23 + [7.0], [0] * 23 + [1]),
        (0, [2.0, 2.5] + [None] * 22, [3, 2] + [0] * 22),
    ]


def test_temperature_offset_is_median_difference_over_shared_hours(spark):
    station_anomalies = {0: 9, 1: 1, 2: 2, 3: 4, 4: 50, 24: 1}
    neighbour_anomalies = dict.fromkeys([0, 1, 2, 3, 25], 1)
    offsets_df = compute_daily_offsets(
        *compute_profiles_and_regional_anomalies(
            spark, "temperature", 1, a=station_anomalies, b=neighbour_anomalies
        )
    )
    assert rows(offsets_df, "day", "offset", "n_neighbours") == [(0, 2.0, 1.0)]


def test_precipitation_offset_includes_all_overlapping_periods(spark):
    offsets_df = compute_daily_offsets(
        *compute_profiles_and_regional_anomalies(
            spark, "precipitation", 2, a={1: 4, 2: 8}, b={1: 1, 2: 3}
        )
    )
    assert rows(offsets_df, "day", "offset", "n_neighbours") == [(0, 3.5, 1.5)]
