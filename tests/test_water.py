"""Test basin rainfall, river levels and evapotranspiration against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gaugeworks.functions.meteo import extraterrestrial_radiation
from gaugeworks.operators.hydrology import daily_water_balance, river_high_water
from gaugeworks.operators.rain_maps import basin_daily_rainfall
from tests.builders import POINT_SCHEMA, at, records, rows, make_df

VALID_READING_SCHEMA = (
    "station_code string, sensor string, unit string, quantity string, observed_at timestamp, "
    "base_value double"
)
STATION_SCHEMA = (
    "station_code string, hydro_zone string, latitude double, longitude double"
)


def sensor(name: str, quantity: str, values_by_hour: dict) -> list[tuple]:
    return [
        ("001", name, "", quantity, at(hour), value)
        for hour, value in values_by_hour.items()
    ]


def test_radiation_matches_reference_value_and_is_zero_during_polar_night(spark):
    cases = [
        (-20.0, date(2025, 9, 3)),
        (80.0, date(2025, 12, 21)),
        (90.0, date(2025, 12, 21)),
    ]
    radiation = extraterrestrial_radiation(F.col("latitude"), F.col("day"))
    result_df = make_df(spark, cases, "latitude double, day date").select(
        "latitude", radiation
    )
    assert dict(rows(result_df)) == pytest.approx({-20: 32.2, 80: 0, 90: 0}, abs=0.05)


def test_water_balance_uses_max_gauge_total_and_skips_low_coverage_days(spark):
    readings = [
        *sensor(
            "air", "temperature", {hour: 16.0 + hour % 10 for hour in range(6, 24 + 17)}
        ),
        *sensor("gauge", "precipitation", {1: 2.0, 2: 3.0}),
        *sensor("twin", "precipitation", {1: 4.0}),
    ]
    stations_df = make_df(spark, [("001", None, 0.0, -74.0)], STATION_SCHEMA)
    (day,) = records(
        daily_water_balance(make_df(spark, readings, VALID_READING_SCHEMA), stations_df)
    )
    assert (day["min_temperature"], day["max_temperature"], day["rain_mm"]) == (
        16,
        25,
        5,
    )
    assert day["evapotranspiration_mm"] == pytest.approx(3.85, abs=0.01)
    assert day["balance_mm"] == pytest.approx(1.15, abs=0.01)


def test_high_water_merges_short_gaps_and_sums_rain_24h_before_first_peak(spark):
    levels = dict.fromkeys(range(100), 1.0) | {30: 2.0, 33: 3.0, 34: 3.0, 38: 1.5}
    readings = [
        *sensor("stage", "river_level", levels),
        *sensor("gauge", "precipitation", {9: 100.0, 10: 7.0, 33: 1.0, 34: 20.0}),
    ]
    episodes_df = river_high_water(make_df(spark, readings, VALID_READING_SCHEMA)).drop(
        "station_code"
    )
    assert rows(episodes_df) == [
        (at(30), at(34), 3, 1.0, 3.0, at(33), 8.0),
        (at(38), at(38), 1, 1.0, 1.5, at(38), 21.0),
    ]


def test_basin_rainfall_is_weighted_by_area_not_gauge_count(spark):
    colocated = [(f"town {i}", "CUENCA", 0.0, -74.0) for i in range(9)]
    stations = [
        *colocated,
        ("hill", "CUENCA", 0.0, -72.0),
        ("nowhere", "CUENCA", None, None),
    ]
    points = [
        (code, "01", at(), 0.0 if code == "hill" else 10.0) for code, *_ in stations
    ]
    basins_df = basin_daily_rainfall(
        make_df(spark, points, POINT_SCHEMA), make_df(spark, stations, STATION_SCHEMA)
    )
    (basin,) = records(basins_df)
    assert (basin["rain_mm"], basin["n_stations"]) == (pytest.approx(5), 2)
    assert basin["area_km2"] == pytest.approx(2 * 9 * 27.8**2, rel=0.001)
    assert basin["volume_hm3"] == pytest.approx(0.005 * basin["area_km2"])
