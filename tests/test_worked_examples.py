"""Test jobs on synthetic rows against hand-calculated results for ties, nulls and boundaries."""

from datetime import date, datetime

import pytest
from pytest import approx

from gaugeworks.operators.control import load_good_readings
from gaugeworks.plans import messaging, quality, reports, stations, upkeep, weather
from tests.builders import at, message, raw_row, records, rows, write_tables

JAN = [None, *(date(2026, 1, day) for day in range(1, 32))]
CELSIUS = {"sensor": "TEMPERATURA", "unit": "°C"}
FAHRENHEIT = {"sensor": "TEMPERATURA", "unit": "°F"}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *raw, **kwargs: job(spark, write_tables(tmp_path, raw, **kwargs))


def to_row_tuples(result) -> list[tuple]:
    return [tuple(record.values()) for record in records(result)]


def test_monthly_department_stats_aggregate_across_units_and_sort_nulls_first(run):
    raw = [raw_row(at(0), "1"), raw_row(at(0), "1.0"), raw_row(at(1), "1,5", **CELSIUS)]
    raw += [
        raw_row(at(0, 0, -1), "7"),
        raw_row(department=None),
        raw_row(department="NORTE "),
    ]
    assert to_row_tuples(run(reports.monthly_department_stats, *raw)) == [
        (2025, 12, "NORTE", 7, 7, 7, 1),
        (2026, 1, None, 1, 1, 1, 1),
        (2026, 1, "NORTE", 8, 1, 15, 2),
        (2026, 1, "NORTE ", 1, 1, 1, 1),
    ]


def test_sensor_unit_counts_return_top_ten_and_break_ties_by_code_point(run):
    pairs = [
        ("z", "m"),
        ("z", "m"),
        (None, "m"),
        ("B", None),
        *((s, "m") for s in "ÁaBCDEFGH"),
    ]
    raw = [
        raw_row(at(i), sensor=sensor, unit=unit)
        for i, (sensor, unit) in enumerate(pairs)
    ]
    assert to_row_tuples(run(reports.sensor_unit_counts, *raw, raw[-1])) == [
        *[("z", "m", 2), (None, "m", 1), ("B", None, 1)],
        *[(sensor, "m", 1) for sensor in "BCDEFGH"],
    ]


def test_registry_breaks_ties_and_ignores_nulls_and_invalid_coordinates(run):
    bad_fields = {"latitude": "0", "longitude": "0", "station_name": None}
    raw = [raw_row(at(0), **bad_fields), raw_row(at(1), sensor_code=None, **bad_fields)]
    raw += [
        raw_row(at(2), station_name="b", latitude="90"),
        raw_row(at(3), station_name="Z"),
    ]
    registry_df = run(
        stations.station_registry, *raw, raw[2], raw_row(station_code=None)
    )
    columns = ["station_name", "latitude", "first_seen", "last_seen", "n_sensors", "n"]
    assert rows(registry_df, *columns) == [("Z", 4.5, at(0), at(3), 1, 4)]


def test_history_skips_days_without_data_and_adds_version_for_reverted_name(run):
    names = {0: "A", 48: "A", 49: "B", 72: "B", 96: None, 120: "A"}
    raw = [raw_row(at(hour), station_name=name) for hour, name in names.items()]
    history_df = run(stations.station_history, *raw)
    assert rows(history_df, "version", "station_name", "valid_from", "valid_to") == [
        (1, "A", JAN[1], JAN[4]),
        (2, "B", JAN[4], JAN[6]),
        (3, "A", JAN[6], None),
    ]


def test_aliases_link_transitively_by_unpadded_code_and_site_but_not_nulls(run):
    names = {"007": "A", "7": "B", "9": "B", "5": None, "6": None}
    raw = [
        raw_row(station_code=code, station_name=name) for code, name in names.items()
    ]
    assert rows(run(stations.station_alias_groups, *raw)) == [
        ("007", "007", 3),
        ("5", "5", 1),
        ("6", "6", 1),
        ("7", "007", 3),
        ("9", "007", 3),
    ]


def test_scorecard_gives_bad_value_precedence_over_bad_timestamp(run):
    raw = [
        raw_row(None, "NaN"),
        raw_row(None),
        raw_row(value="1e0"),
        raw_row(latitude="4,5"),
    ]
    assert rows(run(quality.station_quality_scorecard, *raw, raw_row())) == [
        ("001", 5, 1, 1, 1, 2, 1, 60)
    ]


def test_gauge_totals_use_max_on_conflict_and_reset_running_total_monthly(run):
    amounts = [
        (-1, "9"),
        (0, "1"),
        (0, "2"),
        (23, "3"),
        (24, "0"),
        (48, "-1"),
        (72, "inf"),
    ]
    totals_df = run(
        weather.daily_gauge_totals, *(raw_row(at(h), mm) for h, mm in amounts)
    )
    assert rows(totals_df.drop("station_code", "sensor_code")) == [
        (date(2025, 12, 31), 9, 9, 1, 9),
        (JAN[1], 5, 3, 2, 5),
        (JAN[2], 0, 0, 1, 5),
    ]


def test_rollup_distinguishes_null_labels_from_subtotals(run):
    raw = [raw_row(value="4"), raw_row(value="0", department=None, station_code=None)]
    assert rows(run(weather.precipitation_rollup, *raw).drop("year", "month")) == [
        ("department", None, None, None, 0, 0, 1, 0, 0),
        ("department", None, "NORTE", None, 4, 4, 1, 1, 1),
        ("hydro_zone", "CUENCA", None, None, 2, 4, 2, 1, 1),
        ("municipality", None, None, "ALTO", 0, 0, 1, 0, 0),
        ("municipality", None, "NORTE", "ALTO", 4, 4, 1, 1, 1),
        ("network", None, None, None, 2, 4, 2, 1, 1),
    ]


def test_wettest_days_break_ties_by_date_despite_floating_point_error(run):
    amounts = [(0, "0.3"), (24, "0.1"), (25, "0.2"), (48, "0.3"), (72, "5"), (-1, "0")]
    wettest_df = run(
        weather.wettest_gauge_days, *(raw_row(at(h), mm) for h, mm in amounts)
    )
    assert rows(wettest_df, "position", "day", "total_mm") == [
        (1, JAN[4], 5),
        (2, JAN[1], 0.3),
        (3, JAN[2], 0.3),
    ]


def test_rain_grid_uses_inverse_distance_weighting_from_1_to_50_km(run):
    raw = [raw_row(value="10", latitude="0", longitude="10")]
    raw += [raw_row(value="0", latitude="0", longitude="10.25", station_code="002")]
    weight = 1 / 27.798731**2
    assert rows(
        run(weather.daily_rain_grid, *raw).filter("grid_row = 0").drop("day")
    ) == [
        (0, 39, approx(10), 1),
        (0, 40, approx(10 / (1 + weight)), 2),
        (0, 41, approx(10 * weight / (1 + weight)), 2),
        (0, 42, 0, 1),
    ]


def test_gauge_is_suspect_over_20_mm_from_median_of_at_least_three_neighbours(run):
    amounts_by_hour = {0: [21.1, 0, 1, 2], 24: [21, 0, 1, 2], 48: [50, 0, 1], 72: [50]}
    raw = [
        raw_row(at(hour), str(mm), station_code=str(code))
        for hour, amounts in amounts_by_hour.items()
        for code, mm in enumerate(amounts)
    ]
    checked_df = run(weather.neighbour_rain_check, *raw).filter("station_code = '0'")
    assert rows(
        checked_df, "day", "n_neighbours", "neighbour_median_mm", "suspect"
    ) == [
        (JAN[1], 3, 1, True),
        (JAN[2], 3, 1, False),
        (JAN[3], 2, 0.5, False),
        (JAN[4], 0, None, False),
    ]


def test_rain_to_river_correlation_peaks_at_two_hour_lag(run):
    raw = [raw_row(at(hour), "8" if hour == 5 else "0") for hour in range(27)]
    river = {"sensor": "NIVEL", "unit": "cm"}
    raw += [
        raw_row(at(hour), "150" if hour >= 7 else "100", **river) for hour in range(27)
    ]
    assert rows(run(weather.rain_to_river_lag, *raw).drop("station_code")) == [
        (0, 26, approx(-1 / 25)),
        (1, 26, approx(-1 / 25)),
        (2, 25, approx(1)),
        (3, 24, approx(-1 / 23)),
    ]


def test_label_variants_count_invalid_rows_and_break_ties_by_code_point(run):
    labels = ["Nariño", "Nariño", "NARINO ", "NARINO ", "\tnarino", None]
    variants_df = run(
        quality.label_variants, *(raw_row(None, department=name) for name in labels)
    )
    assert rows(variants_df.filter("field = 'department'").drop("field")) == [
        ("\tnarino", "NARINO", "NARINO ", 1),
        ("NARINO ", "NARINO", "NARINO ", 2),
        ("Nariño", "NARINO", "NARINO ", 2),
    ]


def test_equal_values_in_different_formats_do_not_conflict(run):
    raw = [raw_row(at(0), "0"), raw_row(at(0), "-0.0", entity=None)]
    raw += [
        raw_row(at(1), "1,5"),
        raw_row(at(1), "15", entity=None),
        raw_row(at(1), "1.5"),
    ]
    assert rows(run(quality.conflicting_readings, *raw)) == [
        ("001", "01", at(1), 2, 3, 1.5, 15)
    ]


def test_schema_inference_widens_types_at_range_boundaries(run):
    lines = [
        "a,b,c,d,e",
        '2147483647,2147483648,9223372036854775808,"1,5",',
        "007, -1 ,0",
    ]
    assert rows(run(quality.csv_schema_inference, lines=lines).drop("file_id")) == [
        (1, "a", "int", 2, 0, 1),
        (2, "b", "bigint", 2, 0, 0),
        (3, "c", "double", 2, 0, 0),
        (4, "d", "string", 1, 1, 0),
        (5, "e", "string", 0, 2, 0),
    ]


def test_reconciliation_ignores_leading_zeros_in_codes(run):
    messages = [
        message(at(0), station_code=1),
        message(at(0)),
        message(at(1), 2),
        message(at(24)),
    ]
    raw = [raw_row(at(0)), raw_row(at(1)), raw_row(sensor_code=None)]
    assert rows(
        run(messaging.batch_stream_reconciliation, *raw, messages=messages)
    ) == [
        ("1", JAN[1], 1, 1, 1, 1),
        ("1", JAN[2], 0, 0, 1, 0),
    ]


def test_loss_audit_counts_readings_arriving_after_watermark_reaches_window_end(run):
    late = [message(at(10, 59), received=at(12, 0, second)) for second in (9, 10)]
    audit_df = run(
        messaging.watermark_loss_audit, messages=[message(at(12)), *late, late[1]]
    )
    assert rows(audit_df.drop("department")) == [
        (10, 4, 2, 50),
        (60, 4, 2, 50),
        (360, 4, 0, 0),
        (1440, 4, 0, 0),
    ]


def test_quantity_stats_convert_units_and_use_inclusive_bounds(run):
    raw = [raw_row(value="118.4", **FAHRENHEIT), raw_row(value="48.1", **CELSIUS)]
    raw += [raw_row(value="-15", **CELSIUS), raw_row(sensor="BATERÍA")]
    assert rows(
        run(weather.monthly_quantity_stats, *raw).drop("year", "month", "department")
    ) == [
        (None, None, None, None, None, 0, 1),
        ("temperature", "°C", 16.5, -15, 48, 2, 1),
    ]


def test_hourly_weather_does_not_double_count_colocated_gauges(run):
    raw = [raw_row(at(0), "1"), raw_row(at(0), "2"), raw_row(at(1), "0")]
    raw += [raw_row(at(0, 59, 59), "2.5", sensor="SAT - PRECIPITACION")]
    raw += [raw_row(value="10", **CELSIUS), raw_row(value="68", **FAHRENHEIT)]
    assert rows(run(weather.hourly_station_weather, *raw).drop("station_code")) == [
        (at(0), 15, None, None, None, None, 3, 5),
        (at(1), None, None, None, None, None, 0, 1),
    ]


def test_trimmed_stats_keep_days_with_only_outliers(run):
    raw = [raw_row(at(0, i), "5") for i in range(99)] + [
        raw_row(value="1"),
        raw_row(at(24), "9"),
    ]
    assert rows(
        run(quality.trimmed_daily_sensor_stats, *raw).drop("year", "month", "sensor")
    ) == [
        (1, 5, 5, 5, 0, 99, 1),
        (2, None, None, None, None, 0, 1),
    ]


def test_basin_rainfall_excludes_out_of_range_readings(run):
    basins_df = run(
        weather.basin_daily_rainfall, raw_row(at(0), "2"), raw_row(at(1), "999.9")
    )
    assert rows(basins_df, "hydro_zone", "rain_mm") == [("CUENCA", approx(2))]


def test_completeness_includes_readings_with_unpadded_station_code(run):
    raw = [
        raw_row(at(hour), station_code="1" if hour in (2, 5) else "001")
        for hour in range(8)
    ]
    completeness_df = run(quality.monthly_completeness, *raw)
    assert rows(completeness_df) == [("001", "01", 2026, 1, 3600, 8, 8, 100)]


def test_station_codes_merge_on_renumbering_but_not_on_single_mislabelled_row(run):
    raw = [
        raw_row(at(hour), station_code="001" if hour < 3 else "009")
        for hour in range(6)
    ]
    raw += [
        raw_row(at(hour), station_code="002", station_name="OTRA") for hour in range(3)
    ]
    completeness_df = run(
        quality.monthly_completeness, *raw, raw_row(at(3), station_code="2")
    )
    assert rows(completeness_df, "station_code", "n_filled") == [("001", 6), ("002", 4)]


def test_clock_fault_episodes_use_exclusive_thresholds_and_span_two_day_gaps(run):
    skews = {0: 601, 48: 7200, 50: 600, 96.001: 700}
    messages = [
        message(at(round(h), 0, seconds), received=at(h))
        for h, seconds in skews.items()
    ]
    messages += [
        message(at(-365 * 24, 0, seconds), received=at(0)) for seconds in (0, -1)
    ]
    assert rows(
        run(messaging.clock_fault_episodes, messages=messages).drop("station_code")
    ) == [
        ("ahead", at(0), at(48), 2, 601, 7200),
        ("ahead", at(96.001), at(96.001), 1, 696.4, 696.4),
        ("reset", at(0), at(0), 1, -31_536_001, -31_536_001),
    ]


def test_new_cold_station_does_not_cause_false_anomaly(run):
    raw = [raw_row(at(0), "20", **CELSIUS), raw_row(at(24), "24", **CELSIUS)]
    raw += [raw_row(at(24), "0", station_code="002", **CELSIUS)]
    assert rows(
        run(weather.daily_department_anomalies, *raw).drop("department", "quantity")
    ) == [
        (JAN[1], 1, 20, 22, -2),
        (JAN[2], 2, 12, 11, 1),
    ]


def test_quality_control_assigns_first_matching_flag_and_publishes_good_readings(
    spark, tmp_path
):
    values = [10, 11, 99, 18.1, 11, *[12] * 7, *[13, 14] * 4]
    raw = [
        raw_row(at(hour), str(value), **CELSIUS) for hour, value in enumerate(values)
    ]
    raw += [
        raw_row(at(19), "9", station_code="1", **CELSIUS),
        raw_row(at(20), sensor=None),
    ]
    raw += [raw_row(datetime(2000, 1, 1), "99", **CELSIUS)]
    folder = str(tmp_path / "controlled")
    flagged_df = upkeep.quality_controlled_archive(
        spark, write_tables(tmp_path, raw), folder
    )
    assert [flag for _, flag in rows(flagged_df, "observed_at", "flag")] == [
        *("clock", "good", "good", "range", "spike", "good"),
        *["stuck"] * 7 + ["good"] * 7 + ["conflict", "unchecked"],
    ]
    assert rows(load_good_readings(spark, folder)) == rows(
        flagged_df.filter("flag = 'good'").drop("flag")
    )
