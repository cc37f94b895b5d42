import math
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.operators import cleaning, reports
from gaugeworks.session import overridden
from tests.builders import at, raw_row, make_raw_df, records, rows, format_raw_time

NUMBER_CASES = {
    "1,011.25": 1011.25,
    "1,5": 15.0,
    " -2 ": -2.0,
    "+.5": 0.5,
    "1.6E+01": 16.0,
    "Infinity": math.inf,
    "-inf": -math.inf,
    **dict.fromkeys(["", " ", ",", "N/D", "12F", "3d", "0x1p3", "1 2", "1e", None]),
}
TIMESTAMP_CASES = {
    "2025 Dec 31 09:05:00 PM": datetime(2025, 12, 31, 21, 5),
    "2026 JAN 01 12:00:00 am": datetime(2026, 1, 1, 0, 0),
    "2024 feb 29 12:00:00 PM": datetime(2024, 2, 29, 12, 0),
    "1931 Jul 04 07:00:00 AM": datetime(1931, 7, 4, 7, 0),
    **dict.fromkeys(
        [
            "2025 Dic 31 09:05:00 PM",
            "2025 Feb 29 09:05:00 PM",
            "2025 Dec 31 15:05:00 PM",
            "2025 Dec 31 00:05:00 AM",
            "2025 Dec 1 9:05:00 PM",
            "2025 Dec 31 09:05:00 PM ",
            "+12025 Dec 31 09:05:00 PM",
            "0000 Dec 31 09:05:00 PM",
            "2025-12-31T21:05:00",
            None,
        ]
    ),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_values_parse_or_become_null(either_mode):
    raw_df = make_raw_df(either_mode, [raw_row(value=text) for text in NUMBER_CASES])
    assert [row["value"] for row in records(cleaning.parse_number(raw_df))] == list(
        NUMBER_CASES.values()
    )


def test_timestamps_parse_only_in_exact_format(either_mode):
    parsed_df = cleaning.parse_timestamp(
        make_raw_df(either_mode, [raw_row(text) for text in TIMESTAMP_CASES])
    )
    assert [row["observed_at"] for row in records(parsed_df)] == list(
        TIMESTAMP_CASES.values()
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.datetimes(datetime(1000, 1, 1)), st.floats(allow_nan=False)),
        min_size=30,
        max_size=60,
    )
)
def test_formatted_readings_round_trip(spark, readings):
    raw_df = make_raw_df(
        spark,
        [
            raw_row(format_raw_time(observed_at), f"{value:,}")
            for observed_at, value in readings
        ],
    )
    expected = sorted(
        {(observed_at.replace(microsecond=0), value) for observed_at, value in readings}
    )
    assert rows(cleaning.clean_observations(raw_df), "observed_at", "value") == expected


def test_parse_valid_readings_drops_nan_and_keeps_infinity(spark):
    raw_df = make_raw_df(
        spark, [raw_row(value="NaN"), raw_row(value="inf"), raw_row(None)]
    )
    assert rows(cleaning.parse_valid_readings(raw_df), "value") == [(math.inf,)]


def test_deduplicates_after_parsing(spark):
    raw_rows = [
        raw_row(value="1,011.20", department=None),
        raw_row(
            format_raw_time(at()).lower(), "1011.2", latitude="4.50", department=None
        ),
        raw_row(value="1011.2", station_code="1", department=None),
        raw_row(value="1011.3", department=None),
    ]
    clean_df = cleaning.clean_observations(make_raw_df(spark, raw_rows))
    assert rows(clean_df, "station_code", "value") == [
        ("001", 1011.2),
        ("001", 1011.3),
        ("1", 1011.2),
    ]


def test_deduplication_key_includes_unselected_columns(spark):
    names = [None, "", "a", "b", "ab", "a ", "A"]
    latitudes = ["0", "-0.0", "NaN", "nan", "s/d", None, "4.5", "4.50"]
    raw_rows = [
        raw_row(station_name=name, department=department, latitude=latitude)
        for name, department, latitude in product(names, names, latitudes)
    ]
    full_df = cleaning.clean_observations(make_raw_df(spark, raw_rows))
    projected_df = cleaning.clean_observations(make_raw_df(spark, raw_rows), ["sensor"])
    assert projected_df.columns == [
        "observed_at",
        "value",
        "sensor",
        "year",
        "month",
        "day",
        "hour",
    ]
    assert projected_df.count() == full_df.count() == len(names) ** 2 * 4


def test_coordinates_are_cast_only_when_both_columns_exist(spark):
    raw_df = make_raw_df(spark, [raw_row(latitude="4,5", longitude="-740")])
    assert rows(cleaning.cast_coordinates(raw_df), "latitude", "longitude") == [
        (None, -740.0)
    ]
    assert rows(cleaning.cast_coordinates(raw_df.drop("longitude")), "latitude") == [
        ("4,5",)
    ]


def test_sensor_filter_is_case_sensitive(spark):
    names = ["PRECIPITACIÓN", "SAT - PRECIPITACION", "Precipitación", None]
    filtered_df = cleaning.filter_sensor(
        make_raw_df(spark, [raw_row(sensor=name) for name in names])
    )
    assert rows(filtered_df, "sensor") == [("PRECIPITACIÓN",), ("SAT - PRECIPITACION",)]


def test_earliest_rows_include_timestamp_case_variants_and_skip_invalid_values(spark):
    case_variants = [
        format_raw_time(at(1)),
        format_raw_time(at(1)).lower(),
        format_raw_time(at(1)).upper(),
    ]
    raw_rows = [
        raw_row(at(0), "NaN"),
        *map(raw_row, [*case_variants, at(2), at(3), "soon", None]),
    ]
    earliest_df = reports.get_earliest_rows(make_raw_df(spark, raw_rows), n=2)
    assert {text for (text,) in rows(earliest_df, "observed_at")} == {
        *case_variants,
        format_raw_time(at(2)),
    }


def test_ranking_sorts_by_precipitation_descending_then_name(spark):
    readings = [("B", "2"), ("A", "1"), ("A", "3"), (None, "2"), ("C", "9")]
    raw_df = make_raw_df(
        spark, [raw_row(value=mm, department=name) for name, mm in readings]
    )
    ranking = records(
        reports.rank_departments_by_precipitation(cleaning.clean_observations(raw_df))
    )
    assert [row["department"] for row in ranking] == ["C", None, "A", "B"]


def test_top_sensors_breaks_ties_by_name(spark):
    names = ["z", "z", "b", None, "a"]
    raw_df = make_raw_df(
        spark, [raw_row(at(i), sensor=name) for i, name in enumerate(names)]
    )
    top_sensors = records(reports.top_sensors(cleaning.clean_observations(raw_df), k=3))
    assert [(row["sensor"], row["n"]) for row in top_sensors] == [
        ("z", 2),
        (None, 1),
        ("a", 1),
    ]


def test_infinities_follow_floating_point_arithmetic(spark):
    raw_df = make_raw_df(
        spark, [raw_row(at(0), "inf"), raw_row(at(1), "1"), raw_row(at(24), "1")]
    )
    first_day, second_day = records(
        reports.compute_daily_sensor_stats(cleaning.clean_observations(raw_df))
    )
    assert first_day["avg_value"] == math.inf and math.isnan(first_day["stddev_value"])
    assert (second_day["day"], second_day["stddev_value"]) == (2, None)


def test_summary_percentage_is_null_for_empty_input(spark):
    raw_df = make_raw_df(spark, [])
    summary_df = reports.build_cleaning_summary(
        raw_df, cleaning.clean_observations(raw_df)
    )
    assert rows(summary_df) == [(0, 0, 0, None)]
