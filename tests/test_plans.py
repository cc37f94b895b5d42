"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from gaugeworks.operators.messages import clean_messages
from gaugeworks.plans import quality, reports, weather
from gaugeworks.sources import tables


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job) -> str:
        job(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_sensor_filter_is_pushed_down(plan_of):
    plan = plan_of(reports.precipitation_ranking)
    assert re.search(r"PushedFilters: .*StringContains\(sensor,PRECIPITACI\)", plan)
    assert "Python" not in plan


def test_quantity_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*In\(sensor, ", plan_of(weather.rain_to_river_lag)
    )


def test_unused_label_columns_are_not_shuffled(plan_of):
    shuffles = " ".join(
        re.findall(r"hashpartitioning\(.*", plan_of(reports.daily_sensor_stats))
    )
    assert "digest_high" in shuffles and "station_name" not in shuffles


def test_rain_totals_read_five_columns(plan_of):
    (columns,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(weather.daily_gauge_totals)
    )
    assert len(columns.split(",")) == 5


def test_timestamps_and_payloads_are_parsed_once(plan_of):
    assert plan_of(reports.daily_sensor_stats).count("gettimestamp(") == 1
    decode_plan = plan_of(
        lambda spark, data_dir: clean_messages(tables.read_messages(spark, data_dir))
    )
    assert decode_plan.count("from_json(") == 1


@pytest.mark.parametrize("job", [reports.top_sensors, reports.preview_readings])
def test_top_n_avoids_global_sort(plan_of, job):
    plan = plan_of(job)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_outlier_bands_use_broadcast_join(plan_of):
    plan = plan_of(reports.flag_outliers)
    (dedup_shuffle,) = re.findall(r"hashpartitioning\(.*", plan)
    assert "BroadcastHashJoin" in plan and "station_name" in dedup_shuffle


def test_wettest_days_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of(weather.wettest_gauge_days))


@pytest.mark.parametrize(
    "job",
    [
        weather.hourly_resample,
        weather.peak_rain_intensity,
        quality.range_and_spike_check,
    ],
)
def test_no_shuffle_partitions_by_series_key_alone(plan_of, job):
    shuffles = re.findall(r"hashpartitioning\(.*", plan_of(job))
    assert shuffles and all(
        re.search("observed_at|chunk|duration_hours", key) for key in shuffles
    )
