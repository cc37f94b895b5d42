"""Streaming tests across batches and restarts. Each `topic.run` restarts from the job folder."""

import os
import random
import time
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gaugeworks.cli import main
from gaugeworks.session import ROCKSDB_STATE_STORE_CONF, overridden
from gaugeworks.sources.keyed_table import KeyedTable, open_table
from gaugeworks.sources.topic import read_topic, read_topic_stream
from gaugeworks.streaming import dew_point, hourly, rain, readings, silences
from tests.builders import FolderTopic, at, message, rows, make_specs_df, make_df
from tests.comparison import assert_tables_equal

TEN_YEARS = 10 * 365 * 24


@pytest.fixture
def topic(spark, tmp_path):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield FolderTopic(spark, tmp_path)


@contextmanager
def jvm_output(spark):
    """Capture JVM console output from this thread and any streaming queries it starts."""
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    original_out = console.out()
    captured = spark._jvm.java.io.ByteArrayOutputStream()
    console.setOutDirect(spark._jvm.java.io.PrintStream(captured))
    try:
        yield captured
    finally:
        console.setOutDirect(original_out)


def ledger(topic: FolderTopic) -> KeyedTable:
    return open_table(topic.spark, f"{topic.job_folder}/ledger")


def test_open_windows_update_and_closed_windows_drop_late_data(spark, topic):
    def run(run_number, *messages):
        result_df = topic.run(
            hourly.start_hourly_precipitation, *messages, run=run_number
        )
        return rows(result_df, "window_start", "avg_precipitation", "n", "last_run")

    other_sensor = message(at(TEN_YEARS), sensor="TEMPERATURA")
    run(1, message(at(10, 5), 2), message(at(11, 9, 59), 1), other_sensor)
    assert run(2, message(at(10, 1), 6), message(at(11, 10), 3)) == [
        (at(10), 4, 2, 2),
        (at(11), 2, 2, 2),
    ]
    expected = [(at(10), 4, 2, 2), (at(11), 3, 3, 3)]
    assert run(3, message(at(10, 59), 99), message(at(11), 5)) == expected
    assert run(4) == expected
    losses_df = hourly.find_undercounted_hours(
        topic.job.read(), read_topic(spark, str(topic.path))
    )
    assert rows(losses_df, "window_start", "n", "n_lost") == [(at(10), 3, 1)]


@pytest.mark.parametrize("guard_clocks, counted", [(False, 1), (True, 2)])
def test_future_timestamp_closes_current_window_unless_guarded(
    topic, guard_clocks, counted
):
    def run(*messages):
        hourly_df = topic.run(
            hourly.start_hourly_precipitation, *messages, guard_clocks=guard_clocks
        )
        return rows(hourly_df, "window_start", "n")

    run(message(at(10, 5)), message(at(TEN_YEARS), received=at(10, 20)))
    late_message = message(at(9, 30), received=at(10, 31))
    assert run(message(at(10, 30)), late_message) == [
        (at(10), counted),
        (at(TEN_YEARS), 1),
    ]


def test_running_stream_emits_only_changed_groups_until_stopped(topic):
    emitted = []
    query = hourly.emit_hourly_precipitation(
        topic.stream(),
        topic.job_folder,
        lambda batch_df, _: emitted.append(rows(batch_df, "department", "n")),
        trigger="100 milliseconds",
    )
    try:
        for departments in (["NORTE", None], [None]):
            prev_count, deadline = len(emitted), time.monotonic() + 120
            topic.deliver(*(message(at(), department=name) for name in departments))
            while (
                len(emitted) == prev_count
                and query.isActive
                and time.monotonic() < deadline
            ):
                time.sleep(0.05)
        assert query.isActive
    finally:
        query.stop()
    assert emitted == [[(None, 1), ("NORTE", 1)], [(None, 2)]]


@pytest.mark.parametrize(
    ("start", "offsets"),
    [(readings.start_clean_readings, [0, 2]), (readings.start_dead_letters, [1, 3])],
)
def test_append_sinks_write_each_message_exactly_once(topic, start, offsets):
    assert rows(topic.run(start)) == []
    topic.run(start, message(at(5)), (at(5), None))
    result_df = topic.run(start, message(at(-900)), (at(6), b"{"))
    assert rows(result_df, "topic_offset") == [(offset,) for offset in offsets]


def test_each_outlier_raises_one_alert(spark, topic):
    schema = "sensor string, p01 double, p99 double"
    bands = [make_df(spark, [("PRECIPITACIÓN", 0, 5), (None, 0, 5)], schema)]
    start = readings.start_outlier_alerts
    topic.run(start, message(at(), 6), message(at(), 5), lookups=bands)
    alerts_df = topic.run(
        start, message(at(), -1), message(at(), 6, sensor=None), lookups=bands
    )
    assert rows(alerts_df, "topic_offset", "side") == [(0, "high"), (2, "low")]


def test_latest_readings_ignore_older_readings_and_clock_faults(topic):
    start = readings.start_latest_readings
    topic.run(start, message(at(5), 1), message(at(TEN_YEARS), 2, received=at(5)))
    assert rows(topic.run(start, message(at(4), 3, received=at(6))), "value") == [(1,)]
    assert rows(topic.run(start, message(at(5), 0, received=at(7))), "value") == [(0,)]


def test_deduplicates_arbitrarily_late_readings_without_stateful_operators(topic):
    def run(*messages):
        return rows(
            topic.run(readings.start_daily_sensor_stats, *messages),
            "year",
            "month",
            "n",
        )

    run(message(at(1), latitude="4.5"), message(at(TEN_YEARS), received=at(1)))
    counts = run(
        message(at(1), latitude="4.50", received=at(30)),
        message(at(TEN_YEARS), received=at(30)),
        message(at(2), received=at(30)),
        message(at(24 * 40)),
    )
    assert counts == [(2026, 1, 2), (2026, 2, 1), (2035, 12, 1)]
    assert run(message(at(1), received=at(24 * 40))) == counts
    assert run(message(at(3), received=at(24 * 40))) == [(2026, 1, 3), *counts[1:]]
    assert topic.job.query.lastProgress.stateOperators == []


@pytest.mark.parametrize(
    "start",
    [
        readings.start_daily_sensor_stats,
        rain.start_heavy_rain_alerts,
        rain.start_rain_events,
        dew_point.start_dew_point,
    ],
)
def test_rate_limiting_out_of_order_backlog_gives_same_result(
    spark, topic, tmp_path, start
):
    rng = random.Random(3)
    sensor_units = [
        ("PRECIPITACIÓN", "mm"),
        ("TEMPERATURA", "°C"),
        ("HUMEDAD", "%"),
        (None, None),
    ]
    backlog = [
        message(
            at(240 * (i % 5) + rng.randint(-9, 9)), 1 + i % 13, sensor=sensor, unit=unit
        )
        for i, (sensor, unit) in enumerate(rng.choices(sensor_units, k=240))
    ]
    for _ in range(3):
        topic.deliver(*rng.sample(backlog, 100))
    lookups = [make_specs_df(spark)] if start is dew_point.start_dew_point else []
    single_batch_df = topic.run(start, lookups=lookups)
    throttled_df = read_topic_stream(spark, str(topic.path), max_per_batch=1)
    throttled_job = start(throttled_df, *lookups, str(tmp_path / "paced"), trigger=None)
    assert_tables_equal(throttled_job.finish().toArrow(), single_batch_df.toArrow())
    assert throttled_job.query.lastProgress.batchId == 2 and single_batch_df.count() > 4


def test_batch_prunes_unaffected_ledger_and_event_partitions(topic):
    topic.run(rain.start_rain_events, message(at(12)), message(at(24 * 9 + 12)))
    # Corrupt the first day's files so that any attempt to read them fails.
    corrupt_files = list(
        Path(topic.job_folder).glob("*/*/*/stored_days=20454_20454/*.parquet")
    )
    for file in corrupt_files:
        file.write_bytes(b"unreadable")
    topic.run(rain.start_rain_events, message(at(24 * 9 + 13)), message(at(-TEN_YEARS)))
    assert len(corrupt_files) == 2 and ledger(topic).has_label("batch1")


def test_heavy_rain_totals_accumulate_across_restarts(topic):
    def run(*messages):
        return rows(
            topic.run(rain.start_heavy_rain_alerts, *messages),
            "window_start",
            "total_mm",
        )

    assert run(message(at(10), 19.9), message(at(TEN_YEARS), 1, received=at(10))) == []
    assert run(message(at(10), 19.9), message(at(12, 59), 0.1)) == [(at(10), 20)]
    assert run(message(at(11), 1)) == [(at(9), 20.9), (at(10), 21)]


def test_burst_of_duplicates_is_recorded_once(topic):
    duplicates = (
        message(at(), 25, received=at(0, 0, second)) for second in range(5000)
    )
    assert rows(topic.run(rain.start_rain_events, *duplicates), "total_mm", "n") == [
        (25, 1)
    ]
    assert ledger(topic).read().count() == 1


def test_numbered_runs_track_replaced_events(topic):
    def run(run_number, *hours):
        events_df = topic.run(
            rain.start_rain_events, *map(message, map(at, hours)), run=run_number
        )
        return rows(
            events_df, "event_start", "n", "last_run", "n_replaced", "previous_start"
        )

    assert run(1, 20, 30, 60)[0] == (at(20), 1, 1, 0, None)
    run(2, 15)
    assert run(2, 25, 60) == [(at(15), 4, 2, 2, at(20)), (at(60), 1, 1, 0, None)]


def test_late_reading_merges_into_event_ending_days_later(topic):
    topic.run(rain.start_rain_events, *(message(at(hour)) for hour in range(0, 121, 6)))
    assert rows(
        topic.run(rain.start_rain_events, message(at(61))), "event_end", "n"
    ) == [(at(120), 22)]


def test_late_reading_merges_two_rain_events(topic):
    def run(*messages):
        events_df = topic.run(rain.start_rain_events, *messages)
        return rows(events_df.drop("station_code", "sensor_code"))

    assert run(message(at(0), 1), message(at(6), 2), message(at(12, 0, 1), 4)) == [
        (at(0), at(6), 3, 2, 2),
        (at(12, 0, 1), at(12, 0, 1), 4, 4, 1),
    ]
    late_messages = [message(at(hour), 2, received=at(13)) for hour in (6, 9, -6)]
    assert run(*late_messages) == [(at(-6), at(12, 0, 1), 11, 4, 5)]


@pytest.mark.parametrize("last_written", ["ledger", "table"])
def test_batch_replay_after_crash_is_idempotent(topic, monkeypatch, last_written):
    original_upsert = KeyedTable.upsert

    def upsert_then_crash(table, *args, **kwargs):
        original_upsert(table, *args, **kwargs)
        if table.path.endswith(last_written):
            raise RuntimeError("crashed before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        topic.run(rain.start_rain_events, message(at(0), 1))
    events_df = topic.run(rain.start_rain_events, message(at(0), 1), message(at(1), 2))
    assert rows(events_df, "total_mm", "n") == [(3, 2)]


def test_consume_command_prints_updated_windows_per_batch_without_truncation(
    spark, topic
):
    department = "ARCHIPIELAGO DE NOMBRE MUY LARGO"
    topic.deliver(
        message(at(10), 2, department=department), message(at(10), department="SUR")
    )
    os.utime(topic.path / "0.parquet", (time.time() - 60,) * 2)
    topic.deliver(message(at(10, 30), 5, department=department))
    with jvm_output(spark) as captured:
        main(["consume", str(topic.path), "--once", "--max-per-batch", "1"])
    _, first_batch, second_batch = captured.toString().replace(" ", "").split("Batch:")
    row_prefix = f"|2026-01-0110:00:00|2026-01-0111:00:00|{department.replace(' ', '')}"
    assert f"{row_prefix}|2.0|1|" in first_batch and "SUR" in first_batch
    assert f"{row_prefix}|3.5|2|" in second_batch and "SUR" not in second_batch


def test_silence_is_reported_before_station_resumes(topic):
    def run(*arrivals):
        messages = (
            message(at(), received=ts, station_code=code) for code, ts in arrivals
        )
        return rows(topic.run(silences.start_station_silences, *messages))

    assert run(("a", at(0)), ("b", at(0)), ("b", at(3))) == []
    assert run(("b", at(3, 0, 0.000001))) == [("a", at(0), None)]
    assert run(("a", at(5))) == [("a", at(0), at(5))]
    assert run(("a", at(2)), ("a", at(9))) == [
        ("a", at(5), at(9)),
        ("b", at(3, 0, 0.000001), None),
    ]


def test_dew_point_pairs_readings_across_restarts(spark, topic):
    def run(*messages):
        result_df = topic.run(
            dew_point.start_dew_point, *messages, lookups=[make_specs_df(spark)]
        )
        return rows(result_df, "temperature", "humidity", "dew_point")

    assert run(message(at(), 100, sensor="HUMEDAD", unit="%")) == []
    fahrenheit = [
        message(at(), value, sensor="TEMPERATURA", unit="°F") for value in (68, 999)
    ]
    assert run(*fahrenheit) == [(20, 100, pytest.approx(20))]


def test_rocksdb_state_survives_restart(spark, topic):
    with overridden(spark, ROCKSDB_STATE_STORE_CONF):
        topic.run(readings.start_latest_readings, message(at(5), 1))
        latest_df = topic.run(
            readings.start_latest_readings, message(at(4), 2, received=at(6))
        )
    assert rows(latest_df, "value") == [(1,)]


def test_stream_command_writes_output_table(spark, topic):
    topic.deliver(message(at()), (at(), b""))
    with overridden(spark, ROCKSDB_STATE_STORE_CONF):
        main(["stream", "dead-letters", str(topic.path), topic.job_folder, "--once"])
    output_df = spark.read.parquet(str(Path(topic.job_folder) / "table"))
    assert rows(output_df, "reason") == [("empty",)]


def test_show_command_reads_current_rows_of_updated_table(spark, topic, tmp_path):
    topic.run(
        readings.start_latest_readings,
        message(at(0)),
        message(at(0), station_code="002"),
    )
    topic.run(readings.start_latest_readings, message(at(1), 7))
    main(["show", topic.job_folder, "--output", str(tmp_path / "plain")])
    output_df = spark.read.parquet(str(tmp_path / "plain"))
    assert rows(output_df, "station_code", "value") == [("001", 7), ("002", 1)]


def test_resent_dead_letters_reach_clean_table(topic, tmp_path):
    # Synthetic bad records: a quoted number, a quoted number with an ISO timestamp,
    # a decimal comma, and a quoted number from another day.
    topic.deliver(
        message(at(1), "2.5"),
        message("2026-01-01T02:00:00", "3", received=at(2)),
        message(at(3), "1,5"),
        message(at(24), "4"),
    )
    dead_letter_path = str(tmp_path / "letters")
    readings.start_dead_letters(topic.stream(), dead_letter_path, trigger=None).finish()
    main(["resend", dead_letter_path, "2026-01-01", str(topic.path)])
    clean_df = topic.run(readings.start_clean_readings)
    assert rows(clean_df, "observed_at", "value") == [(at(1), 2.5), (at(2), 3)]
