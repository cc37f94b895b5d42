"""Tests that no task buffers an entire large row group in memory. All readings are synthetic."""

import json
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeworks.plans import catalog
from gaugeworks.schema import RAW_SCHEMA
from gaugeworks.sources import tables
from gaugeworks.sources.sizing import TASK_BYTES_KEY
from tests.builders import make_arrow_table, at, raw_row, write_tables

READINGS = [
    *(
        raw_row(at(minutes=-i), str(i % 97 / 4), station_code=str(i % 80))
        for i in range(9000)
    ),
    *(raw_row(at(minutes=-60 * i), "2.5", station_code="stuck") for i in range(200)),
    *(raw_row(at(minutes=0), value) for value in ("1", "1.0", "2", "none")),
]
JOBS = [
    "stuck_sensor_runs",
    "quarantine_rejected_rows",
    "clean_observations",
    "conflicting_readings",
    "quality_controlled_archive",
    "dedup_rows",
    "basin_daily_rainfall",
    "attach_bands",
    "flag_outliers",
    "station_registry",
]


def write_archive(folder, readings, row_group_size: int) -> str:
    folder = write_tables(folder)
    path = tables.table_path(folder, "observations")
    pq.write_table(
        make_arrow_table(readings, RAW_SCHEMA), path, row_group_size=row_group_size
    )
    return folder


@pytest.fixture(scope="module")
def one_group(spark, tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("one-group"), READINGS, len(READINGS))


@pytest.fixture
def session(spark):
    """Create a session that targets about 1,000 rows per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set(TASK_BYTES_KEY, "8k")
    return session


@contextmanager
def event_log(spark, folder):
    """Write a Spark event log to `folder` for the enclosed block, and yield its path."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = spark_context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", attempt_id, log_dir_uri, conf, spark_context.hadoopConfiguration()
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield folder / "events"
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()


def get_max_buffered_rows(log_path) -> int:
    """Return the maximum number of rows written by any task that used a hash table or a sort."""
    events = map(json.loads, log_path.read_text("utf-8").splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return max(
        (
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            + task["Output Metrics"]["Records Written"]
            if task["Peak Execution Memory"]
            else 0
        )
        for task in task_metrics
    )


def collect_rounded_rows(df) -> list[str]:
    columns = [
        F.round(name, 6) if dtype == "double" else name for name, dtype in df.dtypes
    ]
    return sorted(map(str, df.select(columns).collect()))


@pytest.mark.parametrize("name", JOBS)
def test_large_row_group_is_not_buffered_by_single_task(
    spark, session, one_group, tmp_path, name
):
    job = catalog.get_jobs()[name]
    with event_log(session, tmp_path) as log_path:
        rows = collect_rounded_rows(job(session, one_group))
    assert get_max_buffered_rows(log_path) < len(READINGS) / 3
    assert rows and rows == collect_rounded_rows(job(spark, one_group))


def test_duplicate_readings_do_not_skew_partitions(session, tmp_path):
    readings = READINGS + READINGS[:1] * 20_000
    raw_df = tables.read_observations_for_grouping(
        session, write_archive(tmp_path, readings, len(readings))
    )
    partition_sizes = [
        row["count"] for row in raw_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(readings) and max(partition_sizes) < 2000


def test_small_row_groups_are_not_shuffled(session, tmp_path, capsys):
    tables.read_observations_for_grouping(
        session, write_archive(tmp_path, READINGS, 500)
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_predicate_pushdown_and_column_pruning_apply_to_large_row_group(
    session, one_group, capsys
):
    raw_df = tables.read_observations_for_grouping(session, one_group)
    raw_df.filter(F.col("unit") == "mm").select("sensor").explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "EqualTo(unit,mm)" in plan
    assert "station_name" not in plan
