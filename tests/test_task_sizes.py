"""Test that task count, not task size, scales with table size. All readings are synthetic."""

import uuid

import pyarrow.parquet as pq
import pytest

from gaugeworks.plans import catalog
from gaugeworks.schema import LINE_SCHEMA, RAW_SCHEMA
from gaugeworks.sources import csv_export, tables
from gaugeworks.sources.sizing import TASK_BYTES_KEY
from tests.builders import HEADER, make_arrow_table, at, raw_row, write_tables

READINGS = [
    raw_row(at(minutes=-7 * i), str(i % 997 / 10), station_code=str(i % 40))
    for i in range(6000)
]
JOBS = [
    "peak_rain_intensity",
    "stuck_sensor_runs",
    "quarantine_rejected_rows",
    "clean_observations",
    "conflicting_readings",
    "quality_controlled_archive",
    "dedup_rows",
    "incremental_csv_load",
    "basin_daily_rainfall",
    "attach_bands",
    "flag_outliers",
    "station_registry",
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    folder = write_tables(tmp_path_factory.mktemp("archive"))
    path = tables.table_path(folder, "observations")
    pq.write_table(make_arrow_table(READINGS, RAW_SCHEMA), path, row_group_size=500)
    return folder


@pytest.fixture
def session(spark):
    """Return a session that would run one task per stage without size-based partitioning."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set(TASK_BYTES_KEY, "8k")
    return session


@pytest.mark.parametrize("name", JOBS)
def test_archive_scans_and_shuffles_are_partitioned_by_size(session, archive, name):
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        catalog.get_jobs()[name](session, archive).write.format("noop").mode(
            "overwrite"
        ).save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    parallel_stages = [
        stage for stage in stages if stage and stage.numCompletedTasks >= 4
    ]
    is_scan_only = name == "quarantine_rejected_rows"
    assert len(parallel_stages) >= (1 if is_scan_only else 2)


def test_preserves_user_config_that_yields_smaller_tasks(session, archive):
    user_conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "900",
    }
    for key, value in user_conf.items():
        session.conf.set(key, value)
    tables.read_observations(session, archive)
    assert {key: session.conf.get(key) for key in user_conf} == user_conf


def test_export_lines_table_is_partitioned_by_size(session, tmp_path):
    lines = [HEADER, *(",".join(row.values()) for row in READINGS)]
    numbered_lines = [(1, line_no, line) for line_no, line in enumerate(lines, 1)]
    path = tables.export_location(tmp_path)
    pq.write_table(
        make_arrow_table(numbered_lines, LINE_SCHEMA), path, row_group_size=500
    )
    raw_df = csv_export.scan_csv(session, path)
    assert raw_df.rdd.getNumPartitions() >= 4 and raw_df.count() == len(READINGS)
