"""Tests that task size is bounded regardless of compression ratio. All readings are synthetic."""

import json

import pytest

from gaugeworks.plans import reports, stations
from gaugeworks.sources.sizing import TASK_BYTES_KEY
from tests.builders import at, raw_row
from tests.test_large_row_groups import event_log, write_archive

STATIONS, TIMES = 6, 3000
MOSTLY_DRY_ROWS = [
    raw_row(at(minutes=10 * i), "0" if i else "7.5", station_code=str(station))
    for station in range(STATIONS)
    for i in range(TIMES)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    readings = MOSTLY_DRY_ROWS + MOSTLY_DRY_ROWS[:10]
    return write_archive(tmp_path_factory.mktemp("mostly-dry"), readings, len(readings))


@pytest.fixture
def run(spark, archive, tmp_path):
    """Provide a job runner that targets about 1,000 rows per task.

    The runner returns the job's rows and the maximum shuffle records read by any grouping task.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set(TASK_BYTES_KEY, "8k")

    def run_with_metrics(job) -> tuple[list, int]:
        with event_log(session, tmp_path) as log_path:
            rows = job(session, archive).collect()
        events = map(json.loads, log_path.read_text("utf-8").splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        grouping_tasks = (
            task for task in task_metrics if task["Peak Execution Memory"]
        )
        return rows, max(
            task["Shuffle Read Metrics"]["Total Records Read"]
            for task in grouping_tasks
        )

    return run_with_metrics


def test_attach_bands_has_bounded_task_size(run):
    rows, max_task_rows = run(reports.attach_bands)
    assert len(rows) == len(MOSTLY_DRY_ROWS) and {
        (row.p01, row.p99) for row in rows
    } == {(0, 0)}
    assert max_task_rows < 2000


def test_flag_outliers_has_bounded_task_size(run):
    rows, max_task_rows = run(reports.flag_outliers)
    assert len(rows) == len(MOSTLY_DRY_ROWS)
    assert [row.value for row in rows if row.is_outlier] == [7.5] * STATIONS
    assert max_task_rows < 2000


def test_station_registry_has_bounded_task_size(run):
    rows, max_task_rows = run(stations.station_registry)
    assert [(row.station_name, row.n) for row in rows] == [
        ("LA LOMA", TIMES)
    ] * STATIONS
    assert max_task_rows < 2000
