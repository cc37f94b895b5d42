"""Test that tables reach the same state however updates are retried, batched or interrupted."""

import shutil
from contextlib import contextmanager

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.operators import maintenance
from gaugeworks.operators.cleaning import clean_observations, parse_valid_readings
from gaugeworks.schema import REVISION_SCHEMA
from gaugeworks.sources.keyed_table import KeyedTable, open_table
from gaugeworks.streaming.hourly import backfill_hourly_precipitation
from tests.builders import at, raw_row, make_raw_df, rows, make_series_df, make_df

PAIR_SCHEMA = "name string, n int"
FIRST_EPOCH_DAY = 20454


def create_pairs_table(spark, path, **options) -> KeyedTable:
    return KeyedTable(
        spark, str(path), StructType.fromDDL(PAIR_SCHEMA), ["name"], **options
    )


def create_revisions_df(spark, *revisions):
    revision_rows = [
        row | {"revision_id": rev_id, "revised_at": at(hour)}
        for rev_id, hour, row in revisions
    ]
    return make_df(spark, revision_rows, REVISION_SCHEMA)


def test_upserts_deletions_and_compaction(spark, tmp_path):
    table = create_pairs_table(spark, tmp_path, compact_after=2)
    assert rows(table.read()) == []
    table.upsert(make_df(spark, [("a", 1), ("b", 1), (None, 1), ("c", 1)], PAIR_SCHEMA))
    table.upsert(
        make_df(spark, [(None, 2), ("a", 2)], PAIR_SCHEMA),
        make_df(spark, [("a",), ("b",)], PAIR_SCHEMA),
    )
    assert rows(table.read()) == [(None, 2), ("a", 2), ("c", 1)]
    table.upsert(make_df(spark, [("b", 3), ("a", 3)], PAIR_SCHEMA))
    assert rows(table.read()) == [(None, 2), ("a", 3), ("b", 3), ("c", 1)]
    assert all("snapshot" in file for file in table.read().inputFiles())


def test_open_table_requires_only_path(spark, tmp_path):
    assert open_table(spark, str(tmp_path)) is None
    table = create_pairs_table(spark, tmp_path)
    table.upsert(make_df(spark, [("a", 1), ("b", 1)], PAIR_SCHEMA))
    table.upsert(
        make_df(spark, [], PAIR_SCHEMA),
        superseded=make_df(spark, [("a",)], PAIR_SCHEMA),
    )
    assert rows(open_table(spark, str(tmp_path)).read()) == [("b", 1)]
    table.upsert(make_df(spark, [], PAIR_SCHEMA))
    assert rows(open_table(spark, str(tmp_path)).read()) == [("b", 1)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = create_pairs_table(spark, tmp_path)
    table.upsert(make_df(spark, [("a", 1)], PAIR_SCHEMA))
    failing_expr = F.when(F.col("id") < 3, 9).otherwise(F.raise_error("lost"))
    failing_df = spark.range(4).select(
        F.lit("a").alias("name"), failing_expr.alias("n")
    )
    with pytest.raises((PySparkException, Py4JError)):
        table.upsert(failing_df, label="second")
    assert rows(table.read()) == [("a", 1)] and not table.has_label("second")
    table.upsert(make_df(spark, [("a", 2)], PAIR_SCHEMA), label="second")
    assert rows(table.read()) == [("a", 2)] and table.has_label("second")


def test_compaction_keeps_latest_label_and_tolerates_interruption(spark, tmp_path):
    table = create_pairs_table(spark, tmp_path)
    table.upsert(make_df(spark, [("a", 1)], PAIR_SCHEMA), label="batch0")
    (tmp_path / "000000001-generation" / "000000000-snapshot-batch0").mkdir(
        parents=True
    )
    table.upsert(make_df(spark, [("b", 2)], PAIR_SCHEMA), label="batch1")
    table.compact()
    assert table.has_label("batch1") and not table.has_label("batch2")
    assert rows(table.read()) == [("a", 1), ("b", 2)]
    assert all("000000002-generation" in file for file in table.read().inputFiles())


def test_union_of_valid_and_quarantined_rows_equals_input(spark, tmp_path):
    raw_df = make_raw_df(
        spark, [raw_row(), raw_row(), raw_row(None, ""), raw_row(None, "")]
    )
    valid_df, rejected_df = maintenance.quarantine_rejected_rows(
        raw_df, str(tmp_path / "mixed")
    )
    assert rows(rejected_df, "reason") == [("bad_value",)] * 2
    assert rows(valid_df.union(rejected_df.drop("reason"))) == rows(raw_df)
    _, rejected_df = maintenance.quarantine_rejected_rows(
        valid_df, str(tmp_path / "all-valid")
    )
    assert rows(rejected_df) == []


def test_incremental_load_deduplicates_readings_and_keeps_first_file_id(
    spark, tmp_path
):
    def load(*files):
        raw = [
            raw_row(at(hour), longitude=None) | {"file_id": file_id}
            for file_id, hours in files
            for hour in hours
        ]
        valid_df = parse_valid_readings(
            make_df(spark, raw, REVISION_SCHEMA + ", file_id bigint")
        )
        stored_df = maintenance.append_new_readings(valid_df, str(tmp_path / "clean"))
        return rows(stored_df, "observed_at", "file_id")

    assert load((1, [0, 0])) == [(at(0), 1)]
    expected = [(at(0), 1), (at(1), 1), (at(30), 2)]
    assert load((1, [0, 0, 1]), (2, [1, 30])) == expected
    assert load((2, [1, 30])) == expected


def test_uncommitted_files_from_killed_load_are_excluded(spark, tmp_path):
    readings_df = parse_valid_readings(make_raw_df(spark, [raw_row()])).withColumn(
        "file_id", F.lit(1)
    )
    maintenance.append_new_readings(readings_df, str(tmp_path / "finished"))
    # A completed task's output is left here if the application dies before the job commits.
    uncommitted_path = tmp_path / "killed" / "_temporary" / "0" / "task_1_0001_m_000000"
    shutil.copytree(tmp_path / "finished", uncommitted_path)
    assert (
        maintenance.append_new_readings(readings_df, str(tmp_path / "killed")).count()
        == 1
    )


def test_older_revision_never_overwrites_newer_revision(spark, tmp_path):
    current_table = maintenance.current_values_table(spark, str(tmp_path))
    archive_df = make_series_df(spark, [(at(0), 1), (at(1), 1), (at(2), 1)])
    newer_df = create_revisions_df(
        spark, (1, 9, raw_row(at(0), "5")), (4, 8, raw_row(at(1), "1"))
    )
    older_df = create_revisions_df(
        spark,
        (2, 8, raw_row(at(0), "6")),
        (3, 8, raw_row(at(1), "7")),
        (5, 8, raw_row(at(3), "8")),
        (6, 9, raw_row(at(3), "inf")),
    )
    for revisions_df in (newer_df, older_df, older_df):
        maintenance.create_current_values(archive_df, current_table)
        maintenance.merge_revisions(revisions_df, current_table)
    assert rows(
        current_table.read(), "observed_at", "value", "archive_value", "status"
    ) == [
        (at(0), 5, 1, "updated"),
        (at(1), 1, 1, "confirmed"),
        (at(2), 1, 1, "kept"),
        (at(3), 8, None, "inserted"),
    ]


@contextmanager
def unreadable(folder, day: int):
    """Temporarily corrupt the Parquet files in one day's partition."""
    backups = {
        file: file.read_bytes() for file in folder.rglob(f"*={day}_{day}/*.parquet")
    }
    assert backups
    for file in backups:
        file.write_bytes(b"unreadable")
    yield
    for file, content in backups.items():
        file.write_bytes(content)


def test_merge_reads_only_revised_day_partition(spark, tmp_path):
    current_table = maintenance.current_values_table(spark, str(tmp_path))
    maintenance.create_current_values(
        make_series_df(spark, [(at(0), 1), (at(24), 1)]), current_table
    )
    with unreadable(tmp_path, FIRST_EPOCH_DAY + 1):
        maintenance.merge_revisions(
            create_revisions_df(spark, (1, 9, raw_row(at(0), "5"))), current_table
        )
    assert rows(current_table.read(), "observed_at", "value") == [
        (at(0), 5),
        (at(24), 1),
    ]


def test_compaction_does_not_rewrite_other_day_partitions(spark, tmp_path):
    table = create_pairs_table(
        spark, tmp_path / "a=b [c]", day=F.length("name"), compact_after=2
    )
    table.upsert(make_df(spark, [("a", 0), ("bb", 0)], PAIR_SCHEMA))
    original_files = table.read([2]).inputFiles()
    for n in (1, 2):
        table.upsert(make_df(spark, [("a", n)], PAIR_SCHEMA))
    assert ["snapshot" in file for file in table.read([1]).inputFiles()] == [True]
    assert table.read([2]).inputFiles() == original_files
    assert rows(table.read()) == [("a", 2), ("bb", 0)]


def test_append_rejects_clean_table_with_mismatched_schema(spark, tmp_path):
    readings_df = parse_valid_readings(make_raw_df(spark, [raw_row()])).withColumn(
        "file_id", F.lit(1)
    )
    readings_df.write.parquet(str(tmp_path / "observed_on=2026-01-01"))
    with pytest.raises(ValueError, match="file_id"):
        maintenance.append_new_readings(readings_df, str(tmp_path))


def test_refresh_rewrites_only_affected_days_and_drops_empty_groups(spark, tmp_path):
    report_table = maintenance.daily_report_table(spark, str(tmp_path))
    clean_df = clean_observations(
        make_raw_df(spark, [raw_row(at(0), sensor="OLD"), raw_row(at(24))])
    )
    maintenance.create_daily_report(clean_df, report_table)
    relabelled_df = create_revisions_df(
        spark, (1, 9, raw_row(at(0), "4", sensor="NEW"))
    )
    with unreadable(tmp_path, FIRST_EPOCH_DAY + 1):
        maintenance.refresh_daily_report(relabelled_df, report_table)
    assert rows(report_table.read(), "day", "sensor", "avg_value", "refreshed") == [
        (1, "NEW", 4, True),
        (2, "PRECIPITACIÓN", 1, False),
    ]


def test_refresh_accepts_revisions_with_extreme_dates(spark, tmp_path):
    report_table = maintenance.daily_report_table(spark, str(tmp_path))
    timestamps = [
        "0001 Jan 01 12:00:00 AM",
        "1582 Oct 10 01:00:00 AM",
        "9999 Dec 31 11:59:59 PM",
    ]
    revisions_df = create_revisions_df(
        spark, *((rev_id, 9, raw_row(ts)) for rev_id, ts in enumerate(timestamps))
    )
    maintenance.refresh_daily_report(revisions_df, report_table)
    assert rows(report_table.read(), "year", "day") == [(1, 1), (1582, 10), (9999, 31)]


def test_backfill_overwrites_only_covered_hours(spark, tmp_path):
    def backfill(*raw):
        clean_df = clean_observations(make_raw_df(spark, raw))
        stored_df = backfill_hourly_precipitation(clean_df, str(tmp_path))
        return rows(stored_df, "window_start", "department", "n")

    backfill(raw_row(at(0)), raw_row(at(1)))
    assert backfill(raw_row(at(1, 59), department=None)) == [
        (at(0), "NORTE", 1),
        (at(1), None, 1),
    ]
