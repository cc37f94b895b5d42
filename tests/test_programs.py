"""Test the three programs end to end on CSV files, through their entry points and the CLI."""

import csv
import gzip
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gaugeworks.cli import main
from gaugeworks.operators.cleaning import clean_observations
from gaugeworks.operators.maintenance import daily_report_table
from gaugeworks.plans import catalog, cleaning, reports, upkeep
from gaugeworks.programs.batch_reports import run_batch_reports, make_csv_report_sink
from gaugeworks.schema import LINE_SCHEMA
from gaugeworks.session import overridden
from gaugeworks.sources.csv_export import scan_csv, to_raw_rows, split_lines
from gaugeworks.streaming.hourly import get_hourly_table
from tests.builders import HEADER, at, rows, make_df
from tests.comparison import assert_matches_sql

# Synthetic export without coordinates.
SMALL_EXPORT = """\
FechaObservacion,ValorObservado,Departamento,DescripcionSensor
2026 Jan 01 12:10:00 AM,2,NORTE,PRECIPITACIÓN
2026 Jan 01 12:10:00 AM,2.0,NORTE,PRECIPITACIÓN
2026 Jan 01 12:50:00 AM,5,NORTE,PRECIPITACIÓN
2026 Jan 01 01:00:00 AM,"1,5",SUR,PRECIPITACIÓN
2026 Ene 01 01:00:00 AM,9,SUR,PRECIPITACIÓN
"""


@pytest.fixture(scope="module")
def csv_folder(data_dir, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("export")
    lines_by_file = defaultdict(list)
    lines = pq.read_table(Path(data_dir) / "export_lines.parquet").sort_by("line_no")
    for line in lines.to_pylist():
        lines_by_file[line["file_id"]].append(line["line_text"])
    for file_id, file_lines in lines_by_file.items():
        (export_dir / f"day {file_id}.csv").write_text(
            "\n".join(file_lines) + "\n", "utf-8"
        )
    return str(export_dir)


@pytest.fixture
def small_export(tmp_path) -> str:
    (tmp_path / "export.csv").write_text(SMALL_EXPORT, "utf-8")
    return str(tmp_path / "export.csv")


def test_files_split_across_partitions_use_their_own_headers(
    spark, data_dir, csv_folder
):
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "16384"}):
        file_id = F.regexp_extract("file_id", r"%20(\d+)\.csv$", 1).cast("bigint")
        raw_df = scan_csv(spark, csv_folder).withColumn("file_id", file_id)
        assert_matches_sql(
            raw_df, catalog.get_expected_sql(cleaning.csv_scan), data_dir
        )


def test_scan_handles_bom_crlf_and_gzip(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '"CodigoEstacion",Entidad\r\n007,Ñ\r\n'.encode("utf-8-sig")
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"Entidad,CodigoEstacion\nNA,008")
    )
    raw_df = scan_csv(spark, str(tmp_path))
    assert rows(raw_df, "station_code", "entity") == [("007", "Ñ"), ("008", "NA")]


def test_detects_header_after_leading_blank_lines(spark):
    files = {
        1: ["Entidad", "RED"],
        2: [*[" "] * 40, "Municipio,Entidad", "a,OTRA"],
        3: [""] * 40,
    }
    lines = [
        (file_id, *line)
        for file_id in files
        for line in enumerate(files[file_id], start=1)
    ]
    raw_df = to_raw_rows(split_lines(make_df(spark, lines, LINE_SCHEMA)))
    assert rows(raw_df, "file_id", "entity") == [(1, "RED"), (2, "OTRA")]


def test_oversized_lines_and_malformed_quotes_do_not_affect_other_lines(
    spark, tmp_path
):
    lines = [
        "Entidad,Municipio",
        "A" + ",x" * 50_000,
        'B,"open',
        'C,a"b,"c"d',
        "D,whole",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    lines_df = make_df(
        spark, [(1, *line) for line in enumerate(lines, start=1)], LINE_SCHEMA
    )
    for raw_df in (scan_csv(spark, str(tmp_path)), to_raw_rows(split_lines(lines_df))):
        actual = rows(raw_df, "entity", "municipality")
        assert len(actual) == 4 and (actual[0], actual[-1]) == (
            ("A", "x"),
            ("D", "whole"),
        )


def test_schema_inference_merges_codes_differing_by_leading_zeros(spark, tmp_path):
    lines = [f"{code},2026 Jan 01 01:00:00 AM,2.5" for code in ("007", "7")]
    header = "CodigoEstacion,FechaObservacion,ValorObservado"
    (tmp_path / "a.csv").write_text("\n".join([header, *lines]))

    def read_clean_rows(**options):
        raw_df = scan_csv(spark, str(tmp_path), **options).drop("file_id")
        return rows(clean_observations(raw_df), "station_code", "observed_at", "value")

    assert read_clean_rows() == [("007", at(1), 2.5), ("7", at(1), 2.5)]
    assert read_clean_rows(infer_schema=True) == [(7, at(1), 2.5)]


def test_batch_program_writes_top_rows_and_returns_full_reports(
    spark, data_dir, csv_folder, tmp_path
):
    reports_df = run_batch_reports(
        spark, csv_folder, make_csv_report_sink(str(tmp_path))
    )
    assert_matches_sql(
        reports_df, catalog.get_expected_sql(reports.batch_reports_from_csv), data_dir
    )

    def read_report(number: int) -> list[dict]:
        (report_path,) = tmp_path.glob(f"{number}_*/*.csv")
        return list(csv.DictReader(report_path.read_text("utf-8").splitlines()))

    row_counts = dict(rows(reports_df.groupBy("report").count())) | {1: 10}
    for number, row_limit in enumerate([10, 20, 20, 20, 20, 1, 10, 10], start=1):
        assert len(read_report(number)) == min(row_limit, row_counts[number])
    for number, sort_col in {
        4: "avg_precipitation_mm",
        5: "pct_outliers",
        7: "n",
        8: "n",
    }.items():
        values = [float(row[sort_col]) for row in read_report(number)]
        assert values == sorted(values, reverse=True)
    assert list(read_report(6)[0]) == ["n_raw", "n_clean", "n_removed", "pct_removed"]


def test_reports_command_prints_all_reports(spark, small_export, capsys):
    main(["reports", small_export])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "8.sensorunitcounts" in stdout and "|5|3|2|40.0|" in stdout
    assert stdout.index("|SUR|15.0|1|\n") < stdout.index("|NORTE|3.5|2|\n")


def test_header_only_export_produces_only_summary_report(spark, tmp_path):
    (tmp_path / "empty.csv").write_text(HEADER)
    reports_df = run_batch_reports(spark, str(tmp_path), deliver=lambda _: None)
    assert rows(reports_df, "report", "n", "n_raw") == [(6, 0, 0)]


def test_published_export_is_consumed_into_hourly_table(spark, small_export, tmp_path):
    topic = str(tmp_path / "topic")
    table_dir = str(tmp_path / "hourly")
    main(["publish", small_export, topic])
    main(["consume", topic, "--folder", table_dir, "--once"])
    assert rows(get_hourly_table(spark, table_dir).read().drop("last_run")) == [
        (at(0), at(1), "NORTE", 3.0, 3),
        (at(1), at(2), "SUR", 15.0, 1),
    ]


def test_producer_fails_on_missing_export_and_sends_nothing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        main(["publish", str(tmp_path / "absent.csv"), str(tmp_path / "topic")])
    assert not (tmp_path / "topic").exists()


def test_run_command_writes_job_result(spark, data_dir, tmp_path):
    main(["run", "top_sensors", data_dir, "--output", str(tmp_path / "top")])
    assert pq.read_table(tmp_path / "top").num_rows == 10


def test_load_command_is_idempotent(spark, small_export, tmp_path):
    for _ in range(2):
        main(["load", small_export, str(tmp_path / "clean")])
    assert rows(spark.read.parquet(str(tmp_path / "clean")), "value") == [
        (2,),
        (5,),
        (15,),
    ]


def test_update_command_resumes_from_stored_state(spark, data_dir, tmp_path):
    for _ in range(2):
        main(["update", "daily-report", data_dir, str(tmp_path)])
    stored_df = daily_report_table(spark, str(tmp_path)).read()
    assert_matches_sql(
        stored_df, catalog.get_expected_sql(upkeep.refresh_daily_sensor_stats), data_dir
    )


def test_load_command_appends_to_table_loaded_from_lines(
    spark, data_dir, small_export, tmp_path
):
    table_dir = str(tmp_path / "clean")
    output_dir = str(tmp_path / "shown")
    upkeep.incremental_csv_load(spark, data_dir, table_dir)
    initial_count = spark.read.parquet(table_dir).count()
    main(["load", small_export, table_dir])
    main(["show", table_dir, "--output", output_dir])
    assert spark.read.parquet(output_dir).count() == initial_count + 3


@pytest.mark.parametrize("split_bytes", ["128m", "16k"])
def test_detects_header_after_leading_blank_lines(spark, tmp_path, split_bytes):
    (tmp_path / "late.csv").write_text(
        "\n" * 40_000 + "Entidad,UnidadMedida\n" + "a,b\n" * 9000
    )
    (tmp_path / "prompt.csv").write_text("UnidadMedida\nc\nUnidadMedida\n")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        counts = rows(scan_csv(spark, str(tmp_path)).groupBy("entity", "unit").count())
    assert counts == [(None, "UnidadMedida", 1), (None, "c", 1), ("a", "b", 9000)]
