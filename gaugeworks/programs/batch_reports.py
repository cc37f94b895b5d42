"""The batch program: read a CSV export, clean it once, and write eight reports to a sink."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators import cleaning, reports
from gaugeworks.operators.outliers import count_outliers
from gaugeworks.operators.ranks import value_counts
from gaugeworks.session import run_concurrently
from gaugeworks.sources.csv_export import scan_csv
from gaugeworks.sources.scratch import checkpoint, materialize_to_parquet

STACKED_COLUMNS = [
    *("report", "year", "month", "day", "sensor", "department", "unit", "n"),
    *("avg_value", "min_value", "max_value", "stddev_value", "n_raw", "n_outliers"),
]


@dataclass(frozen=True)
class Report:
    """A report's full result, sort order and display row limit."""

    number: int
    name: str
    rows: DataFrame
    order: Sequence[Column | str]
    shown: int

    @property
    def head(self) -> DataFrame:
        """The first `shown` rows in sort order, which are written to the sink."""
        return reports.ordered_head(self.rows, self.order, self.shown)


ReportSink = Callable[[Sequence[Report]], None]


def print_reports(built: Sequence[Report]) -> None:
    """Print the head of each report to the console."""
    for report in built:
        print(f"{report.number}. {report.name.replace('_', ' ')}")
        report.head.show(report.shown, truncate=False)


def make_csv_report_sink(output_dir: str) -> ReportSink:
    """Create a sink that writes each report's head as CSV to a new `output_dir/<number>_<name>`."""

    def write_report(report: Report) -> None:
        report.head.write.options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        ).csv(f"{output_dir}/{report.number}_{report.name}")

    def write_reports(built: Sequence[Report]) -> None:
        run_concurrently(built[0].rows.sparkSession, write_report, built)

    return write_reports


def build_reports(raw: DataFrame) -> list[Report]:
    """Build all eight reports, parsing and deduplicating the raw rows only once."""
    required_columns = [*reports.PREVIEW_COLUMNS, "unit"]
    deduplicated = materialize_to_parquet(
        cleaning.count_duplicates(cleaning.parse_observations(raw), required_columns),
        "distinct",
    )
    clean = cleaning.add_calendar_parts(cleaning.drop_incomplete(deduplicated))
    # Pre-aggregate at the finest grain any report needs; all but the outliers roll up from it.
    fine_grained_stats = reports.compute_grouped_statistics(
        clean, [*reports.DAY_AND_SENSOR, "unit", "department"]
    )
    partial_stats = checkpoint(fine_grained_stats)

    daily_stats = reports.compute_pooled_statistics(
        partial_stats, reports.DAY_AND_SENSOR
    )
    monthly_stats = reports.compute_pooled_statistics(
        partial_stats, reports.MONTH_AND_DEPARTMENT, stddev=False
    )
    rain_stats = reports.compute_pooled_statistics(
        cleaning.filter_sensor(partial_stats), ["department"], stddev=False
    )
    ranking = rain_stats.select(
        "department", F.col("avg_value").alias("avg_precipitation_mm"), "n"
    )
    outlier_rates = checkpoint(
        count_outliers(checkpoint(value_counts(clean, ["sensor"])))
    )
    row_counts = deduplicated.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("n_raw"),
        F.count_if(cleaning.is_valid()).alias("n_clean"),
    )
    unit_counts = partial_stats.groupBy("sensor", "unit").agg(F.sum("n").alias("n"))
    sensor_counts = partial_stats.groupBy("sensor").agg(F.sum("n").alias("n"))
    ranking_order = [F.desc("avg_precipitation_mm"), "department"]
    return [
        Report(
            1,
            "preview",
            clean.select(reports.PREVIEW_COLUMNS),
            reports.PREVIEW_COLUMNS,
            10,
        ),
        Report(2, "daily_sensor_stats", daily_stats, reports.DAY_AND_SENSOR, 20),
        Report(
            3,
            "monthly_department_stats",
            monthly_stats,
            reports.MONTH_AND_DEPARTMENT,
            20,
        ),
        Report(4, "precipitation_ranking", ranking, ranking_order, 20),
        Report(
            5, "outlier_rates", outlier_rates, [F.desc("pct_outliers"), "sensor"], 20
        ),
        Report(
            6, "cleaning_summary", reports.with_removal_stats(row_counts), ["n_raw"], 1
        ),
        Report(7, "top_sensors", sensor_counts, [F.desc("n"), "sensor"], 10),
        Report(
            8, "sensor_unit_counts", unit_counts, [F.desc("n"), "sensor", "unit"], 10
        ),
    ]


def union_reports(built: Sequence[Report]) -> DataFrame:
    """Union the full results of all reports except the preview. Unused columns are null."""
    column_renames = {"avg_precipitation_mm": "avg_value", "n_clean": "n"}
    report_dfs = (
        report.rows.withColumnsRenamed(column_renames).withColumn(
            "report", F.lit(report.number)
        )
        for report in built
        if report.name != "preview"
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return combined.select(STACKED_COLUMNS)


def run_batch_reports(
    spark: SparkSession, path: str, deliver: ReportSink = print_reports
) -> DataFrame:
    """Build reports from the export at `path`, output their heads, and return the full results."""
    built = build_reports(scan_csv(spark, path).drop("file_id"))
    deliver(built)
    return union_reports(built)
