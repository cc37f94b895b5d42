"""Read CSV exports in which each file has its own header.

Spark's CSV reader applies the first file's header to all files, which silently misaligns columns
under schema drift. This module reads fields by position and maps them to columns using their
source file's header. An export is UTF-8 with one row per line, stored either as CSV files or as
a `.parquet` table of their lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.parsing import evaluate_once
from gaugeworks.operators.column_types import cast_to_inferred_types
from gaugeworks.operators.joins import broadcast_if_small, estimate_table_bytes
from gaugeworks.schema import LINE_SCHEMA, RAW_COLUMNS, SOURCE_NAMES
from gaugeworks.session import configure
from gaugeworks.sources.scratch import checkpoint_with_metrics, materialize_to_parquet
from gaugeworks.sources.sizing import tune_task_size

# Standard CSV quoting: a quote inside a quoted field is escaped by doubling it. Even in permissive
# mode a line with more than `maxColumns` fields fails the job, e.g. if a file lost its line breaks.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "maxColumns": str(1 << 20),
}
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Search this many leading lines for headers first; the filter is pushed down to the scan.
_HEADER_SEARCH_LINES = 16


@dataclass(frozen=True)
class Export:
    """A CSV export parsed into positional fields.

    `headers` has one row per file: `file_id` and the array of column `names`. `records` has one
    row per data line: `file_id`, the array of `fields` (null where empty or truncated), and
    `places`, the position of each of the 13 known columns in the source file.
    """

    headers: DataFrame
    records: DataFrame


@dataclass(frozen=True)
class _Headers:
    """Each file's `header_no` and `names`, with the maximum column count and the table's size."""

    rows: DataFrame
    width: int
    size_bytes: int

    def attach(self, records: DataFrame) -> DataFrame:
        positions = (
            F.nullif(F.array_position("names", header), F.lit(0))
            .cast("int")
            .alias(name)
            for name, header in SOURCE_NAMES.items()
        )
        file_layouts = self.rows.select(
            "file_id", "header_no", F.struct(*positions).alias("places")
        )
        return records.join(
            broadcast_if_small(file_layouts, self.size_bytes), "file_id"
        )

    def export(self, records: DataFrame) -> Export:
        return Export(
            self.rows.drop("header_no"), records.select("file_id", "fields", "places")
        )


def read_export(spark: SparkSession, path: str) -> Export:
    """Read an export from a file, folder or glob pattern. Raises if nothing matches the path."""
    configure(spark)
    if path.rstrip("/").endswith(".parquet"):
        tune_task_size(spark, path)
        return split_lines(spark.read.schema(LINE_SCHEMA).parquet(path))
    return _split_files(spark, path)


def scan_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Return one raw row per data line: `file_id` and the 13 fields as unmodified strings.

    With `infer_schema`, columns that contain only numbers are cast to numeric types.
    """
    raw = to_raw_rows(read_export(spark, path))
    return cast_to_inferred_types(raw, RAW_COLUMNS) if infer_schema else raw


def to_raw_rows(export: Export) -> DataFrame:
    """Map fields to named columns. Missing columns are null and unknown ones are ignored."""
    columns = (
        F.try_element_at("fields", F.col("places")[name]).alias(name)
        for name in RAW_COLUMNS
    )
    return export.records.select("file_id", *columns)


def split_lines(lines: DataFrame) -> Export:
    """Parse a table of `file_id`, `line_no` and `line_text` into headers and records."""
    non_blank_lines = lines.filter(_is_non_blank(F.col("line_text")))
    in_search_range = F.col("line_no") <= _HEADER_SEARCH_LINES
    longer_files = lines.filter(~in_search_range).select("file_id").distinct()
    header_candidates = non_blank_lines.filter(in_search_range).unionByName(
        longer_files, allowMissingColumns=True
    )
    return _parse_data_lines(
        non_blank_lines,
        _read_first_line_headers(header_candidates)
        or _read_first_line_headers(non_blank_lines),
    )


def _split_files(spark: SparkSession, path: str) -> Export:
    """Parse CSV files of any size into headers and records, using the file path as `file_id`.

    Spark's CSV reader looks for a header only in a file's first split. If any first split is
    entirely blank, fall back to parsing the export as text lines.
    """
    file_id = F.col("_metadata.file_path").alias("file_id")
    split_start = F.col("_metadata.file_block_start")
    is_non_blank = _is_non_blank(F.col("value"))
    line_no = F.when(
        is_non_blank, F.struct(split_start, F.monotonically_increasing_id())
    )
    line_columns = [
        file_id,
        line_no.alias("line_no"),
        F.col("value").alias("line_text"),
    ]
    lines = spark.read.text(path)
    headers = _read_first_line_headers(
        lines.filter(split_start == 0).select(line_columns)
    )
    if headers is None:
        non_blank_lines = materialize_to_parquet(
            lines.filter(is_non_blank).select(line_columns), "lines"
        )
        return _parse_data_lines(
            non_blank_lines, _read_first_line_headers(non_blank_lines)
        )
    parsed = spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=_positional_schema(headers.width), header=True, encoding="UTF-8"
    )
    records = parsed.select(file_id, F.array(*parsed.columns).alias("fields"))
    return headers.export(headers.attach(records))


def _parse_data_lines(non_blank_lines: DataFrame, headers: _Headers) -> Export:
    data_lines = headers.attach(non_blank_lines).filter(
        F.col("line_no") > F.col("header_no")
    )
    return headers.export(_parse_fields(data_lines, headers.width))


def _read_first_line_headers(lines: DataFrame) -> _Headers | None:
    """Parse each file's first line as its header. Return None if any file has no candidate line."""
    header_text = F.ltrim(F.min_by("line_text", "line_no"), F.lit(_BYTE_ORDER_MARK))
    unquoted = F.regexp_replace("line_text", '"[^"]*"', "")
    header_lines = (
        lines.groupBy("file_id")
        .agg(F.min("line_no").alias("header_no"), header_text.alias("line_text"))
        .withColumn("width", F.size(F.split(unquoted, ",")))
    )
    header_lines, metrics = checkpoint_with_metrics(
        header_lines,
        missing=F.count_if(F.isnull("header_no")),
        width=F.max("width"),
        size=estimate_table_bytes(header_lines),
    )
    if metrics["missing"]:
        return None
    num_fields = metrics["width"] or 1
    column_names = F.slice("fields", 1, "width").alias("names")
    parsed_headers = _parse_fields(header_lines, num_fields).select(
        "file_id", "header_no", column_names
    )
    return _Headers(parsed_headers, num_fields, metrics["size"])


def _parse_fields(lines: DataFrame, num_fields: int) -> DataFrame:
    record = F.from_csv("line_text", _positional_schema(num_fields), _CSV_OPTIONS)
    parsed = lines.withColumn("record", evaluate_once(record))
    return parsed.withColumn("fields", F.array("record.*")).drop("line_text", "record")


def _positional_schema(num_fields: int) -> str:
    return ", ".join(f"field_{position} string" for position in range(num_fields))


def _is_non_blank(line: Column) -> Column:
    """Match lines with more than spaces and control characters, as Spark's CSV reader does."""
    return line.rlike(r"[^\x00-\x20]")
