"""Test data builders. All stations, names and readings are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.schema import (
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_SCHEMA,
    SOURCE_NAMES,
    SPEC_SCHEMA,
)
from gaugeworks.sources.topic import read_topic_stream
from tests.comparison import strip_time_zones

START = datetime(2026, 1, 1)
POINT_SCHEMA = (
    "station_code string, sensor_code string, observed_at timestamp, value double"
)
HEADER = ",".join(SOURCE_NAMES.values())
SPECS = [
    ("TEMPERATURA", "°C", "temperature", "°C", 1.0, 0.0, -15.0, 48.0, 7.0),
    ("TEMPERATURA", "°F", "temperature", "°C", 5 / 9, -160 / 9, -15.0, 48.0, 7.0),
    ("HUMEDAD", "%", "humidity", "%", 1.0, 0.0, 0.0, 100.0, 35.0),
    ("PRECIPITACIÓN", "mm", "precipitation", "mm", 1.0, 0.0, 0.0, 200.0, None),
    ("SAT - PRECIPITACION", "mm", "precipitation", "mm", 1.0, 0.0, 0.0, 200.0, None),
    ("NIVEL", "cm", "river_level", "m", 0.01, 0.0, 0.0, 25.0, 2.0),
]


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def format_raw_time(time: datetime) -> str:
    return time.strftime("%Y %b %d %I:%M:%S %p")


def raw_row(
    time: datetime | str | None = START, value: str | None = "1", **fields
) -> dict:
    return {
        "station_code": "001",
        "sensor_code": "01",
        "observed_at": format_raw_time(time) if isinstance(time, datetime) else time,
        "observed_value": value,
        "station_name": "LA LOMA",
        "department": "NORTE",
        "municipality": "ALTO",
        "hydro_zone": "CUENCA",
        "latitude": "4.5",
        "longitude": "-74.1",
        "sensor": "PRECIPITACIÓN",
        "unit": "mm",
        "entity": "RED",
    } | fields


def payload(time: datetime | str | None = START, value=1.0, **fields) -> bytes:
    row = raw_row(time, value, **fields)
    return json.dumps(
        {SOURCE_NAMES[name]: field for name, field in row.items()}
    ).encode()


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_raw_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, rows, RAW_SCHEMA)


def make_series_df(spark: SparkSession, points) -> DataFrame:
    """Build a single-series DataFrame from (time, value) pairs."""
    return make_df(
        spark, [("001", "01", time, value) for time, value in points], POINT_SCHEMA
    )


def make_specs_df(spark: SparkSession) -> DataFrame:
    return make_df(spark, SPECS, SPEC_SCHEMA)


def write_tables(folder: Path, observations=(), messages=(), lines=()) -> str:
    """Populate a data directory from raw rows, (received_at, payload) pairs and one export's lines."""
    tables = {
        "observations": (observations, RAW_SCHEMA),
        "topic_messages": (
            [(0, i, *msg) for i, msg in enumerate(messages)],
            MESSAGE_SCHEMA,
        ),
        "logger_messages": ([], MESSAGE_SCHEMA),
        "export_lines": (
            [(1, i, line) for i, line in enumerate(lines, 1)],
            LINE_SCHEMA,
        ),
        "sensor_specs": (SPECS, SPEC_SCHEMA),
    }
    for name, rows_and_schema in tables.items():
        pq.write_table(make_arrow_table(*rows_and_schema), folder / f"{name}.parquet")
    return str(folder)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving order, with UTC timestamps regardless of the local time zone."""
    return strip_time_zones(df.toArrow()).to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    row_tuples = [tuple(record.values()) for record in records(selected)]
    return sorted(
        row_tuples, key=lambda row: [(field is not None, field) for field in row]
    )


class FolderTopic:
    """A file-backed topic that tests write to one batch at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.path = folder / "topic"
        self.job_folder = str(folder / "job")
        self.path.mkdir()
        self.sent = 0

    def deliver(self, *messages: tuple[datetime, bytes | None]) -> None:
        with_offsets = [
            (0, self.sent + i, *message) for i, message in enumerate(messages)
        ]
        temp_path = self.path / f".{self.sent}.parquet"
        pq.write_table(make_arrow_table(with_offsets, MESSAGE_SCHEMA), temp_path)
        temp_path.rename(self.path / f"{self.sent}.parquet")
        self.sent += len(messages)

    def stream(self) -> DataFrame:
        return read_topic_stream(self.spark, str(self.path))

    def run(self, start_job, *messages, lookups=(), **options) -> DataFrame:
        """Publish messages, restart the job, wait for it to catch up and return its result."""
        if messages:
            self.deliver(*messages)
        self.job = start_job(
            self.stream(), *lookups, self.job_folder, trigger=None, **options
        )
        return self.job.finish()


def message(time: datetime, value=1.0, received: datetime | None = None, **fields):
    """Build a (received_at, payload) pair. Arrival time defaults to the observation time."""
    return received or time, payload(time, value, **fields)
