"""Parsing, validation and deduplication of raw text rows.

A row is *valid* if its time and value parse and the value is not NaN. The *clean* readings are
the valid rows, deduplicated after parsing. Every step except deduplication is stateless and also
works on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.digest import DIGEST_COLUMNS, digest
from gaugeworks.functions.labels import PRECIPITATION
from gaugeworks.functions.parsing import TIME_FORMAT, evaluate_once, to_number, to_time
from gaugeworks.schema import MEASUREMENT_COLUMNS, POSITION_COLUMNS


def parse_number(
    rows: DataFrame, column: str = "observed_value", into: str = "value"
) -> DataFrame:
    """Parse a text column as a number and rename it to `into`. Unparseable values become null.

    A comma always counts as a thousands separator: "1,011.25" is 1011.25, and "1,5" is 15.
    """
    number = to_number(F.col(column), ignore_commas=True)
    return rows.withColumn(column, evaluate_once(number)).withColumnRenamed(
        column, into
    )


def parse_timestamp(
    rows: DataFrame, column: str = "observed_at", fmt: str = TIME_FORMAT
) -> DataFrame:
    """Parse a text column as a timestamp in the session time zone, or null if unparseable."""
    return rows.withColumn(column, evaluate_once(to_time(F.col(column), fmt)))


def has_value() -> Column:
    """Return whether a parsed row's value is a number other than NaN; never null."""
    return F.col("value").isNotNull() & ~F.isnan("value")


def is_valid() -> Column:
    """Return whether a parsed row has both a timestamp and a value; never null."""
    return has_value() & F.col("observed_at").isNotNull()


def drop_incomplete(
    rows: DataFrame, required: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Drop the rows in which a required column is null or NaN. Infinite values are kept."""
    return rows.dropna(subset=list(required))


def cast_coordinates(rows: DataFrame) -> DataFrame:
    """Cast latitude and longitude to numbers, if both columns exist. No row is dropped."""
    if not set(POSITION_COLUMNS) <= set(rows.columns):
        return rows
    return rows.withColumns({name: to_number(F.col(name)) for name in POSITION_COLUMNS})


def add_calendar_parts(readings: DataFrame) -> DataFrame:
    """Add the `year`, `month`, `day` and `hour` of each reading."""
    parts = {"year": F.year, "month": F.month, "day": F.day, "hour": F.hour}
    return readings.withColumns(
        {name: part("observed_at") for name, part in parts.items()}
    )


def filter_sensor(rows: DataFrame, substring: str = PRECIPITATION) -> DataFrame:
    """Keep the rows whose sensor description contains `substring` (case-sensitive)."""
    return rows.filter(F.col("sensor").contains(substring))


def digest_other_columns(rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Select `keep_columns` and a hash digest of all other columns."""
    return rows.select(
        *keep_columns,
        *digest([name for name in rows.columns if name not in keep_columns])
    )


def count_duplicates(rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return the `keep_columns` of each distinct row, with its occurrence count in `copies`.

    Rows are compared on all columns, but the other columns are shuffled only as a digest.
    Labels make up most of a reading, so this shuffles about a third of the bytes.
    """
    copies = F.count("*").alias("copies")
    return (
        digest_other_columns(rows, keep_columns)
        .groupBy(*keep_columns, *DIGEST_COLUMNS)
        .agg(copies)
        .drop(*DIGEST_COLUMNS)
    )


def dedup_rows(rows: DataFrame, keep_columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate rows on all columns, returning only `keep_columns` if given.

    Partial aggregation removes duplicates before the shuffle, so a frequent row is not a hot key.
    """
    return (
        rows.distinct()
        if keep_columns is None
        else count_duplicates(rows, keep_columns).drop("copies")
    )


def parse_observations(raw: DataFrame) -> DataFrame:
    """Parse the value, timestamp and coordinates of every raw row."""
    return (
        raw.transform(parse_number)
        .transform(parse_timestamp)
        .transform(cast_coordinates)
    )


def parse_valid_readings(raw: DataFrame) -> DataFrame:
    """Return the parsed valid rows. Duplicates are kept to save a shuffle where they are harmless."""
    return drop_incomplete(parse_observations(raw))


def clean_observations(
    raw: DataFrame, label_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the clean readings. Calendar parts are added last, to keep them out of the shuffle.

    Pass the `label_columns` that are needed besides time and value to get the same rows, with only
    those columns, for a much smaller shuffle.
    """
    keep_columns = (
        None if label_columns is None else [*MEASUREMENT_COLUMNS, *label_columns]
    )
    return add_calendar_parts(dedup_rows(parse_valid_readings(raw), keep_columns))
