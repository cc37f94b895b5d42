"""Data quality checks: rejected rows, conflicting values, spelling variants and schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.geo import has_valid_coordinates
from gaugeworks.functions.labels import normalize_label
from gaugeworks.functions.numeric import percent
from gaugeworks.functions.parsing import evaluate_once, to_number, to_time
from gaugeworks.operators.cleaning import (
    count_duplicates,
    has_value,
    is_valid,
    parse_observations,
    parse_valid_readings,
)
from gaugeworks.operators.reports import count_readings
from gaugeworks.schema import (
    MEASUREMENT_COLUMNS,
    POINT_KEY,
    POSITION_COLUMNS,
    SERIES_KEY,
)
from gaugeworks.sources.scratch import checkpoint

LABEL_FIELDS = ["sensor", "unit", "department", "municipality", "station_name"]

# A number with one comma that cannot be a thousands separator, as in "1,5" or "0,125".
_DECIMAL_COMMA_PATTERN = r"^ *[+-]?([0-9]+,([0-9]{1,2}|[0-9]{4,})|0,[0-9]{3}) *\z"


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Add a `reason` column with each raw row's first validation failure, or null if valid."""
    value = F.col("observed_value")
    time = F.col("observed_at")
    number = to_number(value, ignore_commas=True)
    reason = (
        F.when(value.isNull(), "missing_value")
        .when(number.isNull(), "bad_value")
        .when(F.isnan(number), "nan_value")
        .when(time.isNull(), "missing_time")
        .when(to_time(time).isNull(), "bad_time")
    )
    return raw.withColumn("reason", evaluate_once(reason))


def build_station_quality_scorecard(raw: DataFrame) -> DataFrame:
    """Count the raw rows removed by cleaning, per station and cause, in a single scan."""
    distinct = count_duplicates(
        parse_observations(raw),
        ["station_code", *MEASUREMENT_COLUMNS, *POSITION_COLUMNS],
    )
    copies, valid = F.col("copies"), is_valid()

    def sum_if(condition: Column, row_count: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        distinct.groupBy("station_code")
        .agg(
            F.sum(copies).alias("n_raw"),
            sum_if(~has_value(), copies).alias("n_bad_value"),
            sum_if(has_value() & ~valid, copies).alias("n_bad_time"),
            sum_if(valid, copies - 1).alias("n_repeats"),
            F.count_if(valid).alias("n_clean"),
            F.count_if(valid & ~has_valid_coordinates()).alias("n_no_position"),
        )
        .withColumn(
            "pct_removed", percent(F.col("n_raw") - F.col("n_clean"), F.col("n_raw"))
        )
    )


def audit_decimal_commas(raw: DataFrame) -> DataFrame:
    """Summarize valid rows that use a decimal comma, per operator and sensor type.

    Cleaning treats every comma as a thousands separator, inflating these values at least tenfold.
    `avg_as_read` and `avg_as_meant` are the misparsed and corrected means. Duplicates are included.
    """
    raw_value = F.col("observed_value")
    corrected_value = to_number(F.replace(raw_value, F.lit(","), F.lit(".")))
    decimal_comma_rows = raw.filter(
        raw_value.contains(",") & raw_value.rlike(_DECIMAL_COMMA_PATTERN)
    )
    return (
        parse_valid_readings(decimal_comma_rows.withColumn("meant", corrected_value))
        .groupBy("entity", "sensor", "unit")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("station_code").alias("n_stations"),
            F.avg("value").alias("avg_as_read"),
            F.avg("meant").alias("avg_as_meant"),
        )
    )


def conflicting_readings(clean_readings: DataFrame) -> DataFrame:
    """Find timestamps at which a series has more than one distinct value."""
    return (
        count_readings(clean_readings.dropna(subset=SERIES_KEY), [*POINT_KEY, "value"])
        .groupBy(POINT_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.sum("n").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(F.col("n_values") > 1)
    )


def find_label_variants(
    df: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Map each label to `canonical`, the most frequent spelling with the same normalized form."""
    labels = checkpoint(
        count_readings(df, fields)
        .unpivot("n", list(fields), "field", "label")
        .filter(F.col("label").isNotNull())
        .groupBy("field", "label")
        .agg(F.sum("n").alias("n"))
        .withColumn("folded", normalize_label(F.col("label")))
    )
    canonical_labels = labels.groupBy("field", "folded").agg(
        F.min_by("label", F.struct(-F.col("n"), "label")).alias("canonical")
    )
    return labels.join(canonical_labels, ["field", "folded"]).select(
        "field", "label", "folded", "canonical", "n"
    )
