"""Recover readings that cleaning rejects only because of formatting errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.parsing import evaluate_once, to_number, to_time
from gaugeworks.operators.cleaning import (
    has_value,
    is_valid,
    parse_observations,
    parse_valid_readings,
)
from gaugeworks.operators.joins import broadcast_if_small, estimate_table_bytes
from gaugeworks.operators.messages import decode_messages
from gaugeworks.schema import MESSAGE_ID_COLUMNS, POINT_KEY, READING_COLUMNS
from gaugeworks.sources.scratch import checkpoint_with_metrics

# The Spanish month abbreviations that differ from the English ones.
SPANISH_MONTHS = {"Ene": "Jan", "Abr": "Apr", "Ago": "Aug", "Dic": "Dec"}

_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_SINGLE_DIGIT_PATTERN = r" (\d)(?=[ :])"


def parse_misspelt_times(rows: DataFrame) -> DataFrame:
    """Normalise and parse `observed_at` (null on failure), recording the fix applied in `repair`.

    Only unambiguous strings are repaired. "15:00:00 PM" and 30 February are not, because there is
    no way to tell which field is wrong.
    """
    text = F.col("observed_at")
    repair_type = (
        F.when(text.contains("-"), "iso")
        .when(text.rlike(_SINGLE_DIGIT_PATTERN), "single_digits")
        .when(text.rlike("(?i)" + "|".join(SPANISH_MONTHS)), "spanish_month")
        .when(text != F.trim(text), "padding")
    )
    normalised_text = F.regexp_replace(F.trim(text), _SINGLE_DIGIT_PATTERN, " 0$1")
    for spanish, english in SPANISH_MONTHS.items():
        normalised_text = F.regexp_replace(normalised_text, f"(?i){spanish}", english)
    timestamp = evaluate_once(F.coalesce(to_time(text), to_time(text, _ISO_FORMAT)))
    normalised_df = rows.withColumns(
        {"observed_at": normalised_text, "repair": repair_type}
    )
    return normalised_df.withColumn("observed_at", timestamp)


def repair_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return distinct readings recovered by timestamp repair, with the original text in `written`.

    `status` compares each with the valid rows for its series and timestamp: `new` if there are
    none, `known` if they all match its value, and `conflict` otherwise. New rows are safe to load.
    """
    recovered = (
        parse_observations(raw_df.withColumn("written", F.col("observed_at")))
        .filter(has_value() & F.isnull("observed_at"))
        .withColumn("observed_at", F.col("written"))
        .transform(parse_misspelt_times)
        .filter(F.isnotnull("observed_at"))
        .select(*READING_COLUMNS, "written", "repair")
        .distinct()
    )
    recovered, metrics = checkpoint_with_metrics(
        recovered, size=estimate_table_bytes(recovered.select(POINT_KEY))
    )
    existing_ranges = (
        parse_valid_readings(raw_df)
        .join(
            broadcast_if_small(recovered.select(POINT_KEY), metrics["size"]),
            POINT_KEY,
            "left_semi",
        )
        .groupBy(POINT_KEY)
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
    )
    value = F.col("value")
    min_value = F.col("lowest")
    max_value = F.col("highest")
    status = (
        F.when(min_value.isNull(), "new")
        .when((min_value == value) & (max_value == value), "known")
        .otherwise("conflict")
    )
    return recovered.join(existing_ranges, POINT_KEY, "left").select(
        *recovered.columns, status.alias("status")
    )


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Recover dead-letter readings whose only errors are a quoted number or a malformed timestamp.

    `repairs` lists the fixes applied. A quoted number containing a comma stays rejected, since the
    comma may be a decimal separator. Supports both batch and streaming DataFrames.
    """
    repairs = F.concat_ws(
        ",", F.when(F.isnotnull("value_text"), "quoted_number"), "repair"
    )
    return (
        decode_messages(dead_letters.withColumnRenamed("payload_text", "payload"))
        .withColumn(
            "value", evaluate_once(F.coalesce("value", to_number(F.col("value_text"))))
        )
        .transform(parse_misspelt_times)
        .filter(is_valid())
        .select(*MESSAGE_ID_COLUMNS, *READING_COLUMNS, repairs.alias("repairs"))
    )
