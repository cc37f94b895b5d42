"""Encode and decode observations as JSON messages, for both batch and streaming DataFrames."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.labels import PRECIPITATION
from gaugeworks.functions.parsing import evaluate_once, to_number, remove_commas
from gaugeworks.operators.cleaning import (
    drop_incomplete,
    filter_sensor,
    has_value,
    parse_timestamp,
)
from gaugeworks.schema import MESSAGE_ID_COLUMNS, READING_COLUMNS, SOURCE_NAMES
from gaugeworks.session import set_defaults

_VALUE_KEY = SOURCE_NAMES["observed_value"]
_SEAL_KEY = "seal"
_STRICT_JSON = {"allowSingleQuotes": "false"}
# JSON allows duplicate keys, so a duplicate inside the value must not invalidate the message.
_LENIENT_VARIANT_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def normalize_value(raw: DataFrame) -> DataFrame:
    """Strip commas from `observed_value` and parse it as `value`, or `value_text` if non-numeric.

    Returns the input unchanged if the column is missing.
    """
    if "observed_value" not in raw.columns:
        return raw
    text = F.col("observed_value")
    number = to_number(text, ignore_commas=True)
    value_columns = {
        "observed_value": number,
        "value_text": F.when(number.isNull(), remove_commas(text)),
    }
    return raw.withColumns(value_columns).withColumnRenamed("observed_value", "value")


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    return rows.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_columns}
    )


def encode_messages(rows: DataFrame) -> DataFrame:
    """Serialize each `normalize_value` row to a UTF-8 JSON `payload` with all 13 source keys."""

    def as_json(value_column: str) -> Column:
        fields = (
            F.col(value_column if key == _VALUE_KEY else name).alias(key)
            for name, key in SOURCE_NAMES.items()
        )
        return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

    # Spark quotes infinite values, which consumers would otherwise parse as strings.
    unquoted_infinity = F.regexp_replace(
        as_json("value"), f'("{_VALUE_KEY}":)"(-?Infinity)"', "$1$2"
    )
    text = (
        F.when(F.col("value_text").isNotNull(), as_json("value_text"))
        .when(F.abs("value") == math.inf, unquoted_infinity)
        .otherwise(as_json("value"))
    )
    return rows.select(text.cast("binary").alias("payload"))


def to_messages(raw: DataFrame) -> DataFrame:
    """Convert each raw row to a message, without filtering or deduplicating."""
    return (
        raw.transform(normalize_value).transform(nan_to_null).transform(encode_messages)
    )


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Parse each message's `payload` into columns, keeping all messages.

    `observed_at` and `value` are always decoded; omit other fields to skip parsing them.
    `value` holds only a JSON number or an unquoted NaN or infinity; quoted values go to
    `value_text`. Unless the payload is exactly one JSON object, `is_object` is false and every
    field is null.
    """
    set_defaults(messages.sparkSession, _LENIENT_VARIANT_CONF)
    string_fields = [
        name for name in SOURCE_NAMES if name in fields or name == "observed_at"
    ]
    fields_ddl = ", ".join(f"{SOURCE_NAMES[name]} string" for name in string_fields)
    # Spark ignores content after the first JSON value. To detect it, wrap the payload in an array
    # that ends with a sentinel. The sentinel holds the payload's hash, so it cannot be spoofed.
    text = F.col("payload").cast("string")
    payload_hash = F.xxhash64("payload").cast("string")
    envelope = F.from_json(
        F.concat(
            F.lit("["), text, F.lit(f',{{"{_SEAL_KEY}":"'), payload_hash, F.lit('"}]')
        ),
        f"array<struct<{fields_ddl}, {_VALUE_KEY} variant, {_SEAL_KEY} string>>",
        _STRICT_JSON,
    )
    hash_matches = F.get("envelope", 1)[_SEAL_KEY] == payload_hash
    body = F.when(F.col("is_whole"), F.get("envelope", 0))
    value = body[_VALUE_KEY]
    value_type = F.col("value_kind")
    decoded = {
        **{name: body[SOURCE_NAMES[name]] for name in string_fields},
        "value": F.when(
            ~value_type.isin("STRING", "BOOLEAN"), value.try_cast("double")
        ),
        "value_text": F.when(value_type == "STRING", value.try_cast("string")),
        "is_object": body.isNotNull(),
    }
    return (
        messages.withColumn("envelope", evaluate_once(envelope))
        .withColumn("is_whole", evaluate_once((F.size("envelope") == 2) & hash_matches))
        .withColumn("value_kind", evaluate_once(F.schema_of_variant(value)))
        .withColumns(decoded)
        .select(
            *messages.columns,
            *(name for name in READING_COLUMNS if name in decoded),
            "value_text",
            "is_object",
        )
    )


def clean_messages(
    messages: DataFrame, fields: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Decode valid messages into readings with parsed timestamps.

    Unlike batch cleaning, this leaves coordinates as strings and does not deduplicate.
    """
    decoded = decode_messages(messages, fields).drop(
        "payload", "value_text", "is_object"
    )
    return decoded.transform(parse_timestamp).transform(drop_incomplete)


def decode_rain_readings(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Decode valid messages from precipitation sensors into readings.

    Decoding is expensive, so payloads are prefiltered to those containing the precipitation
    label or a JSON escape that could encode one of its uppercase letters.
    """
    text = F.col("payload").cast("string")
    may_be_rain = (
        text.contains(PRECIPITATION) | text.contains(r"\u004") | text.contains(r"\u005")
    )
    return filter_sensor(
        clean_messages(messages.filter(may_be_rain), [*fields, "sensor"])
    )


def get_dead_letters(messages: DataFrame) -> DataFrame:
    """Return exactly the messages `clean_messages` drops, each with the first matching `reason`."""
    reason = (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty")
        .when(~F.col("is_object"), "malformed")
        .when(~has_value(), "bad_value")
        .when(F.col("observed_at").isNull(), "bad_time")
    )
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    return (
        parse_timestamp(decode_messages(messages, fields=()))
        .select(
            *MESSAGE_ID_COLUMNS,
            "received_at",
            text.alias("payload_text"),
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
