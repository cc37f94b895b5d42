import json
import math
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from gaugeworks.operators import messages
from gaugeworks.plans import catalog, messaging
from gaugeworks.schema import MESSAGE_SCHEMA, SOURCE_NAMES
from gaugeworks.sources import topic
from tests.builders import at, payload, raw_row, make_raw_df, records, rows, make_df
from tests.comparison import run_sql


def create_messages_df(spark, payloads):
    return make_df(
        spark, [(0, i, at(), body) for i, body in enumerate(payloads)], MESSAGE_SCHEMA
    )


def expected_body(row: dict) -> str:
    value = row["observed_value"] and row["observed_value"].replace(",", "")
    try:
        value = None if math.isnan(float(value)) else float(value)
    except (TypeError, ValueError):
        pass
    fields = row | {"observed_value": value}
    return json.dumps(
        {key: fields[name] for name, key in SOURCE_NAMES.items()}, sort_keys=True
    )


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (messaging.encode_messages, "observations"),
        (messaging.publish_csv_messages, "exported"),
    ],
)
def test_each_row_is_encoded_as_one_json_object(spark, data_dir, job, source):
    raw_rows = run_sql(
        catalog.with_shared_ctes(f"SELECT * FROM {source}"), data_dir
    ).to_pylist()
    bodies = (json.loads(row["message"]) for row in records(job(spark, data_dir)))
    assert Counter(json.dumps(body, sort_keys=True) for body in bodies) == Counter(
        map(expected_body, raw_rows)
    )


def test_values_and_text_round_trip(spark):
    entity = 'Ñ "ValorObservado":"Infinity" \\ \n 😀'
    values = [
        "1,006.80",
        "inf",
        "-Infinity",
        "1e-320",
        "0.1234567890123456789",
        "NaN",
        "a,b",
        None,
    ]
    messages_df = messages.to_messages(
        make_raw_df(spark, [raw_row(value=v, entity=entity) for v in values])
    )
    decoded_rows = records(messages.decode_messages(messages_df))
    assert {row["entity"] for row in decoded_rows} == {entity}
    assert [row["value"] or row["value_text"] for row in decoded_rows] == [
        *(1006.8, math.inf, -math.inf, 1e-320, 0.1234567890123456789, None, "ab", None)
    ]


def test_only_unquoted_numbers_decode_as_values(spark):
    values = [7, 1.5, math.inf, "1.5", "Infinity", "NaN", True, [1], {"a": 1}, None]
    messages_df = create_messages_df(spark, map(payload, [at()] * 10, values))
    decoded_rows = records(messages.decode_messages(messages_df))
    assert [row["value"] for row in decoded_rows] == [7.0, 1.5, math.inf] + [None] * 7
    assert {row["entity"] for row in decoded_rows} == {"RED"}


def test_numbers_are_cast_to_strings_and_keys_are_case_sensitive(spark):
    body = b'{"CodigoEstacion": 123, "Latitud": 4.60, "departamento": "SUR", "extra": true}'
    decoded_df = messages.decode_messages(create_messages_df(spark, [body]))
    assert rows(decoded_df, "station_code", "latitude", "department") == [
        ("123", "4.6", None)
    ]


def test_every_message_is_either_clean_or_a_dead_letter(spark):
    # The malformed payloads are synthetic test data.
    reason_by_payload = {
        None: "empty",
        b"": "empty",
        b"\xff\xfe": "malformed",
        payload()[:-1]: "malformed",
        payload() + b"}": "malformed",
        payload() + payload(): "malformed",
        b"[" + payload() + b"]": "malformed",
        b"{}": "bad_value",
        payload(None, math.nan): "bad_value",
        payload("2026-01-01T00:00:00"): "bad_time",
        b" " + payload() + b"\n": None,
    }
    messages_df = create_messages_df(spark, reason_by_payload)
    assert rows(messages.clean_messages(messages_df), "topic_offset") == [
        (len(reason_by_payload) - 1,)
    ]
    assert rows(messages.get_dead_letters(messages_df), "topic_offset", "reason") == [
        (offset, reason)
        for offset, reason in enumerate(reason_by_payload.values())
        if reason
    ]


def test_rain_filter_matches_unicode_escaped_sensor_names(spark):
    plain_payload = payload(sensor="PRECIPITACI")
    escaped_payloads = [
        plain_payload.replace(
            b"PRECIPITACI", "PRECIPITACI".replace(c, f"\\u{ord(c):04x}").encode()
        )
        for c in "PRECITA"
    ]
    non_rain_payload = payload(sensor="NIVEL", station_name="PRECIPITACI")
    rain_df = messages.decode_rain_readings(
        create_messages_df(spark, [plain_payload, *escaped_payloads, non_rain_payload]),
        [],
    )
    assert rows(rain_df, "sensor") == [("PRECIPITACI",)] * 8


def test_normalize_value_is_noop_without_value_column(spark):
    raw_df = make_raw_df(spark, [raw_row()]).drop("observed_value")
    assert messages.normalize_value(raw_df).columns == raw_df.columns


def test_file_backed_topic_assigns_unique_offsets(spark, tmp_path):
    messages_df = messages.to_messages(make_raw_df(spark, [raw_row()] * 20))
    for _ in range(2):
        topic.publish_to_topic(messages_df, str(tmp_path))
    partition_offsets = rows(
        topic.read_topic(spark, str(tmp_path)), "topic_partition", "topic_offset"
    )
    assert len(set(partition_offsets)) == len(partition_offsets) == 40


def test_broker_url_is_parsed_into_connector_options():
    options = topic.get_broker_options("kafka://a:9092,b:9092/readings", "subscribe")
    assert options == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "readings",
    }
    with pytest.raises(ValueError, match="host:port/name"):
        topic.get_broker_options("kafka://a:9092", "subscribe")


def test_broker_records_are_mapped_to_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    mapped_df = topic.from_broker_records(
        make_df(spark, [(None, b"{}", 3, 9, at())], kafka_schema)
    )
    assert mapped_df.dtypes == create_messages_df(spark, []).dtypes
    assert rows(mapped_df) == [(3, 9, at(), b"{}")]


def test_missing_topic_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        topic.read_topic_stream(spark, str(tmp_path / "absent"))


def test_trailing_content_is_malformed_but_duplicate_keys_are_not(spark):
    # These payloads are deliberately corrupted for the test.
    first_payload = payload(value=1)
    second_payload = payload(value=2)
    suffixes = [
        b',"x":1',
        b',"whole":true} junk',
        b',"body":' + second_payload,
        b"," + second_payload,
        b"]",
        b",",
    ]
    suffixes += [b',{"seal":"0"}] junk', b',{"x":[1']
    duplicate_key_payload = payload(value="?").replace(b'"?"', b'{"a":1,"a":2}')
    well_formed_payloads = [
        duplicate_key_payload,
        payload(value=math.nan),
        b" \n" + payload(value=math.inf, entity="]"),
    ]
    messages_df = create_messages_df(
        spark, [*(first_payload + suffix for suffix in suffixes), *well_formed_payloads]
    )
    decoded_rows = records(
        messages.decode_messages(messages_df).select("station_code", "value")
    )
    assert [row["station_code"] for row in decoded_rows] == [None] * len(suffixes) + [
        "001"
    ] * 3
    assert [str(row["value"]) for row in decoded_rows[-4:]] == [
        "None",
        "None",
        "nan",
        "inf",
    ]
    assert rows(messages.clean_messages(messages_df), "value") == [(math.inf,)]
    reasons = [
        reason
        for _, reason in rows(
            messages.get_dead_letters(messages_df), "topic_offset", "reason"
        )
    ]
    assert reasons == ["malformed"] * len(suffixes) + ["bad_value"] * 2
