"""Tests for message decoding. All payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, map_entries, transform_values

from gaugeline.functions import json
from gaugeline.functions.time import micros
from gaugeline.operators.decode import decode, encode, profile_fields
from gaugeline.plans.messages import message_quarantine, quarantine_recovery
from gaugeline.schemas import MESSAGE, PAYLOAD, RECORD
from gaugeline.sources.parquet import read_table
from gaugeline.tables import BROKER_MESSAGES, SENSOR_READINGS, UNRECOVERED_MESSAGES
from tests.support import (
    INF,
    NAN,
    assert_rows,
    at,
    collect_sorted,
    make_df,
    append_file,
    make_message,
    payload,
    make_reading,
)


def decode_payloads(spark, payloads, *columns):
    messages_df = make_df(
        spark, (make_message(n, body) for n, body in enumerate(payloads)), MESSAGE
    )
    return collect_sorted(decode(messages_df), "kafka_offset", *columns)


def test_decodes_fields_and_assigns_quarantine_reasons(spark):
    cases = [
        (b'{"device_id": "a", "temperature": 86}', "a", 86.0, None),
        (b'\n {"temperature" : 1e2,\n"device_id":" a\\u00e9 "}', " aé ", 100.0, None),
        (b'{"device_id": "a", "temperature": NaN}', "a", NAN, None),
        (b'{"device_id": "a", "temperature": "NaN"}', "a", NAN, None),
        (b'{"device_id": "a", "temperature": -Infinity}', "a", -INF, None),
        (b'{"device_id": "a", "temperature": "Infinity"}', "a", INF, None),
        (b'{"temperature": "86", "device_id": "a"}', "a", None, None),
        (b'{"temperature": {"device_id": "inner"}, "device_id": "a"}', "a", None, None),
        (b'{"device_id": "a", "temperature": true}', "a", None, None),
        (b'{"device_id": "a"} then \xff', "a", None, None),
        (b'{"device_id": "a"}{"device_id": "b"}', "a", None, None),
        (b'{"device_id": "a", "_unparsed": "x"}', "a", None, None),
        (b'{"device_id": 5}', "5", None, None),
        (b'{"device_id" : 1.50, "temperature": "+INF"}', "1.50", None, None),
        (b'{"inner": {"device_id": 2.0}, "device_id": -1e3}', "-1e3", None, None),
        (b'{"device_id": NaN, "temperature": "-INF"}', "NaN", None, None),
        (
            b'{"device_id": "1.50", "humidity": "+INF", "temperature": 1e999}',
            "1.50",
            INF,
            None,
        ),
        (b'{"device_id": "\\"NaN\\""}', '"NaN"', None, None),
        (b'{"device_id": [1, true]}', "[1,true]", None, None),
        (b'{"device_id": ""}', "", None, None),
        (b'{"pad": "' + b"x" * 100_000 + b'", "device_id": "a"}', "a", None, None),
        (b"{}", None, None, "missing_device_id"),
        (b'{"Device_ID": "a", "temperature": 1}', None, 1.0, "missing_device_id"),
        (b'{"device_id": null, "temperature": "hot"}', None, None, "missing_device_id"),
        (b'{"device_id": "a", "temperature": 8', None, None, "malformed_json"),
        (b'{"device_id": "a", "location": "bad\\q}', None, None, "malformed_json"),
        (b"{'device_id': 'a'}", None, None, "malformed_json"),
        (b'[{"device_id": "a"}]', None, None, "malformed_json"),
        (b"null", None, None, "malformed_json"),
        (b"\x93\x01\xf9\x00", None, None, "malformed_json"),
        (b" \xf0", None, None, "malformed_json"),
        (b"\x0c", None, None, "malformed_json"),
        (b" \t\r\n", None, None, "empty_payload"),
        (b"", None, None, "empty_payload"),
        (None, None, None, "empty_payload"),
    ]
    actual = decode_payloads(
        spark, [case[0] for case in cases], "device_id", "temperature", "reason"
    )
    assert_rows(actual, [(n, *case[1:]) for n, case in enumerate(cases)])


def test_event_time_parses_iso_8601_to_utc_or_falls_back_to_kafka_timestamp(spark):
    def utc(*fields):
        return datetime(2024, 12, 31, *fields, tzinfo=UTC)

    cases = {
        "2024-12-31T10:00:01Z": utc(10, 0, 1),
        "2024-12-31T10:00:01.123": utc(10, 0, 1, 123_000),
        "2024-12-31T10:00:01.123456789+05:30": utc(4, 30, 1, 123_456),
        "2024-12-31T10:00:01-0800": utc(18, 0, 1),
        "2024-12-31T10:00:01,5+01": utc(9, 0, 1, 500_000),
        "2024-12-31 10:00:01": utc(10, 0, 1),
        "2024-12-31T10:05+01:00": utc(9, 5),
        "2024-12-31": utc(),
        "20241231T100001Z": utc(10, 0, 1),
        "20241231T100001.25-0130": utc(11, 30, 1, 250_000),
        "20241231T1005": utc(10, 5),
    }
    invalid = [
        "2024-02-30T00:00:00Z",
        "2024-12-31T25:00:00Z",
        "2024-12-31T10:00:00+19:00",
    ]
    invalid += [
        "10:00:01",
        "now",
        "",
        "173560",
        173560,
        20241231,
        1735603642914,
        True,
        None,
    ]
    cases |= dict.fromkeys(invalid, at(0))
    actual = decode_payloads(
        spark, [payload(timestamp=text) for text in cases], "event_time"
    )
    assert actual == list(enumerate(cases.values()))


def test_numeric_epoch_timestamp_preserves_raw_text(spark):
    actual = decode_payloads(spark, [b'{"timestamp": 1735689600.120}'], "timestamp")
    assert actual == [(0, "1735689600.120")]


def test_recovers_readings_from_arrays_and_message_keys_and_quarantines_the_rest(
    spark, data, settings
):
    mixed = b'[{"humidity": 1}, null, "{\\"humidity\\": 2}", {"device_id": 1.50, "pressure": NaN}]x'
    cases = [
        (mixed, "k"),
        (b'{"Device_ID": "a", "vibration": 3}', " k "),
        (b'{"vibration": 4}', ""),
        (b'[{"device_id": "a"}, [{"humidity": 5}]]', "k"),
        (b'[{"humidity": 6}, {"humid', "k"),
        (payload(), "k"),
    ]
    rows = [
        {**make_message(n, body), "message_key": key}
        for n, (body, key) in enumerate(cases)
    ]
    append_file(data, BROKER_MESSAGES, rows)
    for _ in range(2):
        recovered_df = quarantine_recovery(spark, data, settings)
    assert collect_sorted(
        recovered_df, "kafka_offset", "item_no", "id_source", "device_id"
    ) == [
        (0, 1, "message_key", "k"),
        (0, 4, "payload", "1.50"),
        (1, 1, "message_key", " k "),
    ]
    unrecovered_df = read_table(spark, settings.output_dir, UNRECOVERED_MESSAGES)
    assert collect_sorted(unrecovered_df, "kafka_offset", "payload") == [
        (n, cases[n][0]) for n in (2, 3, 4)
    ]


def test_anomaly_labels_accept_only_booleans(spark):
    payloads = [
        payload(simulated_anomaly=label) for label in (True, False, 1, "true", None)
    ]
    labels = [row[1] for row in decode_payloads(spark, payloads, "simulated_anomaly")]
    assert labels == [True, False, None, None, None]


def test_encode_decode_round_trip_is_lossless(spark):
    rows = [
        make_reading(
            'a "b" \\ \n\u2028 \U0001f321',
            temperature=NAN,
            humidity=-INF,
            pressure=0.1 + 0.2,
        ),
        make_reading(
            "", location=None, vibration=None, simulated_anomaly=None, timestamp="soon"
        ),
    ]
    records_df = make_df(spark, rows, RECORD)
    decoded_df = decode(encode(records_df).select("payload", "kafka_timestamp"))
    assert_rows(
        collect_sorted(decoded_df, *PAYLOAD), collect_sorted(records_df, *PAYLOAD)
    )


def test_field_profile_distinguishes_types_and_uses_last_value_for_duplicate_keys(
    spark,
):
    payloads = [
        rb'{"a": 1, "a": "1", "q\"": "\\", "b ": NaN, "\u0063": {"x": 1, "x": 2}} {"z": 1}',
        rb'{"a": "true", "b": true, "c": [], "location": null, "": "}"}',
        rb'{"a": "cut',
    ]
    messages_df = make_df(
        spark, (make_message(n, body) for n, body in enumerate(payloads)), MESSAGE
    )
    profile_df = profile_fields(messages_df)
    assert collect_sorted(
        profile_df, "field_name", "json_type", "declared", "message_count"
    ) == [
        ("", "string", False, 1),
        ("a", "string", False, 2),
        ("b", "boolean", False, 1),
        ("b ", "number", False, 1),
        ("c", "array", False, 1),
        ("c", "object", False, 1),
        ("location", "null", True, 1),
        ('q"', "string", False, 1),
    ]


def test_masking_values_preserves_field_names_types_and_syntax_errors(spark):
    rng = Random(1)
    texts = [
        '"a"',
        '"a: 12,"',
        '": "',
        '":7}"',
        r'"b\": 5,"',
        r'"c\\"',
        r'"é"',
        r'"\u00"',
        '"\t"',
    ]
    values = [
        *texts,
        "12",
        "-0.5",
        "012",
        "1.",
        "1e3",
        "true",
        "NaN",
        '{"a": 1}',
        '["a", ": 1,"]',
    ]
    rows = []
    for _ in range(3_000):
        colon = rng.choice([":", ": "])
        members = (rng.choice(texts) + colon + rng.choice(values) for _ in range(2))
        body = "{" + ", ".join(members) + "}"
        drop_index = rng.randrange(3 * len(body))
        rows.append({"text": body[:drop_index] + body[drop_index + 1 :]})

    def infer_types(text):
        members = json.parse_marked_members(text)
        field_types = transform_values(
            members, lambda _, value: json.infer_json_type(value)
        )
        return map_entries(field_types)

    df = make_df(spark, rows, {"text": "string"})
    text = col("text")
    assert 500 < df.filter(infer_types(text).isNotNull()).count() < 2_500
    assert (
        collect_sorted(
            df.filter(
                ~infer_types(text).eqNullSafe(infer_types(json.mask_json_values(text)))
            )
        )
        == []
    )


def test_quarantine_accounts_for_all_messages_and_is_idempotent(spark, data, settings):
    append_file(
        data,
        BROKER_MESSAGES,
        [
            make_message(0, payload()),
            make_message(1, b"\xff"),
            make_message(2, payload()),
        ],
    )
    for _ in range(2):
        quarantined_df = message_quarantine(spark, data, settings)
        assert collect_sorted(quarantined_df, "kafka_offset", "payload") == [
            (1, b"\xff")
        ]
        assert read_table(spark, settings.output_dir, SENSOR_READINGS).count() == 2


def test_parses_durations_to_microseconds():
    assert micros("30 seconds") == 30_000_000
    assert micros("1 Hour 1 minute") == 3_660_000_000
    with pytest.raises(ValueError):
        micros("1 month")
