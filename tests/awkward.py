"""Small synthetic tables of edge cases: ties, boundaries, nulls, NaN, duplicates and unusual text.

The data is skewed, with a third of the rows on one device. Timestamps cross midnight and fall on a
coarse grid, so many are exactly on a window, gap or cooldown boundary, or one microsecond off it.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

from gaugeline import tables
from gaugeline.schemas import MEASURES, READING_FIELDS, STATISTICS, TIMES
from tests.support import INF, NAN, append_file

_START = datetime(2024, 12, 22, 23, 30, tzinfo=UTC)
_EDGE_CASE_DEVICES = [
    "a",
    "A",
    "a ",
    "",
    "é",
    "\U0001f321",
    "￮",
    "\U0001f321" * 64,
    "x" * 65,
]
_NAMED_DEVICES = [*_EDGE_CASE_DEVICES, *(f"unit-{n}" for n in range(8)), *["busy"] * 9]
_DEVICES = [*_NAMED_DEVICES, None]
_TYPES = ["pump", "pump", "kiln", "Kiln", "", "t" * 65, None]
_LOCATIONS = ["hall", "hall", "hall", "hall ", "kühlraum", "l" * 129, None]
_EDGE_CASE_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    -0.0,
    0.0,
    -3.5,
    85.0,
    90.0,
    85.000001,
    100.0,
    2.675,
    2.665,
]
_LAGS = [0, 1, 1, 1, 2, 120, 121, 150, 180, 181, 4_000, 86_400, 86_401, -60]
# Deliberately malformed payloads.
_INVALID_PAYLOADS = [None, b"", b" \t\r\n", b"null", b"[]", b"{}"]
_INVALID_PAYLOADS += [b"plain words", b"\x93\xff", b'{"device_id": "a']


def write_tables(data_dir: Path, seed: int = 7) -> None:
    for table_name, rows in generate_tables(seed).items():
        append_file(data_dir, getattr(tables, table_name), rows[::2])
        append_file(data_dir, getattr(tables, table_name), rows[1::2])


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    historical_readings = readings(rng, 2_500)
    recent_readings = readings(rng, 900)
    archived_readings = readings(rng, 500)
    payloads = [
        (row["kafka_timestamp"], row["device_id"], _make_payload(rng, row))
        for row in recent_readings
    ]
    lines = _make_archive_lines(rng, archived_readings)
    return {
        "SENSOR_READINGS": historical_readings,
        "BROKER_MESSAGES": _make_broker_messages(rng, payloads),
        "MQTT_MESSAGES": _make_mqtt_messages(rng, payloads),
        "ARCHIVE_LINES": lines,
        "MANIFEST": _make_manifest(rng, lines),
        "ANOMALY_EVENTS": _make_anomaly_events(rng, archived_readings),
        "AGGREGATED_METRICS": _make_windows(rng, 500, _NAMED_DEVICES, [None, 1, 2, 3]),
        "METRIC_UPDATES": _make_windows(rng, 500, _DEVICES, [1, 2, 3]),
        "DEVICE_REGISTRY": _make_registry(rng),
    }


def readings(rng: Random, count: int) -> list[dict]:
    rows = []
    for i in range(count):
        if rows and rng.random() < 0.1:
            original = rng.choice(rows)
            delay = timedelta(seconds=rng.choice([0, 3, 500]))
            rows.append(
                {**original, "kafka_timestamp": original["kafka_timestamp"] + delay}
            )
            continue
        event_time = _random_time(rng)
        row = {
            "device_id": rng.choice(_DEVICES),
            "device_type": rng.choice(_TYPES),
            "location": rng.choice(_LOCATIONS),
            **{measure: _random_value(rng) for measure in MEASURES},
            "simulated_anomaly": rng.choice([True, False, False, False, None]),
            "reading_id": rng.choice([f"r{i}"] * 12 + [None, "", "shared"]),
            "kafka_timestamp": event_time + timedelta(seconds=rng.choice(_LAGS)),
            "event_time": event_time,
        }
        if 15 <= event_time.minute < 45 and row["device_id"] in ("busy", "a"):
            row.update(
                temperature=rng.choice([55.5] * 20 + [None, NAN]), location="hall"
            )
        rows.append(row)
    return rows


def _random_time(rng: Random) -> datetime:
    day_offset = rng.choice([0] * 30 + [1, -9_000])
    jitter_us = rng.choice([0, 0, 0, 0, 1, -1])
    return _START + timedelta(
        days=day_offset, seconds=15 * rng.randrange(400), microseconds=jitter_us
    )


def _random_value(rng: Random) -> float | None:
    selector = rng.random()
    if selector < 0.15:
        return rng.choice(_EDGE_CASE_VALUES)
    return round(
        rng.uniform(60, 155) if selector < 0.4 else rng.gauss(45, 5),
        rng.choice([0, 2, 3]),
    )


def _payload_fields(row: dict) -> dict:
    fields = {name: row[name] for name in READING_FIELDS}
    return {**fields, "timestamp": row["event_time"].isoformat()}


def _make_payload(rng: Random, row: dict) -> bytes | None:
    if rng.random() < 0.05:
        return rng.choice(_INVALID_PAYLOADS)
    fields = _payload_fields(row)
    event_time = row["event_time"]
    edge_cases = [
        {
            "timestamp": event_time.astimezone(
                timezone(timedelta(hours=5, minutes=30))
            ).isoformat()
        },
        {"timestamp": event_time.replace(tzinfo=None).isoformat()},
        {"timestamp": rng.choice(["2024-02-30T00:00:00Z", "soon", 173560, None])},
        {
            "temperature": rng.choice(
                ["99", "NaN", "Infinity", True, [99], {"device_id": "inner"}]
            )
        },
        {"device_id": 17, "simulated_anomaly": 1},
        {"note": 'a "quoted" } brace \\', "radio": {"rssi": -70}},
    ]
    if rng.random() < 0.3:
        fields.update(rng.choice(edge_cases))
    text = json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return (text + rng.choice([""] * 20 + [" tail"])).encode()


def _make_broker_messages(rng: Random, payloads: list[tuple]) -> list[dict]:
    offsets = [2**18 - 40, 5_000_000_000, 0]
    rows = []
    by_arrival = sorted(
        payloads, key=lambda message: message[0] + timedelta(seconds=rng.uniform(0, 90))
    )
    for arrival_time, device_id, payload in by_arrival:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 9, 2**19])
        rows.append(
            {
                "kafka_partition": partition,
                "kafka_offset": offsets[partition],
                "kafka_timestamp": arrival_time,
                "message_key": device_id,
                "payload": payload,
            }
        )
    return rows


def _make_mqtt_messages(rng: Random, payloads: list[tuple]) -> list[dict]:
    delays = [0, 0.25, -120, 120, 120.000001, -120.000001, 7_200]
    return [
        {
            "topic": topic,
            "received_at": arrival_time + timedelta(seconds=rng.choice(delays)),
            "payload": payload,
        }
        for arrival_time, device_id, payload in rng.choices(payloads, k=400)
        for topic in ("readings", f"readings/{device_id}")
    ]


def _make_archive_lines(rng: Random, rows: list[dict]) -> list[dict]:
    hours = ["22/hour=11", "22/hour=12", "22/hour=23", "23/hour=11", "23/hour=12"]
    keys = [
        f"raw/year=2024/month=12/day={hour}/batch-{n}.json"
        for hour in hours
        for n in range(3)
    ]
    lines = []
    for line_no, row in enumerate(rows + rows[:60], start=1):
        timestamps = {
            name: row[name].replace(tzinfo=None).isoformat() for name in TIMES
        }
        text = json.dumps({**_payload_fields(row), **timestamps})
        lines.append(
            {
                "s3_bucket": rng.choice(["main"] * 9 + ["Main"]),
                "s3_key": rng.choice([*keys, "notes/readme.txt", "raw/stray.json"]),
                "line_no": line_no,
                "line_text": rng.choice(
                    [text] * 30 + ["", text[:50], "{}", '{"device_id": "a"}']
                ),
            }
        )
    return lines


def _make_manifest(rng: Random, lines: list[dict]) -> list[dict]:
    objects = [(line["s3_bucket"], line["s3_key"]) for line in lines]
    sampled_objects = rng.choices(
        [*sorted(set(objects)), ("main", "raw/gone.json")], k=60
    )
    return [
        {
            "id": row_id,
            "batch_id": rng.randrange(3),
            "s3_bucket": bucket,
            "s3_key": key,
            "record_count": objects.count((bucket, key)) - rng.randrange(2),
            "file_format": "json",
            "written_at": _START + timedelta(minutes=rng.randrange(3)),
        }
        for row_id, (bucket, key) in enumerate(sampled_objects)
    ]


def _make_anomaly_events(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_device_id = [row for row in rows if row["device_id"] is not None]
    return [
        {
            **row,
            "id": row_id,
            "event_timestamp": row["event_time"],
            "anomaly_type": rng.choice(["ANOMALY_DETECTED"] * 30 + ["y" * 65]),
            "temp_threshold": rng.choice([85.0] * 9 + [None]),
            "vibration_threshold": 90.0,
            "severity": rng.choice(["HIGH"] * 20 + ["CRITICAL"] * 5 + ["z" * 17]),
            "batch_id": rng.choice([None, 1, 2, 50]),
            "ingested_at": _START + timedelta(minutes=rng.randrange(2)),
        }
        for row_id, row in enumerate(rng.choices(rows_with_device_id, k=900))
    ]


def _make_windows(
    rng: Random, count: int, device_ids: list, batch_ids: list
) -> list[dict]:
    window_specs = (
        [("30 seconds", 30)] * 8
        + [("1 minute", 60)] * 8
        + [("1 minute ", 60), ("w" * 17, 60)]
    )
    rows = []
    for row_id in range(count):
        duration, seconds = rng.choice(window_specs)
        start = _START + timedelta(
            minutes=28, seconds=seconds * rng.randrange(240 // seconds)
        )
        rows.append(
            {
                "id": row_id,
                "device_id": rng.choice(device_ids),
                "window_start": start,
                "window_end": start + timedelta(seconds=seconds),
                "window_duration": duration,
                **{
                    name: rng.choice([None, NAN, 1.5, 2.5, 2.5, 40.0])
                    for name in STATISTICS
                },
                "reading_count": rng.randrange(3),
                "batch_id": rng.choice(batch_ids),
                "ingested_at": _START,
            }
        )
    return rows


def _make_registry(rng: Random) -> list[dict]:
    return [
        {
            "device_id": device_id,
            "device_type": rng.choice(["pump", "generic-sensor"]),
            "location": rng.choice(["hall", "hall", "hall", "yard", None]),
            "first_seen": _START - timedelta(days=rng.randrange(3)),
            "last_seen": _START + timedelta(days=rng.randrange(3)),
        }
        for device_id in [*sorted(set(_NAMED_DEVICES) - {"A", "unit-3"}), "retired"]
    ]
