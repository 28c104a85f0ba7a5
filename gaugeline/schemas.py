"""Explicit schema definitions. The library never uses schema inference."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def select_fields(schema: Schema, names: Iterable[str]) -> dict[str, str]:
    return {name: schema[name] for name in names}


MEASURES = {
    "temperature": "double",
    "humidity": "double",
    "pressure": "double",
    "vibration": "double",
}

# Schema of the JSON payload a device publishes. `timestamp` is the device's clock time as a string.
PAYLOAD = {
    "device_id": "string",
    "device_type": "string",
    "location": "string",
    "timestamp": "string",
    **MEASURES,
    "simulated_anomaly": "boolean",
    "reading_id": "string",
}
READING_FIELDS = {name: dtype for name, dtype in PAYLOAD.items() if name != "timestamp"}

POSITION = {"kafka_partition": "bigint", "kafka_offset": "bigint"}
TIMES = {"kafka_timestamp": "timestamp", "event_time": "timestamp"}

MESSAGE = {
    **POSITION,
    "kafka_timestamp": "timestamp",
    "message_key": "string",
    "payload": "binary",
}
MQTT_MESSAGE = {"topic": "string", "received_at": "timestamp", "payload": "binary"}
READING = {**READING_FIELDS, **TIMES}
RECORD = {**PAYLOAD, **TIMES}
# Deduplication key: a publisher retry matches the original reading on these columns.
READING_IDENTITY = select_fields(
    READING, ["reading_id", "device_id", "event_time", *MEASURES]
)
DELIVERY_PAIR = {
    "device_id": "string",
    "reading_id": "string",
    **POSITION,
    "kafka_timestamp": "timestamp",
    "topic": "string",
    "received_at": "timestamp",
}

LINE_KEY = {"s3_bucket": "string", "s3_key": "string", "line_no": "bigint"}
ARCHIVE_LINE = {**LINE_KEY, "line_text": "string"}
MANIFEST_ENTRY = {
    "id": "bigint",
    "batch_id": "bigint",
    "s3_bucket": "string",
    "s3_key": "string",
    "record_count": "bigint",
    "file_format": "string",
    "written_at": "timestamp",
}

ANOMALY = {
    "device_id": "string",
    "event_timestamp": "timestamp",
    **MEASURES,
    "anomaly_type": "string",
    "temp_threshold": "double",
    "vibration_threshold": "double",
    "severity": "string",
}

WINDOW_KEY = {
    "device_id": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "window_duration": "string",
}
# Column names follow the pattern <statistic>_<measure>.
STATISTICS = {
    "avg_temperature": "double",
    "max_temperature": "double",
    "min_temperature": "double",
    "avg_humidity": "double",
    "avg_pressure": "double",
    "avg_vibration": "double",
    "max_vibration": "double",
}
WINDOW_METRICS = {**WINDOW_KEY, **STATISTICS, "reading_count": "bigint"}
WINDOW_VERSION = {**WINDOW_METRICS, "batch_id": "bigint"}

LINEAGE = {"batch_id": "bigint", "ingested_at": "timestamp"}

DEVICE = {
    "device_id": "string",
    "device_type": "string",
    "location": "string",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
}

EPISODE = {
    "device_id": "string",
    "first_at": "timestamp",
    "last_at": "timestamp",
    "anomaly_count": "bigint",
    "critical_count": "bigint",
    "peak_temperature": "double",
    "peak_vibration": "double",
}
