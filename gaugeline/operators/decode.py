"""Decode raw messages into typed readings, and encode readings as messages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_entries,
    nullif,
    posexplode,
    reverse,
    struct,
    to_json,
    when,
)

from gaugeline.functions import json
from gaugeline.functions.time import parse_instant
from gaugeline.schemas import MEASURES, MESSAGE, PAYLOAD, select_fields

# The payload fields that anomaly detection and window statistics need.
MEASURED_FIELDS = ("device_id", "timestamp", *MEASURES)


def decode(
    messages: DataFrame,
    fields: Iterable[str] = PAYLOAD,
    arrival: str = "kafka_timestamp",
) -> DataFrame:
    """Parse the given payload ``fields`` into columns without failing on malformed payloads.

    Unparseable fields are null. If ``fields`` includes ``timestamp``, also add ``device_time``
    (the parsed timestamp, if valid) and ``event_time`` (``device_time``, falling back to the
    ``arrival`` column). ``reason`` explains a missing ``device_id`` and is null otherwise.

    Parsing dominates job cost, so request only the fields you need.
    """
    schema = select_fields(PAYLOAD, fields)
    payload_text = col("payload").cast("string")
    decoded = messages.withColumn(
        "_object", json.explode_json_object("payload", schema)
    )
    decoded = decoded.select("*", "_object.*").withColumn(
        "reason",
        when(col("device_id").isNotNull(), None)
        .when(col("_object").isNotNull(), "missing_device_id")
        .when(json.is_blank(payload_text), "empty_payload")
        .otherwise("malformed_json"),
    )
    if "timestamp" in schema:
        decoded = decoded.withColumn("device_time", parse_instant(col("timestamp")))
        # Use a generator here too, or a time window would repeat the parse in its null filter.
        event_time = explode(array(coalesce("device_time", arrival)))
        decoded = decoded.withColumn("event_time", event_time)
    return decoded.drop("_object")


def filter_with_device_id(df: DataFrame) -> DataFrame:
    """Return rows with a ``device_id``. Only these feed anomaly detection and statistics."""
    return df.filter(col("device_id").isNotNull())


def filter_missing_device_id(df: DataFrame) -> DataFrame:
    return df.filter(col("device_id").isNull())


def recover_quarantined_readings(quarantined: DataFrame) -> DataFrame:
    """Recover readings from array payloads and messages whose device ID is only in the key.

    ``item_no`` is the reading's 1-based position in its message, and ``id_source`` records where
    its ``device_id`` came from. Items whose measures are all null are dropped.
    """
    elements = json.parse_array_items("payload", PAYLOAD)
    payload_text = col("payload").cast("string")
    items = posexplode(coalesce(elements, array(payload_text))).alias("place", "item")
    exploded = quarantined.select(*MESSAGE, items).withColumn("payload", col("item"))
    has_payload_id = col("device_id").isNotNull()
    recovered = decode(exploded).withColumns(
        {
            "item_no": col("place") + 1,
            "id_source": when(has_payload_id, "payload").otherwise("message_key"),
            "device_id": coalesce("device_id", nullif("message_key", lit(""))),
        }
    )
    return filter_with_device_id(recovered).filter(coalesce(*MEASURES).isNotNull())


def encode(records: DataFrame) -> DataFrame:
    """Add the ``message_key`` and JSON ``payload`` columns used to publish each record."""
    payload = to_json(struct(*PAYLOAD), {"ignoreNullFields": "false"})
    return records.withColumns(
        {"message_key": col("device_id"), "payload": payload.cast("binary")}
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count messages per top-level field and JSON type, with first and last seen timestamps.

    Payloads have few distinct shapes, so messages are grouped by their value-masked payload and
    only those shapes are parsed. For duplicate JSON keys, the last value is used.
    """
    shape = json.mask_json_values(col("payload").cast("string")).alias("shape")
    shape_counts = messages.groupBy(shape).agg(
        count("*").alias("message_count"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    reversed_entries = reverse(map_entries(json.parse_marked_members(col("shape"))))
    unique_entries = F.filter(
        "members", lambda entry, i: array_position("members.key", entry["key"]) == i + 1
    )
    fields = shape_counts.withColumn("members", reversed_entries).withColumn(
        "member", explode(unique_entries)
    )
    field_name = json.strip_marker(col("member.key"))
    return fields.groupBy(
        field_name.alias("field_name"),
        json.infer_json_type(col("member.value")).alias("json_type"),
        field_name.isin(*PAYLOAD).alias("declared"),
    ).agg(
        F.sum("message_count").alias("message_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
