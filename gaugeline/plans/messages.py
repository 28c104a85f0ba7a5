"""Jobs for decoding landed messages and monitoring ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.days import Days
from gaugeline.operators import transport
from gaugeline.operators.decode import (
    decode,
    profile_fields,
    filter_with_device_id,
    recover_quarantined_readings,
    filter_missing_device_id,
)
from gaugeline.schemas import MESSAGE, POSITION, RECORD
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.sinks.parquet import append
from gaugeline.sources.parquet import read_output, read_table, read_for_parsing
from gaugeline.storage import ScratchDir, exists, get_load_name, resolve_output_dir
from gaugeline.tables import (
    BROKER_MESSAGES,
    MESSAGE_QUARANTINE,
    MQTT_MESSAGES,
    RECOVERED_READINGS,
    SENSOR_READINGS,
    UNRECOVERED_MESSAGES,
)


def telemetry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every broker message, even if malformed, into a typed reading with an event time."""
    return decode(read_for_parsing(spark, data_dir, BROKER_MESSAGES)).select(
        *POSITION, *RECORD
    )


def message_quarantine(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days: Days | None = None,
) -> DataFrame:
    """Store messages with a device id as readings; quarantine and return the rest.

    Quarantined messages include the raw payload and a rejection reason. The second pass parses
    only the device id, which is cheaper than caching all decoded messages.
    """
    output_dir = resolve_output_dir(spark, settings)
    load_name = get_load_name(spark, data_dir)
    messages = read_for_parsing(spark, data_dir, BROKER_MESSAGES, days)
    append(
        filter_with_device_id(decode(messages)), output_dir, SENSOR_READINGS, load_name
    )
    append(
        filter_missing_device_id(decode(messages, ["device_id"])),
        output_dir,
        MESSAGE_QUARANTINE,
        load_name,
    )
    return read_output(spark, output_dir, MESSAGE_QUARANTINE, days).drop("message_key")


def quarantine_recovery(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days: Days | None = None,
) -> DataFrame:
    """Recover readings that are wrapped in an array or have a device id only in the message key.

    Recovered readings and a quarantine of unrecoverable messages are written to
    ``<output_dir>/recovered``, which other jobs can use as their ``data_dir``. If the input has no
    landed messages (e.g. the processor's output), its quarantine table is read instead.
    """
    output_dir = resolve_output_dir(spark, settings)
    load_name = get_load_name(spark, data_dir)
    has_broker_messages = exists(spark, BROKER_MESSAGES.path(data_dir))
    source = BROKER_MESSAGES if has_broker_messages else MESSAGE_QUARANTINE
    rejected = filter_missing_device_id(
        decode(read_for_parsing(spark, data_dir, source, days), ["device_id"])
    )
    with ScratchDir(spark) as scratch:
        quarantined = scratch.save(rejected.select(*MESSAGE, "reason"))
        readings = scratch.save(
            recover_quarantined_readings(quarantined).select(
                *RECOVERED_READINGS.columns
            )
        )
        append(readings, output_dir, RECOVERED_READINGS, load_name)
        unrecovered = quarantined.join(readings, [*POSITION], "left_anti")
        append(unrecovered, output_dir, UNRECOVERED_MESSAGES, load_name)
    return read_output(spark, output_dir, RECOVERED_READINGS, days)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payloads for schema drift: fields, JSON types, counts, and first and last seen."""
    return profile_fields(read_for_parsing(spark, data_dir, BROKER_MESSAGES))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undelivered Kafka offsets, which the streaming jobs skip silently."""
    return transport.find_offset_gaps(read_table(spark, data_dir, BROKER_MESSAGES))


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute topic throughput, with running totals to compare with publisher counts."""
    return transport.compute_throughput(
        read_for_parsing(spark, data_dir, BROKER_MESSAGES)
    )


def approx_noisy_devices(
    spark: SparkSession, data_dir: str, one_in: int = 1_000
) -> DataFrame:
    """Find hot keys with at least ``1 / one_in`` of the topic's messages (0.1% by default)."""
    return transport.find_hot_keys(read_table(spark, data_dir, BROKER_MESSAGES), one_in)


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew across topic partitions and whether a single device is the cause."""
    return transport.compute_partition_skew(
        read_table(spark, data_dir, BROKER_MESSAGES)
    )


def transport_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's readings delivered over Kafka only, MQTT only, or both."""
    kafka = read_for_parsing(spark, data_dir, BROKER_MESSAGES)
    return transport.reconcile_transports(
        kafka, read_for_parsing(spark, data_dir, MQTT_MESSAGES)
    )


def late_reading_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the readings per hour that exceed the lateness limit, to help tune it."""
    return transport.audit_lateness(
        read_table(spark, data_dir, SENSOR_READINGS), settings.lateness
    )


def lateness_sweep(
    spark: SparkSession,
    data_dir: str,
    duration: str = "1 minute",
    limits_s: range = range(0, 1_801, 30),
) -> DataFrame:
    """Count the dropped readings and affected devices for each candidate lateness limit."""
    readings = read_table(spark, data_dir, SENSOR_READINGS)
    return transport.sweep_lateness_limits(readings, duration, limits_s)


def ingest_lag_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-device lag from event time to broker time, to find slow links and clock skew."""
    return transport.compute_lag_by_device(read_table(spark, data_dir, SENSOR_READINGS))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct device and reading counts per hour, per day and overall."""
    return transport.estimate_active_devices(
        read_table(spark, data_dir, SENSOR_READINGS)
    )
