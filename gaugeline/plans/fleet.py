"""Device registry and fleet reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.days import Days
from gaugeline.operators import anomalies, fleet, incidents, registry
from gaugeline.operators.co_alarms import find_co_alarm_groups
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.sinks import database
from gaugeline.sinks.parquet import replace, upsert
from gaugeline.sources.parquet import read_output, read_table, read_for_parsing
from gaugeline.storage import resolve_output_dir
from gaugeline.tables import (
    ANOMALY_EVENTS,
    BROKER_MESSAGES,
    DAILY_HEALTH,
    DEVICE_REGISTRY,
    SENSOR_READINGS,
    TRACKED_REGISTRY,
)


def device_registry_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days: Days | None = None,
) -> DataFrame:
    """Build the device registry from readings: current type and location, first and last seen."""
    output_dir = resolve_output_dir(spark, settings)
    devices = registry.build_device_registry(
        read_table(spark, data_dir, SENSOR_READINGS, days)
    )
    upsert(devices, output_dir, TRACKED_REGISTRY, registry.merge)
    updated_registry = read_output(spark, output_dir, DEVICE_REGISTRY)
    database.validate_and_merge(
        updated_registry,
        settings.database,
        database.DEVICE_REGISTRY,
        output_dir,
        "built",
    )
    return updated_registry


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that are unregistered, silent, or registered with a stale location or type."""
    devices = read_table(spark, data_dir, DEVICE_REGISTRY)
    return registry.audit(devices, read_table(spark, data_dir, SENSOR_READINGS))


def misspelt_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device ids whose case or padding stops readings from joining to the device's history."""
    devices = read_table(spark, data_dir, DEVICE_REGISTRY)
    return registry.find_misspelt_ids(
        devices, read_table(spark, data_dir, SENSOR_READINGS)
    )


def device_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time intervals that each device spent at each location."""
    return registry.build_location_history(read_table(spark, data_dir, SENSOR_READINGS))


def anomaly_rate_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the anomaly rate by registered location and device type, with rollup totals."""
    readings = read_table(spark, data_dir, SENSOR_READINGS)
    devices = read_table(spark, data_dir, DEVICE_REGISTRY)
    return fleet.compute_anomaly_rates(readings, devices, settings.limits)


def device_daily_health(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days: Days | None = None,
) -> DataFrame:
    """Write each device's daily report from raw messages: volume, retries, anomalies, delays."""
    output_dir = resolve_output_dir(spark, settings)
    messages = read_for_parsing(spark, data_dir, BROKER_MESSAGES, days)
    devices = read_table(spark, data_dir, DEVICE_REGISTRY)
    report = fleet.daily_health(messages, devices, settings.limits, settings.lateness)
    replace(report, output_dir, DAILY_HEALTH)
    return read_output(spark, output_dir, DAILY_HEALTH)


def device_reliability(
    spark: SparkSession,
    data_dir: str,
    gap: str = "30 seconds",
    clock_tolerance: str = "24 hours",
) -> DataFrame:
    """Compute each device's failure count, failure duration and mean time between failures.

    A failure is an episode of stored anomalies at most ``gap`` apart, so duplicates have no effect.
    A difference of more than ``clock_tolerance`` between ingestion time and event time indicates
    clock skew or a late backfill. Such episodes are included and also counted as doubtful.
    """
    breaches = anomalies.as_breaches(
        read_table(spark, data_dir, ANOMALY_EVENTS), clock_tolerance
    )
    return incidents.compute_reliability(breaches, gap)


def co_alarm_device_groups(
    spark: SparkSession, data_dir: str, min_shared: int = 2
) -> DataFrame:
    """Group devices whose alarms repeatedly co-occur, suggesting a shared faulty machine."""
    events = read_table(spark, data_dir, ANOMALY_EVENTS)
    return find_co_alarm_groups(
        events, read_table(spark, data_dir, DEVICE_REGISTRY), min_shared
    )
