"""Dashboard queries over the stored tables. Every top-N query has a deterministic sort order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    lit,
    row_number,
    struct,
)

from gaugeline.functions.measures import CRITICAL, finite_or_null
from gaugeline.functions.time import micros, add_micros
from gaugeline.operators.registry import with_registry_attributes
from gaugeline.operators.windows import filter_by_duration
from gaugeline.settings import MINUTE

PANEL_ROWS = 20
ANOMALY_PANEL_COLUMNS = (
    "device_id",
    "event_timestamp",
    "temperature",
    "vibration",
    "anomaly_type",
    "severity",
)


def recent_anomalies(
    events: DataFrame, as_of: datetime | None = None, lookback: str = "24 hours"
) -> DataFrame:
    """Return anomalies from ``lookback`` before ``as_of`` (default: now) onward, newest first."""
    now = current_timestamp() if as_of is None else lit(as_of)
    recent = events.filter(col("event_timestamp") >= add_micros(now, -micros(lookback)))
    return recent.select(*ANOMALY_PANEL_COLUMNS).orderBy(desc("event_timestamp"))


def anomaly_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("device_id").agg(
        count("*").alias("anomaly_count"),
        count_if(col("severity") == CRITICAL).alias("critical_count"),
        F.max("event_timestamp").alias("last_anomaly_at"),
    )


def anomaly_counts_by_device(events: DataFrame) -> DataFrame:
    counts = anomaly_counts(events).drop("critical_count")
    return counts.orderBy(desc("anomaly_count"), "device_id")


def anomaly_total(events: DataFrame) -> DataFrame:
    return events.agg(count("*").alias("anomaly_count"))


def latest_anomalies(events: DataFrame, max_rows: int = PANEL_ROWS) -> DataFrame:
    latest = events.orderBy(desc("event_timestamp"), "device_id", "id").limit(max_rows)
    return latest.select(*ANOMALY_PANEL_COLUMNS)


def latest_windows(metrics: DataFrame, max_rows: int = PANEL_ROWS) -> DataFrame:
    metric_cols = ("avg_temperature", "max_vibration", "reading_count")
    sort_keys = (
        desc("window_end"),
        "device_id",
        "window_start",
        "window_duration",
        *metric_cols,
    )
    latest = metrics.orderBy(*sort_keys).limit(max_rows)
    return latest.select("device_id", "window_start", "window_end", *metric_cols)


def latest_manifest_entries(
    manifest: DataFrame, max_rows: int = PANEL_ROWS
) -> DataFrame:
    latest = manifest.orderBy(desc("written_at"), "id").limit(max_rows)
    return latest.drop("id", "file_format")


def temperature_panel(metrics: DataFrame, duration: str) -> DataFrame:
    points = filter_by_duration(metrics, duration).select(
        "device_id", "window_start", "window_end", "avg_temperature"
    )
    return points.orderBy("window_start", "device_id")


def filter_values(registry: DataFrame, events: DataFrame) -> DataFrame:
    """List each registered device type and location with its device and anomaly counts."""
    devices = registry.join(anomaly_counts(events), "device_id", "left")
    options = devices.unpivot(
        "anomaly_count", ["device_type", "location"], "filter_name", "filter_value"
    )
    non_null_options = options.filter(col("filter_value").isNotNull())
    return non_null_options.groupBy("filter_name", "filter_value").agg(
        count("*").alias("device_count"),
        count("anomaly_count").alias("alarmed_device_count"),
        coalesce(F.sum("anomaly_count"), lit(0)).alias("anomaly_count"),
    )


def fleet_overview(
    events: DataFrame, metrics: DataFrame, registry: DataFrame, as_of: datetime
) -> DataFrame:
    """Return anomaly counts and the latest one-minute window for every device in any input."""
    is_recent = col("event_timestamp") >= add_micros(lit(as_of), -micros("24 hours"))
    anomaly_stats = events.groupBy("device_id").agg(
        count("*").alias("anomaly_count"),
        count_if(is_recent).alias("recent_count"),
        F.max("event_timestamp").alias("last_anomaly_at"),
    )
    metric_cols = (
        finite_or_null(name).alias(name)
        for name in ("avg_temperature", "max_vibration")
    )
    latest_window = F.max(struct("window_end", "window_start", *metric_cols)).alias(
        "last"
    )
    latest_metrics = (
        filter_by_duration(metrics, MINUTE.duration)
        .groupBy("device_id")
        .agg(latest_window)
    )
    return (
        registry.select("device_id", "device_type", "location")
        .join(anomaly_stats, "device_id", "full")
        .join(
            latest_metrics.select("device_id", "last.*").drop("window_start"),
            "device_id",
            "full",
        )
        .fillna(0, ["anomaly_count", "recent_count"])
    )


def top_devices_by_location(
    events: DataFrame, registry: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` devices by anomaly count for each location.

    Spark also applies the rank filter before the shuffle, so large locations stay cheap.
    """
    counts = anomaly_counts(events)
    rank_window = Window.partitionBy("location").orderBy(
        desc("anomaly_count"), "device_id"
    )
    ranked = with_registry_attributes(counts, registry, "location").select(
        "location", row_number().over(rank_window).alias("device_rank"), *counts.columns
    )
    return ranked.filter(col("device_rank") <= top)
