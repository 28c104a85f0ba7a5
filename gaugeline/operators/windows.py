"""Compute, merge, validate and roll up per-device window statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from gaugeline.functions.measures import weighted_mean
from gaugeline.functions.time import elapsed_micros, floor_time, micros, add_micros
from gaugeline.operators.decode import filter_with_device_id
from gaugeline.operators.registry import with_registry_attributes
from gaugeline.schemas import (
    MEASURES,
    STATISTICS,
    WINDOW_KEY,
    WINDOW_METRICS,
    WINDOW_VERSION,
)
from gaugeline.settings import HALF_MINUTE, MINUTE, MetricWindow

_AGGREGATES = {"avg": avg, "max": F.max, "min": F.min}

# Sentinel batch id for windows that a batch job recomputed from all readings; no stream uses it.
RECOMPUTED_BATCH_ID = -(2**62)


def compute_window_metrics(readings: DataFrame, *windows: MetricWindow) -> DataFrame:
    """Compute statistics per device and event-time window from batch or streaming readings.

    Multiple tumbling ``windows`` share a single pass, so the readings are decoded only once.
    """
    if len(group_windows_by_pass(windows)) != 1:
        raise ValueError("give any number of tumbling windows, or a single sliding one")
    df = filter_with_device_id(readings)
    for window in windows:
        window_col = F.window("event_time", window.duration, window.slide)
        df = df.withColumn(window.duration, window_col)
    durations = [window.duration for window in windows]
    windowed = df.unpivot(
        ["device_id", *MEASURES], durations, "window_duration", "window"
    )
    # Structured Streaming identifies the event-time column by its metadata, which unpivot drops.
    windowed = windowed.withMetadata("window", df.schema[durations[0]].metadata)

    statistics = []
    for name in STATISTICS:
        agg_name, measure = name.split("_")
        statistics.append(_AGGREGATES[agg_name](measure).alias(name))
    grouped = windowed.groupBy("device_id", "window", "window_duration")
    return grouped.agg(*statistics, count("*").alias("reading_count")).select(
        "device_id",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "window_duration",
        *STATISTICS,
        "reading_count",
    )


def group_windows_by_pass(windows: Sequence[MetricWindow]) -> list[list[MetricWindow]]:
    """Group windows for :func:`compute_window_metrics`: tumbling together, sliding separately."""
    tumbling = [window for window in windows if not window.slide]
    sliding = [[window] for window in windows if window.slide]
    return [tumbling, *sliding] if tumbling else sliding


def compute_all_window_metrics(
    readings: DataFrame, windows: Sequence[MetricWindow]
) -> DataFrame:
    metrics_by_pass = (
        compute_window_metrics(readings, *group)
        for group in group_windows_by_pass(windows)
    )
    return reduce(DataFrame.unionByName, metrics_by_pass)


def with_storage_columns(versions: DataFrame, batch_id: Column | int) -> DataFrame:
    """Add the metrics table's ``id``, ``batch_id`` and ``ingested_at`` columns to window versions.

    The ``id`` is a hash of the key, made negative to avoid collisions with database serial ids.
    """
    return versions.select(
        xxhash64(*WINDOW_KEY).bitwiseOR(-(2**63)).alias("id"),
        *WINDOW_METRICS,
        lit(batch_id).cast("bigint").alias("batch_id"),
        current_timestamp().alias("ingested_at"),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate to one row per window by highest batch id, then reading count, then statistics.

    Versions hold cumulative totals, so they replace each other. A version with
    :data:`RECOMPUTED_BATCH_ID` is only superseded by one with more readings. The ordering is
    deterministic and ties keep the earliest ingested row, so merging is idempotent. Window ids
    are preserved.
    """
    tie_breaker = (-unix_micros("ingested_at")).alias("seniority")
    sort_key = struct("batch_id", "reading_count", *STATISTICS, tie_breaker)
    candidates = versions.groupBy(*WINDOW_KEY).agg(
        F.max("id").alias("id"),
        F.max(sort_key).alias("latest"),
        F.max(when(col("batch_id") == RECOMPUTED_BATCH_ID, sort_key)).alias(
            "recomputed"
        ),
    )
    use_recomputed = col("recomputed.reading_count") >= col("latest.reading_count")
    selected_version = when(use_recomputed, col("recomputed")).otherwise(col("latest"))
    deduplicated = candidates.withColumn("winner", selected_version).select(
        "id", *WINDOW_KEY, "winner.*"
    )
    ingested_at = timestamp_micros(-col("seniority")).alias("ingested_at")
    return deduplicated.select("id", *WINDOW_VERSION, ingested_at)


def find_windows_to_repair(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Find recomputed windows that are missing from ``stored`` or have fewer readings there."""
    stored_windows = stored.groupBy(*WINDOW_KEY).agg(
        F.max("reading_count").alias("stored_count")
    )
    stored_count = col("stored_count")
    compared = recomputed.join(stored_windows, list(WINDOW_KEY), "left")
    return compared.filter(
        stored_count.isNull() | (stored_count < col("reading_count"))
    )


def find_duration_mismatches(metrics: DataFrame) -> DataFrame:
    """Find minutes where a device's 30-second and 1-minute reading counts do not reconcile."""
    is_minute = col("window_duration") == MINUTE.duration
    is_half_minute = col("window_duration") == HALF_MINUTE.duration
    by_minute = (
        metrics.filter(is_minute | is_half_minute)
        .groupBy(
            "device_id",
            floor_time("window_start", MINUTE.duration).alias("minute_start"),
        )
        .agg(
            F.sum(when(is_minute, col("reading_count"))).alias("minute_readings"),
            F.sum(when(is_half_minute, col("reading_count"))).alias("half_readings"),
            count_if(is_half_minute).alias("half_windows"),
        )
    )
    minute_total = col("minute_readings")
    half_minute_total = col("half_readings")
    mismatch_reason = (
        when(minute_total.isNull(), "minute_missing")
        .when(half_minute_total.isNull(), "halves_missing")
        .otherwise("count_differs")
    )
    return by_minute.filter(~minute_total.eqNullSafe(half_minute_total)).withColumn(
        "problem", mismatch_reason
    )


def hourly_rollup(metrics: DataFrame) -> DataFrame:
    hour = floor_time("window_start", "1 hour").alias("hour_start")
    return (
        filter_by_duration(metrics, MINUTE.duration)
        .groupBy("device_id", hour)
        .agg(count("*").alias("window_count"), *_rollup_aggregates(STATISTICS))
    )


def location_rollup(metrics: DataFrame, registry: DataFrame) -> DataFrame:
    located = with_registry_attributes(
        filter_by_duration(metrics, MINUTE.duration), registry, "location"
    )
    return located.groupBy("location", "window_start").agg(
        count_distinct("device_id").alias("device_count"),
        *_rollup_aggregates(["avg_temperature", "max_temperature", "max_vibration"]),
    )


def filter_by_duration(metrics: DataFrame, duration: str) -> DataFrame:
    return metrics.filter(col("window_duration") == duration)


def filter_in_open_windows(
    readings: DataFrame, duration: str, lateness: str, max_event_time_us: int | None
) -> DataFrame:
    """Keep readings whose tumbling window is still open at event time ``max_event_time_us``."""
    if max_event_time_us is None:
        return readings
    window_end_us = unix_micros(floor_time("event_time", duration)) + micros(duration)
    return readings.filter(window_end_us > max_event_time_us - micros(lateness))


def is_future_dated(clock_tolerance: str) -> Column:
    """Check whether a reading's event time is more than ``clock_tolerance`` after its arrival."""
    return elapsed_micros("kafka_timestamp", "event_time") > micros(clock_tolerance)


def with_overdue(readings: DataFrame, duration: str, lateness: str) -> DataFrame:
    """Add each reading's window bounds and ``overdue_us``, the time from window close to arrival."""
    start = floor_time("event_time", duration)
    end = add_micros(start, micros(duration))
    overdue = elapsed_micros(end, "kafka_timestamp") - micros(lateness)
    return readings.withColumns(
        {"window_start": start, "window_end": end, "overdue_us": overdue}
    )


def _rollup_aggregates(statistics: Iterable[str]) -> list[Column]:
    """Build the aggregates that roll up stored windows, weighting averages by reading count."""
    agg_exprs = [F.sum("reading_count").alias("reading_count")]
    for name in statistics:
        agg_name = name.split("_")[0]
        expr = (
            weighted_mean(name, "reading_count")
            if agg_name == "avg"
            else _AGGREGATES[agg_name](name)
        )
        agg_exprs.append(expr.alias(name))
    return agg_exprs
