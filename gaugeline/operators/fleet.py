"""Device and fleet health reports."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    struct,
    try_divide,
    when,
)

from gaugeline.functions.measures import breaches_any, breaches_both, finite_or_null
from gaugeline.functions.time import elapsed_micros, micros, utc_date
from gaugeline.operators.decode import MEASURED_FIELDS, decode, filter_with_device_id
from gaugeline.operators.registry import with_registry_attributes
from gaugeline.schemas import MEASURES, POSITION
from gaugeline.settings import DEFAULT_LIMITS, Limits


def compute_anomaly_rates(
    readings: DataFrame, registry: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute anomaly rates by registered location and device type, by location, and fleet-wide.

    Readings are aggregated per device before the join, which also makes device counts additive.
    """
    device_counts = (
        filter_with_device_id(readings)
        .groupBy("device_id")
        .agg(
            lit(1).alias("device_count"),
            count("*").alias("reading_count"),
            count_if(breaches_any(limits)).alias("anomaly_count"),
            count_if(breaches_both(limits)).alias("critical_count"),
        )
    )
    count_cols = device_counts.columns[1:]
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    group_cols = ["location", "device_type"]
    rollup_level = when(grouping("device_type") == 0, "location_type").otherwise(
        "location"
    )
    subtotals = (
        with_registry_attributes(device_counts, registry, *group_cols)
        .groupingSets([group_cols, ["location"]], *group_cols)
        .agg(rollup_level.alias("rollup_level"), *sum_exprs)
    )
    fleet_totals = device_counts.agg(lit("fleet").alias("rollup_level"), *sum_exprs)
    anomaly_rate = try_divide("anomaly_count", "reading_count").alias("anomaly_rate")
    rollup = subtotals.unionByName(fleet_totals, allowMissingColumns=True)
    return rollup.select("rollup_level", *group_cols, *count_cols, anomaly_rate)


def daily_health(
    messages: DataFrame, registry: DataFrame, limits: Limits, allowed_lateness: str
) -> DataFrame:
    """Count total, anomalous, late and incomplete readings per device and arrival date.

    Messages are deduplicated by ``reading_id``, keeping the first to arrive.
    """
    decoded = filter_with_device_id(decode(messages, [*MEASURED_FIELDS, "reading_id"]))
    health_metrics = struct(
        "kafka_timestamp",
        *POSITION,
        breaches_any(limits).alias("anomaly"),
        (
            elapsed_micros("event_time", "kafka_timestamp") > micros(allowed_lateness)
        ).alias("late"),
        reduce(or_, (col(measure).isNull() for measure in MEASURES)).alias(
            "incomplete"
        ),
        finite_or_null("temperature").alias("temperature"),
    )
    fallback_key = when(col("reading_id").isNull(), struct(*POSITION)).alias("unnamed")
    report_date = utc_date("kafka_timestamp").alias("report_date")
    readings = (
        decoded.select(
            "device_id",
            report_date,
            "reading_id",
            fallback_key,
            health_metrics.alias("verdict"),
        )
        .groupBy("reading_id", "unnamed", "device_id", "report_date")
        .agg(count("*").alias("messages"), F.min("verdict").alias("first"))
    )
    daily_stats = readings.groupBy("device_id", "report_date").agg(
        F.sum("messages").alias("message_count"),
        count("*").alias("reading_count"),
        count_if("first.anomaly").alias("anomaly_count"),
        count_if("first.late").alias("late_count"),
        count_if("first.incomplete").alias("incomplete_count"),
        avg("first.temperature").alias("avg_temperature"),
    )
    return with_registry_attributes(daily_stats, registry, "location")


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each device's latest reading and ``last_arrival``. Also accepts its own output."""
    arrival_col = (
        "last_arrival" if "last_arrival" in readings.columns else "kafka_timestamp"
    )
    latest = F.max(struct("event_time", "kafka_timestamp", "temperature", "vibration"))
    by_device = filter_with_device_id(readings).groupBy("device_id")
    latest_readings = by_device.agg(
        latest.alias("latest"), F.max(arrival_col).alias("last_arrival")
    )
    return latest_readings.select("device_id", "latest.*", "last_arrival")


def classify_device_status(
    latest_readings: DataFrame, limits: Limits, silent_after: str
) -> DataFrame:
    """Classify each device from :func:`get_latest_readings` as silent, alarm or normal.

    Inactivity is measured against the fleet's latest arrival time, so replays are deterministic.
    """
    latest_arrival = latest_readings.agg(F.max("last_arrival")).scalar()
    status = (
        when(
            elapsed_micros("last_arrival", latest_arrival) > micros(silent_after),
            "silent",
        )
        .when(breaches_any(limits), "alarm")
        .otherwise("normal")
    )
    return latest_readings.withColumn("status", status)
