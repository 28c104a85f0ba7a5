"""Build, merge and audit the device registry, and enrich other tables with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, struct, trim, when

from gaugeline.functions.time import floor_time
from gaugeline.operators.decode import filter_with_device_id
from gaugeline.operators.joins import lookup
from gaugeline.operators.ordering import RUN_BLOCK, find_value_runs
from gaugeline.storage import materialise

# Fallback for devices that have never reported a type.
DEFAULT_DEVICE_TYPE = "generic-sensor"

_ATTRIBUTES = ("device_type", "location")


def build_device_registry(readings: DataFrame) -> DataFrame:
    """Return one row per device with its latest type and location, and first and last event time.

    Each attribute has a ``_sighting`` column recording when it was reported, so :func:`merge` can
    combine registries built from any split of the readings, in any order.
    """
    reports = (
        filter_with_device_id(readings)
        .groupBy("device_id", *_ATTRIBUTES)
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return merge(
        reports.withColumns(
            {f"{name}_sighting": _sighting(name) for name in _ATTRIBUTES}
        )
    )


def merge(devices: DataFrame) -> DataFrame:
    """Merge registry rows into one per device, using ``last_seen`` where a sighting is null."""
    latest_sightings = [
        F.max(coalesce(f"{name}_sighting", _sighting(name))).alias(f"{name}_sighting")
        for name in _ATTRIBUTES
    ]
    merged = devices.groupBy("device_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *latest_sightings,
    )
    return merged.withColumns(
        {
            "device_type": coalesce(
                "device_type_sighting.value", lit(DEFAULT_DEVICE_TYPE)
            ),
            "location": col("location_sighting.value"),
        }
    )


def _sighting(attribute: str) -> Column:
    """Build a struct that sorts by timestamp, then value, with null attributes first."""
    seen_at = when(col(attribute).isNotNull(), col("last_seen"))
    return struct(seen_at.alias("seen_at"), col(attribute).alias("value"))


def with_registry_attributes(
    df: DataFrame, registry: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Add registry attributes to ``df``; they are null for unregistered devices."""
    return lookup(df, registry.select("device_id", *attributes), ["device_id"])


def enrich(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the device type and location from the registry, plus a ``registered`` flag."""
    enriched = with_registry_attributes(
        df, registry, *_ATTRIBUTES, lit(True).alias("registered")
    )
    return enriched.fillna({"registered": False})


def audit(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """Return devices whose registry entry and readings differ, with the first matching ``finding``.

    An attribute that a device has never reported does not count as a mismatch.
    """
    registered_devices = registry.select(
        "device_id",
        lit(True).alias("known"),
        col("device_type").alias("registered_type"),
        col("location").alias("registered_location"),
    )
    reporting_devices = build_device_registry(readings).select(
        "device_id",
        lit(True).alias("heard"),
        col("device_type_sighting.value").alias("reported_type"),
        col("location_sighting.value").alias("reported_location"),
    )

    def is_mismatch(attribute: str) -> Column:
        reported = col(f"reported_{attribute}")
        return reported.isNotNull() & ~reported.eqNullSafe(
            col(f"registered_{attribute}")
        )

    finding = (
        when(col("known").isNull(), "unregistered")
        .when(col("heard").isNull(), "not_reporting")
        .when(is_mismatch("location"), "location_differs")
        .when(is_mismatch("type"), "type_differs")
    )
    compared = registered_devices.join(reporting_devices, "device_id", "full").select(
        "device_id",
        finding.alias("finding"),
        "registered_type",
        "reported_type",
        "registered_location",
        "reported_location",
    )
    return compared.filter(col("finding").isNotNull())


def find_misspelt_ids(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """Find unregistered ids that match a registered id after trimming and lowercasing.

    If several ids match, ``registered_id`` is the smallest and ``match_count`` gives their number.
    """
    normalised_id = lower(trim("device_id")).alias("plain_id")
    reporting_devices = (
        filter_with_device_id(readings)
        .groupBy("device_id")
        .agg(
            count("*").alias("reading_count"),
            F.max("kafka_timestamp").alias("last_arrival"),
        )
    )
    unregistered_devices = reporting_devices.join(
        registry, "device_id", "left_anti"
    ).select("*", normalised_id)
    registered_ids = registry.groupBy(normalised_id).agg(
        F.min("device_id").alias("registered_id"), count("*").alias("match_count")
    )
    return lookup(unregistered_devices, registered_ids, ["plain_id"], "inner").drop(
        "plain_id"
    )


def build_location_history(readings: DataFrame) -> DataFrame:
    """Return the validity intervals during which each device reported the same location.

    Devices rarely move, so a time block with a single location is reduced to its first reading.
    Only blocks with multiple locations have all their readings shuffled and sorted.
    """
    block_keys = ["device_id", "block"]
    located = filter_with_device_id(readings).filter(col("location").isNotNull())
    located = located.withColumn("block", floor_time("event_time", RUN_BLOCK))
    first_readings = located.groupBy(*block_keys, "location").agg(
        F.min("event_time").alias("event_time")
    )
    first_readings = materialise(first_readings)
    mixed_blocks = materialise(
        first_readings.groupBy(*block_keys).count().filter(col("count") > 1)
    )
    candidates = first_readings.unionByName(
        lookup(located, mixed_blocks, block_keys, "left_semi").select(
            *first_readings.columns
        )
    )
    return find_value_runs(candidates, "device_id", "event_time", "location").select(
        "device_id",
        col("run_no").alias("stay_no"),
        "location",
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
    )
