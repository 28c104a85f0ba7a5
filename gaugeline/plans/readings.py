"""Data quality jobs for decoded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeline.days import Days, get_reference_time
from gaugeline.functions.time import elapsed_micros, micros
from gaugeline.operators import quality
from gaugeline.operators.clocks import with_corrected_time
from gaugeline.operators.decode import filter_with_device_id
from gaugeline.operators.distributions import compute_distribution_shift
from gaugeline.schemas import MEASURES
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.sinks.parquet import append
from gaugeline.sources.parquet import read_output, read_table
from gaugeline.storage import get_load_name, resolve_output_dir
from gaugeline.tables import (
    ACCEPTED_READINGS,
    READING_QUARANTINE,
    RETIMED_READINGS,
    SENSOR_READINGS,
)


def serving_constraint_check(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days: Days | None = None,
) -> DataFrame:
    """Quarantine and return readings that violate serving table constraints; store the rest.

    A single missing device id or oversized string would fail the entire database write.
    """
    output_dir = resolve_output_dir(spark, settings)
    load_name = get_load_name(spark, data_dir)
    readings = read_table(spark, data_dir, SENSOR_READINGS, days)
    checked = quality.with_violation(readings, ["device_id"])
    append(quality.filter_valid_rows(checked), output_dir, ACCEPTED_READINGS, load_name)
    append(quality.rejected(checked), output_dir, READING_QUARANTINE, load_name)
    return read_output(spark, output_dir, READING_QUARANTINE, days).select(
        "reading_id",
        "device_id",
        "event_time",
        "kafka_timestamp",
        "reason",
        "found_length",
    )


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and physically impossible values per device type and measure."""
    return quality.count_range_violations(read_table(spark, data_dir, SENSOR_READINGS))


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles per device type and measure, to tune thresholds."""
    return quality.compute_measure_percentiles(
        read_table(spark, data_dir, SENSOR_READINGS)
    )


def readings_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each reading's measures to their physical ranges and round to two decimal places."""
    normalised = quality.normalise(read_table(spark, data_dir, SENSOR_READINGS))
    return normalised.select(
        "reading_id", "device_id", "event_time", *MEASURES, "was_clamped"
    )


def readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate readings caused by publisher retries, keeping the first arrival."""
    return quality.deduplicate_by_first_arrival(
        read_table(spark, data_dir, SENSOR_READINGS)
    )


def readings_clock_correction(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_lag_samples: int = 30,
    tolerance: str = "10 seconds",
    max_age: str = "365 days",
) -> DataFrame:
    """Store every reading with a timestamp corrected for device clock skew or resets."""
    output_dir = resolve_output_dir(spark, settings)
    readings = read_table(spark, data_dir, SENSOR_READINGS)
    corrected = with_corrected_time(readings, min_lag_samples, tolerance, max_age)
    append(corrected, output_dir, RETIMED_READINGS, get_load_name(spark, data_dir))
    return read_output(spark, output_dir, RETIMED_READINGS)


def measure_distribution_shift(
    spark: SparkSession, data_dir: str, recent_period: str = "24 hours"
) -> DataFrame:
    """Compare each measure's recent and historical distributions, per device type.

    A large distance indicates that the thresholds and the saved fault detector need review.
    """
    readings = filter_with_device_id(read_table(spark, data_dir, SENSOR_READINGS))
    age_us = elapsed_micros(
        "kafka_timestamp", lit(get_reference_time(readings, "kafka_timestamp"))
    )
    return compute_distribution_shift(readings, age_us < micros(recent_period))
