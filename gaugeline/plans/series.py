"""Per-device time series analysis for patterns that fixed thresholds cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import series
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.sources.parquet import read_table
from gaugeline.tables import SENSOR_READINGS


def rolling_minute_metrics(
    spark: SparkSession, data_dir: str, span: str = "60 seconds"
) -> DataFrame:
    """Compute per-device temperature and vibration statistics over each reading's last ``span``."""
    return series.compute_rolling_metrics(
        read_table(spark, data_dir, SENSOR_READINGS), span
    )


def device_exposure_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    max_hold: str = "2 minutes",
) -> DataFrame:
    """Compute daily uptime and threshold exposure per device, as durations, not reading counts."""
    readings = read_table(spark, data_dir, SENSOR_READINGS)
    return series.compute_daily_exposure(readings, settings.limits, max_hold)


def device_silence_gaps(
    spark: SparkSession, data_dir: str, gap_threshold: str = "2 minutes"
) -> DataFrame:
    """Find periods longer than ``gap_threshold`` in which a device sent no readings."""
    return series.find_reporting_gaps(
        read_table(spark, data_dir, SENSOR_READINGS), gap_threshold
    )


def temperature_panel_gap_fill(
    spark: SparkSession, data_dir: str, max_missing: int = 10
) -> DataFrame:
    """Return each device's mean temperature per minute, filling short gaps but not long outages."""
    minute_averages = series.average_temperature_by_minute(
        read_table(spark, data_dir, SENSOR_READINGS)
    )
    return series.fill_short_gaps(minute_averages, max_missing)


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_run_length: int = 10
) -> DataFrame:
    """Find runs of consecutive identical temperature values from the same sensor."""
    return series.find_stuck_runs(
        read_table(spark, data_dir, SENSOR_READINGS), min_run_length
    )


def sensor_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each device's temperature trend to detect drift or wear before a threshold breach."""
    return series.fit_temperature_trends(read_table(spark, data_dir, SENSOR_READINGS))


def device_baseline_outliers(
    spark: SparkSession, data_dir: str, cutoff: float = 3.5
) -> DataFrame:
    """Find temperature and vibration outliers relative to each device's baseline."""
    return series.find_baseline_outliers(
        read_table(spark, data_dir, SENSOR_READINGS), cutoff=cutoff
    )
