"""Dashboard queries over the anomaly, metrics, manifest and device registry tables.

Each query reads Parquet tables from ``data_dir``, or from the serving ``database`` if provided.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gaugeline.days import Days, get_reference_time, filter_by_days
from gaugeline.functions.time import micros
from gaugeline.operators import registry, views
from gaugeline.settings import Database
from gaugeline.sources.database import read_latest_with_schema, read_with_schema
from gaugeline.sources.parquet import read_newest, read_table
from gaugeline.tables import (
    AGGREGATED_METRICS,
    ANOMALY_EVENTS,
    DEVICE_REGISTRY,
    MANIFEST,
    Table,
)


class _DashboardSource(NamedTuple):
    spark: SparkSession
    data_dir: str
    database: Database | None

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        if self.database is None:
            return read_table(self.spark, self.data_dir, table, days)
        df = read_with_schema(self.spark, self.database, table)
        return filter_by_days(df, table.daily.time, days) if days else df

    def read_newest(self, table: Table, time_col: str, rows: int) -> DataFrame:
        """Read a subset of the table containing at least the latest ``rows`` rows, with ties."""
        if self.database is None:
            return read_newest(self.spark, self.data_dir, table, rows)
        return read_latest_with_schema(self.spark, self.database, table, time_col, rows)


def recent_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    period: str = "24 hours",
    database: Database | None = None,
) -> DataFrame:
    """Return the anomalies from the last ``period``, newest first.

    ``as_of`` is the reference time. It defaults to the latest stored anomaly's timestamp, so the
    result does not depend on when the query runs.
    """
    source = _DashboardSource(spark, data_dir, database)
    time_col = "event_timestamp"
    as_of = as_of or get_reference_time(
        source.read_newest(ANOMALY_EVENTS, time_col, 1), time_col
    )
    days = Days.since(as_of - timedelta(microseconds=micros(period)))
    return views.recent_anomalies(source.read(ANOMALY_EVENTS, days), as_of, period)


def anomaly_counts_by_device(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Return each device's anomaly count and latest anomaly time, highest count first."""
    return views.anomaly_counts_by_device(
        _DashboardSource(spark, data_dir, database).read(ANOMALY_EVENTS)
    )


def anomaly_total(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Count the stored anomalies as a sanity check that detection is running."""
    return views.anomaly_total(
        _DashboardSource(spark, data_dir, database).read(ANOMALY_EVENTS)
    )


def latest_anomalies(
    spark: SparkSession,
    data_dir: str,
    rows: int = views.PANEL_ROWS,
    database: Database | None = None,
) -> DataFrame:
    """Return the most recent anomalies (20 by default)."""
    events = _DashboardSource(spark, data_dir, database).read_newest(
        ANOMALY_EVENTS, "event_timestamp", rows
    )
    return views.latest_anomalies(events, rows)


def latest_window_metrics(
    spark: SparkSession,
    data_dir: str,
    rows: int = views.PANEL_ROWS,
    database: Database | None = None,
) -> DataFrame:
    """Return metrics for the most recent windows of any duration (20 by default)."""
    metrics = _DashboardSource(spark, data_dir, database).read_newest(
        AGGREGATED_METRICS, "window_end", rows
    )
    return views.latest_windows(metrics, rows)


def latest_manifest_entries(
    spark: SparkSession,
    data_dir: str,
    rows: int = views.PANEL_ROWS,
    database: Database | None = None,
) -> DataFrame:
    """List the most recently archived batches (20 by default) for lookup in the object store."""
    manifest = _DashboardSource(spark, data_dir, database).read_newest(
        MANIFEST, "written_at", rows
    )
    return views.latest_manifest_entries(manifest, rows)


def temperature_panel(
    spark: SparkSession,
    data_dir: str,
    duration: str = "1 minute",
    days: Days | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Return each device's average temperature time series for the given window duration."""
    metrics = _DashboardSource(spark, data_dir, database).read(AGGREGATED_METRICS, days)
    return views.temperature_panel(metrics, duration)


def dashboard_filter_values(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Return the device type and location filter values, with counts for each."""
    source = _DashboardSource(spark, data_dir, database)
    return views.filter_values(
        source.read(DEVICE_REGISTRY), source.read(ANOMALY_EVENTS)
    )


def anomalies_enriched(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Enrich every stored anomaly with the device type and location from the registry."""
    source = _DashboardSource(spark, data_dir, database)
    events = source.read(ANOMALY_EVENTS).select(
        "id", "device_id", "event_timestamp", "temperature", "vibration", "severity"
    )
    return registry.enrich(events, source.read(DEVICE_REGISTRY))


def top_devices_by_location(
    spark: SparkSession, data_dir: str, top: int = 3, database: Database | None = None
) -> DataFrame:
    """Return the ``top`` devices by anomaly count per location, to prioritise maintenance."""
    source = _DashboardSource(spark, data_dir, database)
    events = source.read(ANOMALY_EVENTS)
    devices = source.read(DEVICE_REGISTRY)
    return views.top_devices_by_location(events, devices, top)
