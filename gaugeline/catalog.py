"""Register the dashboard tables and views by name for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gaugeline import tables
from gaugeline.operators import views
from gaugeline.sources.parquet import read_output
from gaugeline.storage import exists
from gaugeline.streaming.incidents import get_current_episodes

_TABLES = (
    tables.ANOMALY_EVENTS,
    tables.AGGREGATED_METRICS,
    tables.DEVICE_REGISTRY,
    tables.MANIFEST,
    tables.MESSAGE_QUARANTINE,
    tables.ALERTS,
    tables.DEVICE_BOARD,
    tables.FAULT_WARNINGS,
    tables.LOCATION_ANOMALY_MINUTES,
)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the serving tables and the derived anomaly views as temporary views.

    A table that no job has written yet is empty. The views only cover files that exist at
    registration, so call this again to pick up later batches.
    """
    if not exists(spark, data_dir):
        raise FileNotFoundError(data_dir)
    dfs_by_name = {table.name: read_output(spark, data_dir, table) for table in _TABLES}
    events = dfs_by_name[tables.ANOMALY_EVENTS.name]
    dfs_by_name |= {
        "recent_anomalies": views.recent_anomalies(events),
        "anomaly_counts_by_device": views.anomaly_counts_by_device(events),
        "anomaly_episodes": get_current_episodes(
            read_output(spark, data_dir, tables.ANOMALY_EPISODES)
        ),
    }
    for name, df in dfs_by_name.items():
        df.createOrReplaceTempView(name)
