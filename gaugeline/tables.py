"""Definitions of the tables that jobs read and write: name, schema and partition layout.

A table is the Parquet file or directory ``<folder>/<name>.parquet``. Inputs and outputs share these
definitions, so one job's output directory can be used as the next job's data directory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from gaugeline import schemas as S
from gaugeline.functions.time import elapsed_micros, utc_date

PartitionLayout = Callable[[], dict[str, Column]]


class DailyPartition(NamedTuple):
    """A partition level, ``<folder>=<date>``, derived from the UTC date of the column ``time``."""

    folder: str
    time: str


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        daily: Date partitioning, which enables partition pruning when reading specific days.
        gather: Repartition by the partition columns before writing, for fewer, evenly sized files.
            Disabled for tables that store every reading in arrival order, where a shuffle has no
            benefit.
        folders: Additional partition columns, as expressions. They precede the date partition.
        sort_by: Sort order within each file, which enables data skipping via Parquet statistics.
        slice_above: Row threshold for subpartitioning tables that streams merge into. A day above
            it is split into hours, and an hour above it into minute ranges, so that a merge does
            not have to rewrite the entire day or hour.
    """

    name: str
    columns: S.Schema
    daily: DailyPartition | None = None
    gather: bool = True
    folders: PartitionLayout = dict
    sort_by: tuple[str, ...] = ()
    slice_above: int | None = None

    def path(self, base_dir: str) -> str:
        return f"{str(base_dir).rstrip('/')}/{self.name}.parquet"

    def layout(self) -> dict[str, Column]:
        date_partition = (
            {self.daily.folder: utc_date(self.daily.time)} if self.daily else {}
        )
        return {**self.folders(), **date_partition}


def _by_window_length() -> dict[str, Column]:
    """Partition by window length, so concurrent streams for different lengths do not conflict."""
    return {
        "window_ms": (elapsed_micros("window_start", "window_end") / 1_000).cast(
            "bigint"
        )
    }


def _single_partition() -> dict[str, Column]:
    """Use one partition for tables with one row per device, as each batch touches every device."""
    return {"devices": lit("all")}


def _by_digest_bucket() -> dict[str, Column]:
    """Bucket undated readings by the first hex digit of their digest, which is their lookup key."""
    bucket = concat(lit("arrival_"), substring(F.hex("digest"), 1, 1))
    return {
        "clock": when(col("filed_by") == "arrival", bucket).otherwise(col("filed_by"))
    }


def _by_archive_day() -> dict[str, Column]:
    """Partition by the concatenated year, month and day digits of the S3 key."""
    date_path = regexp_extract("s3_key", r"year=\d+/month=\d+/day=\d+", 0)
    return {"archive_day": regexp_replace(date_path, r"\D", "")}


def _by_hours_covered() -> dict[str, Column]:
    """Partition by ``<first>_<last>`` in epoch hours, so the name encodes the time range covered."""
    return {"hours": concat_ws("_", "first_hour", "last_hour")}


_BY_ARRIVAL = DailyPartition("arrival_date", "kafka_timestamp")
_BY_WRITE_DATE = DailyPartition("written_date", "written_at")
_BY_WINDOW_DAY = DailyPartition("window_date", "window_start")
_MAX_UNSLICED_DAY_ROWS = 50_000
_REASON = {"reason": "string"}
_ANOMALY_COUNTS = {"anomaly_count": "bigint", "critical_count": "bigint"}
_STORED_ANOMALY = {"id": "bigint", **S.ANOMALY, **S.LINEAGE}
_OBSERVATION_TYPE = "struct<seen_at: timestamp, value: string>"

# Messages and readings

BROKER_MESSAGES = Table("broker_messages", S.MESSAGE, _BY_ARRIVAL, gather=False)
REPLAYED_MESSAGES = Table(
    "replay/broker_messages", {**S.MESSAGE, **S.LINE_KEY}, _BY_ARRIVAL, gather=False
)
MQTT_MESSAGES = Table("mqtt_messages", S.MQTT_MESSAGE)
SENSOR_READINGS = Table("sensor_readings", S.READING, _BY_ARRIVAL, gather=False)
ACCEPTED_READINGS = Table(
    "accepted/sensor_readings", S.READING, _BY_ARRIVAL, gather=False
)
ON_TIME_READINGS = Table(
    "on_time/sensor_readings", S.READING, _BY_ARRIVAL, gather=False
)
MQTT_READINGS = Table(
    "mqtt_readings",
    {
        **S.READING_FIELDS,
        "received_at": "timestamp",
        "event_time": "timestamp",
        "digest": "binary",
        "filed_by": "string",
        "filed_at": "timestamp",
    },
    DailyPartition("filed_date", "filed_at"),
    folders=_by_digest_bucket,
    slice_above=_MAX_UNSLICED_DAY_ROWS,
)
LATE_READINGS = Table(
    "late_readings",
    {
        **S.READING,
        "window_start": "timestamp",
        "window_end": "timestamp",
        "overdue_us": "bigint",
    },
    _BY_ARRIVAL,
)
EARLY_READINGS = Table(
    "early_readings",
    {"device_id": "string", **S.TIMES, **S.MEASURES, "job": "string", **_REASON},
    _BY_ARRIVAL,
)
RETIMED_READINGS = Table(
    "retimed_readings",
    {
        **S.select_fields(
            S.READING, ["reading_id", "device_id", "event_time", "kafka_timestamp"]
        ),
        **S.MEASURES,
        "offset_us": "bigint",
        "corrected_time": "timestamp",
    },
    _BY_ARRIVAL,
    gather=False,
)
RECOVERED_READINGS = Table(
    "recovered/sensor_readings",
    {**S.POSITION, "item_no": "int", "id_source": "string", **S.READING},
    _BY_ARRIVAL,
)
TRANSPORT_PAIRS = Table(
    "transport_pairs",
    {**S.DELIVERY_PAIR, "delay_us": "bigint"},
    _BY_ARRIVAL,
    gather=False,
)
DELIVERIES = Table(
    "deliveries",
    dict.fromkeys(
        (
            "kafka_partition",
            "first_offset",
            "last_offset",
            "message_count",
            "anomaly_count",
        ),
        "bigint",
    ),
    gather=False,
)

# Quarantine tables

MESSAGE_QUARANTINE = Table("message_quarantine", {**S.MESSAGE, **_REASON}, _BY_ARRIVAL)
UNRECOVERED_MESSAGES = replace(MESSAGE_QUARANTINE, name="recovered/message_quarantine")
MQTT_QUARANTINE = Table(
    "mqtt_quarantine",
    {**S.MQTT_MESSAGE, **_REASON},
    DailyPartition("arrival_date", "received_at"),
)
READING_QUARANTINE = Table(
    "reading_quarantine",
    {**S.READING, **_REASON, "found_length": "bigint"},
    _BY_ARRIVAL,
)
ARCHIVE_QUARANTINE = Table(
    "archive_quarantine", {**S.ARCHIVE_LINE, **_REASON}, folders=_by_archive_day
)
ANOMALY_QUARANTINE = Table("anomaly_quarantine", {**_STORED_ANOMALY, **_REASON})
METRIC_QUARANTINE = Table("metric_quarantine", {**S.WINDOW_VERSION, **_REASON})
MANIFEST_QUARANTINE = Table("manifest_quarantine", {**S.MANIFEST_ENTRY, **_REASON})
DEVICE_QUARANTINE = Table("device_quarantine", {**S.DEVICE, **_REASON})

# Archive

ARCHIVE_LINES = Table(
    "archive_lines",
    S.ARCHIVE_LINE,
    folders=_by_archive_day,
    sort_by=("s3_key", "line_no"),
)
MANIFEST = Table("raw_batch_manifest", S.MANIFEST_ENTRY, _BY_WRITE_DATE, gather=False)

# Anomalies

ANOMALY_EVENTS = Table(
    "anomaly_events",
    _STORED_ANOMALY,
    DailyPartition("event_date", "event_timestamp"),
    sort_by=("device_id",),
)
CLEANED_ANOMALY_EVENTS = Table(
    "cleaned/anomaly_events",
    {**_STORED_ANOMALY, "copy_count": "bigint"},
    ANOMALY_EVENTS.daily,
    sort_by=("device_id",),
)
CONSOLE_FEED = Table("console_feed", {**S.ANOMALY, "batch_id": "bigint"}, gather=False)
FAULT_WARNINGS = Table(
    "fault_warnings",
    {
        **S.POSITION,
        "device_id": "string",
        "event_time": "timestamp",
        **S.MEASURES,
        "score": "double",
        "breaches_limit": "boolean",
    },
    DailyPartition("event_date", "event_time"),
)
ALERTS = Table(
    "alerts",
    {"device_id": "string", "alert_at": "timestamp", "severity": "string"},
    folders=_by_hours_covered,
)
ANOMALY_EPISODES = Table(
    "anomaly_episodes",
    {
        **S.EPISODE,
        "first_hour": "bigint",
        "last_hour": "bigint",
        "superseded": "boolean",
    },
    folders=_by_hours_covered,
)
DEVICE_ANOMALY_MINUTES = Table(
    "device_anomaly_minutes",
    {
        "device_id": "string",
        "window_start": "timestamp",
        **_ANOMALY_COUNTS,
        "location": "string",
    },
    _BY_WINDOW_DAY,
    slice_above=_MAX_UNSLICED_DAY_ROWS,
)
LOCATION_ANOMALY_MINUTES = Table(
    "location_anomaly_minutes",
    {
        "location": "string",
        "window_start": "timestamp",
        **_ANOMALY_COUNTS,
        "device_count": "bigint",
    },
    _BY_WINDOW_DAY,
)

# Window metrics. Rows loaded from the database retain their `id`; the key is WINDOW_KEY.

AGGREGATED_METRICS = Table(
    "aggregated_metrics",
    {"id": "bigint", **S.WINDOW_METRICS, **S.LINEAGE},
    _BY_WINDOW_DAY,
    folders=_by_window_length,
    sort_by=("device_id",),
    slice_above=_MAX_UNSLICED_DAY_ROWS,
)
METRIC_UPDATES = Table("metric_updates", S.WINDOW_VERSION)
SLIDING_METRICS = replace(AGGREGATED_METRICS, name="sliding_metrics")
DEDUPLICATED_METRICS = replace(AGGREGATED_METRICS, name="deduplicated_metrics")

# Processed store

PROCESSED_RECORDS = Table(
    "processed/records", {**S.RECORD, "arrival_date": "date"}, _BY_ARRIVAL
)
PROCESSED_WINDOWS = Table(
    "processed/windows", S.WINDOW_METRICS, _BY_WINDOW_DAY, gather=False
)
HOURLY_METRICS = Table(
    "processed/hourly_metrics",
    {
        "device_id": "string",
        "hour_start": "timestamp",
        "window_count": "bigint",
        "reading_count": "bigint",
        **S.STATISTICS,
    },
    DailyPartition("hour_date", "hour_start"),
)
DAILY_HEALTH = Table(
    "processed/daily_health",
    {
        "device_id": "string",
        "report_date": "date",
        "location": "string",
        "message_count": "bigint",
        "reading_count": "bigint",
        "anomaly_count": "bigint",
        "late_count": "bigint",
        "incomplete_count": "bigint",
        "avg_temperature": "double",
    },
    folders=lambda: {"report_date": col("report_date")},
)

# Devices. The job-maintained registry also stores when each attribute was last reported.

DEVICE_REGISTRY = Table("device_registry", S.DEVICE)
TRACKED_REGISTRY = Table(
    "device_registry",
    {
        **S.DEVICE,
        "device_type_sighting": _OBSERVATION_TYPE,
        "location_sighting": _OBSERVATION_TYPE,
    },
    folders=_single_partition,
    sort_by=("device_id",),
)
DEVICE_BOARD = Table(
    "device_board",
    {
        "device_id": "string",
        "event_time": "timestamp",
        "kafka_timestamp": "timestamp",
        "temperature": "double",
        "vibration": "double",
        "last_arrival": "timestamp",
        "status": "string",
    },
    folders=_single_partition,
    sort_by=("device_id",),
)
