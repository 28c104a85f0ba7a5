"""Job configuration, defined as frozen dataclasses that are passed explicitly."""

from __future__ import annotations

import math
import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path
from string import Template
from typing import Any


@dataclass(frozen=True)
class Limits:
    """Anomaly thresholds (Celsius and Hz). A reading strictly above either one is an anomaly."""

    temperature: float = 85.0
    vibration: float = 90.0

    def __post_init__(self) -> None:
        if math.isnan(self.temperature) or math.isnan(self.vibration):
            raise ValueError("a limit must be a number")


@dataclass(frozen=True)
class MetricWindow:
    """Configuration for one windowed aggregation.

    Windows are tumbling unless ``slide`` is set. In live mode, ``trigger`` is the trigger
    interval, which defaults to the interval between window starts.
    """

    duration: str
    slide: str | None = None
    trigger: str | None = None

    @property
    def name(self) -> str:
        """A short label for checkpoints and reports, such as ``30s`` or ``1m_30s``."""
        label = f"{self.duration} {self.slide}" if self.slide else self.duration
        abbreviated = re.sub(
            r" (second|minute|hour|day)s?", lambda match: match[1][0], label
        )
        return abbreviated.replace(" ", "_")

    @property
    def refresh(self) -> str:
        return self.trigger or self.slide or self.duration


HALF_MINUTE = MetricWindow("30 seconds")
MINUTE = MetricWindow("1 minute")


@dataclass(frozen=True)
class Topic:
    """Kafka topic settings for readings. ``options`` are passed through to Spark's Kafka source."""

    servers: str
    name: str
    fail_on_data_loss: bool = False
    max_messages_per_batch: int | None = None
    max_messages_per_task: int = 500_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class Database:
    """Settings for the dashboards' serving database. ``options`` are JDBC connection properties.

    A load of more than ``rows_per_transaction`` rows is merged in multiple transactions.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    schema: str | None = None
    max_connections: int = 8
    rows_per_transaction: int = 2_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class ObjectStore:
    """A self-hosted S3-compatible store. Without keys, Hadoop uses its default credential chain."""

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    def hadoop_options(self) -> dict[str, str]:
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style).lower(),
        }
        return {f"fs.s3a.{name}": value for name, value in options.items() if value}


@dataclass(frozen=True)
class Retention:
    """Retention periods relative to ``as_of`` (default: now). The manifest uses ``archive``."""

    archive: str = "3 days"
    anomalies: str = "14 days"
    metrics: str = "5 days"
    as_of: datetime | None = None


@dataclass(frozen=True)
class Settings:
    """Runtime configuration for a job.

    Attributes:
        output_dir: Directory for a job's output tables. If unset, each run uses a new directory
            under ``spark.checkpoint.dir``. Reuse the same directory to resume or rerun.
        checkpoint_dir: Streaming checkpoint directory, ``<output_dir>/_checkpoints`` by default.
        archive_dir: Root (or bucket) of the raw archive. By default it is written to
            ``<output_dir>/archive`` and read from the data directory.
        object_store: Object store for ``s3a://`` paths, overriding the cluster's endpoint.
        topic: Read messages from Kafka instead of from the landed message table.
        database: Also write anomalies, metrics, manifest and registry to this database.
        retention: Retention periods applied by ``history_retention``.
        limits: The anomaly thresholds.
        windows: Windowed aggregations used by the processor, the processed store and backfills.
        lateness: Watermark delay: how far event time may pass a window's end before it closes.
        max_clock_lead: Maximum clock skew. A reading whose event time is further ahead of its
            arrival time is routed to ``early_readings`` instead of the window streams. If unset,
            one fast clock advances the watermark and closes windows early for all devices.
        new_checkpoint: Allow a window stream to reuse its output directory after its checkpoint
            is lost. Choose ``start_at`` so that no message is processed twice.
        start_at: ``"earliest"``, ``"latest"`` or a timestamp. Applies only to a stream's first run.
            The default is the latest offsets for Kafka and the earliest for landed files.
        live: Keep streams running on their triggers. Otherwise they drain the backlog and stop.
        archive_trigger: Trigger interval for the archive stream in live mode.
        anomaly_trigger: Trigger interval for anomalies and the other per-reading streams.
        board_trigger: Trigger interval for the registry, status board and MQTT jobs.
        max_bytes_per_batch: Maximum bytes of landed data in a micro-batch that is cached for
            multiple outputs.
        max_files_per_batch: Maximum landed files per micro-batch, used instead of the byte limit.
            Streams whose result would depend on file order ignore both limits.
        console: Make the processor also print new anomalies to the console.
    """

    output_dir: str | None = None
    checkpoint_dir: str | None = None
    archive_dir: str | None = None
    object_store: ObjectStore | None = None
    topic: Topic | None = None
    database: Database | None = None
    retention: Retention = Retention()
    limits: Limits = Limits()
    windows: tuple[MetricWindow, ...] = (HALF_MINUTE, MINUTE)
    lateness: str = "2 minutes"
    max_clock_lead: str | None = None
    new_checkpoint: bool = False
    start_at: str | datetime | None = None
    live: bool = False
    archive_trigger: str = "15 seconds"
    anomaly_trigger: str = "10 seconds"
    board_trigger: str = "1 minute"
    max_bytes_per_batch: int = 64 * 2**30
    max_files_per_batch: int | None = None
    console: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.start_at, datetime):
            if self.start_at.tzinfo is None:
                raise ValueError("start_at needs a UTC offset")
        elif self.start_at not in (None, "earliest", "latest"):
            raise ValueError(
                f"start_at is 'earliest', 'latest' or a time, not {self.start_at!r}"
            )
        durations = [window.duration for window in self.windows]
        if len(set(durations)) != len(durations):
            raise ValueError(
                "windows share one table, so each needs a duration of its own"
            )

    def window(self, duration: str) -> MetricWindow:
        """Return the window configured for ``duration``, or a default tumbling window."""
        windows_by_duration = {window.duration: window for window in self.windows}
        return windows_by_duration.get(duration, MetricWindow(duration))

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file, expanding ``${NAME}`` environment variables."""
        config = _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
        for name, section_cls in _CONFIG_SECTIONS.items():
            if name in config:
                config[name] = section_cls(**config[name])
        if "limits" in config:
            config["limits"] = Limits(
                **{name: float(n) for name, n in config["limits"].items()}
            )
        if "windows" in config:
            config["windows"] = tuple(
                MetricWindow(**window) for window in config["windows"]
            )
        return cls(**config)


_CONFIG_SECTIONS = {
    "object_store": ObjectStore,
    "topic": Topic,
    "database": Database,
    "retention": Retention,
}


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _expand_env_vars(item) for name, item in value.items()}
    return Template(value).substitute(os.environ) if isinstance(value, str) else value


DEFAULTS = Settings()
DEFAULT_LIMITS = DEFAULTS.limits
