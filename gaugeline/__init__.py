"""Device telemetry on Spark: decode, archive, detect, aggregate and serve sensor readings."""

from gaugeline.days import Days
from gaugeline.session import build_session
from gaugeline.settings import (
    Database,
    Limits,
    MetricWindow,
    ObjectStore,
    Retention,
    Settings,
    Topic,
)

__all__ = [
    "Database",
    "Days",
    "Limits",
    "MetricWindow",
    "ObjectStore",
    "Retention",
    "Settings",
    "Topic",
    "build_session",
]
