"""Test that incremental daily runs match a full run and prune other date partitions."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from gaugeline import Days, tables
from gaugeline.plans import dashboards, messages, readings
from gaugeline.sinks.parquet import append
from tests.support import at, collect_sorted, make_df

# Every sample table has rows before and after its split date. Some device clocks reset to 2000.
CLOCK_RESET_DAYS = Days.parse("2000-01-01..2000-12-31")
RUN_COLUMNS = ("id", "ingested_at", "kafka_partition", "kafka_offset")


def split_days(split_date: str) -> list[Days]:
    """Return two date ranges: up to and including ``split_date``, and after it."""
    day = date.fromisoformat(split_date)
    return [Days(date(2024, 11, 1), day), Days(day + date.resolution, date(2025, 1, 3))]


def test_recent_anomalies_prunes_old_partitions(spark, out):
    table = tables.ANOMALY_EVENTS
    events = [{"event_timestamp": at(days * 86_400)} for days in (-3, -1, 400)]
    append(make_df(spark, events, table.columns), out, table, "all")
    # Corrupt this file so the read fails unless its partition is pruned.
    (old_file,) = Path(table.path(out), "event_date=2025-03-06").rglob("part-*")
    old_file.write_text("unreadable")
    recent_df = dashboards.recent_anomalies(spark, out, as_of=at(0))
    assert collect_sorted(recent_df, "event_timestamp") == [
        (at(-86_400),),
        (at(400 * 86_400),),
    ]


def test_parses_and_validates_date_ranges():
    assert Days.parse("2025-03-09") == Days(date(2025, 3, 9), date(2025, 3, 9))
    assert Days.parse("2025-03-01..2025-03-09").end == at(15 * 3_600)
    for invalid_range in ("2025-03-09..2025-03-01", "yesterday"):
        with pytest.raises(ValueError):
            Days.parse(invalid_range)
