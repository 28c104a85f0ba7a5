"""Tests for jobs that read the archive or repair stored tables; these must be idempotent."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from gaugeline import tables
from gaugeline.operators.decode import decode
from gaugeline.plans import dashboards, sql, streams
from gaugeline.schemas import LINE_KEY, POSITION
from gaugeline.sinks.parquet import append
from gaugeline.sources.parquet import read_table
from tests import awkward
from tests.support import (
    assert_rows,
    at,
    collect_sorted,
    payload,
    sample_dir,
)


@pytest.fixture(scope="module")
def stored(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("stored")
    awkward.write_tables(data_dir, seed=3)
    return str(data_dir)


@pytest.mark.parametrize(
    "job, table",
    [
        (dashboards.latest_anomalies, tables.ANOMALY_EVENTS),
        (dashboards.recent_anomalies, tables.ANOMALY_EVENTS),
        (dashboards.latest_window_metrics, tables.AGGREGATED_METRICS),
        (dashboards.latest_manifest_entries, tables.MANIFEST),
    ],
)
def test_latest_row_queries_prune_old_partitions(spark, out, job, table):
    data_dir = sample_dir("sf0.01")
    append(read_table(spark, data_dir, table), out, table, "all")
    for parent_dir in {
        path.parent for path in Path(table.path(out)).rglob(f"{table.daily.folder}=*")
    }:
        # Write invalid Parquet so the read fails unless this partition is pruned.
        old_partition = parent_dir / f"{table.daily.folder}=1999-01-01/load=all"
        old_partition.mkdir(parents=True)
        (old_partition / "part-0.parquet").write_text("unreadable")
    assert_rows(collect_sorted(job(spark, out)), collect_sorted(job(spark, data_dir)))
