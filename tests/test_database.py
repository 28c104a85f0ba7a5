"""Tests for the serving database, run against embedded Derby."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from gaugeline import Database, jdbc, tables
from gaugeline.operators.windows import RECOMPUTED_BATCH_ID
from gaugeline.plans import dashboards, sql, streams
from gaugeline.sinks import database as serving
from gaugeline.sources.database import read_with_schema, read_serving_table
from gaugeline.sources.parquet import read_table
from tests.support import (
    NAN,
    assert_rows,
    at,
    collect_sorted,
    make_df,
    append_file,
    make_message,
    payload,
    sample_dir,
)

METRICS = serving.AGGREGATED_METRICS


@pytest.fixture
def database(spark):
    with jdbc.private_database(spark) as embedded_db:
        yield replace(embedded_db, schema="telemetry")


def make_versions_df(spark, **versions_by_device: tuple[int, int]):
    window = {
        "window_start": at(0),
        "window_end": at(60),
        "window_duration": "1 minute",
    }
    rows = [
        dict(
            window,
            device_id=device,
            batch_id=batch_id,
            reading_count=count,
            avg_humidity=NAN,
        )
        for device, (batch_id, count) in versions_by_device.items()
    ]
    return make_df(spark, rows, METRICS.columns)


def read_stored_metrics(spark, database, *columns: str) -> list[tuple]:
    return collect_sorted(read_serving_table(spark, database, METRICS.name), *columns)


def test_merge_prefers_latest_batch_then_highest_reading_count(spark, database):
    serving.merge(
        make_versions_df(spark, a=(5, 5), b=(5, 5), c=(5, 5), d=(5, 5)),
        database,
        METRICS,
    )
    updates_df = make_versions_df(spark, a=(6, 1), b=(5, 6), c=(4, 9), **{"d ": (9, 9)})
    serving.merge(updates_df, database, METRICS)
    assert read_stored_metrics(
        spark, database, "device_id", "reading_count", "avg_humidity", "window_start"
    ) == [
        (device, count, None, at(0))
        for device, count in (("a", 1), ("b", 6), ("c", 5), ("d", 5), ("d ", 9))
    ]


def test_retried_tasks_do_not_create_duplicates(spark, database, monkeypatch):
    write = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *args: (write(*args), write(*args))
    )
    serving.merge(make_versions_df(spark, a=(1, 1)), database, METRICS)
    assert read_stored_metrics(spark, database, "device_id") == [("a",)]


def test_failed_merge_raises_and_rolls_back(spark, database, monkeypatch):
    serving.merge(make_versions_df(spark, a=(1, 1)), database, METRICS)
    original = serving._merge_statements
    monkeypatch.setattr(
        serving, "_merge_statements", lambda *a: [*original(*a)[:-1], "NOT SQL"]
    )
    with pytest.raises(Py4JJavaError):
        serving.merge(make_versions_df(spark, a=(2, 2)), database, METRICS)
    assert read_stored_metrics(spark, database, "reading_count") == [(1,)]


def test_database_exposes_dashboard_views(spark, data, settings, database):
    def read_view(name: str, *columns: str) -> list[tuple]:
        return collect_sorted(read_serving_table(spark, database, name), *columns)

    for offset, (device, hours) in enumerate(
        [("fresh", 23), ("stale", 25), ("stale", 26)]
    ):
        event_time = (datetime.now(UTC) - timedelta(hours=hours)).isoformat()
        body = payload(device, timestamp=event_time, vibration=99.0)
        append_file(data, tables.BROKER_MESSAGES, [make_message(offset, body)])
    streams.stream_anomaly_events(spark, data, replace(settings, database=database))
    assert read_view("recent_anomalies", "device_id") == [("fresh",)]
    assert read_view("anomaly_counts_by_device", "anomaly_count") == [(1,), (2,)]


def test_registry_syncs_with_full_load_then_incremental_upserts(
    spark, data, settings, database
):
    retired = dict(
        device_id="retired", device_type="fan", first_seen=at(0), last_seen=at(0)
    )
    append_file(data, tables.DEVICE_REGISTRY, [retired])
    for offset, location in enumerate(["hall", "yard"]):
        body = payload("a", offset, location=location)
        append_file(data, tables.BROKER_MESSAGES, [make_message(offset, body)])
        streams.stream_device_registry_upsert(
            spark, data, replace(settings, database=database)
        )
        devices_df = read_serving_table(spark, database, "device_registry")
        assert collect_sorted(devices_df, "device_id", "location") == [
            ("a", location),
            ("retired", None),
        ]


def test_unreachable_database_raises(spark):
    with pytest.raises(Py4JJavaError):
        serving.merge(
            make_versions_df(spark, a=(1, 1)), Database("jdbc:nowhere:none"), METRICS
        )


def mirror(spark, database, data_dir: str, output_dir: str) -> None:
    for name in ("ANOMALY_EVENTS", "AGGREGATED_METRICS", "DEVICE_REGISTRY", "MANIFEST"):
        df = read_table(spark, data_dir, getattr(tables, name))
        serving.validate_and_merge(
            df, database, getattr(serving, name), output_dir, "mirror"
        )


def test_recomputed_window_conflicts_resolve_by_reading_count_only(
    spark, database, out
):
    chunked_db = replace(database, rows_per_transaction=2)
    for batch_df in (
        make_versions_df(
            spark,
            a=(9, 1),
            b=(9, 3),
            c=(RECOMPUTED_BATCH_ID, 2),
            d=(RECOMPUTED_BATCH_ID, 2),
            e=(None, 2),
        ),
        make_versions_df(
            spark,
            a=(RECOMPUTED_BATCH_ID, 2),
            b=(RECOMPUTED_BATCH_ID, 2),
            c=(9, 1),
            d=(9, 3),
            e=(0, 1),
        ),
    ):
        serving.validate_and_merge(batch_df, chunked_db, METRICS, out, "load")
    assert read_stored_metrics(spark, database, "device_id", "reading_count") == [
        *zip("abcde", [2, 3, 2, 3, 1])
    ]


def test_dashboards_read_database_in_balanced_partitions(spark, out, database):
    data_dir = sample_dir("sf0.01")
    mirror(spark, database, data_dir, out)
    for job, columns in (
        (dashboards.recent_anomalies, ("device_id", "event_timestamp")),
        (dashboards.latest_anomalies, ("device_id", "event_timestamp")),
        (
            dashboards.latest_window_metrics,
            ("device_id", "window_start", "reading_count"),
        ),
        (dashboards.temperature_panel, ("device_id", "window_start")),
        (dashboards.latest_manifest_entries, ()),
        (dashboards.top_devices_by_location, ()),
    ):
        jdbc_df = job(spark, "nowhere", database=database)
        assert_rows(
            collect_sorted(jdbc_df, *columns),
            collect_sorted(job(spark, data_dir), *columns),
        )
    sizes = (
        read_with_schema(spark, database, tables.ANOMALY_EVENTS)
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert len(sizes) == database.max_connections and max(sizes) < 1.1 * min(sizes)


def test_generates_postgresql_statements():
    postgres = Database("jdbc:postgresql://unused/db", schema="s")
    table = serving.DEVICE_REGISTRY
    insert_sql = (
        "INSERT INTO s.device_registry (device_id, device_type, location, first_seen, last_seen) "
        "SELECT DISTINCT CAST(device_id AS VARCHAR(64)), CAST(device_type AS VARCHAR(64)), "
        "CAST(location AS VARCHAR(128)), CAST(first_seen AS TIMESTAMP WITH TIME ZONE), "
        "CAST(last_seen AS TIMESTAMP WITH TIME ZONE) FROM stage s"
    )
    assert serving._create_statements(table, postgres, "stage") == [
        "CREATE TABLE s.device_registry (device_id VARCHAR(64) NOT NULL, "
        "device_type VARCHAR(64) NOT NULL, location VARCHAR(128), "
        "first_seen TIMESTAMP WITH TIME ZONE NOT NULL, "
        "last_seen TIMESTAMP WITH TIME ZONE NOT NULL)",
        insert_sql,
        "ALTER TABLE s.device_registry ADD PRIMARY KEY (device_id)",
    ]
    assert serving._merge_statements(table, postgres, "stage")[1:] == [
        "DELETE FROM s.device_registry t WHERE EXISTS "
        "(SELECT 1 FROM stage s WHERE t.device_id = s.device_id AND (s.last_seen >= t.last_seen))",
        f"{insert_sql} WHERE NOT EXISTS "
        "(SELECT 1 FROM s.device_registry t WHERE t.device_id = s.device_id)",
    ]
    recent_view_sql, _ = serving._anomaly_view_statements("s.anomaly_events", postgres)
    assert (
        "WHERE event_timestamp >= CURRENT_TIMESTAMP - INTERVAL '24' HOUR"
        in recent_view_sql
    )
