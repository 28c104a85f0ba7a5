"""Tests for stateless streams and the processor: restarts, failures, triggers, start positions."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gaugeline import MetricWindow, tables
from gaugeline.plans import streams
from gaugeline.sinks import archive as archive_sink
from gaugeline.sources.parquet import read_output
from gaugeline.tables import BROKER_MESSAGES
from tests.support import (
    at,
    collect_sorted,
    remove_last_commit,
    append_file,
    make_message,
    payload,
    wait_until,
)

# Synthetic messages; the payload at offset 2 is intentionally truncated.
FIRST_BATCH = [
    make_message(0, payload("a", 0), 1),
    make_message(1, payload("a", 40, temperature=99.0), 41),
    make_message(2, b'{"device_id": "a', 42),
]
SECOND_BATCH = [
    make_message(3, payload("a", 50, temperature=99.0, vibration=99.0), 3_700)
]


def expected_report(archived: int, quarantined: int, anomalies: int) -> list[tuple]:
    return [
        ("anomalies", anomalies, anomalies),
        ("archive", archived, archived),
        ("manifest", archived, archived),
        ("metrics_1m", 1, archived - quarantined),
        ("metrics_30s", 2, archived - quarantined),
        ("quarantine", quarantined, quarantined),
    ]


def test_large_backlog_is_archived_in_batches_without_dropping_readings_as_late(
    spark, data, settings
):
    for offset, second in enumerate([9_000, 9_001, 0]):
        append_file(
            data, BROKER_MESSAGES, [make_message(offset, payload("a", second), 9_000)]
        )
    counts = streams.stream_processor_run(
        spark, data, replace(settings, max_bytes_per_batch=1)
    )
    assert ("metrics_30s", 2, 3) in collect_sorted(counts)
    manifest_df = read_output(spark, settings.output_dir, tables.MANIFEST)
    assert collect_sorted(manifest_df, "batch_id", "record_count") == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]


def test_metrics_quarantine_and_early_counts_reconcile_with_archive(
    spark, data, settings
):
    reset_clock = payload(timestamp="1970-01-01T00:00:10+01:00")
    fast_clock = payload("fast", 900)
    append_file(
        data,
        BROKER_MESSAGES,
        [*FIRST_BATCH, make_message(3, reset_clock), make_message(4, fast_clock)],
    )
    counts = streams.stream_processor_run(
        spark, data, replace(settings, max_clock_lead="1 minute")
    )
    counts = dict(collect_sorted(counts, "output_name", "reading_count"))
    subtotals = [counts[name] for name in ("metrics_30s", "quarantine", "early")]
    assert (
        subtotals == [3, 1, 1] and counts["archive"] == 5 and counts["metrics_1m"] == 3
    )


def test_changed_windows_or_checkpoint_dir_are_rejected_before_writing(
    spark, data, settings, tmp_path
):
    append_file(data, BROKER_MESSAGES, FIRST_BATCH)
    streams.stream_processor_run(spark, data, settings)
    append_file(data, BROKER_MESSAGES, SECOND_BATCH)
    for changed_settings in (
        replace(settings, windows=(*settings.windows, MetricWindow("5 minutes"))),
        replace(settings, checkpoint_dir=str(tmp_path / "elsewhere")),
    ):
        with pytest.raises(ValueError, match="new_checkpoint"):
            streams.stream_processor_run(spark, data, changed_settings)
    assert collect_sorted(
        streams.stream_processor_run(spark, data, settings)
    ) == expected_report(4, 1, 2)


def test_explicit_new_checkpoint_overwrites_existing_window_metrics(
    spark, data, settings, tmp_path
):
    for rows in (FIRST_BATCH[:1], FIRST_BATCH[1:]):
        append_file(data, BROKER_MESSAGES, rows)
        streams.stream_window_metrics_1m(spark, data, settings)
    append_file(data, BROKER_MESSAGES, SECOND_BATCH)
    new_settings = replace(
        settings, checkpoint_dir=str(tmp_path / "elsewhere"), new_checkpoint=True
    )
    assert collect_sorted(
        streams.stream_window_metrics_1m(spark, data, new_settings), "reading_count"
    ) == [(3,)]


def test_batch_replay_preserves_manifest_timestamp(spark, data, settings):
    append_file(data, BROKER_MESSAGES, FIRST_BATCH)
    entries = []
    for _ in range(2):
        streams.stream_archive_manifest(spark, data, settings)
        entries.append(
            collect_sorted(read_output(spark, settings.output_dir, tables.MANIFEST))
        )
        remove_last_commit(settings)
    assert entries[0] == entries[1]


def test_write_failure_stops_processor_and_next_run_recovers(
    spark, data, settings, monkeypatch
):
    def fail_write(*_):
        raise OSError("the store is away")

    append_file(data, BROKER_MESSAGES, FIRST_BATCH)
    expected_failure = pytest.raises(StreamingQueryException, match="store is away")
    with monkeypatch.context() as patch, expected_failure:
        patch.setattr(archive_sink, "write_records", fail_write)
        streams.stream_processor_run(spark, data, settings)
    assert not spark.streams.active
    assert read_output(spark, settings.output_dir, tables.MANIFEST).isEmpty()
    assert collect_sorted(
        streams.stream_processor_run(spark, data, settings)
    ) == expected_report(3, 1, 1)


def test_live_processor_runs_until_any_query_stops(spark, data, settings):
    windows = (MetricWindow("30 seconds", trigger="1 second"), MetricWindow("1 minute"))
    live_settings = replace(
        settings, live=True, windows=windows, anomaly_trigger="1 second"
    )
    append_file(data, BROKER_MESSAGES, FIRST_BATCH)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(streams.stream_processor_run, spark, data, live_settings)
        try:
            wait_until(lambda: len(spark.streams.active) == 2 or future.done())
            append_file(data, BROKER_MESSAGES, SECOND_BATCH)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            spark.streams.active[0].stop()
        assert collect_sorted(future.result(timeout=60)) == expected_report(4, 1, 2)
    assert not spark.streams.active


def test_archive_writes_one_line_per_message_preserving_nulls_and_microseconds(
    spark, data, settings
):
    append_file(data, BROKER_MESSAGES, [make_message(0, None, 0.000001)])
    archived_df = streams.stream_raw_archive(spark, data, settings)
    assert collect_sorted(archived_df, "event_time") == [(at(0.000001),)]
    hour_dir = Path(
        settings.output_dir, "archive/raw/year=2025/month=03/day=09/hour=09"
    )
    (file,) = hour_dir.rglob("*.json")
    record = json.loads(file.read_text())
    assert len(record) == 12 and record["device_id"] is None
    assert record["kafka_timestamp"] == "2025-03-09T09:00:00.000001Z"


def test_manifest_has_one_entry_per_non_empty_batch_and_hour(spark, data, settings):
    for rows in (FIRST_BATCH, [], [make_message(7, None, 5), *SECOND_BATCH]):
        append_file(data, BROKER_MESSAGES, rows)
    manifest_df = streams.stream_archive_manifest(
        spark, data, replace(settings, max_files_per_batch=1)
    )
    assert collect_sorted(manifest_df) == [
        ("raw/year=2025/month=03/day=09/hour=09", "json", 4, 2),
        ("raw/year=2025/month=03/day=09/hour=10", "json", 1, 1),
    ]


def test_new_checkpoint_preserves_existing_anomaly_events(spark, tmp_path, settings):
    for name, rows in (("old", FIRST_BATCH), ("new", SECOND_BATCH)):
        append_file(tmp_path / name, BROKER_MESSAGES, rows)
        run_settings = replace(
            settings, checkpoint_dir=str(tmp_path / name / "checkpoints")
        )
        anomalies_df = streams.stream_anomaly_events(
            spark, str(tmp_path / name), run_settings
        )
    assert anomalies_df.count() == 2


def test_console_prints_at_most_twenty_anomalies_without_truncation(
    spark, data, settings, capsys
):
    device = "a-device-whose-name-is-longer-than-a-truncated-cell"
    append_file(
        data,
        BROKER_MESSAGES,
        [make_message(n, payload(device, n, vibration=95.0)) for n in range(25)],
    )
    displayed_df = streams.stream_anomaly_console(spark, data, settings)
    assert collect_sorted(displayed_df, "event_timestamp") == [
        (at(n),) for n in range(5, 25)
    ]
    assert capsys.readouterr().out.count(device) == 20


def test_start_position_resolves_to_offsets_and_checkpoint_takes_precedence(
    spark, data, settings
):
    anomaly = payload(temperature=99.0)
    backlog = [
        make_message(1, anomaly, 10),
        make_message(4, anomaly, 100),
        make_message(9, anomaly, 20),
    ]
    backlog.append(make_message(3, anomaly, 5, partition=1))
    append_file(data, BROKER_MESSAGES, backlog)
    first_run_df = streams.stream_start_position(
        spark, data, replace(settings, start_at=at(100))
    )
    assert collect_sorted(first_run_df) == [(0, 4, 9, 2, 2)]

    new_rows = [
        make_message(20, None, 30),
        make_message(4, anomaly, 30, partition=1),
        make_message(0, anomaly, partition=2),
    ]
    append_file(data, BROKER_MESSAGES, new_rows)
    second_run_df = streams.stream_start_position(
        spark, data, replace(settings, start_at="latest")
    )
    assert collect_sorted(second_run_df) == [
        (0, 4, 20, 3, 2),
        (1, 4, 4, 1, 1),
        (2, 0, 0, 1, 1),
    ]
    assert read_output(spark, settings.output_dir, tables.ANOMALY_EVENTS).count() == 4


def test_missing_input_table_raises(spark, data):
    with pytest.raises(FileNotFoundError):
        streams.stream_anomaly_events(spark, data)
