"""Tests for stateful streams across micro-batches, restarts and batch replays."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pytest

from gaugeline import tables
from gaugeline.catalog import register_views
from gaugeline.operators import transport
from gaugeline.plans import sql, streams
from gaugeline.sources.parquet import read_output
from gaugeline.tables import (
    BROKER_MESSAGES,
    DEVICE_REGISTRY,
    MQTT_MESSAGES,
    SENSOR_READINGS,
)
from tests import awkward
from tests.support import (
    NAN,
    assert_matches_sql,
    at,
    collect_sorted,
    remove_last_commit,
    append_file,
    make_message,
    payload,
    make_reading,
)


def messages(*seconds: float, device: str | None = "a", **fields) -> list[dict]:
    return [
        make_message(int(second), payload(device, second, **fields), second)
        for second in seconds
    ]


def hot(*seconds: float, device: str = "a") -> list[dict]:
    return [make_reading(device, second, temperature=99.0) for second in seconds]


def over_mqtt(event_s: float, received_s: float) -> dict:
    return {
        "topic": "t",
        "received_at": at(received_s),
        "payload": payload("a", event_s),
    }


def read_pending_reading_ids(spark, settings, batch_id: int) -> list[tuple]:
    pending_dir = Path(
        settings.output_dir, "_checkpoints/transport_match/waiting_deliveries"
    )
    return collect_sorted(
        spark.read.parquet(*map(str, pending_dir.glob(f"{batch_id}~*"))), "reading_id"
    )


def count_state_rows(spark, settings, query_path: str) -> int:
    checkpoint = f"{settings.output_dir}/_checkpoints/{query_path}"
    return spark.read.format("statestore").load(checkpoint).count()


def read_batch_snapshot(spark, settings, store_path: str, batch_id: int):
    (snapshot_dir,) = Path(settings.output_dir, "_checkpoints", store_path).glob(
        f"{batch_id}-*"
    )
    return spark.read.parquet(str(snapshot_dir))


def test_open_windows_and_watermark_survive_restart(spark, data, settings):
    def run():
        metrics_df = streams.stream_window_metrics_30s(spark, data, settings)
        return collect_sorted(metrics_df, "window_start", "reading_count")

    append_file(
        data, BROKER_MESSAGES, messages(5, 35, 150) + messages(9_000, device=None)
    )
    assert run() == [(at(0), 1), (at(30), 1), (at(150), 1)]
    # The watermark is at 30 seconds: the first window is closed and the second is still open.
    append_file(data, BROKER_MESSAGES, messages(29, 30, 151))
    assert run() == run() == [(at(0), 1), (at(30), 2), (at(150), 2)]
    stored_df = read_output(spark, settings.output_dir, tables.AGGREGATED_METRICS)
    assert collect_sorted(stored_df.filter("ingested_at IS NOT NULL"), "batch_id") == [
        (0,),
        (2,),
        (2,),
    ]
    assert (
        count_state_rows(spark, settings, "metrics_30s/queries/aggregated_metrics_30s")
        == 2
    )


@pytest.mark.parametrize(
    "lead, expected", [(None, [(0, 1), (900, 1)]), ("1 minute", [(0, 2)])]
)
def test_max_clock_lead_prevents_future_events_from_advancing_watermark(
    spark, data, settings, lead, expected
):
    for rows in (messages(5) + [make_message(6, payload("fast", 900), 6)], messages(7)):
        append_file(data, BROKER_MESSAGES, rows)
        run_settings = replace(settings, max_clock_lead=lead)
        metrics_df = streams.stream_window_metrics_1m(spark, data, run_settings)
    assert collect_sorted(metrics_df, "window_start", "reading_count") == [
        (at(t), n) for t, n in expected
    ]
    early_df = read_output(spark, settings.output_dir, tables.EARLY_READINGS)
    expected_early = [("fast", "metrics_1m", "clock_ahead")] if lead else []
    assert collect_sorted(early_df, "device_id", "job", "reason") == expected_early


@pytest.mark.parametrize(
    "job, count, expected",
    [
        (streams.stream_window_metrics_30s, "reading_count", 3),
        (streams.stream_window_metrics_1m, "reading_count", 3),
        (streams.stream_sliding_window_metrics, "reading_count", 6),
        (streams.stream_processed_windows, "reading_count", 4),
        (streams.stream_deduplicated_window_metrics, "reading_count", 3),
        (streams.stream_location_anomaly_counts, "anomaly_count", 3),
    ],
)
def test_initial_backlog_is_fully_counted_regardless_of_event_times_and_file_limit(
    spark, data, settings, job, count, expected
):
    append_file(data, DEVICE_REGISTRY, [])
    for timestamp in (
        "2025-03-09T09:00:00Z",
        "1970-01-01T00:00:10+01:00",
        "1901-01-01T00:00:00Z",
    ):
        body = payload(timestamp=timestamp, vibration=99.0)
        event_time = datetime.fromisoformat(timestamp)
        append_file(data, BROKER_MESSAGES, [make_message(0, body)])
        append_file(data, SENSOR_READINGS, [make_reading(event_time=event_time)])
    single_file_settings = replace(settings, max_files_per_batch=1)
    window_counts = collect_sorted(
        job(spark, data, single_file_settings), "window_start", count
    )
    assert sum(n for _, n in window_counts) == expected
    assert datetime.fromisoformat("1969-12-31T23:00:00Z") in dict(window_counts)


def test_processed_windows_are_written_exactly_once_after_closing(
    spark, data, settings
):
    def run():
        closed_windows_df = streams.stream_processed_windows(spark, data, settings)
        return collect_sorted(
            closed_windows_df, "window_start", "window_end", "reading_count"
        )

    append_file(data, BROKER_MESSAGES, messages(5, 35, 150))
    assert run() == [(at(0), at(30), 1)]
    append_file(data, BROKER_MESSAGES, messages(36, 180))
    expected = [(at(0), at(30), 1), (at(0), at(60), 3), (at(30), at(60), 2)]
    assert run() == expected
    remove_last_commit(settings)
    assert run() == expected


def test_sliding_windows_are_updated_by_later_batches(spark, data, settings):
    for second, temperature in ((10, 20.0), (40, 40.0)):
        append_file(
            data, SENSOR_READINGS, [make_reading("a", second, temperature=temperature)]
        )
        metrics_df = streams.stream_sliding_window_metrics(spark, data, settings)
    expected = [(at(-30), 20.0), (at(0), 30.0), (at(30), 40.0)]
    assert collect_sorted(metrics_df, "window_start", "avg_temperature") == expected


def test_retries_are_deduplicated_across_batches_and_watermark_evicts_state(
    spark, data, settings
):
    def run():
        metrics_df = streams.stream_deduplicated_window_metrics(spark, data, settings)
        return collect_sorted(metrics_df, "window_start", "reading_count")

    edge_case_row = make_reading("a", 1, temperature=NAN, humidity=None, vibration=0.0)
    no_id_row = make_reading("a", 2, reading_id=None)
    append_file(
        data, SENSOR_READINGS, [edge_case_row, edge_case_row, no_id_row, no_id_row]
    )
    assert run() == [(at(0), 3)]
    retry = {**edge_case_row, "vibration": -0.0, "kafka_timestamp": at(50)}
    append_file(
        data,
        SENSOR_READINGS,
        [retry, no_id_row, {**edge_case_row, "pressure": 1.0}, make_reading("a", 600)],
    )
    assert run() == [(at(0), 5), (at(600), 1)]
    state_df = read_batch_snapshot(
        spark, settings, "deduplicated_metrics/open_readings", 1
    )
    assert collect_sorted(state_df, "reading_id") == [("a@600",)]

    # The watermark is at 480 seconds: the one-minute window ending there is closed, the next is open.
    append_file(
        data,
        SENSOR_READINGS,
        [retry, make_reading("a", 479), make_reading("a", 480), make_reading("a", 600)],
    )
    assert run() == [(at(0), 5), (at(480), 1), (at(600), 1)]
    remove_last_commit(settings)
    assert run() == [(at(0), 5), (at(480), 1), (at(600), 1)]
    stored_df = read_output(spark, settings.output_dir, tables.DEDUPLICATED_METRICS)
    assert collect_sorted(stored_df.filter("batch_id = 2"), "window_start") == [
        (at(480),)
    ]


def test_location_counts_deduplicate_devices_across_batches(spark, data, settings):
    registry_fields = {
        "device_type": "pump",
        "location": "yard",
        "first_seen": at(0),
        "last_seen": at(0),
    }
    append_file(
        data,
        DEVICE_REGISTRY,
        [{"device_id": device, **registry_fields} for device in "ab"],
    )
    batches = [
        messages(1, temperature=99.0) + messages(2, device="b", temperature=99.0),
        messages(3, temperature=99.0, vibration=99.0)
        + messages(180, device="c", vibration=99.0),
        messages(4, temperature=99.0),
    ]
    for rows in batches:
        append_file(data, BROKER_MESSAGES, rows)
        counts_df = streams.stream_location_anomaly_counts(spark, data, settings)
    assert collect_sorted(counts_df) == [
        (None, at(180), 1, 0, 1),
        ("yard", at(0), 3, 1, 2),
    ]


def test_normal_readings_advance_watermark_for_location_counts(spark, data, settings):
    append_file(data, DEVICE_REGISTRY, [])
    for rows in (
        messages(1, vibration=99.0) + messages(180),
        messages(59, 60, vibration=99.0),
    ):
        append_file(data, BROKER_MESSAGES, rows)
        counts_df = streams.stream_location_anomaly_counts(spark, data, settings)
    assert collect_sorted(counts_df, "window_start", "anomaly_count") == [
        (at(0), 1),
        (at(60), 1),
    ]


def test_late_anomaly_merges_episodes_across_hour_boundary(spark, data, settings):
    def run():
        episodes_df = streams.stream_anomaly_episodes(spark, data, settings)
        return collect_sorted(episodes_df, "first_at", "last_at", "anomaly_count")

    append_file(data, SENSOR_READINGS, hot(3_570, 3_630, 90_000))
    assert len(run()) == 3
    remove_last_commit(settings)
    append_file(data, SENSOR_READINGS, hot(3_600))
    assert run() == [(at(3_570), at(3_630), 3), (at(90_000), at(90_000), 1)]


def test_alert_cooldown_persists_across_batches_restarts_and_replays(
    spark, data, settings
):
    def run():
        return collect_sorted(
            streams.stream_alert_cooldown(spark, data, settings),
            "device_id",
            "alert_at",
        )

    boundary_rows = hot(-300, -299, 0, 299, 300, 599) + hot(1, device="b")
    for rows in (hot(0, 200), [make_reading("a", 250)], boundary_rows):
        append_file(data, SENSOR_READINGS, rows)
        alerts = run()
    assert alerts == [("a", at(-300)), ("a", at(0)), ("a", at(300)), ("b", at(1))]
    remove_last_commit(settings)
    assert run() == alerts


def test_future_dated_anomaly_does_not_suppress_earlier_alerts_outside_cooldown(
    spark, data, settings
):
    for rows in (hot(10**9), hot(*range(0, 36_000, 3_600), 10**9 - 299)):
        append_file(data, SENSOR_READINGS, rows)
        alerts_df = streams.stream_alert_cooldown(spark, data, settings)
    assert collect_sorted(alerts_df, "alert_at") == [
        (at(t),) for t in [*range(0, 36_000, 3_600), 10**9]
    ]


def test_inactive_device_is_marked_silent(spark, data, settings):
    def run():
        return collect_sorted(
            streams.stream_device_status(spark, data, settings), "device_id", "status"
        )

    append_file(data, SENSOR_READINGS, hot(0) + [make_reading("b", 86_400)])
    assert run() == [("a", "alarm"), ("b", "normal")]
    append_file(data, SENSOR_READINGS, [make_reading("b", 86_401)])
    assert run() == [("a", "silent"), ("b", "normal")]
    register_views(spark, settings.output_dir)
    assert collect_sorted(spark.table("device_board"), "status") == [
        ("normal",),
        ("silent",),
    ]


def test_earlier_reported_device_type_takes_precedence_over_default(
    spark, data, settings
):
    for rows, expected in (
        (messages(50, device_type=None, location="yard"), "generic-sensor"),
        (messages(10, device_type="fan"), "fan"),
    ):
        append_file(data, BROKER_MESSAGES, rows)
        registry_df = streams.stream_device_registry_upsert(spark, data, settings)
        (device,) = collect_sorted(registry_df, "device_type", "location", "last_seen")
        assert device == (expected, "yard", at(50))


def test_mqtt_messages_without_device_time_are_deduplicated_across_days(
    spark, data, settings
):
    unsynced_payload = payload(timestamp="unsynced")
    for second in (900_000, 5, 2_000_000):
        metadata = {"topic": "t", "received_at": at(second)}
        rows = [{**metadata, "payload": body} for body in (unsynced_payload, b"{}")]
        append_file(data, MQTT_MESSAGES, rows)
        readings_df = streams.stream_mqtt_ingest(spark, data, settings)
    assert collect_sorted(readings_df, "received_at", "event_time") == [(at(5), at(5))]
    assert read_output(spark, settings.output_dir, tables.MQTT_QUARANTINE).count() == 3


def test_transport_match_joins_across_batches_and_evicts_expired_messages(
    spark, data, settings
):
    batches = [
        (messages(0), [over_mqtt(60, 50)]),
        (messages(60, 9_000), [over_mqtt(0, 120), over_mqtt(1, 9_000)]),
    ]
    for kafka, mqtt in batches:
        append_file(data, BROKER_MESSAGES, kafka)
        append_file(data, MQTT_MESSAGES, mqtt)
        pairs_df = streams.stream_transport_match(spark, data, settings)
    assert collect_sorted(pairs_df, "reading_id", "delay_us") == [
        ("a@0", 120_000_000),
        ("a@60", -10_000_000),
    ]
    assert read_pending_reading_ids(spark, settings, 1) == [("a@1",), ("a@9000",)]


def test_pending_deliveries_are_written_once_and_match_when_idle_transport_resumes(
    spark, data, settings, monkeypatch
):
    def spy_new_pairs(incoming_df, pending_df, tolerance):
        pending_counts.append(pending_df.count())
        return original_new_pairs(incoming_df, pending_df, tolerance)

    pending_counts = []
    original_new_pairs = transport.new_pairs
    monkeypatch.setattr(transport, "new_pairs", spy_new_pairs)
    append_file(data, MQTT_MESSAGES, [over_mqtt(0, 1)])
    for table, rows in (
        (BROKER_MESSAGES, messages(*range(0, 86_400, 60))),
        (BROKER_MESSAGES, messages(90_000)),
        (MQTT_MESSAGES, [over_mqtt(60, 61)]),
        (MQTT_MESSAGES, [over_mqtt(90_000, 90_001)]),
    ):
        append_file(data, table, rows)
        pairs_df = streams.stream_transport_match(spark, data, settings)
    assert collect_sorted(pairs_df, "reading_id") == [("a@0",), ("a@60",), ("a@90000",)]
    assert [
        len(read_pending_reading_ids(spark, settings, batch_id))
        for batch_id in range(4)
    ] == [1_441, 1, 1, 1]
    assert pending_counts == [0, 0, 1_440, 1]


def test_transport_match_emits_each_pair_once_when_sources_advance_unevenly(
    spark, data, settings
):
    rows_by_table = awkward.generate_tables(seed=13)
    kafka = sorted(
        rows_by_table["BROKER_MESSAGES"], key=lambda row: row["kafka_timestamp"]
    )
    mqtt = sorted(rows_by_table["MQTT_MESSAGES"], key=lambda row: row["received_at"])
    for (kafka_start, mqtt_start), (kafka_end, mqtt_end) in pairwise(
        [(0, 0), (300, 0), (400, 500), (700, 600), (None, None)]
    ):
        append_file(data, BROKER_MESSAGES, kafka[kafka_start:kafka_end])
        append_file(data, MQTT_MESSAGES, mqtt[mqtt_start:mqtt_end])
        streams.stream_transport_match(spark, data, settings)
    remove_last_commit(settings)
    pairs_df = streams.stream_transport_match(spark, data, settings)
    assert_matches_sql(pairs_df, sql.statement("stream_transport_match"), data)
