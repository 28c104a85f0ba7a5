"""Boundary-case tests for reports, using small inputs and hand-computed expected values."""

from __future__ import annotations

from datetime import date

from gaugeline import tables
from gaugeline.plans import dashboards, fleet, messages, readings, series
from tests.support import (
    INF,
    NAN,
    assert_rows,
    at,
    collect_sorted,
    append_file,
    make_message,
    payload,
    make_reading,
)

DAY, SECOND = 86_400, 1_000_000
TODAY = date(2025, 3, 9)


def append_anomalies(data_dir: str, *events: tuple) -> None:
    """Append anomalies from (device ID, event time, ingestion time, severity), times in seconds."""
    rows = [
        dict(
            id=n,
            device_id=device,
            event_timestamp=at(event_s),
            ingested_at=at(ingested_s),
            severity=severity,
        )
        for n, (device, event_s, ingested_s, severity) in enumerate(events)
    ]
    append_file(data_dir, tables.ANOMALY_EVENTS, rows)


def write_registry_input(data_dir: str, **locations: str | None) -> None:
    rows = [
        dict(device_id=device, device_type="pump", location=location)
        for device, location in locations.items()
    ]
    append_file(data_dir, tables.DEVICE_REGISTRY, rows)


def write_readings_input(data_dir: str, *rows: dict) -> None:
    append_file(data_dir, tables.SENSOR_READINGS, rows)


def test_late_ingested_anomalies_are_grouped_into_episodes(spark, data):
    late_s = 9 * DAY
    first_episode = [
        ("a", 0, 0, "HIGH"),
        ("a", 30, late_s, "CRITICAL"),
        ("a", 60, 60, "HIGH"),
    ]
    append_anomalies(
        data, *first_episode, ("a", 91, late_s, "HIGH"), ("b", 0, DAY, "HIGH")
    )
    assert collect_sorted(fleet.device_reliability(spark, data)) == [
        ("a", 2, 1, 30.0 * SECOND, 60 * SECOND, 31.0 * SECOND, 1),
        ("b", 1, 0, 0.0, 0, None, 0),
    ]


def test_lateness_sweep_uses_event_time_not_broker_time(spark, data):
    arrivals = [
        ("slow", 0, 9_000),
        ("a", 180, 9_001),
        ("tied", 0, 9_001),
        ("b", 59, 9_002),
    ]
    arrivals += [("b", 60, 9_003), (None, 999, 0)]
    write_readings_input(
        data,
        *(
            make_reading(d, t, kafka_timestamp=at(arrival_s))
            for d, t, arrival_s in arrivals
        ),
    )
    sweep_df = messages.lateness_sweep(spark, data, limits_s=range(0, 181, 60))
    assert collect_sorted(sweep_df) == [
        (0, 2, 0.4, 1),
        (60, 2, 0.4, 1),
        (120, 1, 0.2, 1),
        (180, 0, 0.0, 0),
    ]


def test_registry_audit_and_misspelt_ids(spark, data):
    write_registry_input(
        data, ab="hall", Ab="hall", moved=None, mute="yard", retyped="hall"
    )
    write_readings_input(
        data,
        *(make_reading(device) for device in ("ab", " AB ", "a b", "moved")),
        make_reading(" AB ", 5),
        make_reading("mute", location=None),
        make_reading("retyped", device_type="fan"),
    )
    assert collect_sorted(
        fleet.registry_audit(spark, data), "device_id", "finding"
    ) == [
        (" AB ", "unregistered"),
        ("Ab", "not_reporting"),
        ("a b", "unregistered"),
        ("moved", "location_differs"),
        ("retyped", "type_differs"),
    ]
    assert collect_sorted(fleet.misspelt_device_ids(spark, data)) == [
        (" AB ", 2, at(6), "Ab", 2)
    ]


def test_partition_balance_and_noisy_devices(spark, data):
    keys = (
        [(0, "b")] * 2
        + [(0, "a")] * 2
        + [(0, "c")]
        + [(1, "d")] * 1_995
        + [(2, None)] * 1_000
    )
    rows = [
        {**make_message(n, None, 0, partition), "message_key": key}
        for n, (partition, key) in enumerate(keys)
    ]
    append_file(data, tables.BROKER_MESSAGES, rows)
    assert collect_sorted(messages.topic_partition_balance(spark, data)) == [
        (0, 5, 3, "a", 0.4, 0.005),
        (1, 1_995, 1, "d", 1.0, 1.995),
        (2, 1_000, 0, None, None, 1.0),
    ]
    noisy_devices_df = messages.approx_noisy_devices(spark, data)
    assert collect_sorted(noisy_devices_df) == [
        ("a", 2, 2_000),
        ("b", 2, 2_000),
        ("d", 1_995, 2_000),
    ]


def test_dashboard_panels_join_device_registry(spark, data):
    write_registry_input(data, a="hall", B="hall", c="hall", calm="hall", nowhere=None)
    devices = enumerate(["a", "B", "c", "c", "nowhere", "A"])
    append_anomalies(
        data,
        *((device, n, n, "CRITICAL" if n == 3 else "HIGH") for n, device in devices),
    )
    enriched = collect_sorted(
        dashboards.anomalies_enriched(spark, data), "id", "location", "registered"
    )
    assert enriched == [
        *((n, "hall", True) for n in range(4)),
        (4, None, True),
        (5, None, False),
    ]
    assert collect_sorted(dashboards.anomaly_total(spark, data)) == [(6,)]
    assert collect_sorted(dashboards.dashboard_filter_values(spark, data)) == [
        ("device_type", "pump", 5, 4, 5),
        ("location", "hall", 4, 3, 4),
    ]
    assert collect_sorted(dashboards.top_devices_by_location(spark, data, top=2)) == [
        (None, 1, "A", 1, 0, at(5)),
        (None, 2, "nowhere", 1, 0, at(4)),
        ("hall", 1, "c", 2, 1, at(3)),
        ("hall", 2, "B", 1, 0, at(1)),
    ]


def test_anomaly_rate_rollup_distinguishes_unregistered_devices_from_totals(
    spark, data
):
    write_registry_input(data, a="yard")
    boundary_reading = make_reading(temperature=85.0, vibration=90.0)
    others = [
        make_reading(temperature=NAN, vibration=91.0),
        make_reading("b", vibration=91.0),
        make_reading("b"),
    ]
    write_readings_input(
        data, boundary_reading, *others, make_reading(None, vibration=99.0)
    )
    assert collect_sorted(fleet.anomaly_rate_rollup(spark, data)) == [
        ("fleet", None, None, 2, 4, 2, 1, 0.5),
        ("location", None, None, 1, 2, 1, 0, 0.5),
        ("location", "yard", None, 1, 2, 1, 1, 0.5),
        ("location_type", None, None, 1, 2, 1, 0, 0.5),
        ("location_type", "yard", "pump", 1, 2, 1, 1, 0.5),
    ]


def test_silence_gap_must_exceed_two_minutes(spark, data):
    write_readings_input(
        data,
        *(make_reading("a", t) for t in (0, 120, 120, 240.000001)),
        make_reading("b", 180),
    )
    expected = [("a", at(120), at(240.000001), 120 * SECOND + 1)]
    assert collect_sorted(series.device_silence_gaps(spark, data)) == expected


def test_range_violations_count_each_value_in_one_category(spark, data):
    values = [None, NAN, -INF, -0.01, 100.01, 0.0, 100.0]
    write_readings_input(
        data, *(make_reading(None, humidity=value, pressure=value) for value in values)
    )
    counts = {
        row[1]: row[2:]
        for row in collect_sorted(readings.range_violations(spark, data))
    }
    assert (counts["humidity"], counts["pressure"]) == (
        (7, 1, 2, 1, 1, 2),
        (7, 1, 2, 1, 0, 3),
    )


def test_drift_trend_requires_thirty_valid_readings_spanning_one_day(spark, data):
    def make_drifting_readings(device: str, hours: list[float]) -> list[dict]:
        return [
            make_reading(device, 3_600 * hour, temperature=73 + hour / 2)
            for hour in hours
        ]

    hours = [*range(25), *range(5)]
    invalid_rows = [
        make_reading("a", 5, temperature=85.1),
        make_reading("a", 6, kafka_timestamp=at(DAY + 7)),
    ]
    short_span_rows = make_drifting_readings(
        "short", [min(hour, 23.9) for hour in hours]
    )
    write_readings_input(
        data,
        *make_drifting_readings("a", hours),
        *invalid_rows,
        *make_drifting_readings("few", hours[:-1]),
        *short_span_rows,
    )
    trends_df = series.sensor_drift_trend(spark, data)
    assert_rows(collect_sorted(trends_df), [("a", 30, at(0), at(DAY), 12.0, 85.0)])


def test_gap_fill_interpolates_only_gaps_up_to_ten_minutes(spark, data):
    points = [(0, 9.0), (0.5, 11.0), (11, 21.0), (17, NAN), (23, 0.0)]
    write_readings_input(
        data,
        *(
            make_reading("a", 60 * minute, temperature=value)
            for minute, value in points
        ),
    )
    interpolated = [
        ("a", at(60 * minute), 0, 10.0 + minute, True) for minute in range(1, 11)
    ]
    measured = [(0, 2, 10.0), (11, 1, 21.0), (23, 1, 0.0)]
    expected = interpolated + [
        ("a", at(60 * minute), n, mean, False) for minute, n, mean in measured
    ]
    assert_rows(
        collect_sorted(series.temperature_panel_gap_fill(spark, data)), expected
    )


def test_transport_reconciliation_counts_distinct_readings(spark, data):
    shared_payload = payload("a", 0)
    no_id_payload = payload("a", 9, reading_id=None)
    kafka = [shared_payload, shared_payload, payload("a", 1), no_id_payload]
    mqtt = [
        shared_payload,
        shared_payload,
        payload("a", 2),
        payload("a", 3),
        payload("A", reading_id="a@0"),
    ]
    append_file(
        data,
        tables.BROKER_MESSAGES,
        [make_message(n, body) for n, body in enumerate(kafka)],
    )
    append_file(data, tables.MQTT_MESSAGES, [{"payload": body} for body in mqtt])
    assert collect_sorted(messages.transport_reconcile(spark, data)) == [
        ("A", 0, 0, 1),
        ("a", 1, 1, 2),
    ]


def test_clock_correction_uses_low_lag_quantile_and_is_capped_at_arrival_time(
    spark, data
):
    def make_lagged_readings(device: str, lags: list[float]) -> list[dict]:
        return [make_reading(device, -lag, kafka_timestamp=at(0)) for lag in lags]

    slow_clock_rows = make_lagged_readings(
        "slow", [0, 5, 59, *[60] * 26, 70, 400 * DAY]
    )
    write_readings_input(
        data,
        *slow_clock_rows,
        *make_lagged_readings("few", [60] * 29),
        *make_lagged_readings("near", [-10] * 30),
    )
    corrected_df = readings.readings_clock_correction(spark, data)
    assert collect_sorted(
        corrected_df.groupBy("device_id", "offset_us", "corrected_time").count()
    ) == [
        ("few", 0, at(-60), 29),
        ("near", 0, at(0), 30),
        ("slow", 60 * SECOND, at(-10), 1),
        ("slow", 60 * SECOND, at(0), 30),
    ]


def test_exposure_is_split_at_midnight_and_ends_at_a_long_gap(spark, data):
    midnight = 15 * 3_600
    values = [
        (-30, 80.0),
        (-10, 90.0),
        (-10, 1.0),
        (110, NAN),
        (120, 85.0),
        (240.000001, 99.0),
    ]
    write_readings_input(
        data,
        *(make_reading("a", midnight + t, temperature=value) for t, value in values),
    )
    expected = [
        ("a", TODAY, 30 * SECOND, 10 * SECOND, 0, 10 * SECOND, 250 / 3, 30.0),
        (
            "a",
            date(2025, 3, 10),
            120 * SECOND,
            120 * SECOND,
            0,
            120 * SECOND,
            90.0,
            30.0,
        ),
    ]
    assert_rows(collect_sorted(series.device_exposure_daily(spark, data)), expected)


def test_distribution_shift_reports_kolmogorov_smirnov_distance(spark, data):
    baseline = [
        make_reading("a", 0, temperature=value) for value in (-0.0, 1.0, 1.0, 4.0, NAN)
    ]
    recent = [
        make_reading("a", t, temperature=x, pressure=None)
        for t, x in ((1e-6, 0.0), (DAY, 5.0))
    ]
    write_readings_input(data, *baseline, *recent)
    shifts = {
        row[1]: row[2:]
        for row in collect_sorted(readings.measure_distribution_shift(spark, data))
    }
    assert shifts["temperature"] == (4, 2, 1.5, 2.5, 0.5)
    assert (shifts["humidity"][-1], shifts["pressure"]) == (
        0.0,
        (5, 0, 101.0, None, None),
    )
