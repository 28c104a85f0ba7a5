"""Test skew-resistant operators against plain Python, using tiny blocks to exercise boundaries."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, groupby, pairwise
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_seconds

from gaugeline.operators import co_alarms, incidents, ordering
from gaugeline.operators.co_alarms import find_co_alarm_groups
from gaugeline.operators.graph import connected_components
from gaugeline.operators.quantiles import exact_percentiles, median_and_spread
from gaugeline.storage import list_dir, get_shared_dir
from tests.support import assert_rows, at, collect_sorted, make_df

POINT_SCHEMA = {"key": "string", "time": "timestamp", "value": "bigint"}


def make_series(
    seed: int, count: int, values: list
) -> dict[str, list[tuple[int, int]]]:
    rng = Random(seed)
    return {
        key: [
            (second, rng.choice(values))
            for second in sorted(rng.sample(range(900), size))
        ]
        for key, size in (("busy", count), ("quiet", count // 10), ("single", 1))
    }


def make_points_df(spark, series):
    rows = (
        {"key": k, "time": at(t), "value": v}
        for k, points in series.items()
        for t, v in points
    )
    return make_df(spark, rows, POINT_SCHEMA)


def test_pair_consecutive_rows(spark):
    series = make_series(1, 200, [1, 2, None])
    block = floor(unix_seconds("time") / 13)
    pairs_df = ordering.pair_consecutive_rows(
        make_points_df(spark, series), "key", "time", block
    )
    expected = [
        (key, at(before[0]), before[1], at(after[0]))
        for key, points in series.items()
        for before, after in pairwise(points)
    ]
    assert_rows(
        collect_sorted(pairs_df, "key", "before.time", "before.value", "after.time"),
        expected,
    )


@pytest.mark.parametrize(
    "block, min_instants",
    [("1 second", 1), ("17 seconds", 1), ("1 day", 1), ("40 seconds", 5)],
)
def test_find_value_runs(spark, block, min_instants):
    series = make_series(2, 400, [1] * 6 + [2, 3])
    expected = []
    for key, points in series.items():
        runs = [
            (value, [t for t, _ in run])
            for value, run in groupby(points, lambda p: p[1])
        ]
        starts = [at(times[0]) for _, times in runs] + [None]
        for run_no, (value, times) in enumerate(runs, start=1):
            bounds = (at(times[0]), at(times[-1]), starts[run_no])
            expected.append((key, value, run_no, *bounds, len(times)))
    df = make_points_df(spark, series)
    duplicate_times_df = df.union(df.withColumn("value", col("value") - 1)).union(df)
    runs = ordering.find_value_runs(
        duplicate_times_df, "key", "time", "value", block, min_instants
    )
    columns = (
        "key",
        "value",
        "run_no",
        "first_at",
        "last_at",
        "next_at",
        "instant_count",
    )
    assert_rows(
        collect_sorted(runs, *columns),
        [run for run in expected if run[-1] >= min_instants],
    )


@pytest.mark.parametrize("up_to_now", [True, False])
def test_aggregate_trailing(spark, up_to_now):
    series = make_series(3, 400, [None, *range(-5, 20)])
    df = make_points_df(spark, series).withColumn("peak", col("value"))
    aggregations = {"value": ordering.SUM, "peak": ordering.MAX}
    expected = []
    for key, points in series.items():
        for now, _ in points:
            window = range(now - 9, now + 1) if up_to_now else range(now - 10, now)
            values = [v for t, v in points if t in window and v is not None]
            total = sum(values) if values else None
            expected.append((key, at(now), total, max(values, default=None)))
    result_df = ordering.aggregate_trailing(
        df, "key", "time", "10 seconds", aggregations, up_to_now
    )
    assert_rows(collect_sorted(result_df), expected)


def test_aggregate_preceding(spark):
    points = make_series(4, 300, list(range(100)))["busy"]
    df = make_points_df(spark, {"busy": points}).withColumn("peak", col("value"))
    aggregations = {"value": ordering.SUM, "peak": ordering.MAX}
    result_df = ordering.aggregate_preceding(df, "time", aggregations, "7 seconds")
    preceding_values = [[value for _, value in points[:i]] for i in range(len(points))]
    expected = [
        (at(second), sum(values) if values else None, max(values, default=None))
        for (second, _), values in zip(points, preceding_values)
    ]
    assert_rows(
        collect_sorted(result_df, "time", "earlier_value", "earlier_peak"), expected
    )


@pytest.mark.parametrize(
    "limit, accuracy", [(0, 20), (0, 2_000), (30, 2_000), (10**6, 2_000)]
)
def test_exact_percentiles_are_independent_of_plan_and_sketch_accuracy(
    spark, limit, accuracy
):
    rng = Random(5)
    groups = {
        f"size-{n}": [rng.randrange(-50, 50) for _ in range(n)] for n in range(1, 45)
    }
    groups["wide"] = [rng.randrange(10**9) for _ in range(60_000)]
    groups["two values"] = [0, 7] * 2_000
    groups["beyond doubles"] = [2**60 + n for n in range(1_000)]
    df = make_df(
        spark,
        ({"key": k, "value": v} for k, vs in groups.items() for v in vs),
        POINT_SCHEMA,
    )
    expected = []
    for key, values in groups.items():
        ordered, n = sorted(values), len(values)
        bounds = [
            ordered[i] for p in (50, 95) for i in (-(-n * p // 100) - 1, n * p // 100)
        ]
        expected.append((key, n, ordered[-1], *bounds))
    extra_aggs = [F.max("value").alias("top")]
    repartitioned_df = df.repartition(7)
    result_df = exact_percentiles(
        repartitioned_df, ["key"], "value", [50, 95], extra_aggs, limit, accuracy
    )
    assert_rows(collect_sorted(result_df), expected)


@pytest.mark.parametrize("limit", [0, 8, 10**6])
def test_median_and_spread(spark, limit):
    rng = Random(9)
    groups = {
        f"size-{n}": [rng.gauss(40, 5) for _ in range(n)]
        for n in [*range(1, 16), 30_000]
    }
    groups[None] = [1.5] * 20 + [-0.0, 0.0, 1e300]
    expected = []
    for key, values in groups.items():
        group_median = median(values)
        expected.append(
            (
                key,
                len(values),
                group_median,
                median(abs(v - group_median) for v in values),
            )
        )
    rows = (
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    )
    rows = make_df(spark, rows, {"key": "string", "value": "double"})
    assert_rows(
        collect_sorted(median_and_spread(rows, ["key"], "value", limit)), expected
    )


def test_connected_components_of_long_path_star_and_pair(spark):
    edges = [(n, n + 1) for n in range(300)] + [
        (1_000, 1_000 + n) for n in range(1, 200)
    ]
    edges += [(5_000, 5_001), (5_001, 5_000)]
    Random(7).shuffle(edges)
    rows = ({"source": a, "target": b} for a, b in edges)
    rows = make_df(spark, rows, {"source": "bigint", "target": "bigint"})
    members = defaultdict(list)
    for node, component in collect_sorted(
        connected_components(rows), "node", "component"
    ):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(301)),
        list(range(1_000, 1_200)),
        [5_000, 5_001],
    ]


@pytest.mark.parametrize("limit", [0, 500, 10**6])
def test_alerts_respect_cooldown_during_sustained_breaches(spark, limit):
    rng = Random(6)
    seconds_by_device = {
        "dense": rng.choices(range(1_500), k=900),
        "sparse": rng.sample(range(1_500), 120),
        "on the beat": list(range(0, 600, 5)),
        "exactly apart": [0, 10, 20],
    }
    expected = []
    for device, times in seconds_by_device.items():
        last_alert = -10
        for second in sorted(times):
            if second >= last_alert + 10:
                last_alert = second
                expected.append(
                    (device, at(second), "HIGH" if second % 2 else "CRITICAL")
                )
    rows = [
        {
            "device_id": device,
            "event_time": at(second),
            "critical": critical and second % 2 == 0,
        }
        for device, times in seconds_by_device.items()
        for second in times
        for critical in (True, False)
    ]
    schema = {"device_id": "string", "event_time": "timestamp", "critical": "boolean"}
    breaches_df = make_df(spark, rows, schema)
    assert_rows(
        collect_sorted(incidents.alerts(breaches_df, "10 seconds", limit=limit)),
        expected,
    )


def test_alerts_scale_to_200k_for_single_device(spark):
    seconds = [607 * (n // 3) + (0, 299, 300)[n % 3] for n in range(300_000)]
    expected = [0]
    for second in seconds:
        if second >= expected[-1] + 300:
            expected.append(second)
    rows = (
        {"device_id": "a", "event_time": at(second), "critical": False}
        for second in seconds
    )
    schema = {"device_id": "string", "event_time": "timestamp", "critical": "boolean"}
    alerts_df = incidents.alerts(make_df(spark, rows, schema), "5 minutes")
    assert sorted(alerts_df.toArrow()["alert_at"].to_pylist()) == [
        at(second) for second in expected
    ]
    assert len(expected) == 200_000


def test_random_alarm_storms_yield_exact_link_counts_with_few_edges(spark, monkeypatch):
    alarm_matrix = np.random.default_rng(1).random((2_000, 14)) < 0.3
    adjacency = alarm_matrix.astype(int) @ alarm_matrix.T >= 2
    link_counts = adjacency.sum(axis=1) - adjacency.diagonal()
    events = [
        {"device_id": f"d{device:04}", "event_timestamp": at(30 * window)}
        for device, window in np.argwhere(alarm_matrix).tolist()
    ]
    devices = (
        {"device_id": f"d{device:04}", "location": "hall"} for device in range(2_000)
    )

    def connected_components_spy(edges, save):
        assert edges.count() < 10 * len(alarm_matrix)
        return connected_components(edges, save)

    monkeypatch.setattr(co_alarms, "connected_components", connected_components_spy)
    monkeypatch.setattr(co_alarms, "_TILE", 500)
    entries_before = list_dir(spark, get_shared_dir(spark))
    groups_df = find_co_alarm_groups(
        make_df(spark, events, {"device_id": "string", "event_timestamp": "timestamp"}),
        make_df(spark, devices, {"device_id": "string", "location": "string"}),
    )
    size = np.count_nonzero(link_counts)
    expected = [
        (f"d{device:04}", size, count)
        for device, count in enumerate(link_counts)
        if count
    ]
    assert (
        collect_sorted(groups_df, "device_id", "group_size", "link_count") == expected
    )
    assert len(list_dir(spark, get_shared_dir(spark))) == len(entries_before) + 1


@pytest.mark.parametrize(
    "crowd, min_shared", [(1, 2), (4, 1), (4, 2), (4, 3), (1_000, 2)]
)
def test_co_alarm_groups_are_independent_of_dense_window_threshold(
    spark, crowd, min_shared
):
    rng = Random(8)
    locations = {
        f"d{n:02}": rng.choice(["hall", "hall", "yard", None]) for n in range(70)
    }
    windows = {
        device: set(rng.sample(range(150), rng.randrange(9))) for device in locations
    }
    for storm_window in (200, 201, 202):
        for device in rng.sample(sorted(locations), 22):
            windows[device].add(storm_window)
    windows["d01"].update(range(0, 203, 2))

    neighbors = defaultdict(set)
    for left, right in combinations(locations, 2):
        same_location = (
            locations[left] is not None and locations[left] == locations[right]
        )
        if same_location and len(windows[left] & windows[right]) >= min_shared:
            neighbors[left].add(right)
            neighbors[right].add(left)
    expected = []
    for device in neighbors:
        group = {device}
        while (
            expanded := group.union(*(neighbors[member] for member in group))
        ) != group:
            group = expanded
        expected.append(
            (device, locations[device], min(group), len(group), len(neighbors[device]))
        )

    events = [
        {"device_id": device, "event_timestamp": at(30 * window + second)}
        for device, device_windows in windows.items()
        for window in device_windows
        for second in (0, 29)
    ]
    groups_df = find_co_alarm_groups(
        make_df(spark, events, {"device_id": "string", "event_timestamp": "timestamp"}),
        make_df(
            spark,
            (
                {"device_id": device, "location": location}
                for device, location in locations.items()
            ),
            {"device_id": "string", "location": "string"},
        ),
        min_shared,
        crowd=crowd,
    )
    assert expected
    assert_rows(collect_sorted(groups_df), expected)
