"""Track anomaly episodes and alerts across micro-batches.

Both store their state in Parquet and process each batch with joins and aggregations. A per-device
stateful function would send all anomalies of a high-volume device through a single Python call.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_micros,
    unix_seconds,
    when,
)

from gaugeline.functions.time import before_today, micros
from gaugeline.operators import incidents
from gaugeline.operators.anomalies import breaching
from gaugeline.schemas import EPISODE
from gaugeline.sinks.parquet import replace
from gaugeline.sources.parquet import read_existing
from gaugeline.storage import ScratchDir, cached, list_dir
from gaugeline.streaming.runner import MicroBatch, StreamRunner
from gaugeline.tables import ALERTS, ANOMALY_EPISODES


def start_episodes(streams: StreamRunner, readings: DataFrame, gap: str) -> None:
    """Maintain one row per episode. Anomalies extend or merge existing episodes, however late.

    Counts are additive, so a retry must not read its own earlier output. For idempotency, each
    batch snapshots the nearby stored episodes, and every attempt merges against that snapshot.
    """
    table = ANOMALY_EPISODES
    path = ANOMALY_EPISODES.path(streams.output_dir)
    snapshots = streams.snapshots("episodes_before", table.columns)
    metadata_aggs = (
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        lit(False).alias("superseded"),
    )

    def write_batch(breaches: DataFrame, batch: MicroBatch) -> None:
        spark = breaches.sparkSession
        with cached(
            _with_partition_hours(incidents.build_episode_fragments(breaches, gap))
        ) as fragments:
            partitions = _find_nearby_partitions(fragments, list_dir(spark, path), gap)
            snapshot = snapshots.load(spark, batch.id)
            if snapshot is None:
                existing = read_existing(
                    spark, table.columns, (f"{path}/{name}" for name in partitions)
                )
                snapshot = snapshots.save(existing.filter(~col("superseded")), batch.id)
            combined = snapshot.drop("superseded").unionByName(fragments)
            merged = incidents.merge_episodes(combined, gap, also=metadata_aggs)
            if partitions:
                merged = merged.unionByName(_build_tombstones(snapshot, merged))
            replace(merged, streams.output_dir, table)

    streams.start(
        "episodes",
        _filter_breaches(streams, readings),
        write_batch,
        streams.settings.anomaly_trigger,
    )


def get_current_episodes(episodes: DataFrame) -> DataFrame:
    return episodes.filter(~col("superseded")).select(*EPISODE)


def _with_partition_hours(fragments: DataFrame) -> DataFrame:
    """Add each fragment's partition hour range, widened to whole days if it ended before today."""
    first_hour, last_hour = (
        floor(unix_seconds(time_col) / 3_600) for time_col in ("first_at", "last_at")
    )
    bucket_hours = when(before_today("last_at"), 24).otherwise(1)
    return fragments.withColumns(
        {
            "first_hour": first_hour - pmod(first_hour, bucket_hours),
            "last_hour": last_hour - pmod(last_hour, bucket_hours) + bucket_hours - 1,
        }
    )


def _build_tombstones(snapshot: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the rows of partitions left empty by the merge, marked as superseded.

    Dynamic partition overwrite only replaces partitions that receive rows, so stale episodes
    would remain without these tombstones.
    """
    partition_cols = ["first_hour", "last_hour"]
    stale = snapshot.join(
        merged.select(*partition_cols).distinct(), partition_cols, "left_anti"
    )
    return stale.withColumn("superseded", lit(True))


def _find_nearby_partitions(
    fragments: DataFrame, dir_names: list[str], gap: str
) -> list[str]:
    """Return the partitions (``hours=<first>_<last>``) within ``gap`` of any fragment."""
    hour_ranges = {
        name: name.removeprefix("hours=")
        for name in dir_names
        if name.startswith("hours=")
    }
    if not hour_ranges:
        return []
    first_hour, last_hour = (
        floor((unix_micros(time_col) + offset_us) / micros("1 hour"))
        for time_col, offset_us in (
            ("first_at", -micros(gap)),
            ("last_at", micros(gap)),
        )
    )
    affected_hours = fragments.select(
        explode(sequence(first_hour, last_hour))
    ).distinct()
    hours = sorted(row[0] for row in affected_hours.collect())

    def overlaps(hour_range: str) -> bool:
        start, end = map(int, hour_range.split("_"))
        return bisect_left(hours, start) < bisect_left(hours, end + 1)

    return [name for name, hour_range in hour_ranges.items() if overlaps(hour_range)]


def start_alerts(streams: StreamRunner, readings: DataFrame, cooldown: str) -> None:
    """Append at most one alert per device per ``cooldown`` period.

    The alert table holds the state, and each batch reads only the partitions near its anomalies.
    An alert cannot be retracted, so it suppresses exactly the anomalies within ``cooldown`` before
    or after it. On retry, alerts already written suppress duplicates and only the rest are added.
    """
    path = ALERTS.path(streams.output_dir)

    def write_batch(breaches: DataFrame, batch: MicroBatch) -> None:
        spark = breaches.sparkSession
        with cached(breaches) as candidates, ScratchDir(spark) as scratch:
            partitions = _find_nearby_partitions(
                _to_intervals(candidates, "event_time"), list_dir(spark, path), cooldown
            )
            if partitions:
                existing = read_existing(
                    spark, ALERTS.columns, (f"{path}/{name}" for name in partitions)
                )
                candidates = incidents.filter_outside_cooldown(
                    candidates, existing, cooldown
                )
            new_alerts = incidents.alerts(candidates, cooldown, scratch.save)
            streams.append(
                ALERTS,
                _with_partition_hours(_to_intervals(new_alerts, "alert_at")),
                batch,
            )

    streams.start(
        "alerts",
        _filter_breaches(streams, readings),
        write_batch,
        streams.settings.anomaly_trigger,
    )


def _to_intervals(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(("first_at", "last_at"), col(time_col)))


def _filter_breaches(streams: StreamRunner, readings: DataFrame) -> DataFrame:
    measurements = readings.select(
        "device_id", "event_time", "temperature", "vibration"
    )
    return breaching(measurements, streams.settings.limits)
