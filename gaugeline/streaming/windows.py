"""Stateful windowed streams. A window closes and its state is evicted ``lateness`` after its end."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from math import lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, lit, struct, when

from gaugeline import tables
from gaugeline.days import get_max_micros
from gaugeline.functions.measures import breaches_any, breaches_both
from gaugeline.functions.time import micros, add_micros
from gaugeline.operators.decode import filter_with_device_id
from gaugeline.operators.quality import deduplicate_reading_ids
from gaugeline.operators.registry import with_registry_attributes
from gaugeline.operators.windows import (
    with_storage_columns,
    filter_in_open_windows,
    latest_versions,
    group_windows_by_pass,
    is_future_dated,
    compute_window_metrics,
)
from gaugeline.schemas import READING_IDENTITY
from gaugeline.settings import MetricWindow, Settings
from gaugeline.sinks import database
from gaugeline.sinks.parquet import PartitionPlan, replace, upsert
from gaugeline.sources.database import get_max_batch_id
from gaugeline.sources.parquet import read_existing, read_table
from gaugeline.storage import cached, exists
from gaugeline.streaming.runner import MicroBatch, StreamRunner, BatchWriter

# Covers year 0 (the earliest ISO 8601 year) to 1970, with decades of margin.
_EVENT_TIME_SHIFT_US = micros("750000 days")


def early_readings(streams: StreamRunner, readings: DataFrame) -> DataFrame:
    """Return readings that ``max_clock_lead`` excludes from this job's windows, with the reason."""
    early_df = filter_with_device_id(readings).filter(
        is_future_dated(streams.settings.max_clock_lead)
    )
    return early_df.withColumns({"job": lit(streams.job), "reason": lit("clock_ahead")})


def start_early_readings(streams: StreamRunner, readings: DataFrame) -> None:
    """Write :func:`early_readings` when ``max_clock_lead`` is set, so that they are not lost."""
    if streams.settings.max_clock_lead:
        write_batch = partial(streams.append, tables.EARLY_READINGS)
        early_df = early_readings(streams, readings)
        streams.start(
            "early_readings", early_df, write_batch, streams.settings.board_trigger
        )


def start_metrics(
    streams: StreamRunner,
    readings: DataFrame,
    windows: Sequence[MetricWindow],
    table: tables.Table = tables.AGGREGATED_METRICS,
) -> None:
    """Upsert metrics for each updated window, keeping the version from the latest batch."""
    served = (
        streams.settings.database is not None and table is tables.AGGREGATED_METRICS
    )
    batch_id_offset = streams.pin(
        _checkpoint_params(windows), partial(_next_batch_id, streams, table, served)
    )

    def write_batch(versions: DataFrame, batch: MicroBatch) -> None:
        upsert(
            with_storage_columns(versions, batch_id_offset + batch.id),
            streams.output_dir,
            table,
            latest_versions,
        )

    def write_and_serve_batch(versions: DataFrame, batch: MicroBatch) -> None:
        with cached(versions):
            write_batch(versions, batch)
            output_df = with_storage_columns(versions, batch_id_offset + batch.id)
            streams.serve(database.AGGREGATED_METRICS, output_df, batch)

    _start_window_queries(
        streams,
        table.name,
        readings,
        windows,
        write_and_serve_batch if served else write_batch,
        "update",
    )


def start_closed_windows(
    streams: StreamRunner, readings: DataFrame, windows: Sequence[MetricWindow]
) -> None:
    """Append each window to the processed store as it closes."""
    streams.pin(_checkpoint_params(windows))
    write_batch = partial(streams.append, tables.PROCESSED_WINDOWS)
    _start_window_queries(streams, "closed", readings, windows, write_batch, "append")


def _start_window_queries(
    streams: StreamRunner,
    prefix: str,
    readings: DataFrame,
    windows: Sequence[MetricWindow],
    write_batch: BatchWriter,
    output_mode: str,
) -> None:
    """Start one query per single-pass window group, using the group's shortest refresh interval."""
    for group in group_windows_by_pass(windows):
        query_name = "_".join([prefix, *(window.name for window in group)])
        trigger = min((window.refresh for window in group), key=micros)
        shifted_df, shift_us = _apply_watermark(readings, streams.settings, group)
        bounds = {
            bound: add_micros(bound, -shift_us)
            for bound in ("window_start", "window_end")
        }
        streams.start(
            query_name,
            compute_window_metrics(shifted_df, *group).withColumns(bounds),
            write_batch,
            trigger,
            output_mode,
        )


def _apply_watermark(
    readings: DataFrame, settings: Settings, windows: Sequence[MetricWindow]
) -> tuple[DataFrame, int]:
    """Return the watermarked readings and the event-time shift applied, in microseconds.

    Spark's watermark starts at the Unix epoch, so readings from a clock reset to before 1970 would
    be late even in the first batch. To avoid this, event time is shifted forward by a common
    multiple of the window periods, which keeps window boundaries aligned.
    """
    period_us = lcm(*(micros(window.slide or window.duration) for window in windows))
    shift_us = -(-_EVENT_TIME_SHIFT_US // period_us) * period_us
    shifted_df = _drop_future_dated(readings, settings).withColumn(
        "event_time", add_micros("event_time", shift_us)
    )
    return shifted_df.withWatermark("event_time", settings.lateness), shift_us


def _drop_future_dated(readings: DataFrame, settings: Settings) -> DataFrame:
    """Keep readings that may advance the watermark: with a device ID and within the lead limit."""
    df = filter_with_device_id(readings)
    return (
        df.filter(~is_future_dated(settings.max_clock_lead))
        if settings.max_clock_lead
        else df
    )


def _checkpoint_params(windows: Sequence[MetricWindow]) -> dict:
    return {"windows": [window.name for window in windows]}


def _next_batch_id(
    streams: StreamRunner, table: tables.Table, served: bool = False
) -> int:
    """Return the batch ID after the highest stored one, or 0 if there is none.

    Spark restarts batch IDs at 0 for a new checkpoint, but new batches must supersede stored rows.
    """
    max_batch_ids = (
        [get_max_batch_id(streams.spark, streams.settings.database, table)]
        if served
        else []
    )
    if exists(streams.spark, table.path(streams.output_dir)):
        max_batch_ids += streams.read(table).agg(F.max("batch_id")).first()
    return max(
        [0, *(batch_id + 1 for batch_id in max_batch_ids if batch_id is not None)]
    )


def start_deduplicated_metrics(
    streams: StreamRunner, readings: DataFrame, window: MetricWindow
) -> None:
    """Upsert metrics for updated tumbling windows, deduplicating readings that have an ID.

    Streaming deduplication would send all duplicates of a reading to one task and push an entire
    backlog through the state store. Instead, duplicates are combined before the shuffle, and only
    readings in open windows are carried over to the next batch.
    """
    table = tables.DEDUPLICATED_METRICS
    batch_id_offset = streams.pin(
        _checkpoint_params([window]), partial(_next_batch_id, streams, table)
    )
    snapshots = streams.snapshots("open_readings", READING_IDENTITY)

    def drop_expired(df: DataFrame, seen_df: DataFrame) -> DataFrame:
        # The latest reading's window is always open, so the snapshot also preserves the watermark.
        max_event_time_us = get_max_micros(seen_df, "event_time")
        return filter_in_open_windows(
            df, window.duration, streams.settings.lateness, max_event_time_us
        )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        state_df = snapshots.load_previous(batch_df.sparkSession, batch.id)
        with cached(
            drop_expired(batch_df, state_df).unionByName(state_df)
        ) as combined_df:
            previous_df = compute_window_metrics(state_df, window)
            current_df = compute_window_metrics(
                deduplicate_reading_ids(combined_df), window
            )
            changed_df = current_df.join(
                previous_df, ["device_id", "window_start", "reading_count"], "left_anti"
            )
            versions = with_storage_columns(changed_df, batch_id_offset + batch.id)
            upsert(versions, streams.output_dir, table, latest_versions)
            snapshots.save(
                deduplicate_reading_ids(drop_expired(combined_df, combined_df)),
                batch.id,
            )

    input_df = _drop_future_dated(readings, streams.settings).select(*READING_IDENTITY)
    streams.start(f"deduplicated_{window.name}", input_df, write_batch, window.refresh)


def start_location_counts(
    streams: StreamRunner, readings: DataFrame, registry_dir: str, window: MetricWindow
) -> None:
    """Maintain anomaly and device counts per registered location and window.

    An exact distinct device count would need each location's device set as one state value. State
    is keyed by device instead, and the location table is re-aggregated from the device table for
    the partitions that a batch changed. The registry is reloaded for each batch.
    """
    limits = streams.settings.limits
    output_dir = streams.output_dir
    device_table = tables.DEVICE_ANOMALY_MINUTES
    streams.pin(_checkpoint_params([window]))
    shifted_df, shift_us = _apply_watermark(
        readings, streams.settings, [MetricWindow(window.duration)]
    )
    # Normal readings must advance the watermark too. Unlike a filter, explode is not pushed below it.
    anomalies_df = shifted_df.withColumn(
        "breach", explode(when(breaches_any(limits), lit([True])))
    )
    counts_df = anomalies_df.groupBy(
        "device_id", F.window("event_time", window.duration)
    ).agg(
        count("*").alias("anomaly_count"),
        count_if(breaches_both(limits)).alias("critical_count"),
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        spark = batch_df.sparkSession
        registry_df = read_table(spark, registry_dir, tables.DEVICE_REGISTRY)
        enriched_df = with_registry_attributes(batch_df, registry_df, "location")
        upsert(
            enriched_df,
            output_dir,
            device_table,
            _get_latest_counts,
            lambda plan: refresh_location_totals(spark, plan),
        )

    def refresh_location_totals(spark: SparkSession, plan: PartitionPlan) -> None:
        merged_df = read_existing(
            spark, device_table.columns, plan.under(device_table.path(output_dir))
        )
        totals_df = merged_df.groupBy("location", "window_start").agg(
            F.sum("anomaly_count").alias("anomaly_count"),
            F.sum("critical_count").alias("critical_count"),
            count("*").alias("device_count"),
        )
        replace(totals_df, output_dir, tables.LOCATION_ANOMALY_MINUTES, plan.layout)

    counts_df = counts_df.withColumn(
        "window_start", add_micros("window.start", -shift_us)
    )
    streams.start(
        "location_counts", counts_df, write_batch, window.refresh, mode="update"
    )


def _get_latest_counts(versions: DataFrame) -> DataFrame:
    """Return the latest counts per device and window. Counts only increase, so take the maximum."""
    latest = F.max(struct("anomaly_count", "critical_count", "location")).alias(
        "latest"
    )
    key_columns = ("device_id", "window_start")
    return versions.groupBy(*key_columns).agg(latest).select(*key_columns, "latest.*")
