"""Stateless ingestion streams: archiving, quarantine, anomaly detection and late-data routing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, desc, when

from gaugeline import tables
from gaugeline.functions.measures import breaches_any, may_breach
from gaugeline.functions.time import micros
from gaugeline.operators.anomalies import decode_suspects, detect_in_messages
from gaugeline.operators.decode import (
    MEASURED_FIELDS,
    decode,
    filter_with_device_id,
    filter_missing_device_id,
)
from gaugeline.operators.views import PANEL_ROWS
from gaugeline.operators.windows import with_overdue
from gaugeline.schemas import ANOMALY, MESSAGE, RECORD
from gaugeline.settings import MetricWindow
from gaugeline.sinks import archive, database
from gaugeline.sources.archive import archive_root
from gaugeline.storage import cached
from gaugeline.streaming.runner import MicroBatch, StreamRunner
from gaugeline.streaming.windows import early_readings


def start_ingest(streams: StreamRunner, messages: DataFrame) -> None:
    """Write the archive, manifest, quarantine and anomalies, reading and decoding each batch once.

    All outputs use the shorter of the archive and anomaly trigger intervals.
    """
    settings = streams.settings

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            anomalies = detect_in_messages(batch_df, settings.limits)
            _store_anomalies(streams, anomalies, batch)
            if settings.console:
                _print_anomalies(streams, anomalies, batch)
            streams.append(
                tables.MESSAGE_QUARANTINE, filter_missing_device_id(batch_df), batch
            )
            if settings.max_clock_lead:
                streams.append(
                    tables.EARLY_READINGS, early_readings(streams, batch_df), batch
                )
            _archive_batch(streams, batch_df, batch)

    # Only quarantined rows need the raw payload, so avoid caching it for the rest.
    invalid_payload = when(col("device_id").isNull(), col("payload"))
    decoded = decode(messages).select(*{**MESSAGE, **RECORD}, "reason", _batch_time())
    trigger = min(settings.archive_trigger, settings.anomaly_trigger, key=micros)
    streams.start(
        "ingest", decoded.withColumn("payload", invalid_payload), write_batch, trigger
    )


def start_archive(streams: StreamRunner, messages: DataFrame) -> None:
    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            _archive_batch(streams, batch_df, batch)

    records = decode(messages).select(*RECORD, _batch_time())
    streams.start("archive", records, write_batch, streams.settings.archive_trigger)


def start_anomalies(streams: StreamRunner, messages: DataFrame) -> None:
    write_batch = partial(_store_anomalies, streams)
    trigger = streams.settings.anomaly_trigger
    streams.start(
        "anomalies", _detect_anomalies(streams, messages), write_batch, trigger
    )


def start_console(streams: StreamRunner, messages: DataFrame) -> None:
    write_batch = partial(_print_anomalies, streams)
    trigger = streams.settings.anomaly_trigger
    streams.start("console", _detect_anomalies(streams, messages), write_batch, trigger)


def start_audited_anomalies(streams: StreamRunner, messages: DataFrame) -> None:
    """Write anomalies along with each batch's offset range and counts per Kafka partition."""
    settings = streams.settings
    is_anomaly = col("device_id").isNotNull() & breaches_any(settings.limits)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            _store_anomalies(
                streams, detect_in_messages(batch_df, settings.limits), batch
            )
            partition_stats = batch_df.groupBy("kafka_partition").agg(
                F.min("kafka_offset").alias("first_offset"),
                F.max("kafka_offset").alias("last_offset"),
                count("*").alias("message_count"),
                count_if(is_anomaly).alias("anomaly_count"),
            )
            streams.append(tables.DELIVERIES, partition_stats, batch)

    # Every message is counted, but only those that may breach a limit are parsed.
    candidate_payload = when(may_breach("payload", settings.limits), col("payload"))
    decoded = decode(messages.withColumn("payload", candidate_payload), MEASURED_FIELDS)
    decoded = decoded.drop(
        "payload", "message_key", "timestamp", "device_time", "reason"
    )
    streams.start("anomalies", decoded, write_batch, settings.anomaly_trigger)


def start_append(
    streams: StreamRunner, name: str, df: DataFrame, table: tables.Table
) -> None:
    """Append a stream to a table without transforming it."""
    streams.start(
        name, df, partial(streams.append, table), streams.settings.anomaly_trigger
    )


def start_late_routing(
    streams: StreamRunner, readings: DataFrame, window: MetricWindow
) -> None:
    """Route readings to the on-time table, or to the late table if their window had closed.

    Lateness is based on each reading's arrival time rather than a watermark, so routing is
    deterministic on replay.
    """
    settings = streams.settings
    is_late = col("overdue_us") > 0

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            streams.append(tables.ON_TIME_READINGS, batch_df.filter(~is_late), batch)
            streams.append(tables.LATE_READINGS, batch_df.filter(is_late), batch)

    with_lateness = with_overdue(
        filter_with_device_id(readings), window.duration, settings.lateness
    )
    streams.start("late_routing", with_lateness, write_batch, settings.anomaly_trigger)


def _detect_anomalies(streams: StreamRunner, messages: DataFrame) -> DataFrame:
    limits = streams.settings.limits
    return detect_in_messages(decode_suspects(messages, limits), limits)


def _batch_time() -> Column:
    """Return the batch timestamp. Spark checkpoints it, so retries use the same manifest date."""
    return current_timestamp().alias("written_at")


def _archive_batch(
    streams: StreamRunner, decoded: DataFrame, batch: MicroBatch
) -> None:
    """Write the data before the manifest so that entries never reference missing files."""
    root = archive_root(streams.output_dir, streams.settings)
    archive.write_records(decoded, root, batch.load)
    entries = archive.build_manifest_entries(decoded, root, batch.load, batch.id)
    streams.append(tables.MANIFEST, entries, batch)
    streams.serve(database.MANIFEST, entries, batch)


def _store_anomalies(
    streams: StreamRunner, anomalies: DataFrame, batch: MicroBatch
) -> None:
    events = batch.stamp(anomalies)
    streams.append(tables.ANOMALY_EVENTS, events, batch)
    streams.serve(database.ANOMALY_EVENTS, events, batch)


def _print_anomalies(
    streams: StreamRunner, anomalies: DataFrame, batch: MicroBatch
) -> None:
    """Print a batch's latest anomalies untruncated and append them to the console feed table.

    Spark's console sink would collect the whole batch just to show twenty rows.
    """
    newest_first = (desc("event_timestamp"), "id")
    with cached(anomalies.orderBy(*newest_first).limit(PANEL_ROWS)) as latest:
        if latest.count():
            latest.orderBy(*newest_first).select(*ANOMALY).show(
                PANEL_ROWS, truncate=False
            )
            streams.append(tables.CONSOLE_FEED, batch.stamp(latest), batch)
