"""Structured Streaming jobs.

Each job processes all available input and returns its output table; with ``Settings.live`` it
runs until stopped. When restarted with the same output directory, it resumes from its checkpoint
without losing or duplicating rows.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, regexp_extract

from gaugeline import tables
from gaugeline.days import get_reference_time
from gaugeline.functions.time import micros
from gaugeline.operators import registry
from gaugeline.operators.archive import HOUR_FOLDER_PATTERN
from gaugeline.operators.decode import MEASURED_FIELDS, decode
from gaugeline.operators.windows import filter_by_duration
from gaugeline.schemas import ANOMALY, MEASURES, WINDOW_METRICS
from gaugeline.settings import DEFAULTS, HALF_MINUTE, MINUTE, MetricWindow, Settings
from gaugeline.sinks.parquet import upsert
from gaugeline.sources.archive import archive_root, read_records, read_text
from gaugeline.sources.parquet import read_table
from gaugeline.storage import exists, is_same_path
from gaugeline.streaming import devices, incidents, ingest, inputs, transports, windows
from gaugeline.streaming.inputs import BacklogPolicy
from gaugeline.streaming.runner import StreamRunner


def stream_processor_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full pipeline from messages to archive, manifest, quarantine, anomalies and metrics.

    Returns the row count and underlying reading count for each output. If
    ``Settings.max_clock_lead`` is set, early readings excluded from metrics are an extra output.
    """
    with StreamRunner(spark, "processor", settings) as runner:
        readings = decode(
            inputs.messages(runner, data_dir, BacklogPolicy.WHOLE), MEASURED_FIELDS
        )
        windows.start_metrics(runner, readings, settings.windows)
        ingest.start_ingest(
            runner, inputs.messages(runner, data_dir, BacklogPolicy.BOUNDED)
        )

    one = lit(1)
    record_count = col("record_count")
    outputs = {
        "archive": (read_text(spark, archive_root(runner.output_dir, settings)), one),
        "manifest": (runner.read(tables.MANIFEST), record_count),
        "quarantine": (runner.read(tables.MESSAGE_QUARANTINE), one),
        "anomalies": (runner.read(tables.ANOMALY_EVENTS), one),
    }
    if settings.max_clock_lead:
        outputs["early"] = (runner.read(tables.EARLY_READINGS), one)
    metric_names = {
        window.duration: f"metrics_{window.name}" for window in settings.windows
    }
    output_name = map_from_arrays(lit([*metric_names]), lit([*metric_names.values()]))[
        col("window_duration")
    ]
    count_dfs = [
        spark.tvf.explode(lit([*outputs, *metric_names.values()])).selectExpr(
            "col", "0L", "0L"
        ),
        runner.read(tables.AGGREGATED_METRICS).select(
            output_name, one, "reading_count"
        ),
        *(df.select(lit(name), count, count) for name, (df, count) in outputs.items()),
    ]
    count_cols = ("row_count", "reading_count")
    all_counts = reduce(
        DataFrame.union, (df.toDF("output_name", *count_cols) for df in count_dfs)
    )
    return (
        all_counts.dropna()
        .groupBy("output_name")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
    )


def stream_raw_archive(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode and archive every message as JSON Lines partitioned by hour; return the archive."""
    runner = _run_archive(spark, data_dir, settings)
    return read_records(spark, archive_root(runner.output_dir, settings))


def stream_archive_manifest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Archive every message and return manifest record and entry counts per hourly partition."""
    manifest = _run_archive(spark, data_dir, settings).read(tables.MANIFEST)
    folder = regexp_extract("s3_key", HOUR_FOLDER_PATTERN, 0).alias("folder")
    return manifest.groupBy(folder, "file_format").agg(
        F.sum("record_count").alias("record_count"), F.count("*").alias("entry_count")
    )


def stream_anomaly_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect threshold breaches, assign a severity, and append them to the anomaly table."""
    with StreamRunner(spark, "anomalies", settings) as runner:
        ingest.start_anomalies(runner, inputs.messages(runner, data_dir))
    return runner.read(tables.ANOMALY_EVENTS).select(*ANOMALY)


def stream_anomaly_console(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Print up to 20 new anomalies per batch, untruncated, for operators; return those rows."""
    with StreamRunner(spark, "console", settings) as runner:
        ingest.start_console(runner, inputs.messages(runner, data_dir))
    return runner.read(tables.CONSOLE_FEED)


def stream_topic_landing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Land the topic's messages for downstream jobs, starting at the latest offsets by default.

    A restart resumes from the checkpoint and skips any offsets that have since expired.
    """
    settings = replace(settings, start_at=settings.start_at or "latest")
    with StreamRunner(spark, "landing", settings) as runner:
        if not settings.topic and is_same_path(spark, data_dir, runner.output_dir):
            raise ValueError(
                "the landing would read its own output; choose another output_dir"
            )
        messages = inputs.messages(runner, data_dir)
        ingest.start_append(runner, "landing", messages, tables.BROKER_MESSAGES)
    return runner.read(tables.BROKER_MESSAGES)


def stream_start_position(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    lookback: str = "12 hours",
) -> DataFrame:
    """Detect anomalies from a given start position; report offsets and counts per partition.

    The position is ``Settings.start_at``, which defaults to ``lookback`` before the latest message
    (or before the current time when reading directly from a topic).
    """
    if settings.start_at is None:
        now = (
            datetime.now(UTC)
            if settings.topic
            else _get_latest_arrival(spark, data_dir)
        )
        settings = replace(
            settings, start_at=now - timedelta(microseconds=micros(lookback))
        )
    with StreamRunner(spark, "audited_anomalies", settings) as runner:
        ingest.start_audited_anomalies(
            runner, inputs.messages(runner, data_dir, BacklogPolicy.BOUNDED)
        )
    return (
        runner.read(tables.DELIVERIES)
        .groupBy("kafka_partition")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("message_count").alias("message_count"),
            F.sum("anomaly_count").alias("anomaly_count"),
        )
    )


def stream_window_metrics_30s(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain per-device 30-second window aggregates in the metrics table."""
    return _run_metrics(
        spark, data_dir, settings, settings.window(HALF_MINUTE.duration)
    )


def stream_window_metrics_1m(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain per-device 1-minute window aggregates in the metrics table."""
    return _run_metrics(spark, data_dir, settings, settings.window(MINUTE.duration))


def stream_processed_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each window to the processed store once, only after it has closed."""
    with StreamRunner(spark, "processed_windows", settings) as runner:
        windows.start_closed_windows(
            runner, _prepare_message_stream(runner, data_dir), settings.windows
        )
    return runner.read(tables.PROCESSED_WINDOWS)


def stream_sliding_window_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    duration: str = "1 minute",
    slide: str = "30 seconds",
) -> DataFrame:
    """Maintain sliding window aggregates (by default, 1-minute windows with a 30-second slide)."""
    with StreamRunner(spark, "sliding_metrics", settings) as runner:
        readings = _prepare_reading_stream(runner, data_dir)
        window = MetricWindow(duration, slide)
        windows.start_metrics(runner, readings, [window], tables.SLIDING_METRICS)
    return runner.read(tables.SLIDING_METRICS).select(*WINDOW_METRICS)


def stream_deduplicated_window_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain 1-minute window aggregates, deduplicating publisher retries."""
    window = replace(settings.window(MINUTE.duration), slide=None)
    with StreamRunner(spark, "deduplicated_metrics", settings) as runner:
        windows.start_deduplicated_metrics(
            runner, _prepare_reading_stream(runner, data_dir), window
        )
    return runner.read(tables.DEDUPLICATED_METRICS).select(*WINDOW_METRICS)


def stream_late_routing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Route readings that arrive after their 1-minute window closes to a side table for repair."""
    with StreamRunner(spark, "late_routing", settings) as runner:
        readings = inputs.readings(runner, data_dir, BacklogPolicy.BOUNDED)
        ingest.start_late_routing(runner, readings, MINUTE)
    return runner.read(tables.LATE_READINGS).select(
        "reading_id",
        "device_id",
        "event_time",
        "kafka_timestamp",
        *MEASURES,
        "window_start",
        "window_end",
        "overdue_us",
    )


def stream_location_anomaly_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count anomalies and affected devices per registered location in 1-minute windows."""
    with StreamRunner(spark, "location_counts", settings) as runner:
        readings = _prepare_message_stream(runner, data_dir)
        windows.start_location_counts(
            runner, readings, data_dir, settings.window(MINUTE.duration)
        )
    return runner.read(tables.LOCATION_ANOMALY_MINUTES)


def stream_anomaly_episodes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    gap: str = "30 seconds",
) -> DataFrame:
    """Sessionise each device's anomalies into episodes, so each fault produces one incident."""
    with StreamRunner(spark, "episodes", settings) as runner:
        incidents.start_episodes(runner, inputs.readings(runner, data_dir), gap)
    return incidents.get_current_episodes(runner.read(tables.ANOMALY_EPISODES))


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cooldown: str = "5 minutes",
) -> DataFrame:
    """Emit anomaly alerts for operators, throttled to one per device per ``cooldown``."""
    with StreamRunner(spark, "alerts", settings) as runner:
        incidents.start_alerts(
            runner, inputs.readings(runner, data_dir, BacklogPolicy.WHOLE), cooldown
        )
    return runner.read(tables.ALERTS)


def stream_device_registry_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert devices from the message stream into a registry seeded from ``data_dir``."""
    table = tables.TRACKED_REGISTRY
    with StreamRunner(spark, "registry", settings) as runner:
        output_dir = runner.output_dir
        if exists(spark, table.path(data_dir)) and not is_same_path(
            spark, data_dir, output_dir
        ):
            upsert(
                read_table(spark, data_dir, table), output_dir, table, registry.merge
            )
        fields = ["device_id", "device_type", "location", "timestamp"]
        devices.start_registry(
            runner, decode(inputs.messages(runner, data_dir), fields)
        )
    return runner.read(tables.DEVICE_REGISTRY)


def stream_device_status(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    silent_after: str = "24 hours",
) -> DataFrame:
    """Maintain a table of each device's latest reading and status (normal, alarm or silent)."""
    with StreamRunner(spark, "status_board", settings) as runner:
        devices.start_status_board(
            runner, inputs.readings(runner, data_dir), silent_after
        )
    return runner.read(tables.DEVICE_BOARD).drop("kafka_timestamp")


def stream_mqtt_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate and store landed MQTT readings, each of which is published on two topics."""
    with StreamRunner(spark, "mqtt_ingest", settings) as runner:
        messages = inputs.mqtt_messages(runner, data_dir, BacklogPolicy.BOUNDED)
        transports.start_mqtt_ingest(runner, messages)
    return runner.read(tables.MQTT_READINGS).drop("digest", "filed_by", "filed_at")


def stream_transport_match(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    tolerance: str = "2 minutes",
) -> DataFrame:
    """Match each reading's Kafka and MQTT deliveries as they arrive, to compare their latency."""
    with StreamRunner(spark, "transport_match", settings) as runner:
        kafka = inputs.messages(runner, data_dir, BacklogPolicy.WHOLE)
        mqtt = inputs.mqtt_messages(runner, data_dir, BacklogPolicy.WHOLE)
        transports.start_transport_match(runner, kafka, mqtt, tolerance)
    return runner.read(tables.TRANSPORT_PAIRS)


def _prepare_message_stream(runner: StreamRunner, data_dir: str) -> DataFrame:
    """Decode messages for windowed aggregation and store the early readings it will exclude."""
    readings = decode(
        inputs.messages(runner, data_dir, BacklogPolicy.WHOLE), MEASURED_FIELDS
    )
    windows.start_early_readings(runner, readings)
    return readings


def _prepare_reading_stream(runner: StreamRunner, data_dir: str) -> DataFrame:
    """Like :func:`_prepare_message_stream`, but stream from the readings table."""
    readings = inputs.readings(runner, data_dir, BacklogPolicy.WHOLE)
    windows.start_early_readings(runner, readings)
    return readings


def _run_archive(
    spark: SparkSession, data_dir: str, settings: Settings
) -> StreamRunner:
    with StreamRunner(spark, "archive", settings) as runner:
        ingest.start_archive(
            runner, inputs.messages(runner, data_dir, BacklogPolicy.BOUNDED)
        )
    return runner


def _run_metrics(
    spark: SparkSession, data_dir: str, settings: Settings, window: MetricWindow
) -> DataFrame:
    with StreamRunner(spark, f"metrics_{window.name}", settings) as runner:
        windows.start_metrics(
            runner, _prepare_message_stream(runner, data_dir), [window]
        )
    metrics = runner.read(tables.AGGREGATED_METRICS)
    return filter_by_duration(metrics, window.duration).select(*WINDOW_METRICS)


def _get_latest_arrival(spark: SparkSession, data_dir: str) -> datetime:
    return get_reference_time(
        read_table(spark, data_dir, tables.BROKER_MESSAGES), "kafka_timestamp"
    )
