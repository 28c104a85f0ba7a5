"""Streaming sources for jobs: Kafka if a topic is configured, otherwise landed files."""

from __future__ import annotations

from datetime import datetime
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from gaugeline.operators.decode import decode
from gaugeline.schemas import MESSAGE, READING
from gaugeline.sources.kafka import subscribe
from gaugeline.sources.parquet import read_table, spread, stream_table
from gaugeline.storage import exists
from gaugeline.streaming.runner import StreamRunner
from gaugeline.tables import BROKER_MESSAGES, MQTT_MESSAGES, SENSOR_READINGS, Table

_START_OFFSET_SCHEMA = {"kafka_partition": "bigint", "start_offset": "bigint"}


class BacklogPolicy(Enum):
    """Policy for splitting a backlog of landed files into micro-batches.

    ``WHOLE`` uses a single batch, for jobs that would drop or misclassify rows from out-of-order
    files. ``ANY`` respects ``max_files_per_batch``. ``BOUNDED`` is for jobs that cache each batch,
    and falls back to ``max_bytes_per_batch`` if no file limit is set.
    """

    WHOLE = auto()
    ANY = auto()
    BOUNDED = auto()


def messages(
    streams: StreamRunner, data_dir: str, policy: BacklogPolicy = BacklogPolicy.ANY
) -> DataFrame:
    """Stream the topic's messages from the configured start position.

    The file source follows Kafka semantics: on the first run, the position is resolved to
    per-partition offsets and saved with the checkpoint, which then overrides the setting.
    Partitions discovered later are read from their earliest offset.
    """
    spark, settings = streams.spark, streams.settings
    if settings.topic:
        return subscribe(spark, settings.topic, settings.start_at)

    landed = _stream_landed_for_parsing(streams, data_dir, BROKER_MESSAGES, policy)
    offset_store = streams.snapshots("start_offsets", _START_OFFSET_SCHEMA)
    offsets = offset_store.load(spark, 0)
    is_first_run = offsets is None and not exists(spark, streams.progress_dir)
    if is_first_run and settings.start_at not in (None, "earliest"):
        backlog = read_table(spark, data_dir, BROKER_MESSAGES)
        offsets = offset_store.save(start_offsets(backlog, settings.start_at), 0)
    if offsets is None:
        return landed
    is_before_start = coalesce(col("kafka_offset") < col("start_offset"), lit(False))
    return (
        landed.join(offsets, "kafka_partition", "left")
        .filter(~is_before_start)
        .select(*MESSAGE)
    )


def start_offsets(backlog: DataFrame, start_at: str | datetime) -> DataFrame:
    """Return each partition's first offset at or after ``start_at``.

    Uses the partition's end offset for ``"latest"`` or if there is no such message.
    """
    start_offset = F.max("kafka_offset") + 1
    if isinstance(start_at, datetime):
        eligible_offset = when(col("kafka_timestamp") >= start_at, col("kafka_offset"))
        start_offset = coalesce(F.min(eligible_offset), start_offset)
    return backlog.groupBy("kafka_partition").agg(start_offset.alias("start_offset"))


def readings(
    streams: StreamRunner, data_dir: str, policy: BacklogPolicy = BacklogPolicy.ANY
) -> DataFrame:
    """Stream decoded readings from Kafka if a topic is set, otherwise from the readings table."""
    if streams.settings.topic:
        return decode(messages(streams, data_dir)).select(*READING)
    return _stream_landed_files(streams, data_dir, SENSOR_READINGS, policy)


def mqtt_messages(
    streams: StreamRunner, data_dir: str, policy: BacklogPolicy = BacklogPolicy.ANY
) -> DataFrame:
    """Stream messages from the files written by an MQTT bridge."""
    return _stream_landed_for_parsing(streams, data_dir, MQTT_MESSAGES, policy)


def _stream_landed_files(
    streams: StreamRunner, data_dir: str, table: Table, policy: BacklogPolicy
) -> DataFrame:
    settings, options = streams.settings, {}
    if settings.max_files_per_batch and policy is not BacklogPolicy.WHOLE:
        options = {"maxFilesPerTrigger": settings.max_files_per_batch}
    elif policy is BacklogPolicy.BOUNDED:
        options = {"maxBytesPerTrigger": settings.max_bytes_per_batch}
    return stream_table(streams.spark, data_dir, table, **options)


def _stream_landed_for_parsing(
    streams: StreamRunner, data_dir: str, table: Table, policy: BacklogPolicy
) -> DataFrame:
    """Stream landed files, repartitioning a backlog across cores if needed.

    Live streams are not repartitioned because their input is not known in advance.
    """
    landed = _stream_landed_files(streams, data_dir, table, policy)
    if streams.settings.live:
        return landed
    return spread(landed, read_table(streams.spark, data_dir, table).inputFiles())
