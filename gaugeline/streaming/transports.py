"""Streaming MQTT ingestion and matching of MQTT deliveries against Kafka."""

from __future__ import annotations

from collections.abc import Iterable
from math import inf
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, sha2, unhex, unix_micros, when

from gaugeline.functions.time import micros
from gaugeline.operators import transport
from gaugeline.operators.decode import (
    decode,
    filter_with_device_id,
    filter_missing_device_id,
)
from gaugeline.schemas import DELIVERY_PAIR, MQTT_MESSAGE, READING_FIELDS
from gaugeline.sinks.parquet import upsert
from gaugeline.sources.parquet import read_existing
from gaugeline.storage import ScratchDir, cached, list_committed_dirs
from gaugeline.streaming.runner import MicroBatch, StreamRunner
from gaugeline.tables import MQTT_QUARANTINE, MQTT_READINGS, TRANSPORT_PAIRS

_ARRIVAL_COLUMNS = ("kafka_timestamp", "received_at")


def start_mqtt_ingest(streams: StreamRunner, messages: DataFrame) -> None:
    """Ingest MQTT messages, deduplicating by payload and keeping the earliest arrival time.

    Duplicates can arrive arbitrarily far apart, which rules out a watermark, so they are matched
    against the table by the payload's SHA-256 digest. Duplicates share a device time and therefore
    a partition. A payload without a valid timestamp is partitioned by the arrival time it was
    first stored with, and looked up by its digest.
    """

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            streams.append(MQTT_QUARANTINE, filter_missing_device_id(batch_df), batch)
            readings = _deduplicate_by_digest(filter_with_device_id(batch_df))
            readings = _preserve_partition_time(
                readings,
                _read_undated_buckets(
                    filter_with_device_id(batch_df), streams.output_dir
                ),
            )
            upsert(readings, streams.output_dir, MQTT_READINGS, _deduplicate_by_digest)

    decoded = decode(messages, arrival="received_at").withColumns(
        {
            "digest": unhex(sha2("payload", 256)),
            "filed_by": when(col("device_time").isNull(), "arrival").otherwise(
                "device"
            ),
            "filed_at": col("event_time"),
            "payload": when(col("device_id").isNull(), col("payload")),
        }
    )
    decoded = decoded.select(*{**MQTT_MESSAGE, **MQTT_READINGS.columns}, "reason")
    streams.start("mqtt_ingest", decoded, write_batch, streams.settings.board_trigger)


def _deduplicate_by_digest(readings: DataFrame) -> DataFrame:
    earliest_times = (
        F.min(name).alias(name) for name in ("received_at", "event_time", "filed_at")
    )
    return readings.groupBy("digest", "filed_by", *READING_FIELDS).agg(*earliest_times)


def _read_undated_buckets(readings: DataFrame, output_dir: str) -> DataFrame:
    """Read the stored digest buckets for the rows in ``readings`` that have no device time."""
    undated = readings.filter(col("filed_by") == "arrival")
    buckets = undated.select(MQTT_READINGS.folders()["clock"]).distinct().collect()
    paths = (
        f"{MQTT_READINGS.path(output_dir)}/clock={bucket}" for (bucket,) in buckets
    )
    return read_existing(readings.sparkSession, MQTT_READINGS.columns, paths)


def _preserve_partition_time(readings: DataFrame, undated: DataFrame) -> DataFrame:
    partition_times = undated.select("digest", col("filed_at").alias("first_filed_at"))
    joined = readings.join(partition_times, "digest", "left")
    return joined.withColumn("filed_at", coalesce("first_filed_at", "filed_at"))


def start_transport_match(
    streams: StreamRunner, kafka: DataFrame, mqtt: DataFrame, tolerance: str
) -> None:
    """Append each matching pair of Kafka and MQTT deliveries once, even across batches.

    A stream-stream join would put every message through the state store and could not split a
    hot key, so each batch uses a regular join instead. Deliveries that could still match are
    buffered once, and later batches read only those within ``tolerance`` of their own. They are
    evicted once both transports have advanced past them by the tolerance plus the allowed lateness.
    """
    tolerance_us = micros(tolerance)
    retention_us = tolerance_us + micros(streams.settings.lateness)
    buffer = _DeliveryBuffer(
        streams.spark, f"{streams.checkpoint_dir}/waiting_deliveries"
    )

    def compute_watermark(ranges: list[_ArrivalRange]) -> float:
        latest_arrivals = [
            max((r.last for r in ranges if r.arrival == name), default=-inf)
            for name in _ARRIVAL_COLUMNS
        ]
        return min(latest_arrivals) - retention_us

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        buffered_ranges = buffer.left_before(batch.id)
        watermark = compute_watermark([*buffered_ranges.values()])
        with cached(batch_df):
            batch_ranges = _get_arrival_ranges(batch_df)
            candidate_paths = (
                path
                for path, old in buffered_ranges.items()
                if old.last >= watermark
                and any(old.meets(new, tolerance_us) for new in batch_ranges)
            )
            buffered = read_existing(
                batch_df.sparkSession, DELIVERY_PAIR, candidate_paths
            )
            streams.append(
                TRANSPORT_PAIRS,
                transport.new_pairs(batch_df, buffered, tolerance),
                batch,
            )
            next_watermark = compute_watermark(
                [*buffered_ranges.values(), *batch_ranges]
            )
            for arrival_range in batch_ranges:
                if arrival_range.last >= next_watermark:
                    buffer.add(
                        batch_df,
                        arrival_range._replace(
                            first=max(arrival_range.first, next_watermark)
                        ),
                        batch.id,
                    )
        buffer.forget(
            path for path, old in buffered_ranges.items() if old.last < watermark
        )

    deliveries = transport.union_deliveries(kafka, mqtt)
    streams.start(
        "transport_match", deliveries, write_batch, streams.settings.board_trigger
    )


class _ArrivalRange(NamedTuple):
    """The inclusive range of one transport's ``arrival`` column, in epoch microseconds."""

    arrival: str
    first: int
    last: int

    def meets(self, other: _ArrivalRange, tolerance_us: int) -> bool:
        gap_us = max(self.first - other.last, other.first - self.last)
        return self.arrival != other.arrival and gap_us <= tolerance_us


def _get_arrival_ranges(deliveries: DataFrame) -> list[_ArrivalRange]:
    range_aggs = (
        array(unix_micros(F.min(name)), unix_micros(F.max(name)))
        for name in _ARRIVAL_COLUMNS
    )
    bounds = zip(_ARRIVAL_COLUMNS, deliveries.agg(*range_aggs).first())
    return [
        _ArrivalRange(name, first, last)
        for name, (first, last) in bounds
        if first is not None
    ]


class _DeliveryBuffer:
    """Buffers deliveries in one directory per batch and transport.

    Directory names encode the batch ID and arrival range.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._folder = base_dir
        self._written: dict[str, ScratchDir] = {}

    def left_before(self, batch_id: int) -> dict[str, _ArrivalRange]:
        ranges = {}
        for path in list_committed_dirs(self._spark, self._folder):
            saved_id, arrival, first, last, _ = basename(path).split("~")
            if int(saved_id) < batch_id:
                ranges[path] = _ArrivalRange(arrival, int(first), int(last))
        return ranges

    def add(
        self, deliveries: DataFrame, arrival_range: _ArrivalRange, batch_id: int
    ) -> None:
        prefix = "".join(f"{part}~" for part in (batch_id, *arrival_range))
        if not list_committed_dirs(self._spark, self._folder, prefix):
            batch_dir = ScratchDir(self._spark, self._folder, prefix)
            deliveries.filter(
                unix_micros(arrival_range.arrival) >= arrival_range.first
            ).write.parquet(batch_dir.path)
            batch_dir.seal()
            self._written[basename(batch_dir.path)] = batch_dir

    def forget(self, paths: Iterable[str]) -> None:
        """Delete the given directories if this run wrote them.

        Expired directories from earlier runs remain in storage but are no longer read.
        """
        for name in self._written.keys() & map(basename, paths):
            self._written.pop(name).remove()
