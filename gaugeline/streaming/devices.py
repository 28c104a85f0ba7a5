"""Tables with one row per device. State lives in the table, so late readings are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeline.operators import fleet, registry
from gaugeline.sinks import database
from gaugeline.sinks.parquet import upsert
from gaugeline.sources.parquet import read_output
from gaugeline.storage import cached
from gaugeline.streaming.runner import MicroBatch, StreamRunner
from gaugeline.tables import DEVICE_BOARD, TRACKED_REGISTRY


def start_registry(streams: StreamRunner, readings: DataFrame) -> None:
    """Upsert each batch into the device registry.

    The serving database, if configured, gets an initial full load and then incremental updates.
    """
    output_dir = streams.output_dir

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(registry.build_device_registry(batch_df)) as updates:
            upsert(updates, output_dir, TRACKED_REGISTRY, registry.merge)
            if streams.settings.database:
                devices = read_output(
                    batch_df.sparkSession, output_dir, TRACKED_REGISTRY
                )
                changed = (
                    devices.join(updates, "device_id", "left_semi")
                    if batch.id
                    else devices
                )
                streams.serve(database.DEVICE_REGISTRY, changed, batch)

    reports = readings.select("device_id", "device_type", "location", "event_time")
    streams.start("registry", reports, write_batch, streams.settings.board_trigger)


def start_status_board(
    streams: StreamRunner, readings: DataFrame, silent_after: str
) -> None:
    """Upsert each batch into the status board and reclassify all devices, even inactive ones."""

    def classify_devices(df: DataFrame) -> DataFrame:
        latest = fleet.get_latest_readings(df)
        return fleet.classify_device_status(
            latest, streams.settings.limits, silent_after
        )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(fleet.get_latest_readings(batch_df)) as updates:
            upsert(
                classify_devices(updates),
                streams.output_dir,
                DEVICE_BOARD,
                classify_devices,
            )

    columns = ("device_id", "event_time", "kafka_timestamp", "temperature", "vibration")
    streams.start(
        "status_board",
        readings.select(*columns),
        write_batch,
        streams.settings.board_trigger,
    )
