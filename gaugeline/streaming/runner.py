"""Configure, start and monitor a job's streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from gaugeline.schemas import Schema
from gaugeline.session import configured, is_single_process
from gaugeline.settings import Settings
from gaugeline.sinks import database, parquet
from gaugeline.sources.parquet import read_output
from gaugeline.storage import (
    exists,
    is_local_filesystem,
    resolve_output_dir,
    read_json_record,
    write_json_record,
)
from gaugeline.streaming.snapshots import SnapshotStore
from gaugeline.tables import Table

_log = logging.getLogger(__name__)

# The settings below are defaults. Values set on the session take precedence.
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State grows with the number of devices, so keep it off-heap and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# On a mounted disk, renames are atomic and Hadoop already writes checksums. Spark's defaults
# would spawn about twenty subprocesses per checkpoint file there.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch. A retry has the same IDs and the same rows."""

    id: int
    stream_id: str

    @property
    def load(self) -> str:
        """The load name that identifies this batch in append tables.

        A new checkpoint restarts batch IDs at 0 but has a new stream ID, so it cannot overwrite
        the output of an earlier checkpoint.
        """
        return f"batch-{self.id}-{self.stream_id[:8]}"

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "batch_id": lit(self.id).cast("bigint"),
                "ingested_at": current_timestamp(),
            }
        )


BatchWriter = Callable[[DataFrame, MicroBatch], None]


class StreamRunner:
    """Runs a job's streaming queries concurrently and stops them together.

    Exiting the ``with`` block waits until all queries have drained their backlog or, in live mode,
    until one stops. If a query fails, the others are stopped and its error is raised. The failed
    batch is not committed, so the next run retries it first.
    """

    def __init__(self, spark: SparkSession, job: str, settings: Settings) -> None:
        self.spark = spark
        self.job = job
        self.settings = settings
        self.output_dir = resolve_output_dir(spark, settings)
        checkpoint_root = settings.checkpoint_dir or f"{self.output_dir}/_checkpoints"
        self.checkpoint_dir = f"{checkpoint_root.rstrip('/')}/{job}"
        self.queries: dict[str, StreamingQuery] = {}
        self._logged: dict[str, int] = {}

    @property
    def progress_dir(self) -> str:
        """The directory of per-query Spark checkpoints, created when the job first starts."""
        return f"{self.checkpoint_dir}/queries"

    def pin(
        self, state_config: dict, get_first_batch_id: Callable[[], int] = int
    ) -> int:
        """Bind the checkpoint to the output directory and the settings its state depends on.

        Resuming with a different ``state_config``, or writing the same outputs from another
        checkpoint, would silently lose or duplicate readings, so both are rejected. Returns the
        result of ``get_first_batch_id`` recorded when the checkpoint was created.
        """
        metadata_path = f"{self.checkpoint_dir}/terms.json"
        owner_path = f"{self.output_dir}/_jobs/{self.job}"
        metadata = read_json_record(self.spark, metadata_path)
        has_owner = exists(self.spark, owner_path)
        if metadata is None:
            if has_owner and not self.settings.new_checkpoint:
                raise ValueError(
                    f"{self.output_dir} was written from another checkpoint than"
                    f" {self.checkpoint_dir}; restore that one, or set new_checkpoint"
                )
            metadata = {"terms": state_config, "first_batch_id": get_first_batch_id()}
            write_json_record(self.spark, metadata_path, metadata)
        if metadata["terms"] != state_config:
            raise ValueError(
                f"{self.checkpoint_dir} was begun with {metadata['terms']}, not {state_config}; go back to"
                " these, or choose another checkpoint_dir and set new_checkpoint"
            )
        if not has_owner:
            write_json_record(
                self.spark, owner_path, {"checkpoint": self.checkpoint_dir}
            )
        return metadata["first_batch_id"]

    def start(
        self,
        name: str,
        df: DataFrame,
        write_batch: BatchWriter,
        trigger: str,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``df`` to ``write_batch``.

        The ``trigger`` interval applies only in live mode.
        """
        stream_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(batch_df, MicroBatch(batch_id, stream_id.result()))

        writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", f"{self.progress_dir}/{name}")
        trigger_options = (
            {"processingTime": trigger}
            if self.settings.live
            else {"availableNow": True}
        )
        with configured(self.spark, self._query_conf()):
            query = writer.trigger(**trigger_options).start()
        stream_id.set_result(str(query.id))
        self.queries[name] = query
        return query

    def append(self, table: Table, df: DataFrame, batch: MicroBatch) -> None:
        """Append a batch to an output table idempotently. A retry overwrites its earlier rows."""
        parquet.append(df, self.output_dir, table, batch.load)

    def serve(
        self, table: database.ServingTable, df: DataFrame, batch: MicroBatch
    ) -> None:
        """Merge a batch into the serving database, if one is configured."""
        database.validate_and_merge(
            df, self.settings.database, table, self.output_dir, batch.load
        )

    def snapshots(self, name: str, columns: Schema) -> SnapshotStore:
        return SnapshotStore(f"{self.checkpoint_dir}/{name}", columns)

    def read(self, table: Table) -> DataFrame:
        return read_output(self.spark, self.output_dir, table)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_type is None:
                self._wait()
        finally:
            for query in self.queries.values():
                query.stop()

    def _query_conf(self) -> dict[str, str]:
        conf = self.spark.conf
        defaults = {}
        if conf.get(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER:
            defaults |= _ROCKSDB_STATE_CONF
        if is_local_filesystem(self.spark, self.checkpoint_dir):
            defaults |= _LOCAL_CHECKPOINT_CONF
        if is_single_process(self.spark):
            # Each partition has its own state store, and the default of 200 is meant for a cluster.
            cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(cores)
        return {
            key: value for key, value in defaults.items() if conf.get(key, None) is None
        }

    def _wait(self) -> None:
        running = list(self.queries.values())
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
            if _log.isEnabledFor(logging.INFO):
                self._log_new_batches()
            if self.settings.live and len(running) < len(self.queries):
                return

    def _log_new_batches(self) -> None:
        for name, query in self.queries.items():
            for progress in query.recentProgress:
                if (
                    "addBatch" in progress.durationMs
                    and progress.batchId > self._logged.get(name, -1)
                ):
                    self._logged[name] = progress.batchId
                    _log.info(
                        "%s batch %d: %d rows in %d ms, %d updates dropped as late",
                        name,
                        progress.batchId,
                        progress.numInputRows,
                        progress.batchDuration,
                        sum(
                            state.numRowsDroppedByWatermark
                            for state in progress.stateOperators
                        ),
                    )
