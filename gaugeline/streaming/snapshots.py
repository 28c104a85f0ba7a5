"""Micro-batch snapshots stored alongside the checkpoint, for use by retries or the next batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.schemas import Schema
from gaugeline.sources.parquet import create_empty_df, read_existing
from gaugeline.storage import ScratchDir, list_committed_dirs


class SnapshotStore:
    """Stores one snapshot per batch ID, deleting this run's once no retry can need them."""

    def __init__(self, base_dir: str, columns: Schema) -> None:
        self._folder = base_dir
        self._columns = columns
        self._written: dict[int, ScratchDir] = {}

    def load(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Return the batch's committed snapshot, or None if there is none."""
        committed_dirs = list_committed_dirs(spark, self._folder, prefix=f"{batch_id}-")
        return (
            read_existing(spark, self._columns, committed_dirs[:1])
            if committed_dirs
            else None
        )

    def load_previous(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the previous batch's snapshot, or an empty DataFrame for the first batch."""
        snapshot = (
            self.load(spark, batch_id - 1)
            if batch_id
            else create_empty_df(spark, self._columns)
        )
        if snapshot is None:
            raise FileNotFoundError(
                f"{self._folder} lacks the snapshot of batch {batch_id - 1}"
            )
        return snapshot

    def save(self, rows: DataFrame, batch_id: int) -> DataFrame:
        spark = rows.sparkSession
        snapshot_dir = ScratchDir(spark, self._folder, prefix=f"{batch_id}-")
        rows.select(*self._columns).write.parquet(snapshot_dir.path)
        snapshot_dir.seal()
        self._written[batch_id] = snapshot_dir
        for expired_id in [
            saved_id for saved_id in self._written if saved_id < batch_id - 1
        ]:
            self._written.pop(expired_id).remove()
        return read_existing(spark, self._columns, [snapshot_dir.path])
