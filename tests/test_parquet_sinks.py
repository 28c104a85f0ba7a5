"""Tests for idempotent Parquet writes and intermediate data in the shared directory."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, udf

from gaugeline import storage
from gaugeline.session import configured
from gaugeline.sinks import parquet
from gaugeline.sources.parquet import read_existing, read_output, read_for_parsing
from gaugeline.streaming.snapshots import SnapshotStore
from gaugeline.tables import BROKER_MESSAGES, DailyPartition, Table
from tests.support import at, collect_sorted, make_df, append_file, make_message

COUNTS = Table(
    "counts",
    {"key": "bigint", "n": "bigint"},
    folders=lambda: {"tens": floor(col("key") / 10)},
)
TIMED_COUNTS = Table(
    "counts",
    {"key": "timestamp", "n": "bigint"},
    DailyPartition("date", "key"),
    slice_above=50,
)


def counts(spark, counts_by_key: dict[int, int]):
    return make_df(
        spark,
        ({"key": key, "n": n} for key, n in counts_by_key.items()),
        COUNTS.columns,
    )


def highest(rows):
    return rows.groupBy("key").agg(F.max("n").alias("n"))


def stored(spark, output_dir) -> list[tuple]:
    return collect_sorted(read_output(spark, output_dir, COUNTS))


def list_part_files(output_dir, subdir: str = "") -> set[Path]:
    return set(Path(COUNTS.path(output_dir), subdir).rglob("part-*"))


def test_append_is_idempotent_per_load_and_skips_empty_input(spark, out):
    parquet.append(counts(spark, {}), out, COUNTS, "nothing")
    assert not list_part_files(out)
    for load_id in ("first", "second", "second"):
        parquet.append(counts(spark, {1: 1}), out, COUNTS, load_id)
    assert stored(spark, out) == [(1, 1), (1, 1)]


def test_replace_preserves_other_partitions_and_rejects_unpartitioned_tables(
    spark, out
):
    parquet.replace(counts(spark, {1: 1, 2: 1, 11: 1}), out, COUNTS)
    parquet.replace(counts(spark, {3: 2}), out, COUNTS)
    assert stored(spark, out) == [(3, 2), (11, 1)]
    with pytest.raises(ValueError):
        parquet.replace(counts(spark, {}), out, Table("counts", COUNTS.columns))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    out = str(tmp_path / "odd [name] *")
    parquet.upsert(counts(spark, {1: 5, 2: 5, 11: 5}), out, COUNTS, highest)
    unaffected_files = list_part_files(out, "tens=1")
    placement = parquet.upsert(counts(spark, {1: 6, 2: 4, 21: 1}), out, COUNTS, highest)
    assert stored(spark, out) == [(1, 6), (2, 5), (11, 5), (21, 1)]
    merged_df = read_existing(spark, COUNTS.columns, placement.under(COUNTS.path(out)))
    assert collect_sorted(merged_df) == [(1, 6), (2, 5), (21, 1)]
    assert list_part_files(out, "tens=1") == unaffected_files
    assert not list_part_files(out, "_undo")


def test_upsert_restores_partition_lost_in_failed_overwrite(spark, out, monkeypatch):
    def crash_after_deleting(*_):
        shutil.rmtree(Path(COUNTS.path(out), "tens=0"))
        raise OSError("lost the machine")

    parquet.upsert(counts(spark, {1: 5, 2: 5}), out, COUNTS, highest)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(parquet, "replace", crash_after_deleting)
        parquet.upsert(counts(spark, {1: 6}), out, COUNTS, highest)

    parquet.upsert(counts(spark, {1: 6}), out, COUNTS, highest)
    assert stored(spark, out) == [(1, 6), (2, 5)]
    parquet.upsert(counts(spark, {2: 7}), out, COUNTS, highest)
    assert stored(spark, out) == [(1, 6), (2, 7)]


def rows_written(spark, out: str, counts_by_minute: dict[int, int]) -> int:
    existing_files = list_part_files(out)
    rows = ({"key": at(60 * minute), "n": n} for minute, n in counts_by_minute.items())
    parquet.upsert(
        make_df(spark, rows, TIMED_COUNTS.columns), out, TIMED_COUNTS, highest
    )
    return sum(
        pq.read_metadata(file).num_rows
        for file in list_part_files(out) - existing_files
    )


def test_single_row_upsert_into_large_day_rewrites_only_its_five_minute_slice(
    spark, out
):
    assert rows_written(spark, out, dict.fromkeys(range(60), 1)) == 60
    assert rows_written(spark, out, {17: 2}) == 5
    assert rows_written(spark, out, {600: 1}) == 1
    expected = [
        (at(60 * minute), 2 if minute == 17 else 1) for minute in [*range(60), 600]
    ]
    assert collect_sorted(read_output(spark, out, TIMED_COUNTS)) == expected


@pytest.mark.parametrize("crash", [False, True])
def test_daily_partition_is_split_only_above_row_threshold(
    spark, out, monkeypatch, crash
):
    def list_slices() -> set[str]:
        return {file.parent.name for file in list_part_files(out, "date=2025-03-09")}

    def crash_after_partial_write(rows, *args):
        original_replace(rows.filter(col("key") < at(1_800)), *args)
        raise OSError("lost the machine")

    rows_written(spark, out, dict.fromkeys(range(10, 40), 1))
    assert rows_written(spark, out, {0: 1}) == 31 and list_slices() == {"slice=0910"}
    updates = dict.fromkeys(range(35, 60), 2)
    original_replace = parquet.replace
    if crash:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(parquet, "replace", crash_after_partial_write)
            rows_written(spark, out, updates)
    rows_written(spark, out, updates)
    assert len(list_slices()) == 11 and rows_written(spark, out, {12: 1}) == 5
    expected = [(at(60 * minute), 1 + (minute >= 35)) for minute in [0, *range(10, 60)]]
    assert collect_sorted(read_output(spark, out, TIMED_COUNTS)) == expected


def rows_by_slice(out: str) -> dict[str, int]:
    row_counts = Counter()
    for file in list_part_files(out, "date=2025-03-09"):
        row_counts[file.parent.name.removeprefix("slice=")] += pq.read_metadata(
            file
        ).num_rows
    return dict(row_counts)


def test_large_day_writes_hourly_files_when_each_hour_is_below_threshold(spark, out):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows_written(spark, out, dict.fromkeys(range(0, 180, 2), 1))
    assert rows_by_slice(out) == {"0900": 30, "1000": 30, "1100": 30}
    assert len(list_part_files(out)) == 3
    assert rows_written(spark, out, {77: 1}) == 31


@pytest.mark.parametrize("swapped", [None, range(0, 20), range(70, 80), range(90, 120)])
@pytest.mark.parametrize("first", [range(10, 110, 4), range(10, 180, 2)])
def test_upsert_splits_only_hours_above_row_threshold(
    spark, out, monkeypatch, first, swapped
):
    def crash_after_partial_write(rows, output_dir, table, layout):
        slice_names = [f"{at(60 * minute):%H%M}" for minute in swapped]
        original_replace(
            rows.filter(layout["slice"].isin(slice_names)), output_dir, table, layout
        )
        raise OSError("lost the machine")

    first, updates, original_replace = (
        dict.fromkeys(first, 1),
        dict.fromkeys(range(65, 120), 2),
        parquet.replace,
    )
    rows_written(spark, out, first)
    if swapped:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(parquet, "replace", crash_after_partial_write)
            rows_written(spark, out, updates)
    rows_written(spark, out, updates)
    assert [name for name in rows_by_slice(out) if name < "1000"] == ["0910"]
    assert rows_by_slice(out)["1030"] == 5
    expected = [(at(60 * minute), n) for minute, n in sorted((first | updates).items())]
    assert collect_sorted(read_output(spark, out, TIMED_COUNTS)) == expected


def test_upsert_merges_into_existing_slices_of_small_hours(spark, out):
    for minute in (0, 7, 70):
        day_dir = Path(TIMED_COUNTS.path(out), "date=2025-03-09")
        slice_dir = day_dir / f"slice={at(60 * (minute - minute % 5)):%H%M}"
        make_df(
            spark, [{"key": at(60 * minute), "n": 1}], TIMED_COUNTS.columns
        ).write.parquet(str(slice_dir))
    rows_written(spark, out, {7: 2, 20: 2, 60: 2, 70: 2})
    assert rows_by_slice(out) == {"0900": 1, "0905": 1, "0920": 1, "1010": 2}
    expected = [(at(60 * minute), 1 + (minute > 0)) for minute in (0, 7, 20, 60, 70)]
    assert collect_sorted(read_output(spark, out, TIMED_COUNTS)) == expected


def test_skewed_slice_is_written_by_multiple_tasks(spark, out):
    df = spark.range(0, 4_000, numPartitions=4).selectExpr(
        "timestamp_millis(id) key", "id n"
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        placement = parquet.upsert(df, out, TIMED_COUNTS, highest)
    assert len(placement.folders) == 1 and len(list_part_files(out)) == 4


def test_derived_table_recovers_from_crash_after_partition_split(spark, out):
    def upsert_minutes(minutes: range, update_derived) -> None:
        rows = ({"key": at(60 * minute), "n": 1} for minute in minutes)
        parquet.upsert(
            make_df(spark, rows, TIMED_COUNTS.columns),
            out,
            TIMED_COUNTS,
            highest,
            update_derived,
        )

    def update_mirror(placement) -> None:
        df = read_existing(
            spark, TIMED_COUNTS.columns, placement.under(TIMED_COUNTS.path(out))
        )
        parquet.replace(df, f"{out}/mirror", TIMED_COUNTS, placement.layout)

    def crash(_) -> None:
        raise OSError("lost the machine")

    upsert_minutes(range(45), update_mirror)
    with pytest.raises(OSError):
        upsert_minutes(range(42, 60), crash)
    upsert_minutes(range(42, 60), update_mirror)
    expected = [(at(60 * minute), 1) for minute in range(60)]
    assert collect_sorted(read_output(spark, f"{out}/mirror", TIMED_COUNTS)) == expected


def test_task_retries_do_not_lose_or_duplicate_rows(spark, out):
    @udf("bigint")
    def fail_on_first_attempt(key):
        if key % 10 == 9 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")
        return 1

    df = (
        spark.range(0, 40, numPartitions=4)
        .toDF("key")
        .withColumn("n", fail_on_first_attempt("key"))
    )
    unshuffled_table = Table(
        COUNTS.name, COUNTS.columns, folders=COUNTS.folders, gather=False
    )
    for _ in range(2):
        parquet.upsert(df, out, unshuffled_table, highest)
        assert stored(spark, out) == [(key, 1) for key in range(40)]


def test_single_large_row_group_is_repartitioned_for_parsing(spark, data, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    append_file(
        data, BROKER_MESSAGES, [make_message(offset, None) for offset in range(40_000)]
    )
    messages_df = read_for_parsing(spark, data, BROKER_MESSAGES)
    assert messages_df.rdd.getNumPartitions() == 8
    assert collect_sorted(messages_df, "kafka_offset") == [
        (offset,) for offset in range(40_000)
    ]


def test_snapshot_cleanup_retains_previous_batch_and_earlier_runs(spark, out):
    SnapshotStore(out, COUNTS.columns).save(counts(spark, {}), 0)
    snapshots = SnapshotStore(out, COUNTS.columns)
    for batch_id in (1, 2, 3):
        snapshots.save(counts(spark, {batch_id: 1}), batch_id)
    assert collect_sorted(snapshots.load(spark, 0)) == []
    assert snapshots.load(spark, 1) is None
    assert collect_sorted(snapshots.load(spark, 2)) == [(2, 1)]


def test_materialise_writes_to_session_checkpoint_dir(spark):
    materialised_df = storage.materialise(counts(spark, {1: 1}))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(spark)


def test_write_preserves_session_config(spark, out):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        original_conf = spark.conf.getAll
        parquet.replace(counts(spark, {1: 1}), out, COUNTS)
        assert spark.conf.getAll == original_conf
