"""Idempotent replace, append and upsert for Parquet tables, using dynamic partition overwrite.

Only the affected partitions are overwritten. Each partition supports a single writer at a time;
writers to different partitions of a table can run concurrently.
"""

from __future__ import annotations

import dataclasses
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from contextlib import nullcontext
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, when

from gaugeline.functions.time import floor_time, format_utc_hhmm
from gaugeline.session import configured
from gaugeline.sources.parquet import read_existing
from gaugeline.storage import (
    ScratchDir,
    cached,
    list_dir,
    exists,
    is_unpartitioned,
    list_committed_dirs,
    write_json_record,
)
from gaugeline.tables import Table

_WRITE_CONF = {
    # Stateful streams disable adaptive query execution, but it is needed to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    # Spark's default timestamp encoding has no statistics, so time filters cannot skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Salting lets several tasks write one partition. AQE coalesces small buckets and splits large ones.
_SALT_EXPR = "pmod(hash(*), 16) AS _share"

_SLICE_MINUTES = 5
_RESTORED = "_RESTORED"


class PartitionPlan(NamedTuple):
    """The partition columns and target partition directories for a write.

    ``occupied`` lists the target partitions that already exist. ``small`` indicates that the
    partitions will hold few enough rows for a single task to write them all.
    """

    layout: dict[str, Column]
    folders: list[str]
    occupied: list[str]
    small: bool = False

    def under(self, root: str) -> list[str]:
        return [f"{root}/{folder}" for folder in self.folders]


def replace(
    rows: DataFrame, folder: str, table: Table, layout: dict[str, Column] | None = None
) -> None:
    """Overwrite the partitions that ``rows`` belong to. Empty input writes no files."""
    layout = layout or table.layout()
    if not layout:
        raise ValueError(f"{table.name} has no partitions to replace")
    _write(rows, table.path(folder), table, layout)


def append(rows: DataFrame, folder: str, table: Table, load: str) -> None:
    """Append ``rows`` under a ``load`` partition.

    Rerunning a load overwrites it. Empty input writes no files.
    """
    _write(rows, table.path(folder), table, {**table.layout(), "load": lit(load)})


def upsert(
    updates_df: DataFrame,
    folder: str,
    table: Table,
    merge_fn: Callable[[DataFrame], DataFrame],
    write_derived: Callable[[PartitionPlan], None] | None = None,
) -> PartitionPlan:
    """Upsert ``updates_df``, which must be unique by key, into the affected partitions.

    ``merge_fn`` reduces any mix of existing and new rows to one row per key. It must be
    idempotent: duplicate input rows must not change the result.

    Overwriting a partition is not atomic, so existing rows are first backed up to ``_undo/``.
    The backup is deleted on success. After a crash it remains, and the next upsert merges it back
    in, restoring any rows lost during the overwrite.

    ``write_derived`` writes a derived table with the same partitioning. It runs while the backup
    still exists, so a retry passes it every part of a partition that the failed upsert had split.
    """
    spark = updates_df.sparkSession
    path = table.path(folder)
    undo_dir = f"{table.path(folder)}/_undo"
    updates_df = updates_df.select(*table.columns)
    pending_backups = [
        d
        for d in list_committed_dirs(spark, undo_dir)
        if not exists(spark, f"{d}/{_RESTORED}")
    ]
    if pending_backups:
        updates_df = merge_fn(
            updates_df.unionByName(read_existing(spark, table.columns, pending_backups))
        )

    with cached(updates_df.select(*table.columns)) as rows:
        plan = _plan_partitions(rows, table, path)
        existing_paths = [f"{path}/{partition}" for partition in plan.occupied]
        with ScratchDir(spark, undo_dir) if existing_paths else nullcontext() as backup:
            if existing_paths:
                read_existing(spark, table.columns, existing_paths).write.parquet(
                    backup.path
                )
                backup.seal()
                rows = merge_fn(
                    read_existing(spark, table.columns, [backup.path]).unionByName(rows)
                )
            if plan.small:
                rows, table = rows.coalesce(1), dataclasses.replace(table, gather=False)
            if plan.folders:
                replace(rows, folder, table, plan.layout)
                if write_derived:
                    write_derived(plan)
    for backup_dir in pending_backups:
        write_json_record(spark, f"{backup_dir}/{_RESTORED}", {})
    return plan


def _plan_partitions(rows: DataFrame, table: Table, path: str) -> PartitionPlan:
    """Plan the target partitions for ``rows``, collecting only their names and row counts.

    An upsert rewrites entire partitions, but each extra partition adds a file. A day therefore
    stays in one partition until it exceeds ``Table.slice_above``. It is then split into hours, and
    an hour over the same limit is split into minute-level slices. A daily or hourly partition is
    named after one of its slices, so that one of the new partitions overwrites it on a split.
    """
    spark, layout = rows.sparkSession, table.layout()
    if table.slice_above is None:
        partitions = [
            row[0] for row in rows.select(_partition_path(layout)).distinct().collect()
        ]
        return PartitionPlan(
            layout, partitions, [p for p in partitions if exists(spark, f"{path}/{p}")]
        )

    row_counts = _count_rows_by_slice(rows, table)
    existing_partitions = _list_existing_partitions(
        spark, path, set(map(dirname, row_counts))
    )
    unsplit_paths = set()
    for period_key in (dirname, _hour_prefix):
        by_period = _group_by(existing_partitions, period_key)
        unsplit_paths |= {
            f"{path}/{by_period[period][0]}"
            for period in map(period_key, row_counts)
            if len(by_period[period]) == 1
        }
    if unsplit_paths:
        row_counts += _count_rows_by_slice(
            read_existing(spark, table.columns, unsplit_paths), table
        )

    def find_unsplit_partitions(
        slices: Iterable[str], period_key: Callable[[str], str]
    ) -> dict[str, str]:
        by_period = _group_by(existing_partitions, period_key)
        return {
            period: min(by_period[period] or period_slices)
            for period, period_slices in _group_by(slices, period_key).items()
            if len(by_period[period]) <= 1
            and sum(row_counts[name] for name in period_slices) <= table.slice_above
        }

    days = find_unsplit_partitions(row_counts, dirname)
    split_day_slices = [name for name in row_counts if dirname(name) not in days]
    hours = find_unsplit_partitions(split_day_slices, _hour_prefix)
    slices = [name for name in split_day_slices if _hour_prefix(name) not in hours]
    partitions = sorted([*days.values(), *hours.values(), *slices])
    return PartitionPlan(
        {**layout, "slice": _target_slice(table, days, hours)},
        partitions,
        occupied=[name for name in partitions if name in existing_partitions],
        small=not slices and row_counts.total() <= table.slice_above,
    )


def _count_rows_by_slice(rows: DataFrame, table: Table) -> Counter[str]:
    """Count rows per slice, keyed by relative partition path: ``<day>/slice=<HHmm>``."""
    counts = (
        rows.groupBy(_partition_path(table.layout()), _slice_name(table))
        .count()
        .collect()
    )
    return Counter({day + "/slice=" + hhmm: count for day, hhmm, count in counts})


def _list_existing_partitions(
    spark: SparkSession, path: str, days: Iterable[str]
) -> set[str]:
    entries = ((day, name) for day in days for name in list_dir(spark, f"{path}/{day}"))
    return {f"{day}/{name}" for day, name in entries if name.startswith("slice=")}


def _hour_prefix(folder: str) -> str:
    return folder[:-2]


def _group_by(
    names: Iterable[str], key: Callable[[str], str]
) -> defaultdict[str, list[str]]:
    groups = defaultdict(list)
    for name in names:
        groups[key(name)].append(name)
    return groups


def _target_slice(table: Table, days: dict[str, str], hours: dict[str, str]) -> Column:
    """Return each row's ``slice`` value, given the partitions of unsplit days and hours."""
    row_slice = _slice_name(table)
    day_path = _partition_path(table.layout())
    hour_prefix = _partition_path({**table.layout(), "slice": row_slice.substr(1, 2)})
    day_cases = (
        when(day_path.isin(names), hhmm)
        for hhmm, names in _group_by(days, lambda name: days[name][-4:]).items()
    )
    hour_cases = (
        when(hour_prefix.isin(names), concat(row_slice.substr(1, 2), lit(minute)))
        for minute, names in _group_by(hours, lambda name: hours[name][-2:]).items()
    )
    return coalesce(*day_cases, *hour_cases, row_slice)


def _slice_name(table: Table) -> Column:
    return format_utc_hhmm(floor_time(table.daily.time, f"{_SLICE_MINUTES} minutes"))


def _partition_path(layout: dict[str, Column]) -> Column:
    return concat_ws(
        "/", *(concat(lit(f"{name}="), value) for name, value in layout.items())
    )


def _write(rows: DataFrame, path: str, table: Table, layout: dict[str, Column]) -> None:
    spark = rows.sparkSession
    if is_unpartitioned(spark, path):
        raise ValueError(
            f"{path} is not partitioned as jobs write it; choose another output_dir"
        )
    with configured(spark, _WRITE_CONF):
        rows = rows.withColumns(layout).selectExpr(*{**table.columns, **layout})
        if table.gather and "slice" in layout:
            # Sliced partitions are already split by size, so salting would only add small files.
            rows = rows.hint("rebalance", *layout)
        elif table.gather:
            rows = (
                rows.selectExpr("*", _SALT_EXPR)
                .hint("rebalance", *layout, "_share")
                .drop("_share")
            )
        if table.sort_by:
            rows = rows.sortWithinPartitions(*layout, *table.sort_by)
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*layout).parquet(path)
