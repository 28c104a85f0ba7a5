"""Order-dependent computations that avoid sorting all rows of a key in one task.

Each splits the ordered rows into blocks, processes the blocks independently, and resolves block
boundaries using a summary of one or two rows per block, regardless of block size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    first,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    unix_micros,
    when,
)

from gaugeline.functions.time import elapsed_micros, floor_time, micros, add_micros
from gaugeline.storage import materialise

RUN_BLOCK = "10 minutes"

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


class Aggregator(NamedTuple):
    """An aggregate function and a combiner for partial results. Null represents empty input."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = Aggregator(F.max, greatest)


def pair_consecutive_rows(
    df: DataFrame, key: str, order_col: str, block_id: Column
) -> DataFrame:
    """Return each pair of consecutive rows per key as ``before`` and ``after`` structs.

    ``order_col`` must be unique within a key, and ``block_id`` must not decrease as it increases.
    """
    value_cols = [name for name in df.columns if name != key]
    with_block_id = df.withColumn("_block", block_id)
    row_struct = struct(*value_cols)
    within_block_pairs = with_block_id.select(
        key,
        lag(row_struct)
        .over(Window.partitionBy(key, "_block").orderBy(order_col))
        .alias("before"),
        row_struct.alias("after"),
    )
    boundary_rows = with_block_id.groupBy(key, "_block").agg(
        struct(*(min_by(name, order_col).alias(name) for name in value_cols)).alias(
            "head"
        ),
        struct(*(max_by(name, order_col).alias(name) for name in value_cols)).alias(
            "tail"
        ),
    )
    cross_block_pairs = boundary_rows.select(
        key,
        lag("tail").over(Window.partitionBy(key).orderBy("_block")).alias("before"),
        col("head").alias("after"),
    )
    return within_block_pairs.unionByName(cross_block_pairs).filter(
        col("before").isNotNull()
    )


def aggregate_preceding(
    df: DataFrame,
    time_col: str,
    aggregators: Mapping[str, Aggregator],
    block_duration: str,
) -> DataFrame:
    """Add ``earlier_<column>``, each column's cumulative aggregate over strictly earlier rows.

    ``df`` must have one row per timestamp. Only the block totals are sorted in a single task.
    """
    with_block_id = df.withColumn("_block", floor_time(time_col, block_duration))
    cross_block_window = Window.orderBy("_block").rowsBetween(_UNBOUNDED_PRECEDING, -1)
    block_window = (
        Window.partitionBy("_block")
        .orderBy(time_col)
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    block_totals = with_block_id.groupBy("_block").agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggregators.items())
    )
    preceding_totals = block_totals.select(
        "_block",
        *(
            agg.aggregate(name).over(cross_block_window).alias(f"earlier_{name}")
            for name, agg in aggregators.items()
        ),
    )
    cumulative_aggs = {
        f"earlier_{name}": agg.combine(
            col(f"earlier_{name}"), agg.aggregate(name).over(block_window)
        )
        for name, agg in aggregators.items()
    }
    return (
        with_block_id.join(preceding_totals, "_block")
        .withColumns(cumulative_aggs)
        .drop("_block")
    )


def aggregate_trailing(
    df: DataFrame,
    key: str,
    time_col: str,
    duration: str,
    aggregators: Mapping[str, Aggregator],
    up_to_now: bool,
) -> DataFrame:
    """Replace each column in ``aggregators`` with its rolling aggregate over ``duration``.

    ``df`` must have one row per key and timestamp. The window is ``(t - duration, t]`` if
    ``up_to_now``, else ``[t - duration, t)``.

    Spark's sliding range frame recomputes the whole frame for every row, which is quadratic in a
    device's event rate. Instead, time is bucketed into periods of length ``duration``, so each
    window is a prefix of the current period plus a suffix of the previous one. Both use expanding
    frames, which run in linear time.
    """
    duration_us = micros(duration)
    is_carried = col("_carried")
    exploded = df.withColumn("_carried", explode(array(lit(False), lit(True))))
    exploded = exploded.withColumns(
        {
            "_period": floor_time(
                add_micros(time_col, when(is_carried, duration_us).otherwise(0)),
                duration,
            ),
            "_phase": pmod(unix_micros(time_col), lit(duration_us)),
        }
    )
    period_window = Window.partitionBy(key, "_period")
    prefix_window = period_window.orderBy("_phase").rangeBetween(
        _UNBOUNDED_PRECEDING, 0 if up_to_now else -1
    )
    suffix_window = period_window.orderBy(desc("_phase")).rangeBetween(
        _UNBOUNDED_PRECEDING, -1 if up_to_now else 0
    )
    partial_aggs = {}
    for name, agg in aggregators.items():
        partial_aggs[f"_head_{name}"] = agg.aggregate(
            when(~is_carried, col(name))
        ).over(prefix_window)
        partial_aggs[f"_tail_{name}"] = agg.aggregate(when(is_carried, col(name))).over(
            suffix_window
        )
    rolling_aggs = {
        name: agg.combine(col(f"_head_{name}"), col(f"_tail_{name}"))
        for name, agg in aggregators.items()
    }
    return (
        exploded.withColumns(partial_aggs)
        .filter(~is_carried)
        .withColumns(rolling_aggs)
        .select(*df.columns)
    )


def find_value_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    block_duration: str = RUN_BLOCK,
    min_instants: int = 1,
) -> DataFrame:
    """Find maximal runs of equal values per key that span at least ``min_instants`` timestamps.

    Rows are deduplicated by key and timestamp, keeping the maximum value. Returns the key, the
    value, ``run_no`` (1-based), ``first_at``, ``last_at``, ``next_at`` (the start of the next run)
    and ``instant_count``.
    """
    # Only the first and last segments of a block can continue into another block.
    segment_no = col("_piece")
    is_boundary = (segment_no == 1) | col("next_at").isNull()
    meets_min_length = col("instant_count") >= min_instants
    segments = _find_runs_in_blocks(df, key, time_col, value_col, block_duration)
    segments = materialise(segments.filter(is_boundary | meets_min_length))

    key_window = Window.partitionBy(key).orderBy("first_at")
    continues_run = lag(value_col).over(key_window) == col(value_col)
    boundary_segments = segments.filter(is_boundary).withColumns(
        {
            "_new_runs": when(segment_no > 1, segment_no - 1)
            .when(continues_run, 0)
            .otherwise(1),
            "next_at": coalesce("next_at", lead("first_at").over(key_window)),
        }
    )
    boundary_segments = boundary_segments.withColumn(
        "run_no", F.sum("_new_runs").over(key_window)
    )
    merged_runs = boundary_segments.groupBy(key, value_col, "run_no").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        max_by("next_at", "first_at").alias("next_at"),
        F.sum("instant_count").alias("instant_count"),
    )

    first_runs = boundary_segments.groupBy(key, "_block").agg(
        F.min("run_no").alias("_first_run")
    )
    interior_runs = segments.filter(~is_boundary).join(
        first_runs, [key, "_block"], "left"
    )
    interior_runs = interior_runs.withColumn(
        "run_no", col("_first_run") + segment_no - 1
    )
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns)).filter(
        meets_min_length
    )


def _find_runs_in_blocks(
    df: DataFrame, key: str, time_col: str, value_col: str, block_duration: str
) -> DataFrame:
    deduplicated = df.groupBy(key, col(time_col).alias("last_at")).agg(
        F.max(value_col).alias(value_col)
    )
    block_window = Window.partitionBy(key, "_block").orderBy("last_at")
    flagged = deduplicated.withColumn(
        "_block", floor_time("last_at", block_duration)
    ).withColumns(
        {
            "_position": row_number().over(block_window).cast("bigint"),
            "_block_start": first("last_at").over(
                block_window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
            ),
            "_goes_on": lead(value_col).over(block_window).eqNullSafe(col(value_col)),
            "next_at": lead("last_at").over(block_window),
        }
    )
    return flagged.filter(~col("_goes_on")).select(
        key,
        value_col,
        "_block",
        row_number().over(block_window).alias("_piece"),
        coalesce(lag("next_at").over(block_window), "_block_start").alias("first_at"),
        "last_at",
        "next_at",
        (col("_position") - lag("_position", default=0).over(block_window)).alias(
            "instant_count"
        ),
    )


def assign_session_ids(intervals: DataFrame, key: str, max_gap_us: int) -> DataFrame:
    """Add a ``session`` ID shared by intervals that are at most ``max_gap_us`` apart.

    Intervals run from ``first_at`` to ``last_at``. Each key's intervals are sorted in one task, so
    pass pre-aggregated time slots rather than raw events.
    """
    key_window = Window.partitionBy(key).orderBy("first_at", "last_at")
    previous_max_end = F.max("last_at").over(
        key_window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    is_new_session = coalesce(
        elapsed_micros(previous_max_end, "first_at") > max_gap_us, lit(True)
    )
    flagged = intervals.withColumn("_opens", is_new_session)
    return flagged.withColumn("session", count_if("_opens").over(key_window)).drop(
        "_opens"
    )
