"""Evaluate and tune detection limits against the fault labels.

Threshold sweeps avoid a cross join of readings and limit pairs. Each reading is mapped to a grid
cell, defined by how many temperature limits and vibration limits it exceeds, and only the counts
per cell are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    flatten,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from gaugeline.functions.measures import (
    breaches_any,
    limit_array,
    count_exceeded_limits,
)
from gaugeline.operators.decode import filter_with_device_id
from gaugeline.settings import DEFAULT_LIMITS, Limits


def evaluate_detector(
    readings: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the detector's confusion matrix, precision and recall per device type."""
    is_flagged = breaches_any(limits)
    is_fault = col("simulated_anomaly")
    counts = (
        filter_with_device_id(readings)
        .groupBy("device_type")
        .agg(
            count_if(is_flagged & is_fault).alias("true_positives"),
            count_if(is_flagged & ~is_fault).alias("false_positives"),
            count_if(~is_flagged & is_fault).alias("false_negatives"),
            count_if(~is_flagged & ~is_fault).alias("true_negatives"),
            count_if(is_fault.isNull()).alias("unlabelled"),
        )
    )
    true_positives = col("true_positives")
    return counts.withColumns(
        {
            "rule_precision": try_divide(
                true_positives, true_positives + col("false_positives")
            ),
            "rule_recall": try_divide(
                true_positives, true_positives + col("false_negatives")
            ),
        }
    )


def sweep_thresholds(
    readings: DataFrame, temp_limits: range, vibration_limits: range
) -> DataFrame:
    """Count alerts, alerted devices, false alarms and missed faults for every pair of limits."""
    binned = _with_grid_cells(
        filter_with_device_id(readings), temp_limits, vibration_limits
    )
    reading_counts = binned.groupBy("heat", "shake").agg(
        count("*").alias("readings"), *_label_counts()
    )
    # A device triggers an alert if and only if its maximum temperature or vibration does.
    device_maxima = binned.groupBy("device_id").agg(
        *(F.max(axis).alias(axis) for axis in ("heat", "shake"))
    )
    device_counts = device_maxima.groupBy("heat", "shake").agg(
        count("*").alias("devices")
    )
    empty_cell = readings.sparkSession.sql("SELECT 0 AS heat, 0 AS shake")
    cells = reading_counts.unionByName(device_counts, allowMissingColumns=True)
    cells = cells.unionByName(empty_cell, allowMissingColumns=True)

    grid = cells.select(
        "*", posexplode(limit_array(temp_limits)).alias("t", "temp_threshold")
    )
    grid = grid.select(
        "*", posexplode(limit_array(vibration_limits)).alias("v", "vibration_threshold")
    )
    exceeds_temp = col("heat") > col("t")
    exceeds_vibration = col("shake") > col("v")
    is_flagged = exceeds_temp | exceeds_vibration

    def sum_if(count_col: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(count_col))), lit(0))

    return grid.groupBy("temp_threshold", "vibration_threshold").agg(
        sum_if("readings", is_flagged).alias("anomaly_count"),
        sum_if("readings", exceeds_temp & exceeds_vibration).alias("critical_count"),
        sum_if("devices", is_flagged).alias("device_count"),
        sum_if("healthy", is_flagged).alias("false_alarms"),
        sum_if("faults", ~is_flagged).alias("missed_faults"),
    )


def find_best_limits(
    readings: DataFrame, temp_limits: range, vibration_limits: range
) -> DataFrame:
    """Find the limit pair that maximises F1 per device type, breaking ties by highest limits.

    The readings a pair does not flag form a rectangle at the origin of the type's grid, so a 2D
    prefix sum (one cumulative sum per axis) scores all pairs at once.
    """
    labelled = readings.dropna(subset=["device_id", "device_type", "simulated_anomaly"])
    cell_keys = ["device_type", "heat", "shake"]
    cells = (
        _with_grid_cells(labelled, temp_limits, vibration_limits)
        .groupBy(*cell_keys)
        .agg(*_label_counts())
    )

    grids = cells.groupBy("device_type").agg(
        collect_list(struct("heat", "shake", "faults", "healthy")).alias("cells"),
        _axis_breakpoints("heat", temp_limits).alias("heats"),
        _axis_breakpoints("shake", vibration_limits).alias("shakes"),
        F.sum("faults").alias("all_faults"),
        F.sum("healthy").alias("all_healthy"),
    )
    per_type_cols = ["device_type", "all_faults", "all_healthy"]
    grid = grids.filter(col("all_faults") > 0).select(
        *per_type_cols, inline(concat("cells", _zero_count_cells("heats", "shakes")))
    )
    grid = grid.groupBy(*per_type_cols, "heat", "shake").agg(
        F.sum("faults").alias("faults"), F.sum("healthy").alias("healthy")
    )
    for partition_col, order_col in (("heat", "shake"), ("shake", "heat")):
        axis_window = Window.partitionBy("device_type", partition_col).orderBy(
            order_col
        )
        grid = grid.withColumns(
            {name: F.sum(name).over(axis_window) for name in ("faults", "healthy")}
        )

    false_negatives = col("faults")
    true_positives = col("all_faults") - false_negatives
    false_positives = col("all_healthy") - col("healthy")
    pairs = grid.filter(
        (col("heat") < len(temp_limits)) & (col("shake") < len(vibration_limits))
    )
    result_exprs = {
        "f1": 2
        * true_positives
        / (2 * true_positives + false_positives + false_negatives),
        "temp_threshold": limit_array(temp_limits)[col("heat")],
        "vibration_threshold": limit_array(vibration_limits)[col("shake")],
        "true_positives": true_positives,
        "false_positives": false_positives,
        "false_negatives": false_negatives,
    }
    best_result = F.max(
        struct(*(expr.alias(name) for name, expr in result_exprs.items()))
    )
    best_limits = (
        pairs.groupBy("device_type")
        .agg(best_result.alias("best"))
        .select("device_type", "best.*")
    )
    return best_limits.select(
        *(name for name in best_limits.columns if name != "f1"), "f1"
    )


def _with_grid_cells(
    readings: DataFrame, temp_limits: range, vibration_limits: range
) -> DataFrame:
    return readings.withColumns(
        {
            "heat": count_exceeded_limits("temperature", temp_limits),
            "shake": count_exceeded_limits("vibration", vibration_limits),
        }
    )


def _label_counts() -> list[Column]:
    is_fault = col("simulated_anomaly")
    return [count_if(is_fault).alias("faults"), count_if(~is_fault).alias("healthy")]


def _axis_breakpoints(axis: str, limits: range) -> Column:
    """Aggregate the axis indices where counts change, their predecessors and the last limit index."""
    observed_indices = collect_set(axis)
    preceding_indices = transform(
        observed_indices, lambda index: greatest(index - 1, lit(0))
    )
    return array_distinct(
        concat(observed_indices, preceding_indices, array(lit(len(limits) - 1)))
    )


def _zero_count_cells(temp_indices_col: str, vibration_indices_col: str) -> Column:
    zero = lit(0).cast("bigint")

    def build_grid_row(temp_index: Column) -> Column:
        return transform(
            vibration_indices_col,
            lambda vibration_index: struct(
                temp_index.alias("heat"),
                vibration_index.alias("shake"),
                zero.alias("faults"),
                zero.alias("healthy"),
            ),
        )

    return flatten(transform(temp_indices_col, build_grid_row))
