"""Validity checks, physical ranges and anomaly thresholds for sensor measures."""

from __future__ import annotations

import math
from dataclasses import asdict

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    ceil,
    coalesce,
    col,
    greatest,
    least,
    lit,
    rint,
    sequence,
    when,
)

from gaugeline.functions.json import may_exceed
from gaugeline.settings import Limits

# Inclusive range of values that a sensor can physically report.
PHYSICAL_RANGES = {
    "temperature": (0.0, math.inf),
    "humidity": (0.0, 100.0),
    "pressure": (0.0, math.inf),
    "vibration": (0.0, math.inf),
}

# Anomaly type and severity labels: CRITICAL if both limits are breached, HIGH if only one is.
ANOMALY_TYPE = "ANOMALY_DETECTED"
CRITICAL = "CRITICAL"
HIGH = "HIGH"


def is_finite(measure: Column | str) -> Column:
    """Check whether a measure is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(measure) < math.inf


def finite_or_null(measure: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(measure), col(measure))


def exceeds(measure: str, limit: float) -> Column:
    """Check whether a measure is strictly above its limit. True for NaN, false for null.

    This must not be pushed down to a Parquet scan as a plain comparison: other writers omit NaN
    from their row-group statistics, so a row group whose only breach is NaN would be skipped.
    """
    return coalesce(col(measure) > limit, lit(False))


def breaches_any(limits: Limits) -> Column:
    return exceeds("temperature", limits.temperature) | exceeds(
        "vibration", limits.vibration
    )


def breaches_both(limits: Limits) -> Column:
    return exceeds("temperature", limits.temperature) & exceeds(
        "vibration", limits.vibration
    )


def may_breach(json_column: str, limits: Limits) -> Column:
    """Prefilter unparsed JSON for breaches, with no false negatives and few false positives."""
    return may_exceed(col(json_column).cast("string"), asdict(limits))


def severity(is_critical: Column) -> Column:
    return when(is_critical, CRITICAL).otherwise(HIGH)


def count_exceeded_limits(measure: str, limits: range) -> Column:
    """Count how many of the ascending integer ``limits`` a measure exceeds."""
    clamped = least(
        greatest(col(measure), lit(limits[0])), lit(limits[-1] + limits.step)
    )
    return ceil((ceil(clamped) - limits[0]) / limits.step).cast("int")


def limit_array(limits: range) -> Column:
    return sequence(lit(limits[0]), lit(limits[-1]), lit(limits.step))


def round_two_decimals(value: Column) -> Column:
    """Round the shortest decimal form half to even. Most values skip the slow decimal path."""
    return when(rint(value * 100) / 100 == value, value).otherwise(bround(value, 2))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Compute the weighted mean of non-null values with positive weight; null if there are none."""
    valid_weight = when(
        col(value_col).isNotNull() & (col(weight_col) > 0), col(weight_col)
    )
    return F.sum(col(value_col) * valid_weight) / F.sum(valid_weight)
