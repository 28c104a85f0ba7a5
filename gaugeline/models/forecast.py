"""Forecast each device's mean temperature one minute ahead.

Per-minute means are noisy, so the previous minute alone is a poor forecast. The model uses it as a
baseline and learns adjustments towards the device's cumulative mean, its 15-minute rolling mean
and, while its history is short, the fleet level. A ridge penalty shrinks these adjustments towards
zero, so with little training data the forecast falls back to the previous minute.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lag, least, lit, sqrt, when

from gaugeline.functions.measures import is_finite
from gaugeline.functions.time import elapsed_micros, micros
from gaugeline.storage import materialise

# Ridge penalty strength, as a number of pseudo-observations in which a feature has no effect.
_PRIOR_EXAMPLES = 10
_RECENT_MINUTES = 15


def forecast(minute_stats: DataFrame, cutoff: Column) -> DataFrame:
    """Train on minutes up to ``cutoff`` and forecast each later minute that has a predecessor."""
    examples = materialise(_build_examples(minute_stats))
    is_training = col("minute_start") <= cutoff
    previous = col("previous_temperature")
    mean = col("usual")
    uncertainty = 1 / sqrt("evidence")
    features = [
        lit(1.0),
        mean - previous,
        col("lately") - previous,
        uncertainty,
        uncertainty * mean,
    ]
    delta = col("actual_temperature") - previous
    predicted = previous + _fit_ridge(examples.filter(is_training), features, delta)
    return examples.filter(~is_training).select(
        "device_id",
        "minute_start",
        previous,
        "actual_temperature",
        when(is_finite(predicted), predicted)
        .otherwise(previous)
        .alias("predicted_temperature"),
    )


def _fit_ridge(examples: DataFrame, features: list[Column], label: Column) -> Column:
    """Fit a ridge regression and return its prediction, clipping features to their training range.

    The normal equations are aggregated in one pass, and NumPy solves the small system on the driver.
    """
    products = [
        array(*(F.sum(feature * other) for other in [*features, label]))
        for feature in features
    ]
    ranges = [array(F.min(feature), F.max(feature)) for feature in features]
    count, sums, ranges = examples.agg(
        F.count("*"), array(*products), array(*ranges)
    ).first()
    sums = np.nan_to_num(np.array(sums, float), posinf=0, neginf=0)
    gram, moments = sums[:, :-1], sums[:, -1]
    penalty = np.diag(gram.diagonal()) * _PRIOR_EXAMPLES / max(count, 1)
    weights = np.linalg.lstsq(gram + penalty, moments)[0].tolist()
    return sum(
        weight * least(greatest(feature, lit(low)), lit(high))
        for weight, feature, (low, high) in zip(weights, features, ranges)
    )


def _build_examples(minute_stats: DataFrame) -> DataFrame:
    """Build lag and rolling features from earlier minutes. Expects one row per device and minute."""
    device_window = Window.partitionBy("device_id").orderBy("minute_start")
    expanding = device_window.rowsBetween(Window.unboundedPreceding, -1)
    rolling = device_window.rowsBetween(-_RECENT_MINUTES, -1)
    temperature = col("avg_temperature")
    count = col("reading_count")
    examples = minute_stats.select(
        "device_id",
        "minute_start",
        temperature.alias("actual_temperature"),
        lag(temperature).over(device_window).alias("previous_temperature"),
        lag("minute_start").over(device_window).alias("previous_start"),
        (
            F.sum(temperature * count).over(expanding) / F.sum(count).over(expanding)
        ).alias("usual"),
        (F.sum(temperature * count).over(rolling) / F.sum(count).over(rolling)).alias(
            "lately"
        ),
        F.sum(count).over(expanding).alias("evidence"),
    )
    return examples.filter(
        elapsed_micros("previous_start", "minute_start") == micros("1 minute")
    )
