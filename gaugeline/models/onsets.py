"""Predict the onset of an anomaly burst while a device is still within its limits.

Operating levels vary widely between devices, so the features measure a reading's deviation from
the device's own history over three lookbacks: the last 30 seconds, the last ten active minutes and
all time. The model is a logistic regression with separate weights for positive and negative
deviations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from gaugeline.functions.measures import breaches_any, finite_or_null
from gaugeline.functions.time import floor_time
from gaugeline.models.faults import FaultModel
from gaugeline.operators.decode import filter_with_device_id
from gaugeline.operators.joins import lookup
from gaugeline.operators.ordering import SUM, aggregate_trailing
from gaugeline.schemas import MEASURES
from gaugeline.settings import Limits
from gaugeline.storage import materialise

MODEL_NAME = "fault_onsets"

_BURST_INSTANTS = 3
_RECENT_MINUTES = 10
# Cap deviations at this value to limit the influence of sensor glitches.
_FARTHEST = 30.0
_LOOKBACKS = ("moment", "lately", "ever")


def build_onset_examples(readings: DataFrame, limits: Limits, span: str) -> DataFrame:
    """Build one example per device and timestamp with no anomaly in the trailing ``span``.

    Each example includes the device's lookback aggregates. The ``onset`` label is true if at least
    three anomalous timestamps follow within ``span``.
    """
    instants = (
        filter_with_device_id(readings)
        .groupBy("device_id", "event_time")
        .agg(
            F.max(breaches_any(limits).cast("bigint")).alias("anomalous"),
            *(avg(finite_or_null(measure)).alias(measure) for measure in MEASURES),
        )
    )
    is_normal = col("anomalous") == 0
    sum_inputs = {"anomalies": col("anomalous"), "instants": lit(1)}
    for measure in MEASURES:
        sum_inputs[f"sum_{measure}"] = when(is_normal, col(measure))
        sum_inputs[f"count_{measure}"] = when(is_normal & isnotnull(measure), 1)
    instants = materialise(instants).withColumn(
        "minute", floor_time("event_time", "1 minute")
    )

    # Pre-aggregate so the per-device window scans one row per minute, whatever the reporting rate.
    minute_stats = instants.groupBy("device_id", "minute").agg(
        *(F.sum(column).alias(name) for name, column in sum_inputs.items())
    )
    device_window = Window.partitionBy("device_id").orderBy("minute")
    frame_starts = {"lately": -_RECENT_MINUTES, "ever": Window.unboundedPreceding}
    lookback_sums = [
        F.sum(name)
        .over(device_window.rowsBetween(frame_start, -1))
        .alias(f"{lookback}_{name}")
        for lookback, frame_start in frame_starts.items()
        for name in sum_inputs
    ]

    trailing_inputs = {f"moment_{name}": column for name, column in sum_inputs.items()}
    reversed_time = timestamp_micros(-unix_micros("event_time"))
    df = instants.withColumns(
        {**trailing_inputs, "coming": col("anomalous"), "backwards": reversed_time}
    )
    df = aggregate_trailing(
        df, "device_id", "backwards", span, {"coming": SUM}, up_to_now=False
    )
    df = aggregate_trailing(
        df, "device_id", "event_time", span, dict.fromkeys(trailing_inputs, SUM), False
    )
    anomaly_free = df.filter(is_normal & (zeroifnull("moment_anomalies") == 0))
    labelled = anomaly_free.withColumn(
        "onset", zeroifnull("coming") >= _BURST_INSTANTS
    ).drop("coming")
    join_keys = ["device_id", "minute"]
    return lookup(labelled, minute_stats.select(*join_keys, *lookback_sums), join_keys)


def train(onset_examples: DataFrame) -> FaultModel:
    """Fit the model to all the given rows from :func:`build_onset_examples`."""
    features = _build_features()
    examples = onset_examples.select(
        array(*features.values()), col("onset").cast("double")
    )
    # Add one synthetic example per class so that both labels are present.
    synthetic = onset_examples.sparkSession.range(2).select(
        lit([0.0] * len(features)), "id"
    )
    examples = examples.union(synthetic).toDF("terms", "label")
    regression = LogisticRegression(regParam=1e-4, maxIter=40, tol=1e-4)
    fitted = regression.fit(
        examples.withColumn("features", array_to_vector(col("terms")))
    )
    return FaultModel(
        fitted.intercept, dict(zip(features, map(float, fitted.coefficients)))
    )


def risk(model: FaultModel) -> Column:
    """Return the onset probability for each row from :func:`build_onset_examples`."""
    log_odds = model.intercept + sum(
        feature * model.weights[name] for name, feature in _build_features().items()
    )
    return 1 / (1 + exp(-log_odds))


def _build_features() -> dict[str, Column]:
    features = {}
    for lookback in _LOOKBACKS:
        instant_count, anomaly_count = (
            zeroifnull(f"{lookback}_{n}") for n in ("instants", "anomalies")
        )
        features[f"{lookback}_activity"] = log1p(instant_count)
        features[f"{lookback}_anomaly_rate"] = sqrt(anomaly_count / (instant_count + 1))
        for measure in MEASURES:
            mean = try_divide(
                f"{lookback}_sum_{measure}", f"{lookback}_count_{measure}"
            )
            for direction, sign in (("above", 1), ("below", -1)):
                deviation = greatest(sign * (col(measure) - mean), lit(0.0))
                features[f"{measure}_{direction}_{lookback}"] = least(
                    deviation, lit(_FARTHEST)
                )
    return features
