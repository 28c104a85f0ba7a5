"""A fault detector that also catches weak faults below the fixed thresholds.

The model is a logistic regression on the four measures, with piecewise-linear features for
temperature and vibration. It consists only of its coefficients, so scoring is a single column
expression that runs in the same whole-stage codegen as the preceding scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    map_from_arrays,
    nanvl,
    rint,
)

from gaugeline.schemas import MEASURES
from gaugeline.sources.parquet import read_existing
from gaugeline.storage import ScratchDir, cached, list_committed_dirs


class FaultModel(NamedTuple):
    """Model coefficients. The log odds of a fault are the intercept plus the weighted features."""

    intercept: float
    weights: Mapping[str, float]


class _Scale(NamedTuple):
    """A measure's clipping bounds, imputation value and bin width for training."""

    least: float
    most: float
    typical: float
    step: float


_SCALES = {
    "temperature": _Scale(0.0, 130.0, 45.0, 2.0),
    "humidity": _Scale(0.0, 100.0, 50.0, 25.0),
    "pressure": _Scale(90.0, 110.0, 100.0, 5.0),
    "vibration": _Scale(0.0, 160.0, 35.0, 2.0),
}
_KNOTS = {"temperature": (60, 75, 90), "vibration": (65, 80, 95)}

_MODEL_NAME = "fault_detector"
_MODEL_SCHEMA = {"intercept": "double", "weights": "map<string, double>"}


def train(readings: DataFrame) -> FaultModel:
    """Fit the detector to the labelled readings.

    Readings are scanned once and binned on a fine grid. The optimiser iterates over the bins,
    weighted by row count, so its input size is bounded regardless of data volume.
    """
    bin_columns = [
        (rint(_impute_and_clip(measure) / scale.step) * scale.step).alias(measure)
        for measure, scale in _SCALES.items()
    ]
    labelled = readings.select(
        *MEASURES, col("simulated_anomaly").cast("double").alias("label")
    )
    labelled = labelled.filter(col("label").isNotNull()).union(
        _build_prior_examples(readings.sparkSession)
    )
    bin_counts = labelled.groupBy(*bin_columns, "label").count()
    # Two sorted partitions give the same sum in either merge order, so training is bit-reproducible.
    bin_counts = bin_counts.repartition(2, *MEASURES).sortWithinPartitions(
        *MEASURES, "label"
    )

    features = _build_features()
    examples = bin_counts.withColumn(
        "features", array_to_vector(array(*features.values()))
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=40, tol=1e-4
    )
    with cached(examples):
        fitted = regression.fit(examples)
    return FaultModel(
        fitted.intercept, dict(zip(features, map(float, fitted.coefficients)))
    )


def score(readings: DataFrame, model: FaultModel) -> DataFrame:
    """Add ``score`` (the fault probability) and ``predicted`` (true if ``score >= 0.5``)."""
    features = _build_features()
    log_odds = model.intercept + sum(
        features[name] * model.weights[name] for name in features
    )
    scored = readings.withColumn("score", 1 / (1 + exp(-log_odds)))
    return scored.withColumn("predicted", col("score") >= 0.5)


def store(
    spark: SparkSession, model: FaultModel, output_dir: str, name: str = _MODEL_NAME
) -> None:
    """Save the model to a new timestamped directory, keeping earlier versions."""
    trained_at = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-"
    version_dir = ScratchDir(spark, f"{output_dir}/models/{name}", trained_at)
    weights = map_from_arrays(
        lit(list(model.weights)), lit(list(model.weights.values()))
    )
    model_df = (
        spark.range(1, numPartitions=1)
        .select(lit(model.intercept), weights)
        .toDF(*_MODEL_SCHEMA)
    )
    model_df.write.parquet(version_dir.path)
    version_dir.seal()


def load_latest(
    spark: SparkSession, output_dir: str, name: str = _MODEL_NAME
) -> FaultModel | None:
    """Load the latest committed model version, or return ``None`` if there is none."""
    versions = list_committed_dirs(spark, f"{output_dir}/models/{name}")
    return (
        FaultModel(*read_existing(spark, _MODEL_SCHEMA, versions[-1:]).first())
        if versions
        else None
    )


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build a typical healthy reading and a faulty one at the upper bounds, so both labels occur."""
    healthy = [_SCALES[measure].typical for measure in MEASURES] + [0.0]
    faulty = [_SCALES[measure].most for measure in MEASURES] + [1.0]
    return spark.tvf.stack(lit(2), *map(lit, healthy + faulty))


def _impute_and_clip(measure: str) -> Column:
    scale = _SCALES[measure]
    imputed = coalesce(nanvl(measure, lit(None)), lit(scale.typical))
    return _clip(imputed, scale.least, scale.most)


def _build_features() -> dict[str, Column]:
    """Build piecewise-linear features by clipping each measure to each interval between knots."""
    features = {}
    for measure, scale in _SCALES.items():
        value = _impute_and_clip(measure)
        for low, high in pairwise([scale.least, *_KNOTS.get(measure, ()), scale.most]):
            features[f"{measure}_{low:g}_to_{high:g}"] = _clip(value, low, high)
    return features


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(greatest(value, lit(low)), lit(high))
