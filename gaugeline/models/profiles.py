"""Clusters of devices with similar normal operating levels."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from gaugeline.functions.measures import breaches_any, is_finite
from gaugeline.operators.decode import filter_with_device_id
from gaugeline.schemas import MEASURES
from gaugeline.settings import DEFAULT_LIMITS, Limits
from gaugeline.storage import cached, materialise

_LEVELS = [f"avg_{measure}" for measure in MEASURES]
_DEVICES_PER_TASK = 100_000


def compute_operating_levels(
    readings: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Each device's mean measures over its complete, physically possible, unalarming readings."""
    sound = reduce(
        and_, (is_finite(measure) & (col(measure) >= 0) for measure in MEASURES)
    )
    normal = filter_with_device_id(readings).filter(sound & ~breaches_any(limits))
    means = (avg(measure).alias(level) for measure, level in zip(MEASURES, _LEVELS))
    return normal.groupBy("device_id").agg(*means)


def cluster_devices(
    levels: DataFrame, clusters: int = 6, restarts: int = 8
) -> DataFrame:
    """Add ``cluster_id`` by k-means on the standardised levels, the best of several starts.

    One start can settle in a poor optimum. Seeds, partitions and row order are fixed by the data
    alone, so that the same input gives the same clusters on any cluster size.
    """
    levels = materialise(levels)
    scale = levels.agg(
        count("*").alias("devices"),
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in _LEVELS),
    ).first()
    if scale.devices < 2:
        return levels.withColumn("cluster_id", lit(0))

    coordinates = [_standardise(name, *scale[name]) for name in _LEVELS]
    points = levels.withColumn("features", array_to_vector(array(*coordinates)))
    tasks = 1 + scale.devices // _DEVICES_PER_TASK
    ordered = points.repartition(tasks, "device_id").sortWithinPartitions("device_id")
    with cached(ordered):

        def fit(seed: int) -> KMeansModel:
            # The block solver fails if there are fewer distinct points than clusters.
            means = KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-3, solver="row")
            return means.setPredictionCol("cluster_id").fit(ordered)

        with ThreadPoolExecutor(restarts) as pool:
            best = min(pool.map(fit, range(restarts)), key=_get_training_cost)
    return best.transform(points).drop("features")


def _standardise(level: str, mean: float, deviation: float) -> Column:
    """Nine decimals hide the last bits, which depend on the order of summation."""
    return F.round((col(level) - mean) / deviation, 9) if deviation else lit(0.0)


def _get_training_cost(model: KMeansModel) -> float:
    return float(f"{model.summary.trainingCost:.9g}")
