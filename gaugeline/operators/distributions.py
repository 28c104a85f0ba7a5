"""Compare the distribution of each measure between two periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    spark_partition_id,
    try_divide,
    zeroifnull,
)

from gaugeline.functions.measures import is_finite
from gaugeline.operators.joins import lookup
from gaugeline.schemas import MEASURES
from gaugeline.storage import materialise

_SERIES_KEYS = ["device_type", "measure"]
_PERIODS = ("earlier", "recent")


def compute_distribution_shift(readings: DataFrame, is_recent: Column) -> DataFrame:
    """Compute each period's count and mean, and their ``distance``, per device type and measure.

    ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum difference between the two
    empirical CDFs. Distinct values are range-partitioned, and each partition's cumulative counts
    are offset by the totals of preceding partitions. This avoids sorting a series in one task.
    """
    unpivoted = readings.withColumn("is_recent", is_recent).unpivot(
        ["device_type", "is_recent"], [*MEASURES], "measure", "value"
    )
    value_counts = (
        unpivoted.filter(is_finite("value"))
        .groupBy(*_SERIES_KEYS, "value")
        .agg(
            count_if(~col("is_recent")).alias("earlier"),
            count_if("is_recent").alias("recent"),
        )
    )
    partitioned = value_counts.repartitionByRange(*_SERIES_KEYS, "value")
    partitioned = materialise(partitioned.withColumn("range", spark_partition_id()))

    series_window = Window.partitionBy(*_SERIES_KEYS)
    preceding_window = series_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned.groupBy(*_SERIES_KEYS, "range").agg(
        *(
            zeroifnull(F.sum(F.sum(period)).over(preceding_window)).alias(
                f"{period}_below"
            )
            for period in _PERIODS
        ),
        *(
            F.sum(F.sum(period)).over(series_window).alias(f"{period}_count")
            for period in _PERIODS
        ),
    )
    range_window = Window.partitionBy(*_SERIES_KEYS, "range").orderBy("value")
    earlier_cdf, recent_cdf = (
        try_divide(
            col(f"{period}_below") + F.sum(period).over(range_window), f"{period}_count"
        )
        for period in _PERIODS
    )
    cdf_diffs = lookup(partitioned, offsets, [*_SERIES_KEYS, "range"]).withColumn(
        "gap", F.abs(earlier_cdf - recent_cdf)
    )
    means = (
        F.sum(col("value") * try_divide(period, f"{period}_count"))
        for period in _PERIODS
    )
    return cdf_diffs.groupBy(*_SERIES_KEYS, "earlier_count", "recent_count").agg(
        *(mean.alias(f"{period}_mean") for period, mean in zip(_PERIODS, means)),
        F.max("gap").alias("distance"),
    )
