"""Correct device clock skew using the arrival times of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from gaugeline.functions.time import elapsed_micros, micros, add_micros
from gaugeline.operators.decode import filter_with_device_id
from gaugeline.operators.joins import lookup
from gaugeline.operators.quantiles import exact_percentiles


def with_corrected_time(
    readings: DataFrame, min_lags: int, tolerance: str, max_age: str
) -> DataFrame:
    """Add each device's ``offset_us`` and each reading's ``corrected_time``.

    Arrival lag is clock error plus transit time, so a device's lowest lags approximate its clock
    error. The offset is the 10th percentile lag, applied only if there are at least ``min_lags``
    samples and its magnitude exceeds ``tolerance``. The corrected time falls back to the arrival
    time if it would be after arrival or more than ``max_age`` before it, or if the reading had no
    timestamp of its own.
    """
    df = filter_with_device_id(readings)
    lag = elapsed_micros("event_time", "kafka_timestamp")
    lags = df.select("device_id", lag.alias("lag")).filter(col("lag") != 0)
    p10_lags = exact_percentiles(lags, ["device_id"], "lag", [10])
    skewed_clocks = p10_lags.filter(
        (col("value_count") >= min_lags) & (F.abs("p10_low") > micros(tolerance))
    )
    offsets = skewed_clocks.select("device_id", col("p10_low").alias("offset_us"))

    offset = zeroifnull("offset_us")
    is_plausible = (lag != 0) & (lag - offset).between(0, micros(max_age))
    corrected_time = when(is_plausible, add_micros("event_time", offset)).otherwise(
        col("kafka_timestamp")
    )
    with_offsets = lookup(df, offsets, ["device_id"])
    return with_offsets.withColumns(
        {"offset_us": offset, "corrected_time": corrected_time}
    )
