"""Exact quantiles per group, without sorting or collecting an oversized group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    percentile_approx,
    raise_error,
    sort_array,
    transform,
    when,
)

from gaugeline.operators.groups import MAX_GROUP_ROWS, dispatch_by_group_size
from gaugeline.operators.joins import lookup
from gaugeline.storage import materialise

_SKETCH_ACCURACY = 2_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    extra_aggs: Sequence[Column] = (),
    limit: int = MAX_GROUP_ROWS,
    accuracy: int = _SKETCH_ACCURACY,
) -> DataFrame:
    """Compute ``value_count`` and the exact low and high value of each percentile per group.

    For percentile p of n non-null values, ``p<p>_low`` is the value at 1-based ascending rank
    ``ceil(n * p / 100)``, and ``p<p>_high`` is the value at rank ``floor(n * p / 100) + 1``. For
    p = 50, their mean is the median. ``extra_aggs`` lists additional aggregates of ``value_col``.
    """

    def aggregate_small_groups(groups: DataFrame) -> DataFrame:
        return _percentiles_from_list(
            _collect_group_values(groups, keys, value_col, extra_aggs), percentiles
        ).drop("_values")

    def aggregate_large_groups(groups: DataFrame) -> DataFrame:
        return _percentiles_from_brackets(
            groups, keys, value_col, percentiles, extra_aggs, accuracy
        )

    return dispatch_by_group_size(
        df.select(*keys, value_col),
        keys,
        aggregate_small_groups,
        aggregate_large_groups,
        limit,
    )


def median_and_spread(
    df: DataFrame, keys: Sequence[str], value_col: str, limit: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute ``value_count``, the exact ``median`` and the median absolute deviation per group."""
    p50 = col("p50_low") / 2 + col("p50_high") / 2
    output_cols = [*keys, "value_count", "median", p50.alias("spread")]

    def abs_deviation(value: Column) -> Column:
        return F.abs(value - col("median"))

    def aggregate_small_groups(groups: DataFrame) -> DataFrame:
        with_median = _percentiles_from_list(
            _collect_group_values(groups, keys, value_col), [50]
        ).withColumn("median", p50)
        deviations = with_median.withColumn(
            "_values", transform("_values", abs_deviation)
        )
        return _percentiles_from_list(deviations, [50]).select(*output_cols)

    def aggregate_large_groups(groups: DataFrame) -> DataFrame:
        groups = materialise(groups)
        medians = _percentiles_from_brackets(groups, keys, value_col, [50]).select(
            *keys, p50.alias("median")
        )
        with_median = lookup(groups, materialise(medians), keys)
        deviations = with_median.withColumn(value_col, abs_deviation(col(value_col)))
        median = F.max("median").alias("median")
        return _percentiles_from_brackets(
            deviations, keys, value_col, [50], [median]
        ).select(*output_cols)

    return dispatch_by_group_size(
        df.select(*keys, value_col),
        keys,
        aggregate_small_groups,
        aggregate_large_groups,
        limit,
    )


def _collect_group_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Collect each group's values into an array. Callers must check group sizes first."""
    values = collect_list(value_col).alias("_values")
    return df.groupBy(*keys).agg(
        count(value_col).alias("value_count"), *extra_aggs, values
    )


def _percentiles_from_list(
    collected: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    percentile_cols = {}
    for percentile in percentiles:
        rank = col("value_count") * percentile / 100
        percentile_cols[f"p{percentile}_low"] = col("_values")[ceil(rank) - 1]
        percentile_cols[f"p{percentile}_high"] = col("_values")[floor(rank)]
    return collected.withColumn("_values", sort_array("_values")).withColumns(
        percentile_cols
    )


def _percentiles_from_brackets(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    extra_aggs: Sequence[Column] = (),
    accuracy: int = _SKETCH_ACCURACY,
) -> DataFrame:
    """Compute exact percentiles for large groups in two passes.

    The first pass brackets each percentile using a quantile sketch with a rank error of at most
    n / accuracy. The second counts rows per distinct value inside the brackets and per bucket
    outside them, reducing any group to about 4 / accuracy of its size per percentile.
    """
    margin = 2 / accuracy
    quantile_bounds = [
        min(max(p / 100 + offset, 0.0), 1.0)
        for p in percentiles
        for offset in (-margin, margin)
    ]
    value = col(value_col).cast("double")
    sketch = percentile_approx(value, quantile_bounds, accuracy).alias("_at")
    brackets = materialise(
        df.groupBy(*keys).agg(
            count(value_col).alias("value_count"), *extra_aggs, sketch
        )
    )

    value_bounds = [
        (col("_at")[2 * i], col("_at")[2 * i + 1]) for i in range(len(percentiles))
    ]
    in_bracket = reduce(or_, (value.between(low, high) for low, high in value_bounds))
    bucket_id = reduce(add, ((value > high).cast("int") for _, high in value_bounds))
    histogram = (
        lookup(df, brackets.select(*keys, "_at"), keys)
        .groupBy(
            *keys,
            bucket_id.alias("_stretch"),
            when(in_bracket, col(value_col)).alias("_exact"),
        )
        .agg(
            F.min(value_col).alias(value_col),
            F.max(value_col).alias("_top"),
            count("*").alias("_rows"),
        )
    )

    group_window = Window.partitionBy(*keys)
    ranked = histogram.withColumns(
        {
            "_reached": F.sum("_rows").over(group_window.orderBy(value_col)),
            "_all": F.sum("_rows").over(group_window),
        }
    )
    scaled_rank = col("_reached") * 100
    percentile_cols = []
    for percentile in percentiles:
        scaled_target = col("_all") * percentile
        percentile_cols.append(
            _first_value(scaled_rank >= scaled_target, value_col).alias(
                f"p{percentile}_low"
            )
        )
        percentile_cols.append(
            _first_value(scaled_rank > scaled_target, value_col).alias(
                f"p{percentile}_high"
            )
        )
    return lookup(
        brackets.drop("_at"), ranked.groupBy(*keys).agg(*percentile_cols), keys
    )


def _first_value(condition: Column, value_col: str) -> Column:
    bucket_min, bucket_max = (
        F.min(when(condition, col(name))) for name in (value_col, "_top")
    )
    bracket_error = raise_error(
        "a quantile lies outside the bracket that its sketch gave"
    )
    return when(bucket_min.eqNullSafe(bucket_max), bucket_min).otherwise(bracket_error)
