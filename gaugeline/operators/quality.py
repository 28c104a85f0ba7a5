"""Validate, clean and deduplicate readings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from gaugeline.functions.measures import (
    PHYSICAL_RANGES,
    finite_or_null,
    is_finite,
    round_two_decimals,
)
from gaugeline.schemas import MEASURES, READING_IDENTITY, TIMES

# Maximum length, in characters, of each string column in the serving tables.
TEXT_LIMITS = {
    "device_id": 64,
    "device_type": 64,
    "location": 128,
    "anomaly_type": 64,
    "severity": 16,
    "window_duration": 16,
    "s3_bucket": 128,
    "s3_key": 512,
    "file_format": 16,
}


def with_violation(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Add ``reason``, the first serving table constraint a row violates, or null if it is valid.

    Required columns are checked first, then string lengths. For length violations,
    ``found_length`` holds the actual length.
    """

    def build_check(is_violated: Column, reason: str, length: Column) -> Column:
        violation = struct(
            lit(reason).alias("reason"), length.cast("bigint").alias("found_length")
        )
        return when(is_violated, violation)

    checks = [
        build_check(col(name).isNull(), f"{name}_null", lit(None))
        for name in required_cols
    ]
    checks += [
        build_check(F.length(name) > max_length, f"{name}_too_long", F.length(name))
        for name, max_length in TEXT_LIMITS.items()
        if name in df.columns
    ]
    first_violation = coalesce(*checks)
    return df.withColumns(
        {
            "reason": first_violation["reason"],
            "found_length": first_violation["found_length"],
        }
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNotNull())


def count_range_violations(
    readings: DataFrame, ranges: Mapping[str, tuple[float, float]] = PHYSICAL_RANGES
) -> DataFrame:
    """Count null, non-finite, out-of-range and valid values per device type and measure."""
    aggs_by_measure = {}
    for measure, (lower, upper) in ranges.items():
        value = finite_or_null(measure)
        aggs_by_measure[measure] = [
            count("*").alias("row_count"),
            count_if(col(measure).isNull()).alias("null_count"),
            count_if(~is_finite(measure)).alias("non_finite_count"),
            count_if(value < lower).alias("below_count"),
            count_if(value > upper).alias("above_count"),
            count_if(value.between(lower, upper)).alias("valid_count"),
        ]
    return _aggregate_by_type_and_measure(readings, aggs_by_measure)


def compute_measure_percentiles(
    readings: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate p50, p95 and p99 of finite values, within a relative rank error of 1 / accuracy."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    aggs_by_measure = {}
    for measure in MEASURES:
        value = finite_or_null(measure)
        estimates = percentile_approx(value, list(quantiles.values()), accuracy)
        aggs_by_measure[measure] = [
            count(value).alias("value_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        ]
    return _aggregate_by_type_and_measure(readings, aggs_by_measure).filter(
        col("value_count") > 0
    )


def _aggregate_by_type_and_measure(
    readings: DataFrame, aggs_by_measure: Mapping[str, list[Column]]
) -> DataFrame:
    """Aggregate all measures in one pass, then unpivot to one row per device type and measure."""
    structs = [
        struct(lit(name).alias("measure"), *aggs)
        for name, aggs in aggs_by_measure.items()
    ]
    wide = readings.groupBy("device_type").agg(array(*structs).alias("measures"))
    return wide.select("device_type", inline("measures"))


def normalise(
    readings: DataFrame, ranges: Mapping[str, tuple[float, float]] = PHYSICAL_RANGES
) -> DataFrame:
    """Clamp finite measures to their range, round to two decimals, and add ``was_clamped``."""
    normalised_cols = {}
    was_clamped = lit(False)
    for measure, (lower, upper) in ranges.items():
        value = finite_or_null(measure)
        exceeded_bound = when(value < lower, lower).when(value > upper, upper)
        normalised_cols[measure] = coalesce(
            exceeded_bound, round_two_decimals(value), measure
        )
        was_clamped |= exceeded_bound.isNotNull()
    return readings.withColumns({**normalised_cols, "was_clamped": was_clamped})


def deduplicate_reading_ids(readings: DataFrame) -> DataFrame:
    """Select and deduplicate the identity columns, keeping all rows with a null ``reading_id``."""
    identities = readings.select(*READING_IDENTITY)
    has_id = col("reading_id").isNotNull()
    return identities.filter(has_id).distinct().unionByName(identities.filter(~has_id))


def deduplicate_by_first_arrival(readings: DataFrame) -> DataFrame:
    """Deduplicate by ``reading_id``, keeping the earliest row.

    Ties are broken by the remaining columns in ascending order, so the result is deterministic.
    Rows with a null ``reading_id`` are all kept and bypass the shuffle.
    """
    tiebreak_cols = [
        name for name in readings.columns if name not in ("reading_id", *TIMES)
    ]
    has_id = col("reading_id").isNotNull()
    earliest = F.min(struct(*TIMES, *tiebreak_cols)).alias("first")
    deduplicated = (
        readings.filter(has_id)
        .groupBy("reading_id")
        .agg(earliest)
        .select("reading_id", "first.*")
    )
    return readings.filter(~has_id).unionByName(deduplicated)
