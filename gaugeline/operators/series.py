"""Per-device time series analysis.

Windows partitioned only by device run over at most one row per minute or longer time bucket.
Partition size is therefore bounded by the time range, so high-volume devices do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    regr_slope,
    sequence,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from gaugeline.functions.measures import (
    breaches_any,
    breaches_both,
    exceeds,
    finite_or_null,
    is_finite,
)
from gaugeline.functions.time import (
    elapsed_micros,
    floor_time,
    micros,
    add_micros,
    utc_date,
)
from gaugeline.operators.decode import filter_with_device_id
from gaugeline.operators.joins import lookup
from gaugeline.operators.ordering import (
    MAX,
    RUN_BLOCK,
    SUM,
    pair_consecutive_rows,
    aggregate_trailing,
    find_value_runs,
)
from gaugeline.operators.quantiles import median_and_spread
from gaugeline.settings import DEFAULT_LIMITS, Limits
from gaugeline.storage import materialise

_MONITORED_MEASURES = ("temperature", "vibration")
_MEAN_PARTS = {
    f"{part}_{measure}": SUM
    for measure in _MONITORED_MEASURES
    for part in ("sum", "count")
}

# Scales the median absolute deviation to the standard deviation of a normal distribution.
_NORMAL_QUARTILE = 0.6745


def compute_rolling_metrics(
    readings: DataFrame, lookback: str = "60 seconds"
) -> DataFrame:
    """Compute rolling statistics of finite values over ``lookback``, per device and timestamp."""
    max_aggs = {
        f"max_{measure}": F.max(finite_or_null(measure))
        for measure in _MONITORED_MEASURES
    }
    by_timestamp = _aggregate_by_instant(
        filter_with_device_id(readings), reading_count=count("*"), **max_aggs
    )
    rolling_aggs = {"reading_count": SUM, **_MEAN_PARTS, **dict.fromkeys(max_aggs, MAX)}
    rolling = aggregate_trailing(
        by_timestamp, "device_id", "event_time", lookback, rolling_aggs, up_to_now=True
    )
    return rolling.select(
        "device_id",
        "event_time",
        "reading_count",
        _mean("temperature").alias("avg_temperature"),
        "max_temperature",
        _mean("vibration").alias("avg_vibration"),
        "max_vibration",
    )


def summarise_pre_breach_readings(
    readings: DataFrame, limits: Limits = DEFAULT_LIMITS, lookback: str = "60 seconds"
) -> DataFrame:
    """Summarise a device's readings in the ``lookback`` before each breach of both limits."""
    bucketed = filter_with_device_id(readings).withColumn(
        "period", floor_time("event_time", lookback)
    )
    periods = explode(array("period", add_micros("period", -micros(lookback)))).alias(
        "period"
    )
    required_periods = (
        bucketed.filter(breaches_both(limits)).select("device_id", periods).distinct()
    )
    by_timestamp = _aggregate_by_instant(
        bucketed.join(required_periods, ["device_id", "period"], "left_semi"),
        prior_count=count("*"),
        prior_anomalies=count_if(breaches_any(limits)),
        critical=bool_or(breaches_both(limits)),
    )
    count_cols = ["prior_count", "prior_anomalies"]
    rolling_aggs = {**dict.fromkeys(count_cols, SUM), **_MEAN_PARTS}
    rolling = aggregate_trailing(
        by_timestamp, "device_id", "event_time", lookback, rolling_aggs, up_to_now=False
    )
    means = [
        _mean(measure).alias(f"prior_avg_{measure}") for measure in _MONITORED_MEASURES
    ]
    critical = rolling.filter("critical").select(
        "device_id", "event_time", *count_cols, *means
    )
    return critical.fillna(0, count_cols)


def _aggregate_by_instant(readings: DataFrame, **aggregates: Column) -> DataFrame:
    for measure in _MONITORED_MEASURES:
        aggregates[f"sum_{measure}"] = F.sum(finite_or_null(measure))
        aggregates[f"count_{measure}"] = count(finite_or_null(measure))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return readings.groupBy("device_id", "event_time").agg(*agg_exprs)


def _mean(measure: str) -> Column:
    return try_divide(f"sum_{measure}", f"count_{measure}")


def compute_daily_exposure(
    readings: DataFrame, limits: Limits, max_hold: str
) -> DataFrame:
    """Compute time observed, time above each limit and time-weighted means per device and UTC day.

    The maximum values at each timestamp are carried forward to the device's next timestamp,
    provided it is within ``max_hold``.
    """
    by_timestamp = (
        filter_with_device_id(readings)
        .groupBy("device_id", "event_time")
        .agg(*(F.max(measure).alias(measure) for measure in _MONITORED_MEASURES))
    )
    pairs = pair_consecutive_rows(
        by_timestamp, "device_id", "event_time", floor_time("event_time", RUN_BLOCK)
    )
    intervals = pairs.select(
        "device_id", "before.*", col("after.event_time").alias("until")
    )
    intervals = intervals.filter(
        elapsed_micros("event_time", "until") <= micros(max_hold)
    )

    dates = explode(sequence(utc_date("event_time"), utc_date(add_micros("until", -1))))
    midnight = timestamp_micros(
        unix_date("report_date").cast("bigint") * micros("1 day")
    )
    next_midnight = add_micros(midnight, micros("1 day"))
    duration_us = elapsed_micros(
        greatest("event_time", midnight), least("until", next_midnight)
    )

    def sum_duration_if(condition: Column) -> Column:
        return F.sum(when(condition, duration_us).otherwise(0))

    means = (
        try_divide(
            F.sum(finite_or_null(m) * duration_us), sum_duration_if(is_finite(m))
        )
        for m in _MONITORED_MEASURES
    )
    return (
        intervals.withColumn("report_date", dates)
        .groupBy("device_id", "report_date")
        .agg(
            F.sum(duration_us).alias("observed_us"),
            sum_duration_if(exceeds("temperature", limits.temperature)).alias("hot_us"),
            sum_duration_if(exceeds("vibration", limits.vibration)).alias("shaking_us"),
            sum_duration_if(breaches_any(limits)).alias("breach_us"),
            *(
                mean.alias(f"avg_{measure}")
                for measure, mean in zip(_MONITORED_MEASURES, means)
            ),
        )
    )


def find_reporting_gaps(readings: DataFrame, gap_threshold: str) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between a device's consecutive readings.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's first and last
    timestamps are needed.
    """
    bucket = floor_time("event_time", gap_threshold).alias("slot")
    bucket_bounds = (
        filter_with_device_id(readings)
        .groupBy("device_id", bucket)
        .agg(
            F.min("event_time").alias("silent_until"),
            F.max("event_time").alias("last_at"),
        )
    )
    previous_event_time = lag("last_at").over(
        Window.partitionBy("device_id").orderBy("slot")
    )
    gaps = bucket_bounds.select(
        "device_id", previous_event_time.alias("silent_from"), "silent_until"
    )
    gaps = gaps.withColumn("silence_us", elapsed_micros("silent_from", "silent_until"))
    return gaps.filter(col("silence_us") > micros(gap_threshold))


def average_temperature_by_minute(readings: DataFrame) -> DataFrame:
    """Average the finite temperatures per device and UTC minute."""
    minute = floor_time("event_time", "1 minute").alias("minute_start")
    return (
        _filter_finite_temperatures(readings)
        .groupBy("device_id", minute)
        .agg(
            count("*").alias("reading_count"),
            avg("temperature").alias("avg_temperature"),
        )
    )


def fill_short_gaps(minute_averages: DataFrame, max_missing: int) -> DataFrame:
    """Fill gaps of up to ``max_missing`` minutes by linear interpolation."""
    minute_us = micros("1 minute")
    device_window = Window.partitionBy("device_id").orderBy("minute_start")
    temperature = col("avg_temperature")
    steps = col("steps")
    step = col("step")
    next_start = lead("minute_start").over(device_window)
    with_deltas = minute_averages.withColumns(
        {
            "steps": (elapsed_micros("minute_start", next_start) / minute_us).cast(
                "bigint"
            ),
            "rise": lead(temperature).over(device_window) - temperature,
        }
    )
    fill_count = when(steps - 1 <= max_missing, steps - 1).otherwise(0)
    is_interpolated = step > 0
    interpolated_value = temperature + col("rise") * step / steps
    return with_deltas.withColumn("step", explode(sequence(lit(0), fill_count))).select(
        "device_id",
        add_micros("minute_start", step * minute_us).alias("minute_start"),
        when(is_interpolated, 0).otherwise(col("reading_count")).alias("reading_count"),
        when(is_interpolated, interpolated_value)
        .otherwise(temperature)
        .alias("avg_temperature"),
        is_interpolated.alias("interpolated"),
    )


def find_stuck_runs(readings: DataFrame, min_instants: int) -> DataFrame:
    """Find runs where a device's temperature is constant for at least ``min_instants`` timestamps."""
    finite_readings = _filter_finite_temperatures(readings)
    runs = find_value_runs(
        finite_readings,
        "device_id",
        "event_time",
        "temperature",
        min_instants=min_instants,
    )
    return runs.select(
        "device_id",
        col("first_at").alias("run_start"),
        col("last_at").alias("run_end"),
        "temperature",
        "instant_count",
    )


def fit_temperature_trends(
    readings: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    min_readings: int = 30,
    min_span: str = "24 hours",
    clock_tolerance: str = "24 hours",
) -> DataFrame:
    """Fit a least-squares linear trend to each device's normal temperatures.

    Spikes and readings with excessive clock skew are excluded, as they would dominate the fit.
    """
    has_valid_clock = F.abs(elapsed_micros("event_time", "kafka_timestamp")) <= micros(
        clock_tolerance
    )
    is_within_limit = col("temperature") <= limits.temperature
    normal_readings = _filter_finite_temperatures(readings).filter(
        is_within_limit & has_valid_clock
    )
    event_time_us = unix_micros("event_time").cast("double")
    fits = normal_readings.groupBy("device_id").agg(
        count("*").alias("reading_count"),
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
        regr_slope("temperature", event_time_us).alias("slope"),
        avg("temperature").alias("level"),
        (F.max(event_time_us) - avg(event_time_us)).alias("reach"),
    )
    has_enough_data = (col("reading_count") >= min_readings) & (
        elapsed_micros("first_at", "last_at") >= micros(min_span)
    )
    return fits.filter(has_enough_data).select(
        "device_id",
        "reading_count",
        "first_at",
        "last_at",
        (col("slope") * micros("1 day")).alias("slope_per_day"),
        (col("level") + col("slope") * col("reach")).alias("fitted_last"),
    )


def find_baseline_outliers(
    readings: DataFrame, min_values: int = 30, cutoff: float = 3.5
) -> DataFrame:
    """Find outliers from each device's median using the Iglewicz-Hoaglin modified z-score."""
    series_keys = ["device_id", "measure"]
    values = filter_with_device_id(readings).unpivot(
        ["device_id", "reading_id", "event_time"],
        list(_MONITORED_MEASURES),
        "measure",
        "observed",
    )
    values = values.filter(is_finite("observed"))
    series_stats = median_and_spread(values, series_keys, "observed").withColumnRenamed(
        "median", "baseline"
    )
    # Materialise before filtering, or the filter would recompute both medians.
    baselines = materialise(series_stats)
    baselines = baselines.filter(
        (col("value_count") >= min_values) & (col("spread") > 0)
    )
    score = try_divide(_NORMAL_QUARTILE * (col("observed") - col("baseline")), "spread")
    scored = lookup(values, baselines, series_keys, "inner").select(
        *values.columns, "baseline", "spread", score.alias("score")
    )
    return scored.filter(F.abs("score") > cutoff)


def _filter_finite_temperatures(readings: DataFrame) -> DataFrame:
    return filter_with_device_id(readings).filter(is_finite("temperature"))
