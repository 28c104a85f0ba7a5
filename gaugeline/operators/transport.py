"""Message delivery metrics: throughput, gaps, lag, ordering and Kafka/MQTT reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    octet_length,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from gaugeline.functions.measures import limit_array, count_exceeded_limits
from gaugeline.functions.time import elapsed_micros, floor_time, micros, add_micros
from gaugeline.operators.decode import decode, filter_with_device_id
from gaugeline.operators.joins import lookup
from gaugeline.operators.ordering import (
    MAX,
    SUM,
    pair_consecutive_rows,
    aggregate_preceding,
)
from gaugeline.operators.quantiles import exact_percentiles
from gaugeline.schemas import DELIVERY_PAIR, POSITION, TIMES
from gaugeline.storage import materialise

_READING_KEY = ["device_id", "reading_id"]


def find_offset_gaps(messages: DataFrame, block_bits: int = 18) -> DataFrame:
    """Find missing offset ranges between the delivered messages of each Kafka partition."""
    positions = messages.select(*POSITION, "kafka_timestamp")
    block = shiftright("kafka_offset", block_bits)
    pairs = pair_consecutive_rows(positions, "kafka_partition", "kafka_offset", block)
    prev_offset = col("before.kafka_offset")
    next_offset = col("after.kafka_offset")
    return pairs.filter(next_offset - prev_offset > 1).select(
        "kafka_partition",
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - prev_offset - 1).alias("missing_count"),
        col("before.kafka_timestamp").alias("time_before"),
        col("after.kafka_timestamp").alias("time_after"),
    )


def compute_throughput(messages: DataFrame) -> DataFrame:
    """Compute throughput per arrival minute, with running totals of messages and labelled faults."""
    decoded = decode(messages, ["device_id", "simulated_anomaly"])
    by_minute = decoded.groupBy(
        floor_time("kafka_timestamp", "1 minute").alias("minute_start")
    ).agg(
        count("*").alias("message_count"),
        coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
        count_if(col("device_id").isNull()).alias("unusable_count"),
        count_if("simulated_anomaly").alias("fault_count"),
    )
    total_names = {"message_count": "running_messages", "fault_count": "running_faults"}
    with_prior_totals = aggregate_preceding(
        materialise(by_minute), "minute_start", dict.fromkeys(total_names, SUM), "1 day"
    )
    running_totals = [
        (col(count_col) + coalesce(f"earlier_{count_col}", lit(0))).alias(name)
        for count_col, name in total_names.items()
    ]
    return with_prior_totals.select(*by_minute.columns, *running_totals)


def audit_lateness(readings: DataFrame, lateness: str) -> DataFrame:
    """Count out-of-order and late readings per arrival hour, relative to the prior max event time."""
    lateness_us = greatest(elapsed_micros("event_time", "earlier_front"), lit(0))
    return (
        _with_prior_max_event_time(filter_with_device_id(readings).select(*TIMES))
        .groupBy(floor_time("kafka_timestamp", "1 hour").alias("arrival_hour"))
        .agg(
            count("*").alias("reading_count"),
            count_if(lateness_us > 0).alias("out_of_order_count"),
            count_if(lateness_us > micros(lateness)).alias("late_count"),
            F.max(lateness_us).alias("max_lateness_us"),
        )
    )


def _with_prior_max_event_time(readings: DataFrame) -> DataFrame:
    """Add ``earlier_front``, the maximum event time among the readings that arrived earlier."""
    arrivals = readings.groupBy("kafka_timestamp").agg(
        F.max("event_time").alias("front")
    )
    prior_maxima = aggregate_preceding(
        arrivals, "kafka_timestamp", {"front": MAX}, "1 minute"
    )
    return lookup(readings, prior_maxima, ["kafka_timestamp"])


def sweep_lateness_limits(
    readings: DataFrame, duration: str, limits_s: range
) -> DataFrame:
    """Count the readings that would be dropped as late for each lateness limit, in seconds.

    As in the streaming jobs, a window closes once the maximum event time passes its end by the
    limit. A stream only advances its watermark between batches, so the counts are an upper bound.
    As in a threshold sweep, each reading is binned by the number of limits it exceeds.
    """
    window_end = add_micros(floor_time("event_time", duration), micros(duration))
    whole_seconds_past = floor(
        elapsed_micros(window_end, "earlier_front") / micros("1 second")
    )
    exceeded_count = count_exceeded_limits("seconds_begun", limits_s).alias("missed")
    with_lateness = _with_prior_max_event_time(
        filter_with_device_id(readings).select("device_id", *TIMES)
    )
    with_lateness = with_lateness.withColumn("seconds_begun", whole_seconds_past + 1)
    bin_counts = with_lateness.groupBy("device_id", exceeded_count).count()
    # A device is affected if and only if its reading with the greatest lateness is dropped.
    is_device_max = col("missed") == F.max("missed").over(
        Window.partitionBy("device_id")
    )
    totals = (
        bin_counts.withColumn("is_worst", is_device_max)
        .groupBy("missed")
        .agg(F.sum("count").alias("readings"), count_if("is_worst").alias("devices"))
    )
    dropped_flag = (col("missed") > col("place")).cast("int")
    grid = totals.select(
        "*", posexplode(limit_array(limits_s)).alias("place", "lateness_s")
    )
    return grid.groupBy("lateness_s").agg(
        F.sum(dropped_flag * col("readings")).alias("lost_count"),
        (F.sum(dropped_flag * col("readings")) / F.sum("readings")).alias("lost_share"),
        F.sum(dropped_flag * col("devices")).alias("device_count"),
    )


def compute_lag_by_device(readings: DataFrame) -> DataFrame:
    """Compute exact lag statistics (arrival minus event time) per device, in microseconds."""
    lag = elapsed_micros("event_time", "kafka_timestamp")
    lags = filter_with_device_id(readings).select("device_id", lag.alias("lag"))
    extra_aggs = [
        F.min("lag").alias("min_lag_us"),
        F.max("lag").alias("max_lag_us"),
        count_if(col("lag") < 0).alias("ahead_count"),
    ]
    return exact_percentiles(lags, ["device_id"], "lag", [50, 95], extra_aggs).select(
        "device_id",
        col("value_count").alias("reading_count"),
        "min_lag_us",
        col("p50_low").alias("median_lag_us"),
        col("p95_low").alias("p95_lag_us"),
        "max_lag_us",
        "ahead_count",
    )


def find_hot_keys(messages: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Find keys that account for at least ``1 / share_denominator`` of all keyed messages.

    Counts are partially aggregated before the shuffle and cost no more than a sketch would, so
    ``message_estimate`` is exact.
    """
    keyed = messages.filter(col("message_key").isNotNull())
    counts = keyed.groupBy("message_key").agg(count("*").alias("message_estimate"))
    counts = counts.withColumn(
        "total_messages", counts.agg(F.sum("message_estimate")).scalar()
    )
    return counts.filter(
        col("message_estimate") * share_denominator >= col("total_messages")
    )


def compute_partition_skew(messages: DataFrame) -> DataFrame:
    """Compute each Kafka partition's load relative to the mean, and its busiest key's share."""
    key = col("message_key")
    message_count = col("count")
    busiest = F.min(when(key.isNotNull(), struct((-message_count).alias("rank"), key)))
    partitions = (
        messages.groupBy("kafka_partition", key)
        .count()
        .groupBy("kafka_partition")
        .agg(
            F.sum(message_count).alias("message_count"),
            count(key).alias("key_count"),
            busiest["message_key"].alias("busiest_key"),
            (-busiest["rank"] / F.sum(message_count)).alias("busiest_key_share"),
        )
    )
    mean = partitions.agg(avg("message_count")).scalar()
    return partitions.withColumn("relative_load", col("message_count") / mean)


def estimate_active_devices(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Count messages and estimate distinct devices and readings per hour, per day and overall.

    HyperLogLog sketches are built once per hour, then unioned for the daily and overall
    estimates. The default precision has a standard error of 0.8 percent.
    """

    def build_sketch(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), precision)

    hour = floor_time("kafka_timestamp", "1 hour").alias("hour")
    hourly_sketches = (
        filter_with_device_id(readings)
        .groupBy(hour)
        .agg(
            count("*").alias("messages"),
            build_sketch("device_id").alias("devices"),
            build_sketch("reading_id").alias("readings"),
        )
    )
    rollup_aggs = [
        coalesce(F.sum("messages"), lit(0)).alias("message_count"),
        hll_sketch_estimate(hll_union_agg("devices")).alias("device_estimate"),
        hll_sketch_estimate(hll_union_agg("readings")).alias("reading_estimate"),
    ]
    periods = create_map(lit("hour"), "hour", lit("day"), floor_time("hour", "1 day"))
    by_period = hourly_sketches.select(
        "*", explode(periods).alias("grain", "period_start")
    )
    overall = hourly_sketches.agg(lit("all").alias("grain"), *rollup_aggs)
    by_period = by_period.groupBy("grain", "period_start").agg(*rollup_aggs)
    return by_period.unionByName(overall, allowMissingColumns=True)


def deliveries(messages: DataFrame) -> DataFrame:
    """Return the Kafka or MQTT messages whose payload has both a device id and a reading id."""
    decoded = filter_with_device_id(decode(messages, _READING_KEY))
    return decoded.filter(col("reading_id").isNotNull()).drop("payload", "reason")


def reconcile_transports(kafka: DataFrame, mqtt: DataFrame) -> DataFrame:
    """Count each device's readings delivered by both transports, Kafka only and MQTT only."""
    tagged_deliveries = [
        deliveries(messages).select(*_READING_KEY, lit(is_mqtt).alias("over_mqtt"))
        for messages, is_mqtt in ((kafka, False), (mqtt, True))
    ]
    readings = (
        DataFrame.unionByName(*tagged_deliveries)
        .groupBy(*_READING_KEY)
        .agg(
            bool_or(~col("over_mqtt")).alias("kafka"),
            bool_or("over_mqtt").alias("mqtt"),
        )
    )
    return readings.groupBy("device_id").agg(
        count_if(col("kafka") & col("mqtt")).alias("both_count"),
        count_if(~col("mqtt")).alias("kafka_only_count"),
        count_if(~col("kafka")).alias("mqtt_only_count"),
    )


def union_deliveries(kafka: DataFrame, mqtt: DataFrame) -> DataFrame:
    """Union Kafka and MQTT :func:`deliveries`. The other transport's arrival columns are null."""
    combined = deliveries(kafka).unionByName(deliveries(mqtt), allowMissingColumns=True)
    return combined.select(*DELIVERY_PAIR)


def new_pairs(arrived: DataFrame, waiting: DataFrame, tolerance: str) -> DataFrame:
    """Join a reading's Kafka and MQTT deliveries that arrived within ``tolerance`` of each other.

    Both inputs are subsets of :func:`union_deliveries`. Pairs with both sides in ``waiting`` are
    excluded.

    The join key includes a coarse arrival-time bucket, so a ``reading_id`` that a device repeats
    for days is only compared with nearby arrivals. An MQTT message near a bucket boundary is
    replicated to both buckets.
    """
    tolerance_us = micros(tolerance)
    bucket_size = f"{max(8 * tolerance_us, 1)} microseconds"
    kafka_time = col("kafka_timestamp")
    mqtt_time = col("received_at")
    candidate_buckets = array(
        *(
            floor_time(add_micros(mqtt_time, shift_us), bucket_size)
            for shift_us in (-tolerance_us, tolerance_us)
        )
    )
    mqtt_bucket = explode(array_distinct(candidate_buckets)).alias("period")

    combined = arrived.withColumn("new", lit(True))
    combined = combined.unionByName(waiting.withColumn("new", lit(False)))
    kafka = combined.filter(kafka_time.isNotNull()).select(
        *_READING_KEY,
        *POSITION,
        kafka_time,
        "new",
        floor_time(kafka_time, bucket_size).alias("period"),
    )
    mqtt = combined.filter(mqtt_time.isNotNull()).select(
        *_READING_KEY, "topic", mqtt_time, col("new").alias("new_mqtt"), mqtt_bucket
    )
    pairs = kafka.join(mqtt, [*_READING_KEY, "period"]).filter(
        col("new") | col("new_mqtt")
    )
    delays = pairs.select(
        *DELIVERY_PAIR, elapsed_micros(kafka_time, mqtt_time).alias("delay_us")
    )
    return delays.filter(F.abs("delay_us") <= tolerance_us)
