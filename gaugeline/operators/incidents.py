"""Aggregate individual anomalies into episodes and rate-limited alerts.

Anomalies are pre-aggregated to one row per device and time slot, so the number of rows sorted
per day stays bounded even for high-volume devices.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    element_at,
    exists,
    explode,
    inline,
    lead,
    sort_array,
    struct,
    try_divide,
    when,
)

from gaugeline.functions.measures import severity
from gaugeline.functions.time import elapsed_micros, floor_time, micros, add_micros
from gaugeline.operators.graph import find_reachable
from gaugeline.operators.joins import lookup
from gaugeline.operators.ordering import assign_session_ids
from gaugeline.storage import Save, materialise

# The sequential scan copies its accumulator on every new alert, so only short bursts use it.
_SHORT_BURST = 256


def build_episode_fragments(
    anomalies: DataFrame, gap: str, also: Iterable[Column] = ()
) -> DataFrame:
    """Aggregate anomalies per device and slot of length ``gap``. No slot spans two episodes."""
    fragments = anomalies.groupBy(
        "device_id", floor_time("event_time", gap).alias("slot")
    ).agg(
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
        count("*").alias("anomaly_count"),
        count_if("critical").alias("critical_count"),
        F.max("temperature").alias("peak_temperature"),
        F.max("vibration").alias("peak_vibration"),
        *also,
    )
    return fragments.drop("slot")


def merge_episodes(
    episodes: DataFrame, gap: str, also: Iterable[Column] = ()
) -> DataFrame:
    """Merge a device's episodes or fragments that overlap or are at most ``gap`` apart.

    ``also`` lists additional aggregate expressions to compute for each merged episode.
    """
    sessions = assign_session_ids(episodes, "device_id", micros(gap))
    merged = sessions.groupBy("device_id", "session").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *(F.sum(name).alias(name) for name in ("anomaly_count", "critical_count")),
        *(F.max(name).alias(name) for name in ("peak_temperature", "peak_vibration")),
        *also,
    )
    return merged.drop("session")


def compute_reliability(anomalies: DataFrame, gap: str) -> DataFrame:
    """Compute episode counts, durations and mean time between episodes for each device.

    ``doubtful_episodes`` counts episodes in which every anomaly is flagged ``doubtful``. These
    episodes are still included in the other metrics.
    """
    doubtful_aggs = [bool_and("doubtful").alias("doubtful")]
    episodes = merge_episodes(
        build_episode_fragments(anomalies, gap, doubtful_aggs), gap, doubtful_aggs
    )
    duration_us = elapsed_micros("first_at", "last_at")
    episode_count = count("*")
    total_gap_us = elapsed_micros(F.min("first_at"), F.max("last_at")) - F.sum(
        duration_us
    )
    return episodes.groupBy("device_id").agg(
        episode_count.alias("episode_count"),
        count_if(col("critical_count") > 0).alias("critical_episodes"),
        avg(duration_us).alias("mean_length_us"),
        F.max(duration_us).alias("max_length_us"),
        try_divide(total_gap_us, episode_count - 1).alias("mean_calm_us"),
        count_if("doubtful").alias("doubtful_episodes"),
    )


def filter_outside_cooldown(
    anomalies: DataFrame, existing_alerts: DataFrame, cooldown: str
) -> DataFrame:
    """Return anomalies that are at least ``cooldown`` from every ``alert_at`` of their device.

    A slot of that length holds at most one alert, so each anomaly is compared with at most three.
    """
    cooldown_us = micros(cooldown)
    nearby_slots = array(
        *(
            floor_time(add_micros("alert_at", offset), cooldown)
            for offset in (-cooldown_us, 0, cooldown_us)
        )
    )
    alerts_by_slot = existing_alerts.withColumn("slot", explode(nearby_slots)).groupBy(
        "device_id", "slot"
    )
    alerts_by_slot = alerts_by_slot.agg(collect_set("alert_at").alias("alerts"))
    slotted = anomalies.withColumn("slot", floor_time("event_time", cooldown))
    in_cooldown = exists(
        "alerts", lambda alert: F.abs(elapsed_micros(alert, "event_time")) < cooldown_us
    )
    joined = lookup(slotted, alerts_by_slot, ["device_id", "slot"])
    return joined.filter(col("alerts").isNull() | ~in_cooldown).select(
        *anomalies.columns
    )


def alerts(
    anomalies: DataFrame,
    cooldown: str,
    save: Save = materialise,
    limit: int = _SHORT_BURST,
) -> DataFrame:
    """Alert on a device's first anomaly, then on the first at least ``cooldown`` after each alert.

    The rule is sequential, but an anomaly that follows a gap of at least ``cooldown`` always
    alerts and starts an independent burst. Bursts of up to ``limit`` distinct timestamps are
    collected into an array and scanned. Longer bursts are resolved with joins.
    """
    events = anomalies.groupBy("device_id", col("event_time").alias("source")).agg(
        bool_or("critical").alias("critical")
    )
    events = save(events).withColumn("slot", floor_time("source", cooldown))
    slots = events.groupBy("device_id", "slot").agg(
        F.min("source").alias("first_at"),
        F.max("source").alias("last_at"),
        count("*").alias("n"),
    )
    is_long = F.sum("n").over(Window.partitionBy("device_id", "session")) > limit
    bursts = assign_session_ids(slots, "device_id", micros(cooldown) - 1)
    bursts = save(bursts.withColumn("long", is_long))

    short_burst_events = lookup(
        events, bursts.filter(~col("long")), ["device_id", "slot"], "inner"
    )
    short_burst_alerts = _select_alerts_by_scan(short_burst_events, cooldown)
    long_bursts = bursts.filter(col("long"))
    if long_bursts.isEmpty():
        return short_burst_alerts
    return short_burst_alerts.unionByName(
        _select_alerts_by_join(events, long_bursts, micros(cooldown), save)
    )


def _select_alerts_by_scan(events: DataFrame, cooldown: str) -> DataFrame:
    def append_if_due(acc: Column, anomaly: Column) -> Column:
        is_due = elapsed_micros(
            element_at(acc, -1)["alert_at"], anomaly["alert_at"]
        ) >= micros(cooldown)
        return when(is_due, concat(acc, array(anomaly))).otherwise(acc)

    anomalies = collect_list(struct(col("source").alias("alert_at"), "critical"))
    bursts = events.groupBy("device_id", "session").agg(
        sort_array(anomalies).alias("all")
    )
    selected_alerts = bursts.select(
        "device_id", inline(aggregate("all", F.slice("all", 1, 1), append_if_due))
    )
    return selected_alerts.withColumn("severity", severity(col("critical"))).drop(
        "critical"
    )


def _select_alerts_by_join(
    events: DataFrame, bursts: DataFrame, cooldown_us: int, save: Save
) -> DataFrame:
    """Link each anomaly to the next eligible alert and follow the links from each burst's start."""
    burst_starts = bursts.groupBy("device_id", "session").agg(
        F.min("first_at").alias("source")
    )
    alert_keys = find_reachable(
        burst_starts, _find_next_alerts(events, bursts, cooldown_us), "device_id", save
    )
    return events.join(alert_keys, ["device_id", "source"], "left_semi").select(
        "device_id",
        col("source").alias("alert_at"),
        severity(col("critical")).alias("severity"),
    )


def _find_next_alerts(
    events: DataFrame, bursts: DataFrame, cooldown_us: int
) -> DataFrame:
    """Map each anomaly (``source``) to the next eligible alert in its burst (``target``).

    The target is the first anomaly at least ``cooldown_us`` later. Slots are ``cooldown_us`` long
    and a burst has no empty slots, so the target is either in the next slot or is the first
    anomaly of the slot after that.
    """
    burst_window = Window.partitionBy("device_id", "session")
    slots = bursts.select(
        "device_id",
        "slot",
        F.min("first_at").over(burst_window).alias("burst_start"),
        F.max("last_at").over(burst_window).alias("burst_end"),
        lead("first_at", 2).over(burst_window.orderBy("slot")).alias("fallback"),
    )
    long_bursts = slots.filter(
        elapsed_micros("burst_start", "burst_end") >= cooldown_us
    )
    burst_events = lookup(events, long_bursts, ["device_id", "slot"], "inner")

    anomalies = burst_events.select("device_id", "slot", col("source").alias("at"))
    expiries = burst_events.filter(
        elapsed_micros("source", "burst_end") >= cooldown_us
    ).select(
        "device_id",
        add_micros("slot", cooldown_us).alias("slot"),
        add_micros("source", cooldown_us).alias("at"),
        "source",
        "fallback",
    )
    is_expiry = col("source").isNotNull()
    lookahead_window = Window.partitionBy("device_id", "slot").orderBy(desc("at"))
    target = coalesce(
        F.min(when(~is_expiry, col("at"))).over(lookahead_window), "fallback"
    )
    timeline = expiries.unionByName(anomalies, allowMissingColumns=True)
    return timeline.select("device_id", "source", target.alias("target")).filter(
        is_expiry
    )
