"""Find groups of co-located devices that repeatedly raise anomalies together.

Two devices at the same location are linked if they share enough anomalous windows. Enumerating
the pairs in every window would be quadratic at a large site, so links are found with three
strategies that together give an exact result:

* A device whose windows contain few other devices is paired with them by a self-join on window.
* A device whose windows contain many others is joined on its combinations of ``min_shared``
  windows. Devices rarely share a combination by chance, and any that share one are linked.
* A combination shared by many devices is an alarm storm, such as a site-wide failure. Devices with
  the same storm windows form a cohort, and links between cohorts are counted from their sizes.

Connecting a combination's devices takes only one edge from each to the lowest device ID, rather
than all pairs. Cohorts are compared only for exact link counts, using tiled matrix multiplication
that aggregates within each tile without materialising pairs.
"""

from __future__ import annotations

from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_max,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    stack,
    unix_micros,
    xxhash64,
    zeroifnull,
)

from gaugeline.functions.time import floor_time
from gaugeline.operators.graph import connected_components
from gaugeline.operators.joins import lookup
from gaugeline.storage import Save, ScratchDir, materialise

_LOCATION_WINDOW_KEYS = ["location", "window"]
# Target number of cohorts on each side of a tile, and the number of windows processed per chunk.
_TILE = 2_048


def find_co_alarm_groups(
    events: DataFrame,
    registry: DataFrame,
    min_shared: int = 2,
    window: str = "30 seconds",
    crowd: int = 64,
) -> DataFrame:
    """Return one row per linked device with its group, group size and direct link count.

    ``crowd`` is the device count above which pairs are no longer enumerated. It affects only the
    execution plan, not the result.
    """
    alarms = _assign_pairing_strategy(
        _find_shared_alarms(events, registry, window), min_shared, crowd
    )
    with ScratchDir(events.sparkSession) as scratch:
        linked_devices = materialise(
            _find_linked_devices(scratch.save(alarms), min_shared, crowd, scratch.save)
        )
    groups = linked_devices.groupBy("component").agg(
        F.min("device_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(linked_devices, groups, ["component"]).select(
        "device_id", "location", "group_id", "group_size", "link_count"
    )


def _find_linked_devices(
    alarms: DataFrame, min_shared: int, crowd: int, save: Save
) -> DataFrame:
    """Return the ``link_count`` and connected ``component`` of each linked device."""
    edges = save(_pairs_by_window(alarms, min_shared))
    links = _explode_endpoints(edges)
    dense_alarms = alarms.filter("in_crowds")
    if not dense_alarms.isEmpty():
        combinations = _generate_window_combinations(dense_alarms, min_shared)
        shared_combinations = save(
            _drop_singleton_groups(combinations, ["location", "combination"])
        )
        star_edges = shared_combinations.select(
            "device_id", col("least").alias("other_id"), "location"
        ).distinct()
        edges = save(edges.unionByName(star_edges))
        links = links.unionByName(
            _count_links_in_large_groups(shared_combinations, min_shared, crowd, save)
        )

    edges = edges.withColumnsRenamed({"device_id": "source", "other_id": "target"})
    components = connected_components(edges, save).withColumnRenamed(
        "node", "device_id"
    )
    link_counts = links.groupBy("device_id", "location").agg(
        F.sum("links").alias("link_count")
    )
    return link_counts.join(components, "device_id")


def _find_shared_alarms(
    events: DataFrame, registry: DataFrame, window: str
) -> DataFrame:
    """Return one row per device and window in which other devices at its location also alarmed."""
    alarms = events.select(
        "device_id", floor_time("event_timestamp", window).alias("window")
    )
    locations = registry.filter(col("location").isNotNull()).select(
        "device_id", "location"
    )
    return _drop_singleton_groups(
        lookup(alarms.distinct(), locations, ["device_id"], "inner"),
        _LOCATION_WINDOW_KEYS,
    )


def _drop_singleton_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    group_sizes = rows.groupBy(*keys).agg(
        (count("*") - 1).alias("others"), F.min("device_id").alias("least")
    )
    return lookup(rows, group_sizes.filter(col("others") > 0), keys, "inner")


def _assign_pairing_strategy(
    alarms: DataFrame, min_shared: int, crowd: int
) -> DataFrame:
    """Flag a device as ``in_crowds`` if window combinations are cheaper than direct pairing."""
    window_count = count("*")
    combination_count = prod((window_count - i) / (i + 1) for i in range(min_shared))
    use_combinations = F.sum("others") > greatest(
        crowd * window_count, combination_count
    )
    devices = alarms.groupBy("device_id").agg(
        window_count.alias("count"), use_combinations.alias("in_crowds")
    )
    flagged_alarms = lookup(
        alarms, devices.filter(col("count") >= min_shared), ["device_id"], "inner"
    )
    return flagged_alarms.select("device_id", *_LOCATION_WINDOW_KEYS, "in_crowds")


def _pairs_by_window(alarms: DataFrame, min_shared: int) -> DataFrame:
    """Return the linked pairs in which at least one device is not flagged ``in_crowds``."""
    other_alarms = alarms.withColumnRenamed("device_id", "other_id")
    candidates = (
        alarms.filter(~col("in_crowds"))
        .drop("in_crowds")
        .join(other_alarms, _LOCATION_WINDOW_KEYS)
    )
    deduplicated = candidates.filter(
        col("in_crowds") | (col("device_id") < col("other_id"))
    )
    pairs = deduplicated.groupBy("device_id", "other_id", "location").count()
    return pairs.filter(col("count") >= min_shared).drop("count")


def _count_links_in_large_groups(
    combinations: DataFrame, min_shared: int, crowd: int, save: Save
) -> DataFrame:
    """Count the ``links`` between devices that are both flagged ``in_crowds``."""
    storms = combinations.filter(col("others") >= crowd).withColumn(
        "window", explode("combination")
    )
    windows = sort_array(collect_set(unix_micros("window"))).alias("windows")
    storm_windows = save(storms.groupBy("device_id", "location").agg(windows))

    join_keys = ["location", "combination"]
    small_groups = combinations.filter(col("others") < crowd).select(
        *join_keys, "device_id"
    )
    pairs = small_groups.join(
        small_groups.withColumnRenamed("device_id", "other_id"), join_keys
    ).drop("combination")
    pairs = pairs.filter(col("device_id") < col("other_id")).distinct()
    pairs = lookup(pairs, storm_windows.drop("location"), ["device_id"])
    pairs = lookup(
        pairs,
        storm_windows.drop("location").toDF("other_id", "other_windows"),
        ["other_id"],
    )
    no_storm_link = (
        zeroifnull(F.size(array_intersect("windows", "other_windows"))) < min_shared
    )
    return _explode_endpoints(pairs.filter(no_storm_link)).unionByName(
        _count_links_in_alarm_storms(storm_windows, min_shared)
    )


def _generate_window_combinations(alarms: DataFrame, size: int) -> DataFrame:
    """Return one row per device and sorted ``combination`` of ``size`` of its windows.

    Output size is bounded: :func:`_assign_pairing_strategy` only selects devices that have fewer
    combinations than candidate pairs.
    """
    combinations = alarms.select(
        "device_id", "location", array("window").alias("combination")
    )
    for _ in range(size - 1):
        candidates = combinations.join(
            alarms.select("device_id", "window"), "device_id"
        )
        candidates = candidates.filter(col("window") > array_max("combination"))
        combinations = candidates.withColumn(
            "combination", array_append("combination", col("window"))
        )
        combinations = combinations.drop("window")
    return combinations


def _count_links_in_alarm_storms(
    storm_windows: DataFrame, min_shared: int
) -> DataFrame:
    """For each device, count the others that share at least ``min_shared`` storm ``windows``."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        is_left = tile["asking"].to_numpy()
        rows = pc.list_parent_indices(tile["windows"]).to_numpy()
        _, columns = np.unique(
            pc.list_flatten(tile["windows"]).to_numpy(), return_inverse=True
        )
        shared_counts = np.zeros((is_left.sum(), (~is_left).sum()), np.float32)
        for chunk in range(columns.max() // _TILE + 1):
            in_chunk = columns // _TILE == chunk
            incidence = np.zeros(
                (len(tile), columns[in_chunk].max() % _TILE + 1), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] % _TILE] = 1
            shared_counts += incidence[is_left] @ incidence[~is_left].T
        link_counts = (shared_counts >= min_shared) @ tile["size"].to_numpy()[~is_left]
        return pa.table(
            {"cohort": tile["cohort"].filter(is_left), "reached": link_counts}
        )

    cohort_keys = ["location", "windows"]
    cohorts = storm_windows.groupBy(*cohort_keys).agg(
        F.min("device_id").alias("cohort"), count("*").alias("size")
    )
    block_counts = cohorts.groupBy("location").agg(
        ceil(count("*") / _TILE).alias("blocks")
    )
    block = pmod(xxhash64("cohort"), "blocks")
    other_block = col("other")
    tile_sides = stack(
        lit(2),
        array(block, other_block),
        lit(True),
        array(other_block, block),
        lit(False),
    )
    cohort_links = (
        lookup(cohorts, block_counts, ["location"])
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(*cohort_keys, "cohort", "size", tile_sides.alias("tile", "asking"))
        .groupBy("location", "tile")
        .applyInArrow(count_tile_links, "cohort string, reached bigint")
        .groupBy("cohort")
        .agg((F.sum("reached") - 1).alias("links"))
    )
    device_links = lookup(
        storm_windows, cohorts.join(cohort_links, "cohort"), cohort_keys
    )
    return device_links.select("device_id", "location", "links")


def _explode_endpoints(pairs: DataFrame) -> DataFrame:
    endpoints = explode(array("device_id", "other_id")).alias("device_id")
    return pairs.select(endpoints, "location", lit(1).alias("links"))
