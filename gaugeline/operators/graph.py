"""Graph algorithms that use a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from gaugeline.operators.joins import lookup
from gaugeline.storage import Save, materialise


def connected_components(edges: DataFrame, save: Save = materialise) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected ``(source, target)`` edges.

    A component is identified by one of its nodes. ``edges`` is read twice, so materialise it first.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration draws a new
    pseudo-random order and merges each node into its lowest-ranked neighbour, until no edges
    remain. Each iteration is expected to remove a constant fraction of the nodes, regardless of
    topology. The first uses the natural node order, so star graphs centred on their smallest
    node converge immediately.
    """
    source, target = col("source"), col("target")
    edges = edges.select(source, target)
    leaders_by_step = []
    while True:
        leaders = save(_assign_component_leaders(edges, step=len(leaders_by_step)))
        leaders_by_step.append(leaders)
        for endpoint in ("source", "target"):
            edges = lookup(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint], "inner"
            )
            edges = edges.withColumn(endpoint, col("component")).drop("component")
        canonical_edges = edges.filter(source != target).select(
            least(source, target).alias("source"),
            greatest(source, target).alias("target"),
        )
        edges = save(canonical_edges.distinct())
        if edges.isEmpty():
            break

    components = leaders_by_step.pop()
    for leaders in reversed(leaders_by_step):
        final_labels = components.toDF("component", "_final")
        components = lookup(leaders, final_labels, ["component"]).select(
            "node", coalesce("_final", "component").alias("component")
        )
    return components


def _assign_component_leaders(edges: DataFrame, step: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        priority = xxhash64(lit(step), endpoint) if step else lit(0)
        return struct(priority.alias("draw"), col(endpoint).alias("node"))

    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        least(build_sort_key("source"), build_sort_key("target")).alias("leader"),
    )
    return candidates.groupBy("node").agg(F.min("leader")["node"].alias("component"))


def find_reachable(
    start_nodes: DataFrame, edges: DataFrame, key: str, save: Save = materialise
) -> DataFrame:
    """Return every ``(key, source)`` reachable from ``start_nodes``, including the start nodes.

    ``edges`` (``key``, ``source``, ``target``) must be acyclic with one target per source, and
    paths from different start nodes must be disjoint. Uses pointer jumping: each iteration doubles
    the distance an edge spans, and therefore the visited length of each path.
    """
    node_keys = [key, "source"]
    visited = start_nodes.select(*node_keys)
    edges = save(edges)
    while not edges.isEmpty():
        new_nodes = visited.join(edges, node_keys).select(
            key, col("target").alias("source")
        )
        visited = save(visited.unionByName(new_nodes))
        next_edges = edges.select(
            key, col("source").alias("target"), col("target").alias("_next")
        )
        two_hop_edges = lookup(edges, next_edges, [key, "target"], "inner")
        edges = save(two_hop_edges.select(*node_keys, col("_next").alias("target")))
    return visited
