"""Near-duplicate detection with circulant MinHash (C-MinHash; Li and Li, 2022).

One permutation shuffles a document's shingles, and the circular shifts of a second one give all
coordinates of its signature. Documents that share an LSH band are candidates. Edges are verified by
the Jaccard similarity of the full shingle sets, and documents are clustered by connected component.

Candidate pairs are never enumerated. Identical sets are deduplicated, overlapping buckets are
merged into groups, and each group is verified in tiles of bounded size, which return only spanning
edges. Most groups fit in one tile. An oversized group is hash-partitioned into tiles twice, which
connects a cluster of near duplicates in linear time. An exact pass handles the rest: documents that
share too few shingles with other components to form an edge are pruned, and the remaining ones are
compared with the other components of their group tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from gaugeline.llm.frames import document_key, join_documents, store, workspace
from gaugeline.llm.tokens import (
    combine,
    hash_strings,
    to_list_array,
    hash_ngrams,
    slice_batches,
    tokenize,
)
from gaugeline.operators.graph import connected_components
from gaugeline.operators.joins import lookup
from gaugeline.storage import Save

# Shingles processed at once when computing a signature or a tile's incidence matrix.
_CHUNK = 4_096
_TILE_SHINGLES = 2**20


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for similarity matching and candidate generation.

    Attributes:
        shingle_words: Words per shingle. A shorter text is a single shingle.
        threshold: Minimum Jaccard similarity for two documents to match.
        bands, band_rows: LSH banding parameters. The false negative probability is about
            ``(1 - similarity ** band_rows) ** bands``: by default three in a million at 0.8.
        dimension: The length of the two permutations.
        tile_documents: Documents per tile; long ones count for more. Bounds memory use per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    dimension: int = 2**20
    seed: int = 0
    tile_documents: int = 768

    def __post_init__(self) -> None:
        counts = (self.shingle_words, self.bands, self.band_rows, self.tile_documents)
        if min(counts) < 1 or not 0 < self.threshold <= 1:
            raise ValueError("counts must be positive, and the threshold in (0, 1]")
        if self.bands * self.band_rows > self.dimension:
            raise ValueError("a permutation has no more shifts than its dimension")


def find_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Words are compared after ASCII lowercasing. A text without words has no shingles and matches
    nothing. A component's smallest id (nulls last) is its ``component_id``, and that document is
    kept. Duplicate rows get the same result; if different texts share that id, the one with the
    smallest hash is kept.
    """
    with workspace(docs.sparkSession) as save:
        assignments = store(_find_components(docs, minhash, save))
    return assignments.select(
        "key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per component of :func:`find_near_duplicates`."""
    with workspace(docs.sparkSession) as save:
        canonical_keys = store(
            _find_components(docs, minhash, save).select("first").distinct().toDF("key")
        )
    return join_documents(docs, canonical_keys, "inner")


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    tokens = tokenize(pc.ascii_lower(texts))
    # Zero-pad each text so that the first window of a short text holds only its own tokens.
    padded = np.zeros(len(tokens.codes) + len(texts) * width, np.uint64)
    positions = np.arange(len(tokens.codes)) + tokens.owners() * width
    padded[positions] = hash_strings(tokens.words)[tokens.codes]
    ngram_hashes = hash_ngrams(padded, width)
    starts = np.cumsum(tokens.lengths + width) - (tokens.lengths + width)
    counts = np.maximum(tokens.lengths - width + 1, tokens.lengths > 0)
    return [
        _sorted_unique(ngram_hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


class Circulant:
    """The two C-MinHash permutations. ``_shifted[i]`` holds every shift of the second at ``i``."""

    def __init__(self, minhash: MinHashConfig) -> None:
        rng = np.random.RandomState(minhash.seed)
        n_shifts = minhash.bands * minhash.band_rows
        self.scatter = rng.permutation(minhash.dimension).astype(np.uint32)
        self.circle = rng.permutation(minhash.dimension).astype(np.uint32)
        self._shifted = sliding_window_view(
            np.append(self.circle[-n_shifts:], self.circle), n_shifts
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum over the permuted shingles for each shift of the second permutation."""
        positions = self.scatter[shingles % np.uint64(len(self.scatter))]
        min_hashes = np.full(self._shifted.shape[1], len(self.circle), np.uint32)
        for start in range(0, len(positions), _CHUNK):
            np.minimum(
                min_hashes,
                self._shifted[positions[start : start + _CHUNK]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _find_components(docs: DataFrame, minhash: MinHashConfig, save: Save) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, and its component's minimum key (``first``)."""
    texts = docs.select(document_key().alias("key"), "text")
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = save(texts.mapInArrow(partial(_sketch_batches, minhash=minhash), schema))
    distinct_sketches = sketches.filter(col("n_shingles") > 0).dropDuplicates(
        ["digest"]
    )
    nodes = save(distinct_sketches.withColumn("node", monotonically_increasing_id()))

    members = _build_candidate_groups(nodes, minhash, save)
    # Candidate rows are few and narrow, so use a shuffle hash join to avoid sorting the texts.
    candidates = save(nodes.join(members, "node", "left_semi").select("key", "node"))
    candidate_texts = (
        texts.join(candidates.hint("shuffle_hash"), "key")
        .dropDuplicates(["key"])
        .drop("key")
    )
    shingle_fn = partial(_shingle_batches, minhash=minhash)
    shingle_sets = save(
        candidate_texts.mapInArrow(shingle_fn, "node bigint, shingles array<bigint>")
    )
    components = _connect_candidates(members, shingle_sets, minhash, save)

    digest_components = nodes.select("digest", "node").join(components, "node", "left")
    digest_components = digest_components.select(
        "digest", coalesce("component", "node").alias("component")
    )
    assignments = save(
        lookup(sketches.drop("buckets"), digest_components, ["digest"]).drop("digest")
    )
    non_empty_docs = assignments.filter(col("component").isNotNull())
    canonical_keys = non_empty_docs.groupBy("component").agg(
        F.min("key").alias("first")
    )
    return lookup(assignments, canonical_keys, ["component"]).withColumn(
        "first", coalesce("first", "key")
    )


def _sketch_batches(
    batches: Iterable[pa.RecordBatch], minhash: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    circulant = Circulant(minhash)
    for batch in slice_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], minhash.shingle_words)
        signatures = np.array(
            [circulant.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        band_indices = np.tile(
            np.arange(minhash.bands, dtype=np.uint64), len(shingle_sets)
        )
        buckets = combine([band_indices, *signatures.reshape(-1, minhash.band_rows).T])
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "buckets": to_list_array(buckets, [minhash.bands] * len(shingle_sets)),
            }
        )


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], minhash: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], minhash.shingle_words)
        shingles = to_list_array(
            np.concatenate(shingle_sets),
            [len(shingle_set) for shingle_set in shingle_sets],
        )
        yield pa.record_batch({"node": batch["node"], "shingles": shingles})


def _build_candidate_groups(
    nodes: DataFrame, minhash: MinHashConfig, save: Save
) -> DataFrame:
    """Return ``node`` and ``group`` rows such that every shared bucket is contained in a group.

    A bucket's leader is its minimum node, and its group is the minimum node across that leader's
    buckets. ``load`` is the fraction of a tile a node uses, and ``tiles`` is its group's tile count.
    """
    buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = shared_buckets.filter(col("n") > 1).hint("shuffle_hash")
    node_leaders = lookup(buckets, shared_buckets, ["bucket"], "inner")
    node_leaders = save(node_leaders.select("node", "leader").distinct())
    leader_groups = (
        node_leaders.groupBy("node").agg(F.min("leader")).toDF("leader", "group")
    )
    members = (
        lookup(node_leaders, leader_groups, ["leader"])
        .select("node", "group")
        .distinct()
    )

    load = greatest(col("n_shingles") / _TILE_SHINGLES, lit(1 / minhash.tile_documents))
    members = members.join(
        nodes.select("node", "n_shingles", load.alias("load")), "node"
    )
    tile_counts = members.groupBy("group").agg(_tiles_needed().alias("tiles"))
    return save(lookup(members, tile_counts, ["group"]))


def _connect_candidates(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHashConfig, save: Save
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a verified edge."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, minhash.threshold)

    def verify_tiles(tile_assignments: DataFrame) -> DataFrame:
        tiles = (
            tile_assignments.select("node", "tile")
            .join(shingle_sets, "node")
            .groupBy("tile")
        )
        return save(tiles.applyInArrow(find_tile_edges, "source bigint, target bigint"))

    is_oversized = col("tiles") > 1
    salted_members = members.withColumn(
        "deal", explode(sequence(lit(0), is_oversized.cast("int")))
    )
    tile_id = xxhash64("group", "deal", pmod(xxhash64("deal", "node"), "tiles"))
    edges = verify_tiles(salted_members.withColumn("tile", tile_id))
    components = connected_components(edges, save)

    oversized_groups = members.filter(is_oversized)
    if oversized_groups.isEmpty():
        return components
    oversized_groups = oversized_groups.join(components, "node", "left")
    oversized_groups = save(
        oversized_groups.withColumn("component", coalesce("component", "node"))
    )
    linkable_members = save(
        _filter_linkable_members(oversized_groups, shingle_sets, minhash.threshold)
    )
    return connected_components(
        edges.unionByName(verify_tiles(_meetings(linkable_members))), save
    )


def _filter_linkable_members(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match one."""
    node_shingles = shingle_sets.join(
        members.select("node", "component").distinct(), "node"
    )
    node_shingles = node_shingles.select(
        "node", "component", explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    shared_counts = (
        lookup(node_shingles, shingle_flags.filter("several"), ["shingle"], "left_semi")
        .groupBy("node")
        .count()
    )

    # Find the smallest set in the group that is large enough to match, to within 0.1%.
    log_size_window = Window.partitionBy("group").orderBy(
        F.floor(1_000 * F.log("n_shingles"))
    )
    min_set_size = F.min("n_shingles").over(
        log_size_window.rangeBetween(floor(1_000 * log(threshold)) - 1, 0)
    )
    sizes = (
        members.select("group", "n_shingles")
        .distinct()
        .withColumn("smallest", min_set_size)
    )
    max_intersection = col("count")
    min_union = col("n_shingles") + greatest(col("smallest") - max_intersection, lit(0))
    members_with_bounds = lookup(
        members.join(shared_counts, "node"), sizes, ["group", "n_shingles"]
    )
    return members_with_bounds.filter(
        _meets_threshold(max_intersection, min_union, threshold)
    )


def _meetings(members: DataFrame) -> DataFrame:
    """Assign a ``tile`` to each pair of blocks in a group that may span different components.

    A component that fills a block gets its own ``side``, whose blocks need no comparison with each
    other. The smaller components of a group share one mixed side.
    """
    mixed_side = lit(-1).cast("bigint")
    component_flags = members.groupBy("group", "component").agg(
        (F.sum("load") >= 1).alias("large")
    )
    side = when(col("large"), col("component")).otherwise(mixed_side).alias("side")
    members_with_side = lookup(members, component_flags, ["group", "component"]).select(
        "group", "node", "load", side
    )
    block_counts = members_with_side.groupBy("group", "side").agg(
        _tiles_needed().alias("blocks")
    )
    block_key = array("side", pmod(xxhash64("node"), "blocks"))
    other_block_key = array("other_side", "other_block")
    return (
        lookup(members_with_side, block_counts, ["group", "side"])
        .join(block_counts.toDF("group", "other_side", "other_blocks"), "group")
        .filter((col("side") != col("other_side")) | (col("side") == mixed_side))
        .withColumn("other_block", explode(sequence(lit(0), col("other_blocks") - 1)))
        .withColumn(
            "tile",
            xxhash64(
                "group",
                least(block_key, other_block_key),
                greatest(block_key, other_block_key),
            ),
        )
    )


def _tiles_needed() -> Column:
    return least(ceil(F.sum("load").cast("decimal(30,6)")), F.count("*")).cast("bigint")


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return an edge from each non-root node to its component's minimum node within the tile."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    intersections = _count_intersections(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes
    )
    adjacency = _meets_threshold(
        intersections, sizes[:, None] + sizes - intersections, threshold
    )

    roots = np.full(len(nodes), -1)
    for root in range(len(nodes)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    is_non_root = nodes != nodes[roots]
    return pa.table({"source": nodes[is_non_root], "target": nodes[roots][is_non_root]})


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using their incidence matrix."""
    order = np.argsort(shingles)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order]
    equals_previous = np.concatenate([[False], np.diff(shingles[order]) == 0])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    rows = rows[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, n_columns, _CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _CHUNK]))
        incidence = np.zeros((len(sizes), min(_CHUNK, n_columns - start)), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _meets_threshold(intersection, union, threshold: float):
    """Check the Jaccard threshold in integer arithmetic, so an exactly equal similarity passes."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    return intersection * ratio.denominator >= union * ratio.numerator
