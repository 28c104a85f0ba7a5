"""Benchmark decontamination by spaced-seed hashing (Ma, Tromp and Li, 2002).

A document is contaminated if any 13 consecutive tokens match 13 tokens of a benchmark item with at
most two substitutions. Contiguous n-grams would have to be as short as four tokens to find every
such match. A mask such as ``1111011`` hashes only the tokens at its set bits, and the two default
masks find every match with six tokens each. Document and benchmark hashes are joined, and each hit
is verified by comparing the full window around it. Only DataFrame functions are used.

The corpus is never shuffled. The benchmark's distinct seed hashes are counted and broadcast, in
several blocks if there are too many for one. Tasks emit only the hits and their context tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gaugeline.llm.frames import document_key, extend, store, workspace
from gaugeline.llm.text import let, null_to_empty
from gaugeline.operators.joins import lookup

# Tokenization ignores case and punctuation, which often differ between copies of a benchmark.
_TOKEN = r"[\p{L}\p{M}\p{N}]+"
# Documents are searched in overlapping chunks to keep row size bounded.
_CHUNK_TOKENS = 512


def _get_set_bit_positions(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria and spaced-seed masks for overlap detection.

    Attributes:
        window: Number of consecutive tokens to compare. Shorter items are compared in full.
        substitutions: Maximum number of mismatched tokens in a full window.
        masks: Spaced-seed masks, validated to cover every combination of allowed substitutions.
        min_tokens: Minimum item length. Shorter items are ignored, as they could match by chance.
        min_inexact_tokens: Minimum length at which an item shorter than the window may have one
            mismatch, if ``substitutions`` allows any. Shorter items must match exactly.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")
    min_tokens: int = 7
    min_inexact_tokens: int = 10

    def __post_init__(self) -> None:
        if not min(map(len, self.masks)) <= self.min_tokens <= self.window:
            raise ValueError(
                "min_tokens must lie between the shortest mask and the window"
            )
        for length in range(self.min_tokens, self.window + 1):
            seeds = [
                {offset + i for i in _get_set_bit_positions(mask)}
                for mask in self.masks
                for offset in range(length - len(mask) + 1)
            ]
            for mismatches in combinations(range(length), self.allowed(length)):
                if not any(seed.isdisjoint(mismatches) for seed in seeds):
                    raise ValueError(
                        f"the masks miss {length} tokens substituted at {mismatches}"
                    )

    def allowed(self, length: int) -> int:
        """Return the number of substitutions allowed in a passage of ``length`` tokens."""
        if length == self.window:
            return self.substitutions
        return min(1, self.substitutions) if length >= self.min_inexact_tokens else 0


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    seeds_per_block: int = 4_000_000,
) -> DataFrame:
    """Annotate ``docs`` with their overlap with the ``benchmark`` items (``item_id``, ``text``).

    Adds ``contaminated``, ``overlap_tokens``, the overlapping ``spans`` (``start`` and exclusive
    ``end``, as zero-based token offsets) and ``item_ids``. A window shared by several items is
    attributed to all of them. Every row is annotated, including duplicates. Null or empty texts
    never match. An item with a null id still flags documents but is omitted from ``item_ids``.

    ``seeds_per_block`` caps the broadcast size (about 50 bytes per seed) and does not affect the
    result. A benchmark has one seed per token and mask, and each block requires a scan of ``docs``.
    """
    with workspace(docs.sparkSession) as save:
        passages = save(_extract_passages(benchmark, config))
        seeds = save(
            _generate_seeds(passages.drop("item_ids"), "passage", "offset", config)
        )
        hashes = save(seeds.select("seed").distinct())
        num_blocks = max(1, ceil(hashes.count() / seeds_per_block))
        match_dfs = []
        for block in range(num_blocks):
            hits = _find_seed_hits(
                docs, hashes.filter(pmod("seed", lit(num_blocks)) == block), config
            )
            match_dfs.append(save(_verify_hits(hits, seeds)))
        overlaps = store(
            _aggregate_by_document(reduce(DataFrame.unionByName, match_dfs), passages)
        )

    def build_output_columns(overlap: Column) -> dict[str, Column]:
        return {
            "contaminated": overlap.isNotNull(),
            "overlap_tokens": zeroifnull(overlap["overlap_tokens"]),
            "spans": coalesce(overlap["spans"], F.array()),
            "item_ids": coalesce(overlap["item_ids"], F.array()),
        }

    return extend(docs, document_key(), overlaps, build_output_columns)


def _extract_passages(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each distinct window (``passage``), its ``allowed`` substitutions and ``item_ids``.

    The search carries ``holders``, a hash of ``item_ids``, instead of the ids, so that each hit is
    verified once and rows stay narrow, however many items share the window.
    """
    passage = col("passage")
    windows = _sliding_slices(
        _hash_tokens("text"), config.window, step=1, shortest=config.window
    )
    passages = (
        benchmark.select("item_id", explode(windows).alias("passage"))
        .filter(size(passage) >= config.min_tokens)
        .groupBy(passage)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    max_substitutions = lit(list(map(config.allowed, range(config.window + 1))))[
        size(passage)
    ]
    return passages.withColumns(
        {"allowed": max_substitutions, "holders": xxhash64("item_ids")}
    )


def _find_seed_hits(
    docs: DataFrame, hashes: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Find document seeds that occur in ``hashes``, with the context ``tokens`` to verify them.

    ``first`` is the context's token offset in the text; ``position`` is the seed's in the context.
    """
    chunk_length = _CHUNK_TOKENS + config.window - 1
    chunks = posexplode(
        _sliding_slices(
            _hash_tokens("text"), chunk_length, _CHUNK_TOKENS, config.min_tokens
        )
    )
    chunks_df = docs.select(document_key().alias("key"), "text").select(
        "key", chunks.alias("piece", "tokens")
    )
    hits = _generate_seeds(chunks_df, "tokens", "position", config).join(
        broadcast(hashes), "seed", "semi"
    )
    position = least("position", lit(config.window - min(map(len, config.masks))))
    context_start = col("position") - position
    return hits.select(
        "key",
        "seed",
        (col("piece") * _CHUNK_TOKENS + context_start).alias("first"),
        position.alias("position"),
        F.slice("tokens", context_start + 1, position + config.window).alias("tokens"),
    )


def _generate_seeds(
    df: DataFrame, tokens_col: str, position_col: str, config: OverlapConfig
) -> DataFrame:
    """Generate one seed row for each position in ``tokens_col`` and each mask that fits there."""
    tokens = col(tokens_col)
    start = col(position_col)

    def hash_seed(mask_index: int, mask: str) -> Column:
        seed_hash = xxhash64(
            lit(mask_index), *(tokens[start + i] for i in _get_set_bit_positions(mask))
        )
        return when(start + len(mask) <= size(tokens), seed_hash)

    exploded_df = df.select(
        "*", posexplode_outer(tokens).alias(position_col, "token")
    ).drop("token")
    seeds = stack(
        lit(len(config.masks)),
        *(hash_seed(*indexed_mask) for indexed_mask in enumerate(config.masks)),
    )
    return exploded_df.select("*", seeds.alias("seed")).filter(col("seed").isNotNull())


def _verify_hits(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the windows around seed hits that match a passage within the substitution limit."""
    passage = col("passage")
    tokens = col("tokens")
    start = col("position") - col("offset")
    length = size(passage)
    num_mismatches = size(
        F.filter(passage, lambda token, i: token != tokens[start + i])
    )
    in_bounds = (start >= 0) & (start + length <= size(tokens))
    candidates_df = lookup(hits, seeds, ["seed"], "inner")
    verified_df = candidates_df.filter(
        when(in_bounds, num_mismatches <= col("allowed"))
    )
    doc_offset = (col("first") + start).alias("start")
    return verified_df.select(
        "key", "holders", doc_offset, length.alias("length")
    ).distinct()


def _aggregate_by_document(windows: DataFrame, passages: DataFrame) -> DataFrame:
    positions = explode(sequence("start", col("start") + col("length") - 1))
    positions_df = windows.select("key", positions.alias("position"))
    item_lookup_df = passages.select("holders", "item_ids").distinct()
    matched_df = lookup(
        windows.select("key", "holders").distinct(),
        item_lookup_df,
        ["holders"],
        "inner",
    )
    items_df = matched_df.select("key", explode("item_ids").alias("item_id"))
    per_doc_df = (
        positions_df.unionByName(items_df, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            sort_array(collect_set("position")).alias("covered"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )

    def merge_into_spans(covered_positions: Column) -> Column:
        next_positions = transform(covered_positions, lambda position: position + 1)
        return zip_with(
            array_except(covered_positions, next_positions),
            array_except(next_positions, covered_positions),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return per_doc_df.select(
        "key",
        size("covered").cast("bigint").alias("overlap_tokens"),
        let(col("covered"), merge_into_spans).alias("spans"),
        "item_ids",
    )


def _hash_tokens(text_col: str) -> Column:
    tokens = regexp_extract_all(lower(null_to_empty(text_col)), lit(_TOKEN), 0)
    return transform(tokens, lambda token: xxhash64(token))


def _sliding_slices(array: Column, length: int, step: int, shortest: int) -> Column:
    """Return slices of up to ``length`` elements, starting every ``step`` elements.

    Every slice except the first has at least ``shortest`` elements.
    """

    def build_slices(values: Column) -> Column:
        last_start = greatest(size(values) - shortest, lit(0))
        starts = sequence(lit(0), last_start, lit(step))
        return transform(starts, lambda start: F.slice(values, start + 1, length))

    return let(array, build_slices)
