"""Line deduplication by a join of deletion neighbourhoods (FastSS; Bocek, Hunt and Stiller, 2007).

Lines are sequences of words, and an edit inserts, deletes or substitutes one word. Two lines within
``k`` edits can be made equal by deleting at most ``k`` words from each. These deletion variants are
hashed and joined, and each line is verified against its earliest candidate match. This avoids a
pairwise comparison within a group, however many lines share a variant.

A line has as many variants as words, so two lossless filters run first. Exact duplicates are
reduced to their first occurrence. Lines that share no segment with another line are then skipped,
since ``k`` edits leave at least one of ``k + 1`` segments unchanged. Only DataFrame functions
are used.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gaugeline.llm.frames import document_key, join_documents, store, workspace
from gaugeline.llm.text import let, lines
from gaugeline.operators.joins import lookup
from gaugeline.storage import Save

# Use 128 bits, since a 64-bit hash would have collisions across a trillion lines.
_FINGERPRINT_COLUMNS = ["high", "low"]


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_words: int = 5) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within ``max_edits`` word edits.

    Lines are ordered by ``doc_id`` (nulls last) and then by line number. The earlier line may be in
    the same document and may itself be removed. Matching is case-sensitive and ignores whitespace
    between words. Lines with fewer than ``min_words`` words only match exactly, and blank lines are
    always kept. A line of ``n`` words has about ``n ** max_edits`` variants.

    ``text`` is rewritten, and ``exact_lines`` and ``near_lines`` hold the zero-based numbers of the
    removed lines. A null text stays null, and a text with every line removed becomes empty. Rows
    with the same id and text are deduplicated to one row; other rows that share an id are ordered
    by a hash of their text.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError(
            "max_edits must not be negative, and min_words must be greater"
        )
    with workspace(docs.sparkSession) as save:
        removals = store(_find_duplicate_lines(docs, max_edits, min_words, save))

    def apply_removals(removal: Column) -> dict[str, Column]:
        removed = {
            name: coalesce(removal[name], array()) for name in removals.columns[1:]
        }
        deduped_text = let(
            lines("text"),
            lambda doc_lines: _remove_lines(doc_lines, concat(*removed.values())),
        )
        return {
            "text": when(removal.isNull(), col("text")).otherwise(deduped_text),
            **removed,
        }

    return join_documents(docs, removals, "left", apply_removals)


def _find_duplicate_lines(
    docs: DataFrame, max_edits: int, min_words: int, save: Save
) -> DataFrame:
    """Return ``key``, ``exact_lines`` and ``near_lines`` for each document with lines to remove."""
    occurrences = save(_extract_line_occurrences(docs, max_edits, min_words))
    first_occurrence = F.min("place").alias("first")
    repeated = _filter_groups(
        occurrences, _FINGERPRINT_COLUMNS, F.count("*") > 1, first_occurrence
    )
    exact_duplicates = save(
        repeated.filter(col("place") != col("first")).select("place")
    )

    duplicates = exact_duplicates.select("place.*", lit(True).alias("exact"))
    if max_edits:
        near_duplicates = _find_near_duplicate_lines(
            _find_candidates(docs, occurrences, exact_duplicates, save), max_edits, save
        )
        duplicates = duplicates.unionByName(
            near_duplicates.select("place.*", lit(False).alias("exact"))
        )
    line_number_aggs = (
        sort_array(collect_set(when(col("exact") == is_exact, col("line_no")))).alias(
            name
        )
        for name, is_exact in (("exact_lines", True), ("near_lines", False))
    )
    return duplicates.groupBy("key").agg(*line_number_aggs)


def _filter_groups(
    df: DataFrame, keys: list[str], condition: Column, *extra_aggs: Column
) -> DataFrame:
    """Return rows whose group satisfies the aggregate ``condition``, with ``extra_aggs`` added.

    Few groups qualify and their rows are narrow, so a shuffle hash join avoids sorting the input.
    """
    groups = (
        df.groupBy(*keys).agg(condition.alias("several"), *extra_aggs).filter("several")
    )
    return lookup(df, groups.drop("several").hint("shuffle_hash"), keys, "inner")


def _extract_line_occurrences(
    docs: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the ``place``, fingerprint and segment hashes (``pieces``) of each non-blank line."""
    line = col("line")
    numbered_lines = docs.select(document_key().alias("key"), "text").select(
        "key",
        posexplode(transform(lines("text"), _normalise_whitespace)).alias(
            "line_no", "line"
        ),
    )
    n_words = octet_length(line) - octet_length(replace(line, lit(" "))) + 1
    return (
        numbered_lines.filter(line != "")
        .withColumn("n_words", n_words)
        .select(
            struct("key", "line_no").alias("place"),
            *(xxhash64(lit(name), line).alias(name) for name in _FINGERPRINT_COLUMNS),
            _hash_segments(line, col("n_words"), max_edits, min_words).alias("pieces"),
        )
    )


def _hash_segments(
    line: Column, n_words: Column, max_edits: int, min_words: int
) -> Column:
    """Hash a line's segments so that two lines within ``max_edits`` share at least one hash.

    The shorter line of a pair determines the segment width. The first and last segments are
    anchored to the ends of the line, while edits may have shifted those in between.
    """

    def hash_at_width(width: Column) -> Column:
        def take_words(text: Column, count: Column) -> Column:
            return call_function("substring_index", text, lit(" "), count)

        segments = [(0, take_words(line, width)), (max_edits, take_words(line, -width))]
        for index in range(1, max_edits):
            for shift in range(-max_edits, max_edits + 1):
                segments.append(
                    (
                        index,
                        take_words(
                            take_words(line, (index + 1) * width + shift), -width
                        ),
                    )
                )
        return array(*(xxhash64(lit(index), segment) for index, segment in segments))

    shorter_lengths = sequence(greatest(n_words - max_edits, lit(min_words)), n_words)
    widths = array_distinct(
        transform(shorter_lengths, lambda n: (n / (max_edits + 1)).cast("int"))
    )
    return when(n_words >= min_words, flatten(transform(widths, hash_at_width)))


def _find_candidates(
    docs: DataFrame, occurrences: DataFrame, exact_duplicates: DataFrame, save: Save
) -> DataFrame:
    """Return first occurrences sharing a segment with another line, with ``words`` and ``rank``."""
    segments = occurrences.select("place", "high", explode("pieces").alias("piece"))
    segment_matches = _filter_groups(
        segments, ["piece"], F.min("high") < F.max("high")
    ).select("place")
    candidates_by_doc = segment_matches.join(
        exact_duplicates, "place", "left_anti"
    ).groupBy(col("place.key").alias("key"))
    candidates_by_doc = save(
        candidates_by_doc.agg(collect_set("place.line_no").alias("numbers"))
    )

    def select_lines(doc_lines: Column) -> Column:
        return transform(
            "numbers",
            lambda line_no: struct(
                line_no.alias("line_no"), doc_lines[line_no].alias("line")
            ),
        )

    texts = docs.select(document_key().alias("key"), "text")
    texts = texts.join(candidates_by_doc.hint("shuffle_hash"), "key").dropDuplicates(
        ["key"]
    )
    candidates = texts.select("key", inline(let(lines("text"), select_lines)))
    # Materialise first, since a sort reads its input twice.
    candidates = save(
        candidates.select(struct("key", "line_no").alias("place"), "line")
    )
    ranked = save(
        candidates.orderBy("place").withColumn("rank", monotonically_increasing_id())
    )
    return ranked.withColumn(
        "words", split(_normalise_whitespace(col("line")), " ")
    ).drop("line")


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, save: Save
) -> DataFrame:
    """Return the ``place`` of each line that is within ``max_edits`` of a line of lower rank."""
    variants = save(_generate_deletion_variants(candidates, max_edits))
    shared_variants = save(
        _filter_groups(variants, ["variant"], F.min("rank") < F.max("rank"))
    )

    # Lines sharing a variant can be 2 * max_edits apart, so the join key also encodes the gaps
    # common to both lines, each one substitution. Every other gap, on either side, costs one edit.
    gaps = col("gaps")
    join_keys = coalesce(
        *(when(F.size(gaps) == n, _build_join_keys(n)) for n in range(max_edits + 1))
    )
    keyed_variants = shared_variants.select(
        "rank", (max_edits - F.size(gaps)).alias("room"), inline(join_keys)
    )
    min_rank_by_budget = [
        F.min(when(col("cost") <= n, col("rank"))) for n in range(max_edits + 1)
    ]
    earliest_ranks = keyed_variants.groupBy("key").agg(
        array(*min_rank_by_budget).alias("earliest")
    )
    pairs = (
        lookup(keyed_variants, earliest_ranks, ["key"], "inner")
        .select("rank", col("earliest")[col("room")].alias("earlier"))
        .filter(col("earlier") < col("rank"))
        .distinct()
    )
    earlier_lines = candidates.select("rank", "words").toDF("earlier", "earlier_words")
    pairs_with_words = lookup(
        pairs.join(candidates, "rank"), earlier_lines, ["earlier"], "inner"
    )
    return pairs_with_words.filter(
        _is_within_edit_distance(col("words"), col("earlier_words"), max_edits)
    )


def _generate_deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``variant`` hash and ``gaps`` for every deletion of up to ``max_edits`` words.

    A variant hash is the XOR of its (word, position) hashes. A deletion shifts later words left by
    one, so running XORs give each variant in constant time, regardless of line length.
    """
    position = col("position")
    exploded_words = candidates.repartition("rank").select(
        "rank", posexplode_outer("words").alias("position", "word")
    )
    suffix_window = Window.partitionBy("rank").orderBy(position.desc())
    suffix_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shifted_hashes = [
        xxhash64("word", position - shift) for shift in range(max_edits + 1)
    ]
    suffix_xors = [
        bit_xor(word_hash).over(suffix_window) for word_hash in shifted_hashes
    ]
    hash_deltas = [
        suffix_xors[n].bitwiseXOR(suffix_xors[n + 1]).bitwiseXOR(shifted_hashes[n + 1])
        for n in range(max_edits)
    ]
    deletions = exploded_words.select(
        "rank", position, array(*hash_deltas).alias("changes")
    )

    word_hashes = transform("words", lambda word, index: xxhash64(word, index))
    line_hash = aggregate(
        word_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    no_gaps = array().cast("array<int>")
    levels = [
        candidates.select("rank", line_hash.alias("variant"), no_gaps.alias("gaps"))
    ]
    for n_deleted in range(max_edits):
        gap = position - n_deleted
        next_level = (
            levels[-1]
            .join(deletions, "rank")
            .filter(gap >= zeroifnull(array_max("gaps")))
        )
        variant = col("variant").bitwiseXOR(col("changes")[n_deleted])
        gaps = array_append("gaps", gap)
        levels.append(
            next_level.select("rank", variant.alias("variant"), gaps.alias("gaps"))
        )
    return reduce(DataFrame.unionByName, levels)


def _build_join_keys(n_gaps: int) -> Column:
    """Build a ``key`` per subset of gaps treated as substitutions; ``cost`` counts the others."""
    subsets = (
        c for size in range(n_gaps + 1) for c in combinations(range(n_gaps), size)
    )
    return array(
        *(
            struct(
                xxhash64("variant", *(col("gaps")[index] for index in subset)).alias(
                    "key"
                ),
                lit(n_gaps - len(subset)).alias("cost"),
            )
            for subset in subsets
        )
    )


def _is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check for a distance of at most ``max_edits`` by trying each edit at the first mismatch."""
    if not max_edits:
        return left == right

    def slice_from(words: Column, start: Column) -> Column:
        return F.slice(words, start, F.size(words))

    def matches_after_edit(mismatch_pos: Column) -> Column:
        suffix_pairs = [
            array(
                slice_from(left, mismatch_pos + left_skip),
                slice_from(right, mismatch_pos + right_skip),
            )
            for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
        ]
        has_match = exists(
            array(*suffix_pairs),
            lambda pair: _is_within_edit_distance(pair[0], pair[1], max_edits - 1),
        )
        return when(mismatch_pos == 0, True).otherwise(has_match)

    word_matches = zip_with(
        left, right, lambda left_word, right_word: left_word.eqNullSafe(right_word)
    )
    return let(array_position(word_matches, False).cast("int"), matches_after_edit)


def _normalise_whitespace(line: Column) -> Column:
    needs_collapsing = reduce(or_, map(line.contains, ("  ", "\t", "\v", "\f", "\r")))
    collapsed = regexp_replace(line, r"[\x20\x09-\x0D]+", " ")
    return trim(when(needs_collapsing, collapsed).otherwise(line))


def _remove_lines(doc_lines: Column, line_numbers: Column) -> Column:
    retained_indices = array_except(
        sequence(lit(0), F.size(doc_lines) - 1), line_numbers
    )
    return array_join(transform(retained_indices, lambda index: doc_lines[index]), "\n")
