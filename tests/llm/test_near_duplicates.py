from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import near_duplicates as module
from gaugeline.llm.near_duplicates import (
    Circulant,
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    build_shingle_sets,
)
from tests.llm.corpus import (
    documents,
    rare_words,
    split,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def reference_near_duplicates(
    texts: list[str | None], shingle_size: int = 5
) -> list[tuple]:
    shingles = []
    for text in texts:
        words = [word.encode().lower() for word in split(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for word in rare_words(rng, num_edits):
        words[rng.randrange(len(words))] = word
    return words


def test_signatures_match_definition_and_estimate_jaccard_similarity():
    small_hasher = Circulant(MinHashConfig(bands=3, band_rows=2, dimension=16))
    shingles = np.array([1, 7, 28], np.uint64)
    permuted = small_hasher.scatter[shingles % 16]
    expected = [
        np.roll(small_hasher.circle, shift)[permuted].min() for shift in range(6, 0, -1)
    ]
    assert small_hasher.signature(shingles).tolist() == expected

    words = rare_words(Random(1), 10_000)
    large_hasher = Circulant(MinHashConfig(bands=400))
    shingle_sets = build_shingle_sets(
        pa.array([" ".join(words[:8_000]), " ".join(words[2_000:])]), 5
    )
    assert np.equal(*map(large_hasher.signature, shingle_sets)).mean() == pytest.approx(
        0.6, abs=0.04
    )


@pytest.mark.parametrize("tile_documents", [6, 768])
def test_components_match_brute_force_for_chains_clusters_and_outliers(
    spark, tile_documents
):
    rng = Random(2)
    base = rare_words(rng, 150)
    chain = [rare_words(rng, 100)]
    variant = base[:125] + rare_words(rng, 25)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    outliers = [apply_random_edits(rng, base, 6) for _ in range(12)]
    corpus = [
        apply_random_edits(rng, rng.choice([base, variant]), rng.randrange(5))
        for _ in range(110)
    ]
    corpus += [
        *chain,
        *outliers,
        *(apply_random_edits(rng, outlier, 2) for outlier in outliers[:6]),
    ]
    rng.shuffle(corpus)
    texts = [" ".join(words) for words in corpus]
    result = find_near_duplicates(
        documents(spark, texts), MinHashConfig(tile_documents=tile_documents)
    )
    assert collect_sorted(result) == reference_near_duplicates(texts)


def test_threshold_is_inclusive_and_short_long_and_blank_texts_are_handled(spark):
    words = rare_words(Random(3), 104)
    long_words = rare_words(Random(4), 150_000)
    other_words = rare_words(Random(5), 104)
    word_lists = [
        words,
        words[:84],
        other_words,
        other_words[:83],
        long_words,
        long_words[20_000:],
    ]
    texts = [
        *map(" ".join, word_lists),
        None,
        "",
        " \n",
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
    ]
    actual = collect_sorted(find_near_duplicates(documents(spark, texts)))
    assert actual == reference_near_duplicates(texts)
    assert [doc_id for doc_id, *_, kept in actual if not kept] == [1, 5, 10]


def test_large_groups_of_near_duplicates_or_near_misses_skip_pairwise_comparison(
    spark, monkeypatch
):
    rng = Random(6)
    compared_sizes = []
    original_fn = module._meetings
    base = rare_words(rng, 100)
    near_dups = [" ".join(base + rare_words(rng, 2)) for _ in range(1_000)]
    near_misses = [" ".join(base[:82] + rare_words(rng, 18)) for _ in range(999)]
    near_misses.append(" ".join(base[:75]))

    def comparison_spy(members):
        compared_sizes.extend(
            collect_sorted(
                members.select("node", "n_shingles").distinct(), "n_shingles"
            )
        )
        return original_fn(members)

    monkeypatch.setattr(module, "_meetings", comparison_spy)
    result = find_near_duplicates(
        documents(spark, near_dups + near_misses), MinHashConfig(tile_documents=100)
    )
    expected = [(n, 0 if n < 1_000 else n) for n in range(2_000)]
    assert collect_sorted(result, "doc_id", "component_id") == expected
    assert compared_sizes == [(71,)]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = " ".join(rare_words(Random(7), 60))
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (6, f"{text} more"),
        (5, "other"),
        (7, None),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (7, None), (None, "alone")]), "key", "kept", "node"
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert set(collect_sorted(deduped, "doc_id", "text")) == {
        (None, "alone"),
        *rows[1:3],
        *rows[4:],
    }
    assert collect_sorted(deduped, "kept") == [("mine",)] * 4
    assert collect_sorted(find_near_duplicates(docs.limit(0))) == []
