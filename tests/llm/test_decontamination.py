from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from gaugeline.llm.decontamination import OverlapConfig, mark_contamination
from tests.llm.corpus import documents, rare_words, table, with_conflicting_columns
from tests.support import collect_sorted

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}


def run_mark_contamination(spark, texts, items, **options):
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    return mark_contamination(
        documents(spark, map(" ".join, texts)), benchmark_df, **options
    )


def reference_covered_positions(tokens: list[str], items: list[list[str]]) -> list[int]:
    covered = set()
    for item in (item for item in items if len(item) >= 7):
        width, max_substitutions = (
            (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 10))
        )
        for doc_start in range(len(tokens) - width + 1):
            for item_start in range(len(item) - width + 1):
                pairs = zip(tokens[doc_start : doc_start + width], item[item_start:])
                if (
                    sum(doc_token != item_token for doc_token, item_token in pairs)
                    <= max_substitutions
                ):
                    covered.update(range(doc_start, doc_start + width))
    return sorted(covered)


@pytest.mark.parametrize("seeds_per_block", [40, 10**6])
def test_spans_match_brute_force_reference(spark, seeds_per_block):
    rng = Random(1)
    items = [rng.choices("abc", k=size) for size in (3, 7, 10, 13, 20, 30)]
    texts = [rng.choices("abc", k=size) for size in [*range(0, 200, 9), 1_600]]
    actual = collect_sorted(
        run_mark_contamination(spark, texts, items, seeds_per_block=seeds_per_block),
        "doc_id",
        "spans",
    )
    covered = [
        [pos for span in spans for pos in range(*span.values())] for _, spans in actual
    ]
    assert covered == [reference_covered_positions(text, items) for text in texts]
    assert 3 < sum(map(bool, covered)) < len(texts)


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    item = rare_words(Random(2), 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        ["x" if pos in positions else word for pos, word in enumerate(item)]
        for positions in substitutions
    ]
    actual = collect_sorted(
        run_mark_contamination(spark, texts, [item]), "doc_id", "contaminated"
    )
    assert [flag for _, flag in actual] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_short_items_with_at_least_ten_tokens_tolerate_one_substitution(spark):
    items = [rare_words(Random(size), size) for size in range(7, 13)]
    cases = [
        (item, positions)
        for item in items
        for n in range(3)
        for positions in combinations(range(len(item)), n)
    ]
    texts = [
        ["x" if pos in positions else word for pos, word in enumerate(item)]
        for item, positions in cases
    ]
    actual = collect_sorted(
        run_mark_contamination(spark, texts, items), "doc_id", "contaminated"
    )
    assert [flag for _, flag in actual] == [
        len(positions) <= (len(item) >= 10) for item, positions in cases
    ]


def test_reports_duplicate_and_nested_benchmark_items(spark):
    long_item = rare_words(Random(6), 40)
    result_df = run_mark_contamination(
        spark, [long_item, long_item[:13]], [long_item, long_item, long_item[20:35]]
    )
    assert collect_sorted(result_df, "doc_id", "item_ids") == [
        (0, [0, 1, 2]),
        (1, [0, 1]),
    ]


def test_detects_overlap_at_any_offset_in_long_document(spark):
    rng = Random(3)
    item = rare_words(rng, 13)
    filler = rare_words(rng, 200_000)
    offsets = [*range(498, 515), len(filler)]
    actual = collect_sorted(
        run_mark_contamination(spark, [filler[:pos] + item for pos in offsets], [item]),
        "doc_id",
        "spans",
    )
    assert [spans for _, spans in actual] == [
        [{"start": pos, "end": pos + 13}] for pos in offsets
    ]


def test_handles_edge_case_inputs(spark):
    passage, other_passage = (" ".join(rare_words(Random(seed), 15)) for seed in (4, 5))
    reformatted = passage.upper().replace(" ", ",\n")
    docs_df = table(
        spark,
        [
            (1, None),
            (2, ""),
            (None, other_passage),
            (3, reformatted),
            (3, reformatted),
            (3, "x"),
        ],
    )
    items_df = table(
        spark,
        [(8, passage), (7, passage), (None, other_passage), (9, None), (10, "")],
        ITEM_SCHEMA,
    )
    result_df = mark_contamination(
        with_conflicting_columns(docs_df, "key", "seed", "spans"), items_df
    )
    assert collect_sorted(
        result_df, "doc_id", "contaminated", "overlap_tokens", "item_ids", "key"
    ) == [
        (None, True, 15, [], "mine"),
        *[(doc_id, False, 0, [], "mine") for doc_id in (1, 2, 3)],
        *[(3, True, 15, [7, 8], "mine")] * 2,
    ]
    assert collect_sorted(mark_contamination(docs_df.limit(0), items_df)) == []
    assert set(
        collect_sorted(mark_contamination(docs_df, items_df.limit(0)), "contaminated")
    ) == {(False,)}


def test_config_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("111111",))
    with pytest.raises(ValueError, match="miss 13 tokens"):
        OverlapConfig(substitutions=3)
    with pytest.raises(ValueError, match="miss 9 tokens"):
        OverlapConfig(min_inexact_tokens=9)
