from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from gaugeline.llm.line_dedup import _is_within_edit_distance, dedup_lines
from tests.llm.corpus import (
    documents,
    rare_words,
    split,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def reference_line_dedup(
    texts: list[str], max_edits: int, min_words: int
) -> list[tuple]:
    seen, results = [], []
    for doc_id, text in enumerate(texts):
        retained_lines, exact_dups, near_dups = [], [], []
        for line_number, line in enumerate(text.split("\n")):
            words = split(line)
            candidates = (
                other for other in seen if min(len(words), len(other)) >= min_words
            )
            if words and words in seen:
                exact_dups.append(line_number)
            elif any(distance(words, other) <= max_edits for other in candidates):
                near_dups.append(line_number)
            else:
                retained_lines.append(line)
            seen.append(words)
        results.append((doc_id, "\n".join(retained_lines), exact_dups, near_dups))
    return results


@pytest.mark.parametrize(
    "max_edits, min_words, longest", [(0, 1, 5), (1, 4, 10), (2, 6, 15)]
)
def test_dedup_lines_matches_brute_force_reference(
    spark, max_edits, min_words, longest
):
    rng = Random(max_edits)

    def make_line() -> str:
        words = rng.choices(["a", "B", "éé"], k=rng.randrange(longest))
        return rng.choice([" ", " ", "\t", "  "]).join(words) + rng.choice(
            ["", "", " \r"]
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 9))) for _ in range(90)
    ]
    expected = reference_line_dedup(texts, max_edits, min_words)
    assert (
        collect_sorted(dedup_lines(documents(spark, texts), max_edits, min_words))
        == expected
    )
    assert sum(len(near_dups) for *_, near_dups in expected) >= 30 * max_edits


def test_edit_distance_check_matches_reference(spark):
    rng = Random(3)
    pairs = [[rng.choices("ab", k=rng.randrange(7)) for _ in "12"] for _ in range(300)]
    pairs_df = spark.createDataFrame(pairs, "one array<string>, other array<string>")
    checks = [
        _is_within_edit_distance(col("one"), col("other"), n).alias(f"in_{n}")
        for n in range(4)
    ]
    for left, right, *actual in collect_sorted(pairs_df.select("*", *checks)):
        assert actual == [distance(left, right) <= edits for edits in range(4)]


def test_deduplicates_very_long_lines_and_thousands_of_templated_lines(spark):
    words = rare_words(Random(4), 100_000)
    long_lines = [
        " ".join(words),
        " ".join(words[:-9] + words[-8:]),
        " ".join(words[2:]),
    ]
    templated_lines = [f"this page was seen {n} times" for n in range(5_000)]
    result = dedup_lines(documents(spark, long_lines + templated_lines))
    assert collect_sorted(result.filter(col("text") != ""), "doc_id") == [
        (0,),
        (2,),
        (3,),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a\nb"),
        (1, None),
        (2, ""),
        (3, "a\n\n \na"),
        (3, "a\n\n \na"),
        (4, "a"),
    ]
    docs = with_conflicting_columns(table(spark, rows), "key", "line", "exact_lines")
    assert collect_sorted(
        dedup_lines(docs), "doc_id", "text", "exact_lines", "key"
    ) == [
        (None, "b", [0], "mine"),
        (1, None, [], "mine"),
        (2, "", [], "mine"),
        (3, "a\n\n ", [3], "mine"),
        (4, "", [0], "mine"),
    ]
    assert collect_sorted(dedup_lines(docs.limit(0))) == []
