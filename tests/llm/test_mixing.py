from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from gaugeline.llm.mixing import _hash_to_uniform, pareto_mix, repeat_copies
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows, collect_sorted

SIZED_DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "source": "string",
    "size": "bigint",
    "liking": "double",
}


def run_pareto_mix(spark, rows, weights, **options):
    weights = table(spark, weights, {"source": "string", "weight": "double"})
    return pareto_mix(table(spark, rows, SIZED_DOCUMENT_SCHEMA), weights, **options)


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    rows = [(1, "tiny", 10), (2, "small", 100), (3, "large", 890), (4, "unlisted", 200)]
    mixed = run_pareto_mix(
        spark, rows, [("tiny", 5), ("small", 2), ("large", 1), ("absent", 9)]
    )
    expected = [("tiny", 30.0), ("small", 300.0), ("large", 870.0), ("unlisted", 0.0)]
    assert_rows(collect_sorted(mixed, "source", "target"), expected)
    assert collect_sorted(mixed, "doc_id", "copies") == [(1, 3), (2, 3), (3, 1), (4, 0)]


def test_sample_is_prefix_of_pareto_order_regardless_of_partitioning(spark):
    rng = Random(1)
    rows = [
        (
            n,
            rng.choice(["hot"] * 5 + ["a", "b", None]),
            int(rng.paretovariate(1) * 9),
            n % 5 / 4,
        )
        for n in range(1_500)
    ]
    weights = [("hot", 2), ("a", 1.3), ("b", 1), (None, 0.3)]
    mixed = run_pareto_mix(spark, rows, weights, preference=col("liking"))
    with_uniform = mixed.withColumn(
        "u", _hash_to_uniform(lit(0), col("doc_id"), col("size"))
    )
    by_source = defaultdict(list)
    for row in with_uniform.collect():
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        source_rows.sort(
            key=lambda row: row.u / (1 - row.u) / (row.inclusion / (1 - row.inclusion))
        )
        full_copies, remaining_budget = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        assert sum(row.inclusion * row.size for row in source_rows) == pytest.approx(
            remaining_budget
        )
        for row in source_rows:
            assert row.copies == full_copies + (row.size / 2 <= remaining_budget)
            remaining_budget -= row.size
    rng.shuffle(rows)
    assert collect_sorted(
        run_pareto_mix(spark, rows, weights, preference=col("liking"))
    ) == collect_sorted(mixed)


def test_unit_sizes_give_fixed_sample_size_matching_inclusion_probabilities(spark):
    rows = [(n, "only", 1, float(n % 2)) for n in range(10_000)]
    mixed = run_pareto_mix(
        spark, rows, [("only", 1)], share=0.3, preference=col("liking")
    )
    sample_counts = Counter(
        round(p, 9)
        for p, copies in collect_sorted(mixed, "inclusion", "copies")
        if copies
    )
    assert sample_counts.total() == 3_000
    assert sample_counts == {
        0.15: pytest.approx(750, abs=70),
        0.45: pytest.approx(2_250, abs=70),
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, 4),
        (1, None, 4),
        (1, None, 4),
        (2, None, None),
        (3, "blank", 0),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, SIZED_DOCUMENT_SCHEMA),
        "key",
        "plan",
        "unit",
        "copies",
        "copy",
    )
    weights = table(
        spark, [(None, 1), ("blank", 1)], {"source": "string", "weight": "double"}
    )
    mixed = pareto_mix(docs, weights, share=2, preference=col("liking"))
    assert collect_sorted(mixed, "doc_id", "copies") == [
        (None, 2),
        (1, 2),
        (1, 2),
        (2, 0),
        (3, 0),
    ]
    copies = collect_sorted(
        repeat_copies(mixed).filter("key = 'mine'"), "doc_id", "copy"
    )
    assert copies == [(None, 0), (None, 1), (1, 0), (1, 0), (1, 1), (1, 1)]
    assert collect_sorted(run_pareto_mix(spark, [], [("a", 1)])) == []
    assert collect_sorted(
        run_pareto_mix(spark, [(1, "a", 5)], []), "target", "copies"
    ) == [(0.0, 0)]
