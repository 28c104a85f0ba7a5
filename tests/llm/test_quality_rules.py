from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb
from random import Random

from pyspark.sql.functions import col

from gaugeline.llm.quality_rules import (
    Rule,
    _max_tolerated_failures,
    apply_risk_controlled_rules,
    compute_text_statistics,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    rare_words,
    split,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted

STRATIFIED_SCHEMA = {**DOCUMENT_SCHEMA, "lang": "string"}
LABEL_SCHEMA = {"doc_id": "bigint", "quality": "bigint"}


def reference_statistics(text: str | None) -> tuple[int, ...]:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_tolerated_count(n: int, rate: Fraction, alpha: Fraction) -> int:
    pmf = (
        comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(int(n * rate) + 1)
    )
    return sum(cdf <= alpha for cdf in accumulate(pmf)) - 1


def test_text_statistics_match_reference(spark):
    rng = Random(1)
    alphabet = ["a", "b", "É", "#", "😀", " ", " ", " ", "\n", "\t", "\r", "\xa0"]
    texts = ["".join(rng.choices(alphabet, k=size)) for size in range(0, 400, 3)]
    texts += [None, "a a a", "a a a a", " \n \n", " ".join(rare_words(rng, 80_000) * 2)]
    stats = compute_text_statistics(documents(spark, texts)).drop(
        "n_capitals", "n_lines"
    )
    assert collect_sorted(stats) == [
        (n, *reference_statistics(text)) for n, text in enumerate(texts)
    ]


def test_binomial_bound_is_exact(spark):
    sizes = [1, 58, 59, 60, 93, 500, 20_000]
    sizes_df = table(spark, zip(sizes), {"n": "bigint"})
    actual = collect_sorted(
        sizes_df.withColumn("k", _max_tolerated_failures(col("n"), 0.05, 0.05))
    )
    assert actual[:-1] == [
        (n, reference_tolerated_count(n, *[Fraction(1, 20)] * 2)) for n in sizes[:-1]
    ]
    assert actual[1:3] == [(58, -1), (59, 0)] and actual[-1] == (20_000, 949)


def test_selects_strictest_cutoff_within_risk_bound_per_stratum(spark):
    rng = Random(2)
    strata = {"tidy": (2_000, 30), None: (2_000, 70), "scarce": (40, 30)}
    rows = [
        (f"w{n} " + "#" * rng.randrange(symbol_limit), lang)
        for lang, (count, symbol_limit) in strata.items()
        for n in range(count)
    ]
    docs = table(spark, ((n, *row) for n, row in enumerate(rows)), STRATIFIED_SCHEMA)
    labels = table(spark, ((n, 1) for n in range(0, len(rows), 2)), LABEL_SCHEMA)
    rule = Rule("symbols", "n_symbols", 100.5, 0.5)
    options = {
        "max_false_rejection": 0.1,
        "rules": [rule],
        "levels": 100,
        "min_words": 0,
    }
    result = apply_risk_controlled_rules(docs, labels, **options)

    cutoffs = {row.stratum: row.cutoffs.symbols for row in result.cutoffs.collect()}
    assert cutoffs.pop("scarce") is None
    verdicts = collect_sorted(result.verdicts, "doc_id", "stratum", "n_symbols", "kept")
    assert all(kept == (n <= cutoffs.get(lang, n)) for _, lang, n, kept in verdicts)
    max_failures = reference_tolerated_count(
        1_000, Fraction(1, 10), Fraction(1, 20) / 3
    )
    for stratum, cutoff in cutoffs.items():
        holdout = [n for _, lang, n, _ in verdicts[::2] if lang == stratum]
        assert (
            sum(n > cutoff for n in holdout)
            <= max_failures
            < sum(n > cutoff - 1 for n in holdout)
        )
        assert (
            0
            < sum(not kept for _, lang, _, kept in verdicts[1::2] if lang == stratum)
            <= 100
        )


def test_handles_edge_case_rows(spark):
    clean_text = " ".join(rare_words(Random(3), 50))
    repetitive_text = "again " * 60
    rows = [
        (1, None, "en"),
        (2, repetitive_text, "en"),
        (None, clean_text, None),
        *[(3, clean_text, "en")] * 2,
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (4, clean_text, "en")], STRATIFIED_SCHEMA), "kept", "words"
    )
    labels = table(
        spark,
        [(1, 1), (2, None), (None, 1), (3, 1), (3, 0), (4, 1), (9, 1)],
        LABEL_SCHEMA,
    )
    result = apply_risk_controlled_rules(docs, labels)
    expected = [(None, True), (1, False), (2, False), (3, True), (3, True), (4, True)]
    assert collect_sorted(result.verdicts, "doc_id", "kept") == expected
    assert collect_sorted(result.cutoffs, "stratum", "holdout", "level") == [
        ("en", 1, None)
    ]
    unlabelled_result = apply_risk_controlled_rules(docs, labels.limit(0))
    assert collect_sorted(unlabelled_result.verdicts, "doc_id", "kept") == expected
    assert (
        collect_sorted(apply_risk_controlled_rules(docs.limit(0), labels).verdicts)
        == []
    )
