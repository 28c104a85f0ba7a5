from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import product
from math import log10
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm.gru import END_SYMBOL, Network
from gaugeline.llm.language_model import _get_suffix_symbols, fit_language_model
from tests.llm.corpus import (
    documents,
    rare_words,
    split,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted

TINY_NETWORK = Network(hidden=5, classes=3, class_size=4, window=6)


def reference_log_likelihood(weights: np.ndarray, symbols: list[int]) -> float:
    layers = TINY_NETWORK._layers(weights)
    state = np.zeros(TINY_NETWORK.hidden)
    total = 0.0
    for previous, symbol in zip([END_SYMBOL, *symbols], symbols):
        input_proj = np.split(
            layers.from_input @ layers.embedding[previous] + layers.bias[:, 0], 3
        )
        state_proj = np.split(layers.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, member_id = divmod(symbol, TINY_NETWORK.class_size)
        for matrix, target in (
            (layers.to_class, class_id),
            (layers.to_member[class_id], member_id),
        ):
            logits = matrix @ np.append(state, 1)
            total += logits[target] - np.log(np.exp(logits).sum())
    return total


def test_batched_log_likelihoods_match_sequential_reference():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=TINY_NETWORK.size)
    sequences = [
        [*rng.integers(1, TINY_NETWORK.symbols, size), END_SYMBOL]
        for size in [0, 1, 5, 6, 40] * 6
    ]
    lengths = np.array([len(seq) for seq in sequences])
    actual = TINY_NETWORK.log_likelihoods(weights, np.concatenate(sequences), lengths)
    assert actual == pytest.approx(
        [reference_log_likelihood(weights, seq) for seq in sequences]
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(2)
    weights = rng.normal(size=TINY_NETWORK.size)
    sequences = [[3, 11, END_SYMBOL], [5, 5, END_SYMBOL], [7, 1, 2, 9, 4, END_SYMBOL]]
    targets = np.concatenate(sequences).reshape(2, 6).T
    gradient, _ = TINY_NETWORK.gradient(
        weights, np.roll(targets, 1, axis=0), targets, np.ones((5, 2))
    )

    def loss(params: np.ndarray) -> float:
        return (
            -sum(reference_log_likelihood(params, seq) for seq in sequences)
            / targets.size
        )

    steps = 1e-6 * np.eye(TINY_NETWORK.size)
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_model_beats_unigram_baseline_on_held_out_single_topic_text_but_not_mixed_text(
    spark,
):
    rng = Random(3)
    topics = [rare_words(rng, 20) for _ in range(4)]
    texts = [" ".join(rng.choices(topics[n % 4], k=60)) for n in range(840)]
    mixed_texts = [
        " ".join(rng.choice(rng.choice(topics)) for _ in range(60)) for _ in range(40)
    ]
    model = fit_language_model(documents(spark, texts[40:]), shard_tokens=5_000)
    scores = model.score(documents(spark, texts[:40] + mixed_texts))
    gains = [
        (score - base) / 61
        for _, score, base in collect_sorted(scores, "doc_id", "score", "base_score")
    ]
    assert min(gains[:40]) > 0.7 * log10(4) and max(gains[40:]) < 0
    refit_model = fit_language_model(
        documents(spark, texts[40:]).repartition(3), shard_tokens=5_000
    )
    assert refit_model.weights == pytest.approx(model.weights, abs=1e-5)


def test_counts_are_exact_for_broadcast_and_joined_words_and_edge_case_rows(spark):
    rng = Random(4)
    words = rare_words(rng, 300)
    long_text = " ".join(
        rng.choices(words, [1 / (n + 1) for n in range(300)], k=30_000)
    )
    train_rows = [
        (1, long_text),
        (2, None),
        (None, "Éa ÉA\x0bb\xa0c"),
        (3, "B b"),
        (3, "B b"),
    ]
    eval_rows = [
        *train_rows,
        (4, ""),
        (5, " \n"),
        (6, f"éa unseen {words[-1]} {words[0]}"),
    ]
    model = fit_language_model(
        table(spark, train_rows), TINY_NETWORK, phases=2, frequent_words=50
    )

    def tokenize(text: str | None) -> list[bytes]:
        return [word.encode().lower() for word in split(text)] + [b""]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in eval_rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(log10((count + 1) / smoothed_total) for count in token_counts)
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    scores = model.score(
        with_conflicting_columns(table(spark, eval_rows), "score", "row", "draw")
    )
    assert_rows(
        collect_sorted(scores, "doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    assert model.train_tokens == counts.total() and not model.rare_words.isEmpty()
    assert all(-np.inf < score < 0 for (score,) in collect_sorted(scores, "score"))


def test_token_probabilities_sum_to_one(spark):
    words = rare_words(Random(5), 30)
    model = fit_language_model(
        documents(spark, [" ".join(words + words[:9])]), TINY_NETWORK, phases=1
    )
    pairs = ["".join(pair) for pair in product(ascii_lowercase, repeat=2)]
    oov_words = dict(
        zip(_get_suffix_symbols(pa.array(pairs), TINY_NETWORK.symbols), pairs)
    ).values()
    # Without output weights every step has the same distribution, so the end token can be divided out.
    unigram_model = replace(
        model,
        weights=TINY_NETWORK.initial_weights(
            np.arange(1.0, TINY_NETWORK.symbols + 1), 0
        ),
    )
    scores = unigram_model.score(documents(spark, ["", *words, *oov_words]))
    end_prob, *doc_probs = (
        10**score for _, score in collect_sorted(scores, "doc_id", "score")
    )
    assert end_prob + sum(doc_probs) / end_prob == pytest.approx(1, abs=1e-5)


def test_handles_empty_input(spark):
    model = fit_language_model(documents(spark, []), TINY_NETWORK, phases=1)
    assert collect_sorted(model.score(documents(spark, []))) == []
    (row,) = collect_sorted(
        model.score(documents(spark, ["a b"])), "n_known", "base_score", "score"
    )
    assert row == pytest.approx((0, 0, -3 * log10(TINY_NETWORK.symbols)))
