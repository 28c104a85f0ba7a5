from __future__ import annotations

from random import Random

import numpy as np
import pytest

from gaugeline.llm.quality_classifier import (
    ABSTAIN,
    GOOD,
    LABELLERS,
    fit_label_model,
    fit_quality_classifier,
)
from tests.llm.corpus import documents, junk, prose, table, with_conflicting_columns
from tests.support import collect_sorted


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, bool]]:
    rng = Random(seed)
    labels = [n % 5 > 0 for n in range(count)]
    return [
        ((prose if label else junk)(rng, rng.randint(2, 30)), label) for label in labels
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [text for text, _ in make_labelled_texts(1, 1_500)]
    return fit_quality_classifier(
        documents(spark, [*texts, None, ""]), training_documents=800
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    y_true = rng.random(50_000) < 0.75
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_correct = rng.random((len(y_true), 5)) < accuracies
    votes = np.where(
        rng.random(is_correct.shape) < 0.3, ABSTAIN, is_correct == y_true[:, None]
    )
    model = fit_label_model(
        LABELLERS[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert model.prior[GOOD] == pytest.approx(0.75, abs=0.015)
    majority_vote = 2 * (votes == GOOD).sum(axis=1) >= (votes != ABSTAIN).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        majority_vote == y_true
    ).mean() + 0.02


def test_classifies_held_out_documents_accurately(spark, classifier):
    texts, labels = zip(*make_labelled_texts(2, 500))
    predictions = collect_sorted(
        classifier.classify(documents(spark, texts)), "doc_id", "kept"
    )
    assert sum(kept == label for (_, kept), label in zip(predictions, labels)) >= 495


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = Random(3)
    docs = documents(spark, [prose(rng, rng.randint(1, 12)) for _ in range(600)])
    assert set(collect_sorted(fit_quality_classifier(docs).classify(docs), "kept")) == {
        (True,)
    }


def test_handles_edge_case_rows(spark, classifier):
    rng = Random(4)
    clean_text = prose(rng, 9)
    trailing_spam_text = f"{prose(rng, 200)} {'BUY### NOW$$$ ' * 100_000}"
    rows = [
        (None, clean_text),
        (1, None),
        (2, " \n"),
        (3, clean_text),
        (3, clean_text),
        (4, prose(rng, 5_000)),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (5, trailing_spam_text)]), "quality", "kept", "draw"
    )
    predictions = collect_sorted(classifier.classify(docs), "doc_id", "kept")
    assert [doc_id for doc_id, kept in predictions if kept] == [None, 3, 3, 4]
    untrained = fit_quality_classifier(docs.limit(0))
    assert collect_sorted(untrained.classify(docs.limit(0))) == []
    assert set(collect_sorted(untrained.classify(docs), "quality")) == {(0.0,), (0.5,)}
    blank_docs = documents(spark, [None, ""])
    assert (
        collect_sorted(fit_quality_classifier(blank_docs).classify(blank_docs), "kept")
        == [(False,)] * 2
    )
