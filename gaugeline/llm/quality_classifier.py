"""Document quality classifier trained with weak supervision (Ratner et al., 2016).

Overlapping labelling functions vote good, bad or abstain on each document, so no manual labels are
needed. Spark counts the vote patterns across the corpus, and expectation-maximisation (Dawid and
Skene, 1979) estimates each labeller's accuracy from those counts. The posterior labels of a sample
are then used to train a logistic regression on hashed words and word shapes, which can also score
documents on which the labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, inf
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from zstandard import ZstdCompressor

from gaugeline.llm.frames import store, workspace
from gaugeline.llm.tokens import (
    combine,
    hash_strings,
    hash_ngrams,
    slice_batches,
    tokenize,
)
from gaugeline.llm.training import fit_and_average

BAD, GOOD, ABSTAIN = range(3)
# Caps the number of vote patterns at 3 ** 12, few enough to collect to the driver.
_MAX_LABELLERS = 12
_SHARD_BYTES = 4 * 2**20
# Shape of a normal prose word, with optional brackets or quotes and one trailing punctuation mark.
_PLAIN_WORD_SHAPE = (
    r"""^[\p{Ps}\p{Pi}"'¿¡]*a([-'’.]a)*[\p{Pe}\p{Pf}"']*[.,;:?!]?["”]?$"""
)


class Labeller(NamedTuple):
    """A labelling function that votes by comparing ``signal`` with two thresholds.

    Votes good if the signal is at ``good`` or better, and bad if it is at ``bad`` or worse.
    Abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    signal: str
    good: float
    bad: float
    min_words: int = 1


LABELLERS = (
    Labeller("symbol_words", good=0.02, bad=0.2),
    Labeller("capital_words", good=0.1, bad=0.5, min_words=3),
    Labeller("plain_words", good=0.85, bad=0.6, min_words=10),
    Labeller("short_words", good=0.15, bad=0.08, min_words=25),
    Labeller("sentence_ends", good=0.03, bad=0.01, min_words=50),
    Labeller("commonest_word", good=0.12, bad=0.25, min_words=25),
    Labeller("repeated_phrases", good=0.15, bad=0.45, min_words=10),
    Labeller("repeated_lines", good=-inf, bad=0.45),
    Labeller("compressed_size", good=0.33, bad=0.25, min_words=25),
)


@dataclass(frozen=True)
class LabelModel:
    """Holds the class ``prior`` and the vote ``likelihood``, indexed by labeller, vote and class.

    Abstentions are ignored, because many labellers abstain on short texts regardless of quality.
    """

    labellers: Sequence[Labeller]
    prior: np.ndarray
    likelihood: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_likelihood_ratios = np.log(
            self.likelihood[..., GOOD] / self.likelihood[..., BAD]
        )
        log_odds = np.tensordot(_one_hot(votes), log_likelihood_ratios)
        return _sigmoid(log_odds + np.log(self.prior[GOOD] / self.prior[BAD]))

    def accuracies(self) -> list[float]:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.likelihood * self.prior
        return (joint.trace(axis1=1, axis2=2) / joint.sum(axis=(1, 2))).tolist()


@dataclass(frozen=True)
class QualityClassifier:
    """Holds the label model and the hashed feature ``weights``, whose last element is the bias."""

    label_model: LabelModel
    weights: np.ndarray

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality``, the probability of the good class, and a ``kept`` flag to ``docs``.

        Rows are scored independently, without a shuffle. A text with no words has quality 0.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            scores = [
                _score(_TextFeatures(batch["text"]), weights.value) for batch in batches
            ]
            return pa.array(np.concatenate(scores))

        # Mark the UDF nondeterministic, or Spark runs it twice: for a filter and for the column.
        scored = docs.withColumn(
            "quality", predict_quality.asNondeterministic()("text")
        )
        return scored.withColumn("kept", col("quality") >= threshold)


def fit_quality_classifier(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    training_documents: int = 20_000,
    dimension: int = 2**18,
    seed: int = 0,
) -> QualityClassifier:
    """Fit the label model on all rows of ``docs``, and the scorer on a sample of them.

    ``training_documents`` is the expected sample size; rows are sampled by a hash of id and text.
    ``dimension`` is the number of hashed features. Duplicate rows are counted separately, and
    texts with no words are ignored. If the corpus has no text, the fitted model predicts 0.5.
    """
    if not 3 <= len(labellers) <= _MAX_LABELLERS:
        raise ValueError(f"accuracies can be told from 3 to {_MAX_LABELLERS} labellers")
    count_patterns = partial(_count_vote_patterns, labellers=labellers)
    counts = docs.select("text").mapInArrow(
        count_patterns, "pattern bigint, count bigint"
    )
    counts = store(
        counts.groupBy("pattern").agg(F.sum("count").alias("count"))
    ).toArrow()
    patterns, doc_counts = (
        column.to_numpy() for column in counts.sort_by("pattern").columns
    )
    votes = patterns[:, None] // 3 ** np.arange(len(labellers)) % 3
    label_model = fit_label_model(labellers, votes, doc_counts)

    hashed = docs.select(xxhash64(lit(seed), "doc_id", "text").alias("draw"), "text")
    in_sample = pmod("draw", lit(max(1, int(doc_counts.sum())))) < training_documents
    fit = partial(_fit_scorer, label_model=label_model, dimension=dimension)
    with workspace(docs.sparkSession) as save:
        sample = save(
            hashed.filter(in_sample).withColumn("bytes", octet_length("text"))
        )
        n_shards = ceil(
            sample.agg(zeroifnull(F.sum("bytes"))).first()[0] / _SHARD_BYTES
        )
        return QualityClassifier(
            label_model, fit_and_average(sample, n_shards, fit, dimension + 1)
        )


def fit_label_model(
    labellers: Sequence[Labeller],
    votes: np.ndarray,
    counts: np.ndarray,
    iterations: int = 200,
) -> LabelModel:
    """Fit a label model by expectation-maximisation on distinct ``votes`` rows and ``counts``.

    The initial probability of the bad class is 0, 0.5 or 1 for zero, one or at least two bad votes.
    Majority voting would be too strict, since each type of bad text triggers only a few labellers.
    """
    one_hot_votes = _one_hot(votes)
    p_good = 1 - np.minimum((votes == BAD).sum(axis=1), 2) / 2
    # Smooth with pseudo-counts that assume each labeller is better than chance. This keeps the two
    # classes distinguishable when the corpus contains only one of them.
    pseudo_counts = 1 + 2 * np.eye(2)
    for _ in range(iterations):
        expected_counts = np.column_stack([1 - p_good, p_good]) * counts[:, None]
        freqs = (
            np.tensordot(one_hot_votes, expected_counts, axes=(0, 0)) + pseudo_counts
        )
        prior = expected_counts.sum(axis=0) + 1
        model = LabelModel(
            labellers, prior / prior.sum(), freqs / freqs.sum(axis=1, keepdims=True)
        )
        p_good, prev_p_good = model.posterior(votes), p_good
        if np.allclose(p_good, prev_p_good, atol=1e-7):
            break
    return model


def _one_hot(votes: np.ndarray) -> np.ndarray:
    return (votes[:, :, None] == [BAD, GOOD]).astype(float)


class _TextFeatures:
    """Labeller signals and scorer features for a batch. Each distinct word is processed once."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts, self.tokens = texts, tokenize(texts)
        words = self.tokens.words
        codes = self.tokens.codes
        self.owners = self.tokens.owners()
        self.hashes = hash_strings(words)
        # An outline replaces each alphanumeric run with "a": "(well-known)." becomes "(a-a).".
        self.outlines = pc.replace_substring_regex(
            words, r"[\pL\pM\pN]+", "a"
        ).dictionary_encode()
        trimmed = pc.ascii_trim(words, punctuation)
        self.core_length = pc.utf8_length(trimmed).to_numpy()
        self.in_capitals = _to_numpy_mask(pc.utf8_is_upper(trimmed)) & (
            self.core_length > 1
        )

        trigrams = hash_ngrams(self.hashes[codes] + self.owners.astype(np.uint64), 3)
        order = np.argsort(trigrams)
        is_duplicate = np.diff(trigrams[order]) == 0
        self.repeated = np.zeros(len(codes), bool)
        self.repeated[order[1:][is_duplicate]] = self.repeated[
            order[:-1][is_duplicate]
        ] = True

    def signals(self) -> dict[str, np.ndarray]:
        """Return the per-text ratios, from 0 to 1, that a :class:`Labeller` can vote on."""
        codes = self.tokens.codes
        n_words = np.maximum(self.tokens.lengths, 1)
        is_plain = self._outlined(_PLAIN_WORD_SHAPE)
        masks = {
            "symbol_words": self._outlined(r"[#*$%&|<>{}\\^~]"),
            "capital_words": self.in_capitals,
            "plain_words": is_plain,
            "short_words": is_plain & (self.core_length <= 3),
            "sentence_ends": is_plain & self._outlined(r"""[.?!]["”]?$"""),
        }
        ratios = {
            name: self.tokens.sums(mask[codes]) / n_words
            for name, mask in masks.items()
        }
        text_indices, _, counts = self._tally(codes, max(1, len(self.hashes)))
        top_word_counts = np.zeros(len(n_words), np.int64)
        np.maximum.at(top_word_counts, text_indices, counts)
        texts = self.texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        compress = ZstdCompressor(level=1).compress
        return ratios | {
            "commonest_word": top_word_counts / n_words,
            "repeated_phrases": self.tokens.sums(self.repeated) / n_words,
            "repeated_lines": np.array([_duplicate_line_ratio(text) for text in texts]),
            "compressed_size": np.array(
                [len(compress(t)) / max(1, len(t)) for t in texts]
            ),
        }

    def votes(self, labellers: Sequence[Labeller]) -> np.ndarray:
        signals, columns = self.signals(), []
        for name, good, bad, min_words in labellers:
            sign = 1 if good < bad else -1
            too_short = self.tokens.lengths < min_words
            conditions = [
                sign * signals[name] >= sign * bad,
                sign * signals[name] <= sign * good,
            ]
            columns.append(
                np.select([too_short, *conditions], [ABSTAIN, BAD, GOOD], ABSTAIN)
            )
        return np.column_stack(columns)

    def features(self, dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format, as rows, columns and values.

        Each value is the square root of a hashed word's or shape's relative frequency in a text.
        A shape encodes a word's outline, case, length bucket and whether it starts a repeated
        trigram.
        """
        outline_hashes = hash_strings(self.outlines.dictionary)[
            self.outlines.indices.to_numpy()
        ]
        shape_flags = (2 * self.in_capitals + (self.core_length > 3)).astype(np.uint64)
        word_buckets, shape_buckets = (
            (hashes % np.uint64(dimension)).astype(np.int64)[self.tokens.codes]
            for hashes in (self.hashes, combine([outline_hashes, shape_flags]))
        )
        feature_groups = (word_buckets, (shape_buckets + self.repeated) % dimension)
        group_counts = [self._tally(group, dimension) for group in feature_groups]
        rows, columns, counts = map(np.concatenate, zip(*group_counts))
        return rows, columns, np.sqrt(counts / self.tokens.lengths[rows])

    def _outlined(self, pattern: str) -> np.ndarray:
        matches = _to_numpy_mask(
            pc.match_substring_regex(self.outlines.dictionary, pattern)
        )
        return matches[self.outlines.indices.to_numpy()]

    def _tally(
        self, values: np.ndarray, bound: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count each distinct (text index, value) pair. Values must be less than ``bound``."""
        pairs, counts = np.unique(self.owners * bound + values, return_counts=True)
        return *np.divmod(pairs, bound), counts


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _duplicate_line_ratio(text: bytes) -> float:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return 1 - len(set(lines)) / len(lines) if lines else 0.0


def _count_vote_patterns(
    batches: Iterable[pa.RecordBatch], labellers: Sequence[Labeller]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        text_features = _TextFeatures(batch["text"])
        votes = text_features.votes(labellers)[text_features.tokens.lengths > 0]
        patterns, counts = np.unique(
            votes @ 3 ** np.arange(len(labellers)), return_counts=True
        )
        yield pa.record_batch({"pattern": patterns, "count": counts})


def _fit_scorer(
    shard: pa.Table,
    label_model: LabelModel,
    dimension: int,
    steps: int = 80,
    penalty: float = 1e-4,
) -> np.ndarray:
    """Fit a logistic regression to the posterior labels using gradient descent with momentum."""
    text_features = _TextFeatures(shard["text"].combine_chunks())
    labels = label_model.posterior(text_features.votes(label_model.labellers))
    has_words = text_features.tokens.lengths > 0
    sample_weights = has_words / max(1, has_words.sum())
    rows, columns, values = text_features.features(dimension)
    weights, velocity = np.zeros((2, dimension + 1))
    for _ in range(steps):
        logits = np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]
        errors = (_sigmoid(logits) - labels) * sample_weights
        gradient = np.append(
            np.bincount(columns, values * errors[rows], dimension), errors.sum()
        )
        velocity = 0.9 * velocity + gradient + penalty * weights
        weights -= 3 * velocity
    return weights


def _score(text_features: _TextFeatures, weights: np.ndarray) -> np.ndarray:
    rows, columns, values = text_features.features(len(weights) - 1)
    logits = (
        np.bincount(rows, values * weights[columns], len(text_features.texts))
        + weights[-1]
    )
    return _sigmoid(logits) * (text_features.tokens.lengths > 0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
