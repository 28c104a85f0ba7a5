"""Score full documents with a GRU language model trained on the corpus.

Tokens are ASCII-lowercased words plus an end-of-document token. The network predicts symbols: end
of document, the most frequent words, and suffix buckets that hash the last two bytes of any other
word. Within a bucket, a word's probability is proportional to its add-one smoothed count over the
training corpus, with one count reserved for unseen words. The vocabulary is therefore open and
grows with the corpus, and probabilities sum to one.

Training runs for one epoch. Shards of similar size are trained in parallel, and their weights are
averaged after each of a few phases. Word counts are kept in a table in shared storage: the frequent
words, whose number is bounded, are broadcast, and the rest are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from gaugeline.llm.frames import store, workspace
from gaugeline.llm.gru import END_SYMBOL, Network
from gaugeline.llm.tokens import hash_strings, to_list_array, slice_batches, tokenize
from gaugeline.llm.training import fit_and_average
from gaugeline.operators.joins import lookup


class _Lexicon(NamedTuple):
    """Frequent words sorted by hash, and each symbol's total add-one smoothed count (``mass``).

    ``symbols`` is 0 for a word without a dedicated symbol.
    """

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    mass: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_words`` (``word``, ``count``) is read from shared storage."""

    network: Network
    weights: np.ndarray
    lexicon: Broadcast[tuple]
    rare_words: DataFrame
    train_documents: int
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the full text, with the hidden state carried across
        all its tokens, and ``perplexity`` is the per-token perplexity. ``base_score`` is the score
        of an add-one unigram baseline, and ``n_known`` counts the tokens seen in training. A null
        text has only the end-of-document token, and duplicate rows are scored separately.
        """
        scorer = partial(
            _score_batches,
            lexicon=self.lexicon,
            network=self.network,
            weights=self.weights,
        )
        schema = (
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint,"
            " log_counts double, rare array<bigint>, log_shares double"
        )
        scored = docs.select("doc_id", "text").mapInArrow(scorer, schema)
        scored = store(scored.withColumn("row", monotonically_increasing_id()))

        rare_tokens = scored.select("row", explode("rare").alias("word"))
        rare_stats = (
            lookup(rare_tokens, self.rare_words, ["word"], "inner")
            .groupBy("row")
            .agg(
                count("*").alias("n_seen"),
                F.sum(F.log10(col("count") + 1)).alias("log_seen"),
            )
        )
        n_tokens = col("n_tokens")
        n_unknown = size("rare") - zeroifnull("n_seen") + int(not self.train_documents)
        log_counts = col("log_counts") + zeroifnull("log_seen")
        log_counts += log10(self.train_documents + 1)
        log_total = log10(self.train_tokens + self.distinct_tokens + 1)
        score = log_counts + col("log_shares")
        return scored.join(rare_stats, "row", "left").select(
            "doc_id",
            n_tokens,
            (n_tokens - n_unknown).alias("n_known"),
            (log_counts - n_tokens * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )


def fit_language_model(
    docs: DataFrame,
    network: Network = Network(),
    phases: int = 4,
    learning_rate: float = 0.02,
    shard_tokens: int = 2**20,
    frequent_words: int = 2**22,
    seed: int = 0,
) -> LanguageModel:
    """Train on all of ``docs``, including duplicates. Empty input makes all symbols equally likely.

    Args:
        phases: The number of weight-averaging rounds. Each uses a disjoint set of documents.
        learning_rate: The initial learning rate, which decays linearly across phases.
        shard_tokens: The number of tokens per task in one phase, which bounds task memory.
        frequent_words: A word is broadcast if its relative frequency exceeds one in this many
            tokens, so fewer than this many are, at 18 bytes each. Must exceed ``network.symbols``.
    """
    if phases < 1 or frequent_words <= network.symbols:
        raise ValueError(
            "need at least one phase, and more frequent words than symbols"
        )
    counter = partial(_count_words, symbols=network.symbols)
    counts = docs.select("text").mapInArrow(
        counter, "word bigint, ending smallint, count bigint"
    )
    counts = store(counts.groupBy("word", "ending").agg(F.sum("count").alias("count")))
    n_documents = docs.count()
    n_words, n_distinct = counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    n_tokens = n_words + n_documents

    is_frequent = col("count") > n_tokens // frequent_words
    lexicon = _build_lexicon(
        counts, counts.filter(is_frequent), n_documents, network.symbols
    )
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(tuple(lexicon))
    hashed_docs = docs.select(
        xxhash64(lit(seed), "doc_id", "text").alias("draw"), "text"
    )
    encoder = partial(_encode_batches, lexicon=broadcast_lexicon)

    weights = network.initial_weights(lexicon.mass, seed)
    n_shards = ceil(n_tokens / phases / shard_tokens)
    with workspace(docs.sparkSession) as save:
        examples = save(hashed_docs.mapInArrow(encoder, "draw bigint, symbols binary"))
        for phase in range(phases):
            rate = learning_rate * (1 - phase / phases)
            phase_df = examples.filter(pmod("draw", lit(phases)) == phase)
            trainer = partial(_train_shard, network=network, weights=weights, rate=rate)
            weights = weights + fit_and_average(
                phase_df, n_shards, trainer, network.size
            ).astype(np.float32)
    rare_words = counts.filter(~is_frequent)
    distinct_tokens = n_distinct + bool(n_documents)
    return LanguageModel(
        network,
        weights,
        broadcast_lexicon,
        rare_words,
        n_documents,
        n_tokens,
        distinct_tokens,
    )


def _build_lexicon(
    counts: DataFrame, frequent_counts: DataFrame, n_documents: int, symbols: int
) -> _Lexicon:
    """Build the lexicon: half the symbols for the end token and top words, half for suffixes."""
    words = frequent_counts.toArrow().sort_by("word")
    hashes, suffixes, totals = (
        words[name].to_numpy() for name in ("word", "ending", "count")
    )
    top_indices = np.argsort(-totals, kind="stable")[: symbols // 2 - 1]
    word_ids = np.zeros(len(hashes), np.int16)
    word_ids[top_indices] = 1 + np.arange(len(top_indices))

    by_suffix = (
        counts.groupBy("ending").agg(F.sum(col("count") + 1).alias("mass")).toArrow()
    )
    mass = np.ones(symbols)
    mass[END_SYMBOL] += n_documents
    mass[word_ids[top_indices]] += totals[top_indices]
    mass[by_suffix["ending"].to_numpy()] += by_suffix["mass"].to_numpy()
    np.subtract.at(mass, suffixes[top_indices], totals[top_indices] + 1)
    # Append a sentinel with the maximum hash and a zero count to keep searchsorted in bounds.
    sentinel = np.iinfo(np.int64).max
    return _Lexicon(
        np.append(hashes, sentinel),
        np.pad(totals, (0, 1)),
        np.pad(word_ids, (0, 1)),
        mass,
    )


def _get_suffix_symbols(words: pa.Array, symbols: int) -> np.ndarray:
    suffixes = pc.binary_slice(words.cast(pa.large_binary()), -2).dictionary_encode()
    offset = symbols // 2
    suffix_symbols = offset + hash_strings(suffixes.dictionary) % np.uint64(
        symbols - offset
    )
    return suffix_symbols.astype(np.int16)[suffixes.indices.to_numpy()]


def _count_words(
    batches: Iterable[pa.RecordBatch], symbols: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens = tokenize(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {
                "word": hash_strings(tokens.words).view(np.int64),
                "ending": _get_suffix_symbols(tokens.words, symbols),
                "count": np.bincount(tokens.codes, minlength=len(tokens.words)),
            }
        )


class _Encoding:
    """A batch of texts encoded as one symbol ``stream``, with each word's hash and lexicon count."""

    def __init__(self, texts: pa.Array, lexicon: _Lexicon) -> None:
        self.tokens = tokenize(pc.ascii_lower(texts))
        self.hashes = hash_strings(self.tokens.words).view(np.int64)
        indices = np.searchsorted(lexicon.hashes, self.hashes)
        found = lexicon.hashes[indices] == self.hashes
        self.counts = lexicon.counts[indices] * found
        word_ids = lexicon.symbols[indices] * found
        symbols = np.where(
            word_ids,
            word_ids,
            _get_suffix_symbols(self.tokens.words, len(lexicon.mass)),
        )
        self.stream = np.insert(
            symbols[self.tokens.codes], self.tokens.lengths.cumsum(), END_SYMBOL
        )
        self.lengths = self.tokens.lengths + 1


def _encode_batches(
    batches: Iterable[pa.RecordBatch], lexicon: Broadcast[tuple]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        encoding = _Encoding(batch["text"], _Lexicon(*lexicon.value))
        documents = np.split(encoding.stream, encoding.lengths.cumsum()[:-1])
        symbols = pa.array([document.tobytes() for document in documents], pa.binary())
        yield pa.record_batch({"draw": batch["draw"], "symbols": symbols})


def _train_shard(
    shard: pa.Table, network: Network, weights: np.ndarray, rate: float
) -> np.ndarray:
    stream = np.frombuffer(b"".join(shard["symbols"].to_pylist()), np.int16)
    return network.train(weights, stream, rate) - weights


def _score_batches(
    batches: Iterable[pa.RecordBatch],
    lexicon: Broadcast[tuple],
    network: Network,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial scores and the ``rare`` words whose counts require a join.

    A token's probability is its add-one count times its symbol's probability per unit of mass.
    ``log_counts`` sums the log of the first factor over frequent words, and ``log_shares`` sums
    the log of the second over all tokens.
    """
    local_lexicon = _Lexicon(*lexicon.value)
    log_mass = np.log10(local_lexicon.mass)
    for batch in filter(len, batches):
        chunk_scores, streams = [], []
        for chunk in slice_batches([batch]):
            encoding = _Encoding(chunk["text"], local_lexicon)
            codes = encoding.tokens.codes
            doc_indices = encoding.tokens.owners()
            is_rare = (encoding.counts == 0)[codes]
            n_rare = np.bincount(doc_indices[is_rare], minlength=len(chunk))
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": encoding.lengths,
                "log_counts": encoding.tokens.sums(
                    np.log10(encoding.counts + 1)[codes]
                ),
                "rare": to_list_array(encoding.hashes[codes[is_rare]], n_rare),
            }
            chunk_scores.append(pa.record_batch(columns))
            streams.append(encoding.stream)
        scores = pa.concat_batches(chunk_scores)
        stream = np.concatenate(streams)
        lengths = scores["n_tokens"].to_numpy()
        log_shares = network.log_likelihoods(weights, stream, lengths) / log(10)
        log_shares -= np.add.reduceat(log_mass[stream], lengths.cumsum() - lengths)
        yield scores.append_column("log_shares", pa.array(log_shares))
