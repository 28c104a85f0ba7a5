"""Vectorised tokenization and n-gram hashing with NumPy, for operators running in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_SLICE_BYTES = 4 * 2**20
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of a batch, in order. ``codes`` index the distinct ``words``."""

    words: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        sums = np.zeros(len(self.lengths))
        has_words = self.lengths > 0
        starts = self.lengths.cumsum() - self.lengths
        sums[has_words] = np.add.reduceat(values, starts[has_words], dtype=np.float64)
        return sums


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace. A null text produces no tokens."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def combine(hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row. Column order matters."""
    combined = np.uint64(0)
    for column in hashes:
        combined = (combined ^ column) * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive token hashes."""
    count = max(0, len(hashes) - ngram_size + 1)
    return combine(hashes[offset : offset + count] for offset in range(ngram_size))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices with a few megabytes of ``text`` each, to bound the size of derived arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(sizes.cumsum(dtype=np.int64) // _SLICE_BYTES)) + 1
        )
        for start, stop in pairwise([0, *boundaries, len(sizes)]):
            if stop > start:
                yield batch.slice(start, stop - start)


def to_list_array(values: np.ndarray, lengths: Iterable[int]) -> pa.ListArray:
    """Split ``values`` into lists of the given ``lengths``.

    uint64 hashes are reinterpreted as int64, because Spark has no unsigned integer types.
    """
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(offsets, signed)
