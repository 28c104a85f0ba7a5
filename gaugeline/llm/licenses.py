"""Detect license notices using conditional compression.

A block of text that resembles a template compresses better with that template as zstandard's raw
dictionary than on its own. Candidate blocks are document spans that are dense in template bigrams,
excluding those with too few words from any template to match it. Each block is compressed with
every template, the savings are ranked, and the best matches are verified word by word, because one
word (``NC``, ``Lesser``, ``not``) can change the license while barely affecting the compressed
size. Documents are scanned within their partitions, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort, arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gaugeline.llm.license_templates import (
    LICENSE_NAME_TOKENS,
    NEGATIONS,
    TEMPLATES,
    Template,
)

_NOTICES = """array<struct<
    license string, start bigint, end bigint, saved_bytes int, similarity double, confirmed boolean,
    differences array<struct<expected string, found string>>>>"""

_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
# The maximum gap of unmatched words within a block, and the context words kept on each side.
_GAP, _MARGIN = 12, 2
# A candidate template must save at least this fraction of the bytes it saves on its own text.
_WINNING_SHARE = 0.4

Words = tuple[str, ...]


class _Notice(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    confirmed: bool
    differences: list[tuple[str, str]]

    def merit(self) -> float:
        """Return a ranking score that weights matching words +1 and mismatched words -2."""
        return (self.end - self.start) * (3 * self.similarity - 2)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add the ``notices`` found in each ``text`` and the sorted ``licenses`` they confirm.

    Each notice has its ``license``, the character range from ``start`` to ``end`` (exclusive), the
    ``saved_bytes`` of its template, their ``similarity`` (the fraction of matching words), and the
    ``differences`` as ``expected`` and ``found`` text. Case and punctuation are ignored. A notice
    is not ``confirmed`` if it is negated, or differs in a negation, a name, a version or its
    template's cue; such texts need manual review. When notices overlap, only the best match is
    reported.

    Each row is scanned independently and in full. A null or empty text has no notices.
    """
    _Scanner(templates, min_similarity)
    notices_type = DataType.fromDDL(_NOTICES)

    @arrow_udf(notices_type)
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(templates, min_similarity)
        for texts in batches:
            notices = [scanner.scan(text) if text else [] for text in texts.to_pylist()]
            yield pa.array(notices, to_arrow_type(notices_type))

    confirmed_licenses = F.filter("notices", lambda notice: notice["confirmed"])[
        "license"
    ]
    scanned = docs.withColumn("notices", find_notices(make_valid_utf8("text")))
    return scanned.withColumn(
        "licenses", array_sort(array_distinct(confirmed_licenses))
    )


class _Scanner:
    """A template matcher built once per task. Notices repeat, so recent blocks are cached."""

    def __init__(self, templates: Sequence[Template], min_similarity: float) -> None:
        if not templates or not 2 / 3 < min_similarity <= 1:
            raise ValueError("need templates, and a similarity above two thirds")
        self._templates = templates
        self._min_similarity = min_similarity
        self._wordings = [
            tuple(_WORD.findall(template.wording.lower())) for template in templates
        ]
        self._pairs = {
            bigram for wording in self._wordings for bigram in pairwise(wording)
        }
        self._alone = _build_compressor(None)
        self._given = [_build_compressor(wording) for wording in self._wordings]
        self._own_savings = [self._savings(w)[i] for i, w in enumerate(self._wordings)]
        for template, wording, saved_bytes in zip(
            templates, self._wordings, self._own_savings
        ):
            if template.cue not in wording or len(wording) < 2 or saved_bytes <= 0:
                raise ValueError(
                    f"{template.license}: the wording is too short or lacks its cue"
                )
        self._longest = 2 * max(map(len, self._wordings))
        self._best = lru_cache(4_096)(self._best)

    def scan(self, text: str) -> list[_Notice]:
        candidates = list(self._candidates(tuple(map(str.lower, _WORD.findall(text)))))
        word_matches = list(_WORD.finditer(text)) if candidates else []
        notices, covered_positions = [], set()
        for notice in sorted(candidates, key=lambda n: (-n.merit(), n.confirmed)):
            if covered_positions.isdisjoint(span := range(notice.start, notice.end)):
                covered_positions.update(span)
                start = word_matches[span[0]].start()
                end = word_matches[span[-1]].end()
                notices.append(notice._replace(start=start, end=end))
        return sorted(notices, key=lambda notice: notice.start)

    def _candidates(self, words: Words) -> Iterator[_Notice]:
        """Yield the best notice in each block, then search the remaining words on either side."""
        blocks = list(self._blocks(words))
        while blocks:
            start, end = blocks.pop()
            if end - start > 1 and (best := self._best(words[start:end])):
                yield (
                    notice := best._replace(
                        start=start + best.start, end=start + best.end
                    )
                )
                blocks += [(start, notice.start), (notice.end, end)]

    def _blocks(self, words: Words) -> Iterator[tuple[int, int]]:
        """Yield spans of template bigrams, chunking long spans with an overlap of a full notice."""
        spans = []
        for position, bigram in enumerate(pairwise(words)):
            if bigram in self._pairs:
                if not spans or position - spans[-1][1] > _GAP:
                    spans.append([max(0, position - _MARGIN), 0])
                spans[-1][1] = min(len(words), position + 2 + _MARGIN)
        for first, end in spans:
            for start in range(
                first, max(first + 1, end - self._longest), self._longest
            ):
                yield start, min(end, start + 2 * self._longest)

    def _savings(self, block: Words) -> list[int]:
        content = _encode_block(block)
        baseline_size = len(self._alone.compress(content))
        return [
            baseline_size - len(compressor.compress(content))
            for compressor in self._given
        ]

    def _may_be_similar(self, block: Words) -> bool:
        """Prefilter by template word coverage, which bounds similarity, so no notice is missed."""
        in_block = set(block).__contains__
        threshold = self._min_similarity
        return any(
            len(block) / len(wording) >= threshold
            and sum(map(in_block, wording)) / len(wording) >= threshold
            for wording in self._wordings
        )

    def _best(self, block: Words) -> _Notice | None:
        if not self._may_be_similar(block):
            return None
        savings = dict(enumerate(self._savings(block)))
        candidates = (
            _compare_to_template(
                self._templates[i], self._wordings[i], block, savings[i]
            )
            for i in sorted(savings, key=savings.get, reverse=True)
            if savings[i] >= _WINNING_SHARE * self._own_savings[i]
        )
        matches = (
            notice for notice in candidates if notice.similarity >= self._min_similarity
        )
        return max(matches, key=_Notice.merit, default=None)


def _compare_to_template(
    template: Template, wording: Words, block: Words, saved_bytes: int
) -> _Notice:
    """Build a notice from the diff between ``wording`` and the best-matching part of ``block``."""
    runs = _find_densest_runs(
        SequenceMatcher(None, wording, block, autojunk=False).get_matching_blocks()
    )
    start = runs[0].b
    end = runs[-1].b + runs[-1].size
    wording_end = runs[-1].a + runs[-1].size
    differences = [
        (wording[: runs[0].a], block[max(0, start - runs[0].a) : start]),
        *(
            (wording[x.a + x.size : y.a], block[x.b + x.size : y.b])
            for x, y in pairwise(runs)
        ),
        (wording[wording_end:], block[end : end + len(wording) - wording_end]),
    ]
    differences = [pair for pair in differences if any(pair)]
    n_matched = sum(run.size for run in runs)
    similarity = n_matched / (
        n_matched + sum(max(map(len, pair)) for pair in differences)
    )
    # Treat inserted numbers as list numbering. A missing or replaced version still counts.
    changed = {word for expected, _ in differences for word in expected}
    changed |= {word for _, found in differences for word in found if word.isalpha()}
    negated = not NEGATIONS.isdisjoint(block[max(0, start - _MARGIN) : start])
    confirmed = not negated and changed.isdisjoint(
        LICENSE_NAME_TOKENS | NEGATIONS | {template.cue}
    )
    text_diffs = [
        (" ".join(expected), " ".join(found)) for expected, found in differences
    ]
    return _Notice(
        template.license, start, end, saved_bytes, similarity, confirmed, text_diffs
    )


def _find_densest_runs(runs: list[Match]) -> list[Match]:
    """Return the consecutive ``runs`` that maximize matched words minus the block's gap words."""
    best_runs = runs[:1]
    best_score = 0
    start = 0
    score = 0
    for i, run in enumerate(runs[:-1]):
        if i:
            score -= run.b - (runs[i - 1].b + runs[i - 1].size)
        if score < 0:
            start, score = i, 0
        score += run.size
        if score >= best_score:
            best_runs, best_score = runs[start : i + 1], score
    return best_runs


def _build_compressor(wording: Words | None) -> zstandard.ZstdCompressor:
    dictionary = wording and zstandard.ZstdCompressionDict(
        f" {' '.join(wording)} ".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=12, dict_data=dictionary)


def _encode_block(block: Words) -> bytes:
    """Encode a block as bytes, padded so that zstandard does not leave short ones uncompressed."""
    return f" {' '.join(block)} ".encode() + bytes(64)
