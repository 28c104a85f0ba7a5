"""Quality rules with risk-controlled cutoffs (Learn then Test; Angelopoulos et al., 2021).

Each rule has a lenient and a strict cutoff, and a shared strictness level interpolates between
them. The level is calibrated per stratum on documents labelled good: it is certified if an exact
binomial test rejects the hypothesis that its false-rejection rate exceeds ``max_false_rejection``.
Levels are tested in a fixed sequence from lenient to strict, which needs no multiple-testing
correction; a Bonferroni correction is applied across strata. With probability ``confidence``, the
rules' false-rejection rate is therefore within the limit in every stratum, provided the labelled
documents are a representative sample. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log, log1p
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    floor,
    get,
    least,
    length,
    lit,
    nullif,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugeline.llm.frames import store
from gaugeline.llm.text import WORD, let, lines, null_to_empty, words
from gaugeline.operators.joins import lookup


class Rule(NamedTuple):
    """A cutoff on ``measure``, a SQL expression over a document's text statistics.

    A document fails if its measure is past the cutoff in the direction from ``strict`` to
    ``lenient``. A null measure passes.
    """

    name: str
    measure: str
    lenient: float
    strict: float


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.02),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.9, 0.15),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.2),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.9, 0.15),
    Rule("long_words", "try_divide(word_chars, n_words)", 20.0, 9.0),
    Rule("short_words", "try_divide(word_chars, n_words)", 1.0, 3.5),
)


class ScreeningResult(NamedTuple):
    verdicts: DataFrame
    cutoffs: DataFrame


def apply_risk_controlled_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.03,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
    levels: int = 40,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> ScreeningResult:
    """Calibrate ``rules`` on ``labels`` (``doc_id``, ``quality`` 1 for good) and apply them.

    ``verdicts`` has one row per row of ``docs``, with the :func:`compute_text_statistics` columns,
    ``base_failed`` (too short or too repetitive, regardless of the rules), ``failed_rules`` and
    ``kept``. ``cutoffs`` has one row per labelled stratum, with the ``holdout`` size, the tolerated
    and actual rejection counts, the certified ``level`` and each rule's cutoff.

    Null is treated as its own stratum. If there are too few labels to certify any level, the level
    is null and the rules reject nothing. Rows with a null label or id count as unlabelled, and an
    id with conflicting labels counts as good. Each holdout is deduplicated by text, since
    duplicates are not independent samples.
    """
    if not (
        0 < max_false_rejection < 1 and 0.5 < confidence < 1 and levels > 0 and rules
    ):
        raise ValueError(
            "need a rate in (0, 1), a confidence in (0.5, 1), levels and rules"
        )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    keys = [
        "doc_id",
        col(stratum).alias("stratum"),
        xxhash64("text").alias("text_hash"),
    ]
    stats = store(compute_text_statistics(docs, keys)).withColumn(
        "base_failed", base_failed
    )
    fail_level = {rule.name: _first_failing_level(rule, levels) for rule in rules}

    good_ids = labels.filter(col("quality") == 1).select("doc_id")
    holdout = stats.filter(~col("base_failed")).join(good_ids, "doc_id", "left_semi")
    holdout = holdout.select(
        "stratum",
        "text_hash",
        least(*fail_level.values(), lit(levels + 1)).alias("fails_from"),
    ).distinct()
    calibrated = _calibrate_levels(holdout, levels, max_false_rejection, 1 - confidence)
    level = col("level")
    limits = [
        (r.lenient + (r.strict - r.lenient) * level / levels).alias(r.name)
        for r in rules
    ]
    cutoffs = store(calibrated.withColumn("cutoffs", struct(*limits)))

    failed = array(
        *(when(min_level <= level, name) for name, min_level in fail_level.items())
    )
    verdicts = (
        lookup(stats, cutoffs.select("stratum", "level"), ["stratum"])
        .withColumn("failed_rules", array_compact(failed))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )
    return ScreeningResult(verdicts.drop("text_hash"), cutoffs)


def compute_text_statistics(
    docs: DataFrame, keys: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return ``keys`` and word, character and line counts per text. All counts are 0 for null text.

    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    """
    text = null_to_empty("text")
    tokenized = docs.select(
        struct(*keys).alias("keys"),
        words(text).alias("words"),
        F.filter(lines(text), lambda line: line.rlike(WORD)).alias("lines"),
        regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_capitals": col("n_capitals"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
    }
    return tokenized.select(
        "keys.*", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def _count_repeated_words(found: Column) -> Column:
    """Count the words in the array ``found`` that are covered by a repeated trigram.

    Sorting makes duplicate trigrams adjacent. Most texts have no duplicates and skip the sort.
    """

    def count_covered_words(sorted_trigrams: Column) -> Column:
        repeated = F.filter(
            sorted_trigrams,
            lambda trigram, i: (trigram["hash"] == get(sorted_trigrams, i - 1)["hash"])
            | (trigram["hash"] == get(sorted_trigrams, i + 1)["hash"]),
        )
        spans = transform(
            repeated, lambda trigram: sequence(trigram["at"], trigram["at"] + 2)
        )
        return size(array_distinct(flatten(spans)))

    def count_from_hashes(hashes: Column) -> Column:
        indexed = transform(hashes, lambda x, i: struct(x.alias("hash"), i.alias("at")))
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates, let(sort_array(indexed), count_covered_words)
        ).otherwise(0)

    trigram_hashes = transform(
        sequence(lit(0), size(found) - 3),
        lambda i: xxhash64(found[i], found[i + 1], found[i + 2]),
    )
    return when(size(found) > 3, let(trigram_hashes, count_from_hashes)).otherwise(0)


def _first_failing_level(rule: Rule, levels: int) -> Column:
    scaled_measure = (expr(rule.measure) - rule.lenient) / (rule.strict - rule.lenient)
    return when(scaled_measure < 0, 0).otherwise(floor(scaled_measure * levels) + 1)


def _calibrate_levels(
    holdout: DataFrame, levels: int, rate: float, alpha: float
) -> DataFrame:
    """Return the strictest ``level`` per stratum that passes the fixed-sequence binomial test."""
    histogram = store(holdout.groupBy("stratum", "fails_from").count())
    n_strata = max(1, histogram.select("stratum").distinct().count())
    rejections_by_level = [
        F.sum(when(col("fails_from") <= level, col("count")).otherwise(0))
        for level in range(levels + 1)
    ]
    stratum_stats = (
        histogram.groupBy("stratum")
        .agg(
            F.sum("count").alias("holdout"),
            array(*rejections_by_level).alias("rejected_at"),
        )
        .withColumn(
            "tolerated", _max_tolerated_failures(col("holdout"), rate, alpha / n_strata)
        )
    )
    # Rejection counts are non-decreasing in the level, so the passing levels form a prefix.
    passing = F.filter("rejected_at", lambda rejected: rejected <= col("tolerated"))
    return stratum_stats.select(
        "stratum",
        "holdout",
        "tolerated",
        array_max(passing).alias("rejected"),
        nullif(size(passing) - 1, lit(-1)).alias("level"),
    )


def _max_tolerated_failures(n: Column, rate: float, alpha: float) -> Column:
    """Return the largest ``k`` with ``P(Binomial(n, rate) <= k) <= alpha``, or -1 if none."""

    def make_state(log_pmf: Column, cdf: Column, max_failures: Column) -> Column:
        return struct(
            log_pmf.alias("log_mass"), cdf.alias("below"), max_failures.alias("k")
        )

    def update_state(acc: Column, k: Column) -> Column:
        cdf = acc["below"] + exp(acc["log_mass"])
        next_log_pmf = (
            acc["log_mass"] + F.log((n - k) / (k + 1)) + log(rate / (1 - rate))
        )
        return make_state(next_log_pmf, cdf, when(cdf <= alpha, k).otherwise(acc["k"]))

    initial_state = make_state(n * log1p(-rate), lit(0.0), lit(-1).cast("bigint"))
    return aggregate(sequence(lit(0), floor(n * rate)), initial_state, update_state)[
        "k"
    ]
