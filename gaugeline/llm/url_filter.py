"""URL filtering with allow and block rules, falling back to host reputation if no rule matches.

Trust propagates from trusted seeds along the links between hosts (TrustRank; Gyöngyi, Garcia-Molina
and Pedersen, 2004). Distrust propagates from blocked seeds along reversed links, since linking to
spam is suspicious but being linked from spam is not (Krishnan and Raj, 2006). Both scores are
personalised PageRank, computed together by joins over the host graph. The edges are partitioned
once and cached, so each iteration shuffles only the host scores. Only DataFrame functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from gaugeline.llm.frames import store, workspace
from gaugeline.llm.text import null_to_empty
from gaugeline.operators.joins import lookup
from gaugeline.storage import Save, cached

ALLOW, BLOCK = "allow", "block"

# Hostname terms that are typical of gambling, adult, drug, spam and advertising sites.
BLOCKED_TERMS = tuple("ads adult bets casino pills poker porn spam viagra xxx".split())

_ADJACENCY_KEY = ["trusted", "host", "part"]
_URL = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation and host blocking.

    Scores are PageRank scaled by the number of seeds, so an isolated seed scores 1.

    Attributes:
        damping: Fraction of a host's score that is propagated to its neighbours.
        tolerance: Propagation stops once all remaining iterations combined could not change any
            score by more than this fraction of ``min_distrust``, regardless of the seed count.
        min_distrust: A host is blocked if its distrust is at least this and exceeds its trust.
        list_links: Approximate number of links per adjacency list chunk. Chunking spreads
            high-degree hosts across tasks and does not affect the result.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.05
    list_links: int = 4_096

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1:
            raise ValueError("damping must lie in [0, 1)")
        if not (self.tolerance > 0 and self.min_distrust > 0 and self.list_links > 0):
            raise ValueError("tolerance, min_distrust and list_links must lie above 0")


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    seeds: DataFrame | None = None,
    blocked_terms: Sequence[str] = BLOCKED_TERMS,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Assign an allow or block verdict to each row of ``pages``.

    Args:
        rules: Mapping from ``host/path`` to ``allow`` or ``block``. A rule matches URLs on its host
            or any subdomain by path prefix. The longest match wins, and ``block`` wins ties. Pages
            with no matching rule get their host's verdict.
        seeds: Rows of ``host`` and ``trusted``. By default, a host is a blocked seed if its name
            contains one of ``blocked_terms`` as a word or the rules block most of its pages, and a
            trusted seed if the rules allow most of them.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` per row.

    A URL that is null or lacks ``://`` has an empty host and path, no reputation, and is allowed.
    Null HTML has no links, and links within a host are ignored. Duplicate rows are preserved.
    """
    if not all(
        "/" in rule and verdict in (ALLOW, BLOCK) for rule, verdict in rules.items()
    ):
        raise ValueError("a rule maps host/path to allow or block")
    host, path = (regexp_extract(null_to_empty("url"), _URL, group) for group in (1, 2))
    linked_hosts = regexp_extract_all(null_to_empty("html"), lit(_LINKED_HOST), 1)
    parsed = pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        array_distinct(transform(linked_hosts, _ascii_lower)).alias("targets"),
    )
    with_rules = store(parsed.withColumn("ruling", _match_rule(rules)))
    with_host = with_rules.filter(col("host") != "")
    links = with_host.select(
        col("host").alias("source"), explode("targets").alias("target")
    )
    seeds = _select_seed_hosts(with_host, blocked_terms) if seeds is None else seeds

    host_verdict = when(col("blocked"), BLOCK).otherwise(ALLOW)
    return lookup(
        with_rules, compute_host_reputation(links, seeds, propagation), ["host"]
    ).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", host_verdict).alias("verdict"),
        *(zeroifnull(score).alias(score) for score in ("trust", "distrust")),
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``blocked`` for every ``host`` reachable from a seed.

    ``links`` has ``source`` and ``target`` columns. Links are deduplicated, so a footer link on a
    million pages counts as one edge. ``seeds`` has ``host`` and ``trusted`` columns; a seed's label
    overrides its scores, and a host with conflicting labels is blocked. Rows containing a null are
    ignored. Mass that reaches a dangling node is redistributed to the seeds.
    """
    with workspace(links.sparkSession) as save:
        return store(_propagate(links, seeds, propagation, save))


def _propagate(
    links: DataFrame, seeds: DataFrame, propagation: PropagationConfig, save: Save
) -> DataFrame:
    trusted = col("trusted")
    degrees, adjacency_lists = _build_adjacency_lists(
        links, propagation.list_links, save
    )
    seeds = seeds.select("host", trusted).dropna().groupBy("host")
    seeds = save(seeds.agg(bool_and(trusted).alias("trusted")))

    # PageRank is the sum of the per-iteration deltas, so only the latest delta needs to be joined.
    deltas = [seeds.select(trusted, "host", lit(1.0).alias("mass"))]
    totals = [_sum_mass(deltas[0])]
    # Deltas decay at least as fast as the damping factor, so the sum of all remaining deltas is at
    # most this multiple of the latest one.
    tail_factor = propagation.damping / (1 - propagation.damping)
    abs_tolerance = propagation.tolerance * propagation.min_distrust
    with cached(adjacency_lists.repartition(*_ADJACENCY_KEY)) as graph:
        while any(mass * tail_factor > abs_tolerance for mass in totals[-1].values()):
            deltas.append(
                save(_propagate_step(deltas[-1], degrees, graph, propagation.damping))
            )
            totals.append(_sum_mass(deltas[-1]))

    def sum_score(is_trust: bool) -> Column:
        scale = totals[0].get(is_trust, 0) / max(
            1, sum(total.get(is_trust, 0) for total in totals)
        )
        return F.sum(when(trusted == is_trust, col("mass")).otherwise(0.0)) * scale

    scores = reduce(DataFrame.unionByName, deltas).groupBy("host")
    scores = scores.agg(
        sum_score(True).alias("trust"), sum_score(False).alias("distrust")
    )
    distrust = col("distrust")
    is_spam = (distrust >= propagation.min_distrust) & (distrust > col("trust"))
    result = scores.join(seeds, "host", "left").withColumn(
        "blocked", coalesce(~trusted, is_spam)
    )
    return result.drop("trusted")


def _build_adjacency_lists(
    links: DataFrame, chunk_size: int, save: Save
) -> tuple[DataFrame, DataFrame]:
    """Return host degrees and chunked adjacency lists.

    The first DataFrame has each host's ``degree`` and number of ``parts``, and the second has the
    ``next`` hosts for each ``part``. Edges point forward where ``trusted`` is true and are
    reversed otherwise.
    """
    source, target = col("source"), col("target")
    edges = save(links.filter(source != target).select(source, target).distinct())
    forward_edges = edges.select(lit(True), source, target).toDF(
        "trusted", "host", "next"
    )
    all_edges = forward_edges.union(edges.select(lit(False), target, source))
    degrees = all_edges.groupBy("trusted", "host").agg(count("*").alias("degree"))
    degrees = save(degrees.withColumn("parts", ceil(col("degree") / chunk_size)))
    salted = lookup(all_edges, degrees.filter(col("parts") > 1), ["trusted", "host"])
    salted = salted.withColumn("part", zeroifnull(pmod(xxhash64("next"), "parts")))
    return degrees, save(
        salted.groupBy(*_ADJACENCY_KEY).agg(collect_list("next").alias("next"))
    )


def _propagate_step(
    delta: DataFrame, degrees: DataFrame, graph: DataFrame, damping: float
) -> DataFrame:
    """Split each host's damped ``mass`` in ``delta`` among its neighbours and sum it per host."""
    contributions = delta.join(degrees, ["trusted", "host"]).select(
        "trusted",
        "host",
        explode(sequence(lit(0), col("parts") - 1)).alias("part"),
        (col("mass") * damping / col("degree")).alias("mass"),
    )
    messages = graph.join(contributions.hint("shuffle_hash"), _ADJACENCY_KEY)
    messages = messages.select("trusted", explode("next").alias("host"), "mass")
    return messages.groupBy("trusted", "host").agg(F.sum("mass").alias("mass"))


def _sum_mass(delta: DataFrame) -> dict[bool, float]:
    return dict(delta.groupBy("trusted").sum("mass").collect())


def _select_seed_hosts(pages: DataFrame, blocked_terms: Sequence[str]) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("ruling.verdict") == verdict) > count("*")

    terms = "|".join(map(re.escape, blocked_terms))
    has_blocked_term = col("host").rlike(f"(?<![a-z])(?:{terms})(?![a-z])") & lit(
        bool(terms)
    )
    trusted = when(has_blocked_term | has_majority(BLOCK), False).when(
        has_majority(ALLOW), True
    )
    return pages.groupBy("host").agg(trusted.alias("trusted"))


def _match_rule(rules: Mapping[str, str]) -> Column:
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        domain, _, path_prefix = rule.partition("/")
        in_domain = concat(lit("."), "host").endswith(_ascii_lower(lit(f".{domain}")))
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        matches.append(
            when(in_domain & col("path").startswith(f"/{path_prefix}"), rule_struct)
        )
    return coalesce(*matches, lit(None).cast("struct<rule string, verdict string>"))


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)
