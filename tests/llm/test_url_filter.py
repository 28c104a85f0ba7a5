"""Tests for URL filtering and host reputation. All hosts are fictional."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from gaugeline.llm.jobs import URL_RULES
from gaugeline.llm.url_filter import (
    PropagationConfig,
    filter_urls,
    compute_host_reputation,
)
from gaugeline.storage import ScratchDir
from tests.llm.corpus import PAGE_SCHEMA, table, with_conflicting_columns
from tests.support import collect_sorted

LINK_SCHEMA = {"source": "string", "target": "string"}
SEED_SCHEMA = {"host": "string", "trusted": "boolean"}


def reference_page_rank(
    edges: set[tuple[int, int]], seeds: list[int], damping: float
) -> np.ndarray:
    restart = np.isin(range(30), seeds) / len(seeds)
    transition = np.zeros((30, 30))
    for source, target in edges:
        transition[target, source] = source != target
    transition = np.where(
        transition.any(axis=0),
        transition / np.maximum(transition.sum(axis=0), 1),
        restart[:, None],
    )
    return np.linalg.solve(
        np.eye(30) - damping * transition, (1 - damping) * restart
    ) * len(seeds)


def test_trust_and_distrust_match_personalised_page_rank(spark):
    rng = Random(1)
    links = [(rng.randrange(24), rng.choice([0, *range(30)])) for _ in range(70)] + [
        (2, 9)
    ] * 50
    links_df = table(spark, (map(str, link) for link in links), LINK_SCHEMA)
    seeds = table(
        spark,
        [("1", True), ("2", True), ("3", True), ("3", False), ("0", False)],
        SEED_SCHEMA,
    )
    actual = collect_sorted(
        compute_host_reputation(
            links_df, seeds, PropagationConfig(damping=0.4, tolerance=1e-4)
        )
    )
    trust = reference_page_rank(set(links), [1, 2], 0.4)
    distrust = reference_page_rank(
        {(target, source) for source, target in links}, [0, 3], 0.4
    )
    assert len(actual) == np.count_nonzero(trust + distrust > 1e-12) > 15
    for name, *scores, blocked in actual:
        host = int(name)
        assert scores == pytest.approx([trust[host], distrust[host]], abs=2e-4)
        is_distrusted = distrust[host] > max(trust[host], 0.05)
        assert blocked == (host in (0, 3) or host not in (1, 2) and is_distrusted)


@pytest.mark.parametrize("unlinked", [0, 5_000])
def test_isolated_seeds_do_not_affect_verdicts_of_linked_hosts(spark, unlinked):
    chains = [("farther", "far", "feeder", "casino"), ("good", "paper", "blog")]
    links = table(
        spark, (link for chain in chains for link in pairwise(chain)), LINK_SCHEMA
    )
    isolated_seeds = [
        (f"idle-{trusted}-{n}", trusted)
        for trusted in (True, False)
        for n in range(unlinked)
    ]
    seeds = table(
        spark, [("casino", False), ("good", True), *isolated_seeds], SEED_SCHEMA
    )
    result = compute_host_reputation(links, seeds).filter("host not like 'idle-%'")
    assert {
        host for (host,) in collect_sorted(result.filter("blocked"), "host")
    } == set(chains[0])
    assert {
        host for (host,) in collect_sorted(result.filter("trust > 0"), "host")
    } == set(chains[1])


def test_rejects_threshold_that_prevents_convergence():
    with pytest.raises(ValueError, match="min_distrust"):
        PropagationConfig(min_distrust=0)


def test_hub_adjacency_list_is_split_and_not_reshuffled_in_later_iterations(
    spark, monkeypatch
):
    original_save = ScratchDir.save
    plans = []
    max_list_sizes = []

    def save_spy(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        saved_df = original_save(scratch, df)
        if "part" in df.columns:
            max_list_sizes.append(
                max(len(hosts) for (hosts,) in saved_df.select("next").collect())
            )
        return saved_df

    monkeypatch.setattr(ScratchDir, "save", save_spy)
    links = {link for host in range(1, 30) for link in ((0, host), (host, 0))}
    links_df = table(spark, (map(str, link) for link in links), LINK_SCHEMA)
    seeds = table(spark, [("1", True), ("2", False)], SEED_SCHEMA)
    actual = collect_sorted(
        compute_host_reputation(
            links_df, seeds, PropagationConfig(0.1, tolerance=2e-4, list_links=3)
        )
    )
    trust, distrust = (reference_page_rank(links, [seed], 0.1) for seed in (1, 2))
    assert len(actual) == 30 and max(max_list_sizes) < 10
    for name, *scores, _ in actual:
        assert scores == pytest.approx(
            [trust[int(name)], distrust[int(name)]], abs=2e-5
        )

    last_iteration_plan = [plan for plan in plans if "InMemoryTableScan" in plan][-1]
    _, join, between_join_and_scan = last_iteration_plan.partition("InMemoryTableScan")[
        0
    ].rpartition("HashJoin")
    assert join and "Exchange" not in between_join_and_scan


def test_blocks_untrusted_hosts_linking_to_spam_but_not_hosts_linked_from_spam(spark):
    def make_page(host: str, *targets: str) -> tuple[str, str]:
        return f"https://{host}/", "".join(
            f"<A class=x HREF='//{target}/p'>go</a>" for target in targets
        )

    pages = [
        make_page("casino.test", "victim.test"),
        make_page("feeder.test", "CASINO.test"),
        make_page("victim.test"),
        make_page("good.com", "paper.test"),
        make_page("paper.test", "casino.test"),
        make_page("far.test", "feeder.test"),
        (
            "https://roads.test/",
            '<a href="/casino.test">x</a> <img src="//casino.test/i">',
        ),
    ]
    result = filter_urls(
        table(spark, ((n, *p) for n, p in enumerate(pages)), PAGE_SCHEMA), URL_RULES
    )
    blocked = collect_sorted(result.filter("verdict = 'block'"), "host")
    assert blocked == [("casino.test",), ("far.test",), ("feeder.test",)]


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    cases = {
        "http://M.EXAMPLE.com/en/x?a=/b": (
            "m.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://spam.example.com/EN/": ("spam.example.com", "/EN/", "com/", "allow"),
        "x://net/es/#y://z": ("net", "/es/", "net/es/", "block"),
        "http://É.com?q=/en/": ("É.com", "", None, "allow"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(n, url, None) for n, url in enumerate(cases)] + [
        (None, None, "<a " * 300_000)
    ] * 2
    pages = with_conflicting_columns(
        table(spark, rows, PAGE_SCHEMA), "host", "rule", "verdict"
    )
    assert collect_sorted(filter_urls(pages, URL_RULES).drop("trust", "distrust")) == [
        *[(None, *cases[None])] * 2,
        *((n, *expected) for n, expected in enumerate(cases.values())),
    ]
    assert collect_sorted(filter_urls(pages.limit(0), {})) == []
