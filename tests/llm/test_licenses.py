from __future__ import annotations

from random import Random

import pytest

from gaugeline.llm.license_templates import TEMPLATES, Template
from gaugeline.llm.licenses import _Scanner, scan_licenses
from tests.llm.corpus import documents, prose, table, with_conflicting_columns
from tests.support import collect_sorted

MIT = next(template.wording for template in TEMPLATES if template.license == "MIT")


def scan(spark, texts, **options) -> list[list[dict]]:
    result = scan_licenses(documents(spark, texts), **options)
    return [notices for _, notices in collect_sorted(result, "doc_id", "notices")]


def test_each_template_matches_its_own_license_with_correct_offsets(spark):
    rng = Random(1)
    prefixes = [f"É {prose(rng, 3)}\n" for _ in TEMPLATES]
    texts = [
        f"{prefix}{t.wording.upper()}\n{prose(rng, 2)}"
        for prefix, t in zip(prefixes, TEMPLATES)
    ]
    for template, prefix, (notice,) in zip(
        TEMPLATES, prefixes, scan(spark, texts), strict=True
    ):
        assert (notice["license"], notice["similarity"]) == (template.license, 1)
        assert (
            notice["confirmed"]
            and notice["saved_bytes"] > 0
            and not notice["differences"]
        )
        assert notice["start"] == len(prefix)
        assert notice["end"] == len(prefix) + len(template.wording.rstrip("."))


def test_reports_wording_differences_and_confirms_only_harmless_changes(spark):
    # The altered notices are synthetic.
    harmless = MIT.replace("any person", "any reader").replace(" merge,", "")
    not_granted = MIT.replace("hereby granted", "hereby not granted")
    other_version = "under the GNU General Public License, version 4"
    negated = "This is not released under the MIT License."
    notices = [
        notice
        for (notice,) in scan(spark, [harmless, not_granted, other_version, negated])
    ]
    assert [notice["confirmed"] for notice in notices] == [True, False, False, False]
    assert [
        [tuple(diff.values()) for diff in notice["differences"]] for notice in notices
    ] == [
        [("person", "reader"), ("merge", "")],
        [("", "not")],
        [("2", "4")],
        [],
    ]


@pytest.mark.parametrize(
    "text, spdx, difference",
    # The altered notices are synthetic.
    [
        ("Licensed under CC BY-NC 3.0.", "CC-BY-NC-4.0", ("4.0", "3.0")),
        ("Shared under CC BY-NC-SA 2.5.", "CC-BY-NC-SA-4.0", ("4.0", "2.5")),
        (
            "under the GNU General Public Licence, version 3",
            "GPL-3.0",
            ("license", "licence"),
        ),
        (
            MIT.lower().replace("permission", "consent"),
            "MIT",
            ("permission", "consent"),
        ),
    ],
    ids=["cc-3.0", "cc-2.5", "gpl", "mit"],
)
def test_notice_with_altered_cue_is_detected_but_not_confirmed(
    spark, text, spdx, difference
):
    ((notice,),) = scan(spark, [text])
    assert (notice["license"], notice["confirmed"]) == (spdx, False)
    assert {tuple(diff.values()) for diff in notice["differences"]} == {difference}


def test_similarity_prefilter_does_not_drop_notices(monkeypatch):
    # The notices are deliberately corrupted with synthetic words.
    rng, texts = Random(3), []
    for template in TEMPLATES * 10:
        words = template.wording.split()
        for _ in range(rng.randint(1, 1 + len(words) // 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["zinost"] * rng.randint(0, 1)
        texts.append(f"{prose(rng, 1)} {' '.join(words)} {prose(rng, 1)}")
    prefiltered = list(map(_Scanner(TEMPLATES, 0.8).scan, texts))
    monkeypatch.setattr(_Scanner, "_may_be_similar", lambda scanner, block: True)
    assert prefiltered == list(map(_Scanner(TEMPLATES, 0.8).scan, texts))
    assert 100 < sum(map(bool, prefiltered)) < len(texts)


def test_ignores_license_keywords_in_unrelated_text(spark):
    texts = [
        "She got her driving license at MIT.",
        "All seats are reserved.",
        "Under the sea.",
    ]
    assert scan(spark, texts) == [[], [], []]


def test_finds_all_notices_in_very_long_text(spark):
    two_notices = (
        "All rights reserved. Licensed under the Apache License, Version 2.0. "
    )
    (notices,) = scan(spark, [f"{two_notices * 400}{prose(Random(2), 20_000)} {MIT}"])
    expected = ["LicenseRef-All-Rights-Reserved", "Apache-2.0"] * 400 + ["MIT"]
    assert [notice["license"] for notice in notices] == expected
    assert all(notice["confirmed"] for notice in notices)


def test_handles_edge_case_rows(spark):
    notice = "Licensed under CC BY-NC 4.0."
    docs = table(spark, [(1, None), (2, ""), (None, notice), (3, notice), (3, notice)])
    result = scan_licenses(
        with_conflicting_columns(docs, "licenses", "notices", "confirmed")
    )
    assert collect_sorted(result, "doc_id", "licenses", "confirmed") == [
        (None, ["CC-BY-NC-4.0"], "mine"),
        (1, [], "mine"),
        (2, [], "mine"),
        *[(3, ["CC-BY-NC-4.0"], "mine")] * 2,
    ]
    assert scan(spark, []) == []


def test_supports_custom_templates(spark):
    template = Template(
        "House-1", "guests", "Guests may copy these recipes for their own kitchens"
    )
    ((notice,),) = scan(spark, [f"Soup. {template.wording}!"], templates=[template])
    assert notice["license"] == "House-1"
    with pytest.raises(ValueError, match="cue"):
        scan(spark, [], templates=[template._replace(cue="absent")])
