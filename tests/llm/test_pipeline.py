from __future__ import annotations

from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from gaugeline.llm.frames import store
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    junk,
    prose,
    rare_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted

CORPUS_SCHEMA = {
    **DOCUMENT_SCHEMA,
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
PASSAGE = " ".join(rare_words(Random(1), 20))


@pytest.fixture
def folder(spark, data) -> str:
    benchmark = table(spark, [(0, PASSAGE)], {"item_id": "bigint", "text": "string"})
    benchmark.write.parquet(f"{data}/benchmark.parquet")
    return data


def test_each_stage_drops_expected_rows_and_preserves_edge_cases_and_columns(
    spark, folder
):
    rng = Random(2)
    texts = {n: prose(rng, 20).replace("\n", " ") for n in range(150)}
    texts |= {
        150: prose(rng, 3_000),
        None: prose(rng, 20),
        151: f"{prose(rng, 9)}\n{texts[0]}",
    }
    dropped_by_stage = {
        "quality_classifier": {200 + n: junk(rng, 15) for n in range(30)}
        | {230: None, 231: ""},
        "line_dedup": {300: texts[1], 301: f"{texts[2]} more."},
        "near_dedup": {400: f"Two more {texts[3]} and two."},
        "decontamination": {500: f"{prose(rng, 9)} {PASSAGE} {prose(rng, 9)}"},
    }
    for cases in dropped_by_stage.values():
        texts |= cases
    rows = [
        (n, text, None, [None, "a", "b"][(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    conflicting_cols = ("quality", "kept", "exact_lines", "contaminated", "key")
    docs = with_conflicting_columns(
        table(spark, [*rows, rows[5]], CORPUS_SCHEMA), *conflicting_cols
    )
    columns, remaining_ids = docs.columns, set(texts)

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder))
        remaining_ids -= set(dropped_by_stage[name])
        assert (
            docs.columns == columns
            and {n for (n,) in collect_sorted(docs, "doc_id")} == remaining_ids
        )
    assert collect_sorted(docs, *conflicting_cols) == [
        ("mine",) * len(conflicting_cols)
    ] * len(remaining_ids)
    deduped_text = texts[151].removesuffix(f"\n{texts[0]}")
    assert collect_sorted(docs.filter("doc_id = 151"), "text", "n_chars") == [
        (deduped_text, len(deduped_text))
    ]

    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    size_by_source = dict(collect_sorted(mixed.groupBy("source").sum("size")))
    shares = [
        size_by_source[source] / sum(size_by_source.values())
        for source in ("a", "b", None)
    ]
    assert shares[0] > shares[1] > 0 and max(collect_sorted(mixed, "copy")) == (2,)


def test_empty_input_produces_empty_output(spark, folder):
    table(spark, [], CORPUS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.isEmpty() and mixed.columns[: len(CORPUS_SCHEMA)] == list(
        CORPUS_SCHEMA
    )


def test_failed_run_resumes_and_deletes_only_its_own_obsolete_checkpoints(
    spark, data, out, monkeypatch
):
    calls, pending_failures = [], [2]

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            if doc_id in pending_failures:
                raise OSError(pending_failures.pop())
            return docs.filter(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    def list_checkpoints() -> list[str]:
        return sorted(path.name.partition("-")[0] for path in Path(out).glob("*/*"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(4)]
    )
    documents(spark, "abcde").write.parquet(f"{data}/documents.parquet")
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, data, out)
    assert list_checkpoints() == ["without_1"]
    for _ in range(2):
        assert collect_sorted(corpus_pipeline.run(spark, data, out)) == [(4, "e")]
        assert calls == [0, 1, 2, 2, 3] and list_checkpoints() == [
            "without_1",
            "without_3",
        ]

    documents(spark, "vwxyz").write.parquet(f"{data}/other/documents.parquet")
    assert collect_sorted(corpus_pipeline.run(spark, f"{data}/other", out)) == [
        (4, "z")
    ]
