"""Run the jobs on the sample tables and check results against reference SQL and sample labels."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from gaugeline.llm import jobs, statements
from gaugeline.storage import ScratchDir
from tests.llm.corpus import uses_python_udf
from tests.support import assert_matches_sql, collect_sorted, query_duckdb, sample_dir


@pytest.fixture(scope="module")
def sample(tmp_path_factory) -> str:
    """Copy the sample tables, injecting nulls into some rows of every column except the first."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "pages", "labels", "benchmark"):
        table = pq.read_table(Path(sample_dir("sf0.01"), f"{name}.parquet"))
        rows = table.to_pylist()
        for offset, column in enumerate(table.column_names[1:]):
            for row in rows[offset::37]:
                row[column] = None
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def without_python(monkeypatch):
    """Fail if any intermediate table is computed with a Python UDF."""
    original_save = ScratchDir.save

    def check_and_save(scratch, df):
        assert not uses_python_udf(df)
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchDir, "save", check_and_save)


def query_doc_ids(sql: str, sample: str) -> set[tuple]:
    return set(zip(query_duckdb(sql, sample)["doc_id"].to_pylist()))


def test_license_scan(spark, sample):
    matches_df = jobs.license_scan(spark, sample).filter(size("licenses") > 0)
    expected_sql = (
        "FROM documents WHERE regexp_matches(text, '[Ll]icense|rights reserved')"
    )
    assert (
        set(collect_sorted(matches_df, "doc_id"))
        == query_doc_ids(expected_sql, sample)
        != set()
    )


def test_source_mix(spark, sample):
    mixed_df = jobs.source_mix(spark, sample)
    assert_matches_sql(
        mixed_df.select(mixed_df.columns[:4]), statements.SOURCE_TARGETS_SQL, sample
    )
    sources_df = mixed_df.groupBy("source", "target").agg(
        F.sum("taken"), F.max("size"), F.max("copies")
    )
    for _, target, sampled_size, max_size, max_copies in collect_sorted(sources_df):
        assert abs(sampled_size - target) <= max_size / 2 and max_copies <= 3


def test_benchmark_overlaps(spark, sample, without_python):
    contaminated_ids = set(
        collect_sorted(
            jobs.benchmark_overlaps(spark, sample).filter("contaminated"), "doc_id"
        )
    )
    sql_template = (
        "SELECT doc_id FROM documents d, benchmark b WHERE contains(d.text, {})"
    )
    prefix_or_suffix = "left(b.text, 40)) OR contains(d.text, right(b.text, 40)"
    full_match_ids, partial_match_ids = (
        query_doc_ids(sql_template.format(fragment), sample)
        for fragment in ("b.text", prefix_or_suffix)
    )
    assert set() < full_match_ids <= contaminated_ids <= partial_match_ids


def test_language_model_scores(spark, sample):
    scores_df = jobs.language_model_scores(spark, sample)
    assert_matches_sql(
        scores_df.drop("score", "perplexity"), statements.UNIGRAM_SCORES_SQL, sample
    )
    beats_baseline = [
        a > b
        for a, b in collect_sorted(scores_df.filter("held_out"), "score", "base_score")
    ]
    assert sum(beats_baseline) > 0.95 * len(beats_baseline)


def test_quality_rule_verdicts(spark, sample, without_python):
    verdicts_df = jobs.quality_rule_verdicts(spark, sample)
    statistics_df = verdicts_df.drop("kept", "failed_rules")
    assert_matches_sql(statistics_df, statements.TEXT_STATISTICS_SQL, sample)
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_near_duplicate_components(spark, sample):
    components_df = jobs.near_duplicate_components(spark, sample)
    assert_matches_sql(components_df, statements.NEAR_DUPLICATE_COMPONENTS_SQL, sample)


def test_deduplicated_lines(spark, sample, without_python):
    texts = [
        text or ""
        for (text,) in collect_sorted(jobs.deduplicated_lines(spark, sample), "text")
    ]
    lines = [line for text in texts for line in text.split("\n") if line.strip()]
    assert (
        len(texts)
        == len(query_doc_ids("FROM documents", sample))
        < len(lines)
        == len(set(lines))
    )


def test_quality_scores_agree_with_held_out_labels(spark, sample):
    accepted_ids = set(
        collect_sorted(jobs.quality_scores(spark, sample).filter("kept"), "doc_id")
    )
    sql_template = "FROM labels JOIN documents USING (doc_id) WHERE text IS NOT NULL AND quality = {}"
    bad_ids, good_ids = (
        query_doc_ids(sql_template.format(quality), sample) for quality in (0, 1)
    )
    assert len(good_ids & accepted_ids) >= 0.99 * len(good_ids) and len(
        bad_ids & accepted_ids
    ) <= 0.05 * len(bad_ids)


def test_url_verdicts(spark, sample, without_python):
    verdicts_df = jobs.url_verdicts(spark, sample)
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("ruling")
    actual_df = verdicts_df.select("page_id", "host", "path", "rule", rule_verdict)
    assert_matches_sql(actual_df, statements.URL_RULINGS_SQL, sample)
    assert set(collect_sorted(verdicts_df.filter("rule IS NULL"), "verdict")) == {
        ("allow",),
        ("block",),
    }


def test_archived_pages(spark, sample):
    assert_matches_sql(
        jobs.archived_pages(spark, sample), statements.ARCHIVED_PAGES_SQL, sample
    )


def test_archived_pages_preserves_duplicate_rows(spark, data):
    # Synthetic test pages.
    rows = [(3, "a")] * 3 + [(5, "a")] * 2 + [(8, None)] * 2 + [(9, "b")]
    pages = [{"page_id": page_id, "url": None, "html": html} for page_id, html in rows]
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    pq.write_table(pa.Table.from_pylist(pages, schema), f"{data}/pages.parquet")
    assert_matches_sql(
        jobs.archived_pages(spark, data), statements.ARCHIVED_PAGES_SQL, data
    )
