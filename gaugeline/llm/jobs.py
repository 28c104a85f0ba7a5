"""Jobs that run each operator on a table in a data directory, with one row per document or page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    row_number,
    when,
)

from gaugeline.llm.decontamination import mark_contamination
from gaugeline.llm.frames import read, store
from gaugeline.llm.language_model import fit_language_model
from gaugeline.llm.licenses import scan_licenses
from gaugeline.llm.line_dedup import dedup_lines
from gaugeline.llm.mixing import pareto_mix
from gaugeline.llm.near_duplicates import MinHashConfig, find_near_duplicates
from gaugeline.llm.quality_classifier import fit_quality_classifier
from gaugeline.llm.quality_rules import apply_risk_controlled_rules
from gaugeline.llm.text import word_count
from gaugeline.llm.url_filter import ALLOW, BLOCK, filter_urls
from gaugeline.llm.warc import SMALL_BATCH_CONF, base32_sha1, read_warc, write_warc
from gaugeline.operators.joins import lookup
from gaugeline.storage import ScratchDir

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices and confirmed licenses for each document."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "notices"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    docs = read(spark, data_dir, "documents")
    mixed = mix_by_words(
        store(docs.select("doc_id", "source", word_count("text").alias("size")))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def mix_by_words(
    docs: DataFrame, source_weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Mix documents whose ``size`` is a word count, assigning ``source_weights`` round-robin.

    Sources are ordered by name, nulls last. Longer documents are preferred when sampling the extra
    copy: the preference is 0.5 at 100 words and approaches 1.
    """
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(source_weights))[source_index % len(source_weights)]
    weights = docs.select("source").distinct().withColumn("weight", weight)
    return pareto_mix(docs, weights, preference=col("size") / (col("size") + 100))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, with the matching spans and item IDs."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    marked = mark_contamination(docs, benchmark)
    return marked.select(
        "doc_id", "contaminated", "overlap_tokens", "spans", "item_ids"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a model trained on six of seven folds."""
    docs = read(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 7
    held_out = fold.eqNullSafe(2)
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and its result under rules calibrated per language."""
    docs, labels = (read(spark, data_dir, table) for table in ("documents", "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = apply_risk_controlled_rules(docs, labels).verdicts
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and flag which ones to keep."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), MinHashConfig(shingle_words=4)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences. Return each text and its removed line numbers."""
    return dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on the same documents without labels."""
    docs = read(spark, data_dir, "documents")
    return (
        fit_quality_classifier(docs).classify(docs).select("doc_id", "quality", "kept")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's links."""
    return filter_urls(read(spark, data_dir, "pages"), URL_RULES)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC, read the files back, and return each page's record metadata.

    ``output_dir`` must be a new directory and defaults to one in shared storage. Length and digest
    are computed from the payload as read; a revisit uses those of the response it refers to.
    """
    output_dir = output_dir or ScratchDir(spark).path
    write_warc(read(spark, data_dir, "pages"), output_dir)
    headers = col("headers")
    records = read_warc(spark, output_dir).select(
        headers["page-id"].cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1("payload").alias("payload_digest"),
        "record_type",
        coalesce(headers["warc-refers-to"], "record_id").alias("response"),
    )
    records = store(records, conf=SMALL_BATCH_CONF)
    is_revisit = col("record_type") == "revisit"
    payloads = records.filter(~is_revisit).drop("record_type")
    payloads = payloads.withColumnRenamed("page_id", "response_page")
    page_records = records.drop("payload_bytes", "payload_digest")
    return lookup(page_records, payloads, ["response"]).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(is_revisit, col("response_page")).alias("refers_to"),
    )
