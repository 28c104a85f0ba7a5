"""Five-stage pipeline that builds a training mix from raw documents.

Quality filtering runs first, so that later stages neither process low-quality documents nor keep
them as the first occurrence of a duplicate. It is followed by line deduplication, near-duplicate
removal, benchmark decontamination and mixing by source. Each stage writes its output as Parquet to
shared storage, where the next stage reads it.

Documents have ``doc_id``, ``text`` and ``source`` columns; any others are passed through. See each
operator for how it handles nulls, ties and duplicate rows. Empty input produces empty output.

    spark-submit --py-files gaugeline.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--work DIR]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from gaugeline import build_session
from gaugeline.llm.decontamination import mark_contamination
from gaugeline.llm.frames import apply_with_passthrough, read, store
from gaugeline.llm.jobs import mix_by_words
from gaugeline.llm.line_dedup import dedup_lines
from gaugeline.llm.mixing import repeat_copies
from gaugeline.llm.near_duplicates import drop_near_duplicates
from gaugeline.llm.quality_classifier import fit_quality_classifier
from gaugeline.llm.text import WORD, word_count
from gaugeline.storage import (
    ScratchDir,
    literal_glob,
    get_load_name,
    list_committed_dirs,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weakly supervised classifier rejects, including any with no words."""
    classifier = fit_quality_classifier(docs)
    return apply_with_passthrough(
        docs, lambda df: classifier.classify(df).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word.

    Also drops duplicate rows and documents that lose all their words, and recomputes ``n_chars``.
    """
    is_unchanged = size("exact_lines") + size("near_lines") == 0
    should_keep = is_unchanged | col("text").rlike(WORD)
    deduped_df = apply_with_passthrough(
        docs, lambda df: dedup_lines(df).filter(should_keep)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    benchmark = read(spark, sf_dir, "benchmark")
    is_clean = ~col("contaminated")
    return apply_with_passthrough(
        docs, lambda df: mark_contamination(df, benchmark).filter(is_clean)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per ``copy`` of a document, with its ``size`` in words.

    These two columns and those added by the mixer overwrite input columns of the same name.
    """
    return repeat_copies(mix_by_words(docs.withColumn("size", word_count("text"))))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``.

    Each stage's output is deleted once the next stage commits, so a run stores at most two copies
    of the corpus. Given the shared ``work_dir`` of an earlier run on the same, unchanged input, it
    resumes after the last completed stage and does not delete that stage's output.
    """
    tables = (
        f"{work_dir}/{get_load_name(spark, sf_dir)}"
        if work_dir
        else ScratchDir(spark).path
    )
    num_completed, docs = _load_progress(spark, sf_dir, tables)
    previous_dir = None
    for name, stage in STAGES[num_completed:]:
        stage_dir = ScratchDir(spark, tables, prefix=f"{name}-")
        docs = store(stage(spark, docs, sf_dir), stage_dir.save)
        stage_dir.seal()
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def _load_progress(
    spark: SparkSession, sf_dir: str, tables: str
) -> tuple[int, DataFrame]:
    """Return the number of stages completed under ``tables`` and the documents to resume from."""
    for num_completed, (name, _) in reversed(list(enumerate(STAGES, start=1))):
        if committed_dirs := list_committed_dirs(spark, tables, prefix=f"{name}-"):
            return num_completed, spark.read.parquet(
                literal_glob(committed_dirs[0]), recursiveFileLookup=True
            )
    return 0, read(spark, sf_dir, "documents")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Make a training mix from raw documents."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    parser.add_argument(
        "--work", help="shared folder from which a failed run can be resumed"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.work).write.parquet(args.output)
