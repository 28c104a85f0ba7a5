"""Helpers for materializing intermediate tables and joining results back to their documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when, xxhash64

from gaugeline.operators.joins import lookup
from gaugeline.session import configured
from gaugeline.sources.parquet import spread
from gaugeline.storage import Save, ScratchDir, literal_glob, materialise

Derive = Callable[[Column], Mapping[str, Column]]

_CHECKPOINT_CONF = {
    # Once a table is in shared storage, its shuffle files only waste executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The default Arrow batch of 10,000 documents can exceed a Python worker's memory budget.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # The vectorized reader holds a batch in one array, so thousands of texts cause heap pressure.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, repartitioning a single small file across all cores."""
    df = spark.read.parquet(literal_glob(f"{data_dir.rstrip('/')}/{table}.parquet"))
    return spread(df, df.inputFiles(), chunk_rows=256)


def store(
    rows: DataFrame, save: Save = materialise, conf: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``rows`` with ``conf`` applied, in shared storage that survives executor loss."""
    with configured(rows.sparkSession, {**_CHECKPOINT_CONF, **(conf or {})}):
        return save(rows)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Save]:
    """Yield a :func:`store` function for temporary tables that are deleted when the block exits."""
    with ScratchDir(spark) as scratch_dir:
        yield partial(store, save=scratch_dir.save)


def document_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last.

    Every field is nullable, to match the schema of a stored key. Otherwise, joining with one would
    cast the key and reshuffle documents that are already partitioned by it.
    """
    is_null_id = when(isnull("doc_id"), True).alias("unnamed")
    text_hash = when(isnotnull("text"), xxhash64("text")).alias("text_hash")
    return struct(is_null_id, "doc_id", text_hash)


def extend(
    rows: DataFrame, key: Column, results: DataFrame, derive: Derive
) -> DataFrame:
    """Join ``results`` to ``rows`` without name collisions and add the ``derive(result)`` columns.

    ``result`` is a struct of the ``results`` row whose ``key`` column equals the join key ``key``.
    Spark broadcasts ``results`` if its measured size allows, and otherwise splits skewed keys.
    """
    key_col = _unique_column_name()
    result_col = _unique_column_name()
    joined_df = lookup(
        rows.withColumn(key_col, key),
        _pack_results(results, key_col, result_col),
        [key_col],
    )
    return joined_df.withColumns(dict(derive(col(result_col)))).drop(
        key_col, result_col
    )


def join_documents(
    docs: DataFrame, results: DataFrame, how: str, derive: Derive = lambda result: {}
) -> DataFrame:
    """Like :func:`extend` on :func:`document_key`, but deduplicate ``docs`` by id and text."""
    key_col = _unique_column_name()
    result_col = _unique_column_name()
    deduped_df = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    joined_df = deduped_df.join(
        _pack_results(results, key_col, result_col), key_col, how
    )
    return joined_df.withColumns(dict(derive(col(result_col)))).drop(
        key_col, result_col
    )


def apply_with_passthrough(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return its output with exactly the columns of ``docs``.

    Columns other than ``doc_id`` and ``text`` are temporarily renamed, so it cannot overwrite them.
    """
    temp_names = [
        name if name in ("doc_id", "text") else _unique_column_name()
        for name in docs.columns
    ]
    return transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)


def _pack_results(results: DataFrame, key_col: str, result_col: str) -> DataFrame:
    return results.select(col("key").alias(key_col), struct("*").alias(result_col))


def _unique_column_name() -> str:
    return f"_{uuid4().hex}"
