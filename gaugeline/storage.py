"""Shared filesystem utilities and intermediate storage that survives executor loss."""

from __future__ import annotations

import json
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from hashlib import sha256
from typing import NamedTuple, Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gaugeline.session import configured, is_single_process
from gaugeline.settings import Settings

Save = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeline-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/gaugeline"


def resolve_output_dir(spark: SparkSession, settings: Settings) -> str:
    """Return the configured output directory, or a unique path under the shared directory."""
    configure_object_store(spark, settings)
    return (settings.output_dir or f"{get_shared_dir(spark)}/{uuid4().hex}").rstrip("/")


def configure_object_store(spark: SparkSession, settings: Settings) -> None:
    """Point the ``s3a://`` paths of this application at the configured object store, if any."""
    if settings.object_store:
        for key, value in settings.object_store.hadoop_options().items():
            spark._jsc.hadoopConfiguration().set(key, value)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    filesystem, source = _get_filesystem_and_path(spark, path)
    _, target = _get_filesystem_and_path(spark, new_path)
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def read_json_record(spark: SparkSession, path: str) -> dict | None:
    """Read a record written by :func:`write_json_record`, or return None if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as file:
        return json.loads(file.readAllBytes())


def write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically write a small record to a new JSON file."""
    temp_path = f"{path}.{uuid4().hex}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(filesystem.create(hadoop_path)) as file:
        file.write(json.dumps(record).encode())
    rename(spark, temp_path, path)


def _qualify_path(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def is_same_path(spark: SparkSession, left: str, right: str) -> bool:
    return _qualify_path(spark, left) == _qualify_path(spark, right)


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local or mounted disk rather than HDFS or an object store."""
    return _qualify_path(spark, path).startswith("file:")


def get_load_name(spark: SparkSession, source_dir: str) -> str:
    """Return the deterministic load name for rows that a batch job appends from ``source_dir``.

    Rerunning on the same directory overwrites those rows. Another directory adds a new load.
    """
    return f"from-{sha256(_qualify_path(spark, source_dir).encode()).hexdigest()[:12]}"


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``path`` that match the glob ``pattern``."""
    filesystem, glob_path = _get_filesystem_and_path(
        spark, f"{literal_glob(path)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(glob_path) or ()
    )


def is_unpartitioned(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` is unpartitioned, based on its first visible entry."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        entries = filesystem.listStatusIterator(hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            if not entry.getPath().getName().startswith(("_", ".")):
                return entry.isFile()
    return False


class ParquetStats(NamedTuple):
    rows: int
    row_groups: int
    bytes: int


def read_parquet_stats(spark: SparkSession, uri: str) -> ParquetStats:
    """Read a Parquet file's row count, row group count and byte size from its metadata."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    size_bytes = filesystem.getFileStatus(hadoop_path).getLen()
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    with closing(reader.open(filesystem.getConf(), hadoop_path)) as file:
        return ParquetStats(
            file.getRecordCount(), file.getRowGroups().size(), size_bytes
        )


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class ScratchDir:
    """A uniquely named temporary directory for intermediate tables.

    When used as a context manager, it is deleted on success and retained on failure for
    retries or debugging.
    """

    SEAL = "_SEALED"

    def __init__(
        self, spark: SparkSession, parent: str | None = None, prefix: str = ""
    ) -> None:
        self._spark = spark
        self._path = f"{parent or get_shared_dir(spark)}/{prefix}{uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def save(self, rows: DataFrame) -> DataFrame:
        """Write and reload ``rows`` to truncate lineage and give Spark accurate size statistics."""
        table_path = f"{self._path}/{uuid4().hex}"
        rows.write.parquet(table_path)
        return self._spark.read.schema(rows.schema).parquet(literal_glob(table_path))

    def seal(self) -> None:
        """Write a commit marker, since clusters can disable Hadoop's own ``_SUCCESS`` marker."""
        filesystem, marker_path = _get_filesystem_and_path(
            self._spark, f"{self._path}/{self.SEAL}"
        )
        filesystem.create(marker_path).close()

    def remove(self) -> None:
        filesystem, hadoop_path = _get_filesystem_and_path(self._spark, self._path)
        filesystem.delete(hadoop_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.remove()


def list_committed_dirs(
    spark: SparkSession, parent: str, prefix: str = ""
) -> list[str]:
    """Return the sorted, committed :class:`ScratchDir` paths in ``parent`` matching ``prefix``."""
    markers = glob_paths(spark, parent, f"{prefix}*/{ScratchDir.SEAL}")
    return [marker.removesuffix(f"/{ScratchDir.SEAL}") for marker in markers]


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared directory to avoid recomputing them on each read."""
    return ScratchDir(rows.sparkSession).save(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions. Lost blocks are recomputed from the lineage.

    Compression is disabled because the cache is too short-lived to justify its cost.
    """
    with configured(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
