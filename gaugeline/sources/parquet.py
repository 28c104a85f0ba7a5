"""Read declared Parquet tables as batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gaugeline.days import Days, filter_by_days
from gaugeline.schemas import Schema, to_ddl
from gaugeline.storage import exists, literal_glob, glob_paths, read_parquet_stats
from gaugeline.tables import Table

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    select_list = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {select_list} LIMIT 0")


def read_table(
    spark: SparkSession, folder: str, table: Table, days: Days | None = None
) -> DataFrame:
    """Read an input table, which must exist.

    Partitions outside ``days`` are pruned before file listing, since a stream adds thousands of
    directories per day.
    """
    path = table.path(folder)
    if days is None:
        return _read(spark, table.columns, [path])
    day_paths = glob_paths(
        spark, path, "/".join(f"{column}=*" for column in table.layout())
    )
    if not day_paths:
        return filter_by_days(
            _read(spark, table.columns, [path]), table.daily.time, days
        )
    start_date = str(days.first)
    end_date = str(days.last)
    selected_paths = [
        day_path
        for day_path in day_paths
        if start_date <= day_path.rpartition("=")[2] <= end_date
    ]
    return _read(spark, table.columns, selected_paths, basePath=path)


def read_for_parsing(
    spark: SparkSession, folder: str, table: Table, days: Days | None = None
) -> DataFrame:
    """Read an input table containing JSON and apply :func:`spread` to parallelize parsing."""
    df = read_table(spark, folder, table, days)
    return spread(df, df.inputFiles())


def read_output(
    spark: SparkSession, folder: str, table: Table, days: Days | None = None
) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, table.path(folder)):
        return create_empty_df(spark, table.columns)
    return read_table(spark, folder, table, days)


def read_existing(
    spark: SparkSession, schema: Schema, paths: Iterable[str]
) -> DataFrame:
    """Read the ``paths`` that exist, without listing the rest of the table."""
    existing_paths = [path for path in paths if exists(spark, path)]
    return _read(spark, schema, existing_paths, recursiveFileLookup="true")


def read_newest(
    spark: SparkSession, folder: str, table: Table, min_rows: int
) -> DataFrame:
    """Read enough daily partitions to cover the latest ``min_rows`` rows, skipping older ones.

    If the table has partition levels above the day, this applies to each parent partition.
    """
    day_paths = glob_paths(
        spark, table.path(folder), "/".join(f"{column}=*" for column in table.layout())
    )
    if not day_paths:
        return read_table(spark, folder, table)
    selected_paths = []
    for _, sibling_paths in groupby(reversed(day_paths), dirname):
        newest_first, num_days = list(sibling_paths), 1
        while num_days < len(newest_first):
            if (
                read_existing(spark, table.columns, newest_first[:num_days]).count()
                >= min_rows
            ):
                break
            num_days *= 2
        selected_paths += newest_first[:num_days]
    return read_existing(spark, table.columns, selected_paths)


def stream_table(
    spark: SparkSession, folder: str, table: Table, **options: int
) -> DataFrame:
    """Read a table as a stream of its existing files, followed by new files as they arrive."""
    path = table.path(folder)
    if not exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(to_ddl(table.columns))
    reader = reader.options(recursiveFileLookup=True, **options)
    # The streaming file source accepts a single-file table only if its path is a glob pattern.
    return reader.parquet(f"{literal_glob(path[:-1])}[{path[-1]}]")


def spread(df: DataFrame, files: list[str], chunk_rows: int = 4_096) -> DataFrame:
    """Repartition the rows scanned from ``files`` if most cores would otherwise be idle.

    One task reads a whole row group, and parsing a row costs several times as much as shuffling
    it. Inputs that already use at least half the cores, as all large ones do, are not shuffled.
    Rows are shuffled in contiguous chunks, so each hour still ends up in few output files.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * len(files) >= num_cores:
        return df
    file_stats = [read_parquet_stats(spark, file) for file in files]
    num_partitions = min(
        num_cores, sum(stats.rows for stats in file_stats) // chunk_rows
    )
    num_scan_tasks = sum(
        min(stats.row_groups, 1 + stats.bytes // _MIN_SPLIT_BYTES)
        for stats in file_stats
    )
    if 2 * num_scan_tasks >= num_partitions:
        return df
    chunk_expr = f"_metadata.row_index DIV {chunk_rows} + hash(_metadata.file_path)"
    return df.repartitionById(
        num_partitions, expr(f"int(pmod({chunk_expr}, {num_partitions}))")
    )


def _read(
    spark: SparkSession, schema: Schema, paths: list[str], **options: str
) -> DataFrame:
    if not paths:
        return create_empty_df(spark, schema)
    df = (
        spark.read.schema(to_ddl(schema))
        .options(**options)
        .parquet(*map(literal_glob, paths))
    )
    return df.selectExpr(*(f"`{name}`" for name in schema))
