"""Sink for the raw archive and its manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    day,
    lit,
    lpad,
    month,
    xxhash64,
    year,
)

from gaugeline.functions.time import floor_time, utc_date, utc_hour
from gaugeline.operators.archive import RAW_ROOT
from gaugeline.schemas import RECORD
from gaugeline.session import configured
from gaugeline.sources.archive import bucket_name

FILE_FORMAT = "json"

# Spark's defaults would drop null fields and truncate timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Each task writes to few hourly partitions, so one open writer per partition avoids a sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "48"}


def write_records(decoded_df: DataFrame, root: str, load: str) -> None:
    """Write messages as JSON Lines, partitioned by arrival hour and then ``load=<load>``.

    Partitioning uses the broker timestamp rather than the write time, so a replayed batch
    overwrites its own files. An empty batch writes no files.
    """
    partition_cols = {**_hourly_partition_columns("kafka_timestamp"), "load": lit(load)}
    writer = (
        decoded_df.select(*RECORD)
        .withColumns(partition_cols)
        .write.partitionBy(*partition_cols)
    )
    writer = writer.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **_LOSSLESS_JSON_OPTIONS
    )
    with configured(decoded_df.sparkSession, _CONCURRENT_WRITERS_CONF):
        writer.format(FILE_FORMAT).save(f"{root}/{RAW_ROOT}")


def build_manifest_entries(
    messages_df: DataFrame, root: str, load: str, batch_id: int
) -> DataFrame:
    """Return one manifest entry per partition that :func:`write_records` writes these messages to.

    All entries use the batch timestamp as ``written_at``.
    """
    hourly_df = messages_df.groupBy(
        floor_time("kafka_timestamp", "1 hour").alias("start")
    ).agg(count("*").alias("record_count"), F.max("written_at").alias("written_at"))
    path_segments = [
        concat(lit(f"{name}="), value)
        for name, value in _hourly_partition_columns("start").items()
    ]
    s3_key = concat_ws("/", lit(RAW_ROOT), *path_segments, lit(f"load={load}"))
    return hourly_df.select(
        xxhash64(s3_key).alias("id"),
        lit(batch_id).cast("bigint").alias("batch_id"),
        lit(bucket_name(root)).alias("s3_bucket"),
        s3_key.alias("s3_key"),
        "record_count",
        lit(FILE_FORMAT).alias("file_format"),
        "written_at",
    )


def _hourly_partition_columns(time: str) -> dict[str, Column]:
    def zero_pad(number: Column, width: int) -> Column:
        return lpad(number.cast("string"), width, "0")

    date = utc_date(time)
    return {
        "year": zero_pad(year(date), 4),
        "month": zero_pad(month(date), 2),
        "day": zero_pad(day(date), 2),
        "hour": zero_pad(utc_hour(time), 2),
    }
