"""Kafka source. Requires Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.settings import Topic


def topic_options(
    topic: Topic, start_at: str | datetime | None = None
) -> dict[str, str]:
    """Build Kafka source options. Spark uses the start position only when no checkpoint exists."""
    options = {
        "kafka.bootstrap.servers": topic.servers,
        "subscribe": topic.name,
        "failOnDataLoss": str(topic.fail_on_data_loss).lower(),
        # Messages are keyed by device, so a busy device skews its partition. Split it across tasks.
        "maxRecordsPerPartition": str(topic.max_messages_per_task),
    }
    if isinstance(start_at, datetime):
        options["startingTimestamp"] = str(round(start_at.timestamp() * 1_000))
        options["startingOffsetsByTimestampStrategy"] = "latest"
    else:
        options["startingOffsets"] = start_at or "latest"
    if topic.max_messages_per_batch:
        options["maxOffsetsPerTrigger"] = str(topic.max_messages_per_batch)
    return {**options, **topic.options}


def to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the landed message table schema that all jobs accept."""
    return records_df.select(
        col("partition").cast("bigint").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        col("timestamp").alias("kafka_timestamp"),
        col("key").cast("string").alias("message_key"),
        col("value").alias("payload"),
    )


def subscribe(
    spark: SparkSession, topic: Topic, start_at: str | datetime | None = None
) -> DataFrame:
    return to_messages(
        spark.readStream.load(format="kafka", **topic_options(topic, start_at))
    )
