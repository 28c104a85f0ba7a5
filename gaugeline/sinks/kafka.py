"""Kafka sink. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeline.settings import Topic


def publish(messages_df: DataFrame, topic: Topic) -> None:
    """Publish keyed messages from all tasks in parallel, with ``acks=all`` by default.

    Unlike the other sinks, delivery is at-least-once: a retried task resends its messages,
    which consumers see as producer retries.
    """
    producer_options = {
        name: value
        for name, value in topic.options.items()
        if name.startswith("kafka.")
    }
    options = {
        "kafka.bootstrap.servers": topic.servers,
        "topic": topic.name,
        "kafka.acks": "all",
    }
    records_df = messages_df.select(
        col("message_key").alias("key"), col("payload").alias("value")
    )
    records_df.write.save(format="kafka", **{**options, **producer_options})
