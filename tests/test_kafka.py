"""Tests for the Kafka source, using a stub connector that returns records in Kafka's schema."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql.streaming import DataStreamReader

from gaugeline import Topic
from gaugeline.plans import streams
from gaugeline.sources.kafka import topic_options
from gaugeline.sources.parquet import stream_table
from gaugeline.tables import BROKER_MESSAGES, Table
from tests.support import at, collect_sorted, append_file, make_message, payload

# Dummy broker address; no connection is made.
TOPIC = Topic("broker.invalid:9092", "readings")
RECORDS = Table(
    "records",
    dict(
        key="binary",
        value="binary",
        partition="bigint",
        offset="bigint",
        timestamp="timestamp",
    ),
)


def test_topic_options_default_to_latest_offsets_and_tolerate_data_loss():
    assert topic_options(TOPIC) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "readings",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "500000",
    }


def test_topic_options_apply_start_time_batch_size_and_overrides():
    topic = replace(
        TOPIC, max_messages_per_batch=10, options={"failOnDataLoss": "true"}
    )
    options = topic_options(topic, at(0.5))
    assert "startingOffsets" not in options
    assert options["startingTimestamp"] == "1741510800500"
    assert (options["maxOffsetsPerTrigger"], options["failOnDataLoss"]) == (
        "10",
        "true",
    )


def test_jobs_read_from_kafka_when_topic_is_configured(
    spark, data, settings, monkeypatch
):
    def fake_load(_, format, **options):
        assert (format, options) == ("kafka", topic_options(TOPIC))
        return stream_table(spark, data, RECORDS)

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    body = payload(temperature=99.0)
    append_file(
        data,
        RECORDS,
        [dict(key=b"a", value=body, partition=2, offset=7, timestamp=at(1))],
    )
    kafka_settings = replace(settings, topic=TOPIC)
    landed_df = streams.stream_topic_landing(spark, data, kafka_settings)
    assert collect_sorted(landed_df) == [(2, 7, at(1), "a", body)]
    assert collect_sorted(
        streams.stream_anomaly_events(spark, data, kafka_settings), "severity"
    ) == [("HIGH",)]
    assert collect_sorted(
        streams.stream_device_status(spark, data, kafka_settings), "status"
    ) == [("alarm",)]


def test_landed_message_stream_starts_at_latest_offsets(spark, data, settings):
    append_file(data, BROKER_MESSAGES, [make_message(5, None)])
    assert streams.stream_topic_landing(spark, data, settings).isEmpty()
    append_file(data, BROKER_MESSAGES, [make_message(90, None)])
    assert collect_sorted(
        streams.stream_topic_landing(spark, data, settings), "kafka_offset"
    ) == [(90,)]
    with pytest.raises(ValueError, match="own output"):
        streams.stream_topic_landing(spark, data, replace(settings, output_dir=data))
