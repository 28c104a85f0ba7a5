"""Tests for the physical plan properties that jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import avg, col, count_if, when, xxhash64
from gaugeline.operators.decode import decode
from gaugeline.operators.joins import lookup
from gaugeline.plans import dashboards, messages, readings
from gaugeline.session import configured
from gaugeline.sources.parquet import read_table
from gaugeline.tables import BROKER_MESSAGES
from tests.support import sample_dir


@pytest.fixture
def explain(spark, capsys):
    def get_plan(job_or_df) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            (
                job_or_df(spark, sample_dir("sf0.001"))
                if callable(job_or_df)
                else job_or_df
            ).explain()
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "job",
    [
        dashboards.latest_anomalies,
        dashboards.latest_window_metrics,
        dashboards.latest_manifest_entries,
    ],
)
def test_top_n_queries_avoid_global_sort(explain, job):
    plan = explain(job)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_per_location_rank_limit_is_applied_before_shuffle(explain):
    assert re.search(
        "WindowGroupLimit.*Partial", explain(dashboards.top_devices_by_location)
    )


def test_lookup_uses_skew_join_between_aggregations(spark, explain):
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000).alias("key")
    with configured(spark, large_table_conf):
        df = spark.range(0, 300_000, numPartitions=8).select(
            skewed_key, xxhash64("id").alias("value")
        )
        means_df = df.groupBy("key").agg(avg("value").alias("mean"))
        joined_df = lookup(df, means_df, ["key"])
        above_mean_df = joined_df.groupBy("key").agg(
            count_if(col("value") > col("mean"))
        )
        above_mean_df.collect()
        assert "skew=true" in explain(above_mean_df)
