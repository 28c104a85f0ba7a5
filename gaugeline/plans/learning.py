"""Model training jobs. Predictive models are evaluated on held-out readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from gaugeline.days import get_max_micros
from gaugeline.functions.measures import breaches_any
from gaugeline.functions.time import micros, add_micros
from gaugeline.models import faults, onsets, profiles
from gaugeline.models.forecast import forecast
from gaugeline.operators.decode import MEASURED_FIELDS, decode, filter_with_device_id
from gaugeline.operators.series import average_temperature_by_minute
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.sources.parquet import read_table
from gaugeline.storage import materialise, resolve_output_dir
from gaugeline.streaming import ingest, inputs
from gaugeline.streaming.runner import StreamRunner
from gaugeline.tables import FAULT_WARNINGS, SENSOR_READINGS


def anomaly_classifier(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    holdout: str = "24 hours",
) -> DataFrame:
    """Train and save a fault detector on labelled readings, then score the holdout period.

    Each model is saved under ``<output_dir>/models/fault_detector``.
    """
    readings = filter_with_device_id(read_table(spark, data_dir, SENSOR_READINGS))
    is_training = col("kafka_timestamp") <= _holdout_cutoff(readings, holdout)
    model = faults.train(readings.filter(is_training))
    faults.store(spark, model, resolve_output_dir(spark, settings))
    return faults.score(readings.filter(~is_training), model).select(
        "reading_id",
        "device_id",
        "event_time",
        "simulated_anomaly",
        "score",
        "predicted",
    )


def stream_fault_warnings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the message stream with the fault detector and store the predicted faults.

    Rows where ``breaches_limit`` is false are early warnings that fixed thresholds miss. The job
    loads the latest saved model, or trains one on historical readings if none exists.
    """
    with StreamRunner(spark, "fault_warnings", settings) as runner:
        model = faults.load_latest(spark, runner.output_dir)
        if model is None:
            model = faults.train(
                filter_with_device_id(read_table(spark, data_dir, SENSOR_READINGS))
            )
            faults.store(spark, model, runner.output_dir)
        readings = filter_with_device_id(
            decode(inputs.messages(runner, data_dir), MEASURED_FIELDS)
        )
        flagged_readings = readings.withColumn(
            "breaches_limit", breaches_any(settings.limits)
        )
        predicted_faults = faults.score(flagged_readings, model).filter("predicted")
        ingest.start_append(runner, "fault_warnings", predicted_faults, FAULT_WARNINGS)
    return runner.read(FAULT_WARNINGS)


def fault_onset_prediction(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    holdout: str = "24 hours",
    span: str = "30 seconds",
) -> DataFrame:
    """Predict the risk of an imminent anomaly burst at each non-anomalous holdout timestamp.

    The model is trained on examples whose labels were known by the holdout cutoff, and is saved
    under ``<output_dir>/models/fault_onsets``.
    """
    readings = read_table(spark, data_dir, SENSOR_READINGS)
    cutoff = _holdout_cutoff(readings, holdout)
    examples = materialise(onsets.build_onset_examples(readings, settings.limits, span))
    model = onsets.train(
        examples.filter(add_micros("event_time", micros(span)) <= cutoff)
    )
    faults.store(spark, model, resolve_output_dir(spark, settings), onsets.MODEL_NAME)
    risk = onsets.risk(model).alias("risk")
    return examples.filter(col("event_time") > cutoff).select(
        "device_id", "event_time", "onset", risk
    )


def temperature_forecast(
    spark: SparkSession, data_dir: str, holdout: str = "24 hours"
) -> DataFrame:
    """Forecast each device's mean temperature one minute ahead over the holdout period."""
    readings = read_table(spark, data_dir, SENSOR_READINGS)
    return forecast(
        average_temperature_by_minute(readings), _holdout_cutoff(readings, holdout)
    )


def device_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    num_clusters: int = 6,
) -> DataFrame:
    """Cluster devices by normal operating levels so that thresholds can be set per cluster."""
    readings = read_table(spark, data_dir, SENSOR_READINGS)
    return profiles.cluster_devices(
        profiles.compute_operating_levels(readings, settings.limits), num_clusters
    )


def _holdout_cutoff(readings: DataFrame, holdout: str) -> Column:
    """Return the train/test cutoff: the latest Kafka timestamp minus the ``holdout`` duration."""
    last_arrival_us = lit(get_max_micros(readings, "kafka_timestamp")).cast("bigint")
    return timestamp_micros(last_arrival_us - micros(holdout))
