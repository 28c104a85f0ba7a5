"""Edge-case tests for the threshold rule and data quality rules."""

from __future__ import annotations

import pytest
from gaugeline.operators import quality
from gaugeline.operators.decode import decode
from gaugeline.plans.readings import serving_constraint_check
from gaugeline.schemas import MESSAGE, READING
from gaugeline.sources.parquet import read_table
from gaugeline.tables import ACCEPTED_READINGS, READING_QUARANTINE, SENSOR_READINGS
from tests.support import (
    INF,
    NAN,
    assert_rows,
    at,
    collect_sorted,
    make_df,
    append_file,
    payload,
    make_reading,
)


def test_normalise_clamps_then_rounds_half_to_even(spark):
    cases = [
        (2.675, 2.68, False),
        (2.665, 2.66, False),
        (0.125, 0.12, False),
        (1e-7, 0.0, False),
        (100.0, 100.0, False),
        (100.001, 100.0, True),
        (-0.001, 0.0, True),
        (NAN, NAN, False),
        (INF, INF, False),
        (-INF, -INF, False),
        (None, None, False),
    ]
    rows = [
        make_reading("a", n, humidity=case[0], pressure=1e308)
        for n, case in enumerate(cases)
    ]
    normalised_df = quality.normalise(make_df(spark, rows, READING))
    expected = [(at(n), 1e308, *case[1:]) for n, case in enumerate(cases)]
    assert_rows(
        collect_sorted(
            normalised_df, "event_time", "pressure", "humidity", "was_clamped"
        ),
        expected,
    )
    assert_rows(
        collect_sorted(quality.normalise(normalised_df), *READING),
        collect_sorted(normalised_df, *READING),
    )


def test_deduplication_keeps_first_arrival_per_id_and_all_null_id_rows(spark):
    rows = [
        make_reading("late", 5, reading_id="r"),
        make_reading("b", 0, reading_id="r", temperature=NAN, humidity=1.0),
        make_reading("b", 0, reading_id="r", temperature=None, humidity=2.0),
        make_reading("x", 0, reading_id=None),
        make_reading("x", 0, reading_id=None),
    ]
    deduplicated_df = quality.deduplicate_by_first_arrival(
        make_df(spark, rows, READING)
    )
    assert collect_sorted(deduplicated_df, "device_id", "humidity") == [
        ("b", 2.0),
        ("x", 50.0),
        ("x", 50.0),
    ]


def test_constraint_check_counts_characters_and_writes_valid_and_invalid_rows_unchanged(
    spark, data, settings
):
    valid_rows = [
        make_reading("\U0001f321" * 64),
        make_reading("", device_type=None, location=None),
    ]
    invalid_rows = [
        make_reading(None, location="l" * 129),
        make_reading("a", device_type="t" * 65, location="l" * 129),
    ]
    append_file(data, SENSOR_READINGS, valid_rows + invalid_rows)
    rejected_df = serving_constraint_check(spark, data, settings)
    expected = [("device_id_null", None), ("device_type_too_long", 65)]
    assert collect_sorted(rejected_df, "reason", "found_length") == expected
    for table, rows in (
        (ACCEPTED_READINGS, valid_rows),
        (READING_QUARANTINE, invalid_rows),
    ):
        stored_df = read_table(spark, settings.output_dir, table)
        assert collect_sorted(stored_df, *READING) == collect_sorted(
            make_df(spark, rows, READING)
        )
