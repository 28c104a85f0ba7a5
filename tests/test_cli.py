"""Tests for the CLI, the settings file and the SQL views."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from gaugeline import MetricWindow, Settings, cli
from gaugeline.plans import sql
from gaugeline.tables import BROKER_MESSAGES, SENSOR_READINGS
from tests.support import at, append_file, make_message, payload, make_reading

ROOT = Path(__file__).parents[1]


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_cli


def test_stream_runs_from_settings_file_and_output_is_queryable(
    run, tmp_path, data, out
):
    now = datetime.now(UTC)
    times = {"fresh": now - timedelta(hours=23), "stale": now - timedelta(hours=25)}
    payloads = [
        payload(device, timestamp=time.isoformat()) for device, time in times.items()
    ]
    append_file(
        data,
        BROKER_MESSAGES,
        [make_message(offset, body) for offset, body in enumerate(payloads)],
    )
    (tmp_path / "low.toml").write_text("[limits]\ntemperature = 39\n")
    dir_args = ["--data", data, "--output", out]
    run("run", "stream_anomaly_events", *dir_args, "--config", f"{tmp_path}/low.toml")
    stdout = run("sql", "--data", out, "SELECT device_id FROM recent_anomalies")
    assert "fresh" in stdout and "stale" not in stdout
    assert "stale" in run(
        "sql", "--data", out, "SELECT * FROM anomaly_counts_by_device"
    )


def test_days_option_limits_job_to_date_range(run, data, out):
    append_file(
        data, SENSOR_READINGS, [make_reading("today"), make_reading("tomorrow", 86_400)]
    )
    stdout = run("run", "device_registry_build", "--data", data, "--days", "2025-03-09")
    assert "today" in stdout and "tomorrow" not in stdout


@pytest.mark.parametrize(
    "mistake",
    [
        ["--set", "colour=red"],
        ["--output", "anywhere"],
        ["--set", "rows"],
        ["--days", "2025-03-09"],
    ],
)
def test_rejects_invalid_arguments_before_running_job(run, mistake):
    with pytest.raises(SystemExit):
        run("run", "latest_anomalies", *mistake)


def test_example_settings_load_and_repr_hides_password(monkeypatch):
    # Dummy password for testing.
    monkeypatch.setenv("DATABASE_PASSWORD", "not-a-real-secret")
    settings = Settings.from_toml(ROOT / "settings.example.toml")
    assert settings.database.password == "not-a-real-secret"
    assert "not-a-real-secret" not in repr(settings)
    assert settings.limits == Settings().limits


def test_default_settings():
    settings = Settings()
    assert (settings.limits.temperature, settings.limits.vibration) == (85, 90)
    assert settings.lateness == "2 minutes"
    assert (settings.archive_trigger, settings.anomaly_trigger) == (
        "15 seconds",
        "10 seconds",
    )
    assert [window.refresh for window in settings.windows] == ["30 seconds", "1 minute"]


@pytest.mark.parametrize(
    "mistake",
    [
        {"start_at": "yesterday"},
        {"start_at": at(0).replace(tzinfo=None)},
        {"windows": (MetricWindow("1 minute"), MetricWindow("1 minute", "30 seconds"))},
    ],
)
def test_rejects_invalid_settings(mistake):
    with pytest.raises(ValueError):
        Settings(**mistake)
