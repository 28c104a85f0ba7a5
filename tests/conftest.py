from __future__ import annotations

import pytest

from gaugeline import Settings, build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # The JVM's optimising JIT compiler is not worth its overhead for many tiny queries.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must be in UTC regardless of the session time zone, so test with UTC-03:30.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def data(tmp_path) -> str:
    """Create an empty data directory and return its path."""
    (tmp_path / "data").mkdir()
    return str(tmp_path / "data")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def settings(out) -> Settings:
    """Return default settings with a fixed output directory, so a second run resumes the first."""
    return Settings(output_dir=out)
