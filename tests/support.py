"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
import os
import time
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugeline.schemas import Schema
from gaugeline.settings import Settings
from gaugeline.tables import Table

START = datetime(2025, 3, 9, 9, 0, tzinfo=UTC)
NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_reading(device: str | None = "a", second: float = 0, **fields) -> dict:
    """Build a non-anomalous reading that arrives one second after its event time."""
    return {
        "device_id": device,
        "device_type": "pump",
        "location": "hall",
        "temperature": 40.0,
        "humidity": 50.0,
        "pressure": 101.0,
        "vibration": 30.0,
        "simulated_anomaly": False,
        "reading_id": f"{device}@{second}",
        "event_time": at(second),
        "kafka_timestamp": at(second + 1),
        **fields,
    }


def payload(device: str | None = "a", second: float = 0, **fields) -> bytes:
    reading = make_reading(
        device, second, **{"timestamp": at(second).isoformat(), **fields}
    )
    del reading["event_time"], reading["kafka_timestamp"]
    return json.dumps(reading).encode()


def make_message(
    offset: int, body: bytes | None, arrival: float = 0, partition: int = 0
) -> dict:
    return {
        "kafka_partition": partition,
        "kafka_offset": offset,
        "kafka_timestamp": at(arrival),
        "message_key": "key",
        "payload": body,
    }


def arrow(rows: Iterable[Mapping], columns: Schema) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, rows: Iterable[Mapping], columns: Schema) -> DataFrame:
    return spark.createDataFrame(arrow(rows, columns))


def append_file(data_dir: str | Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Add one Parquet file to a table atomically, since a stream may be reading the directory."""
    path = Path(table.path(str(data_dir)))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(rows, table.columns), path / ".landing")
    (path / ".landing").rename(path / f"{uuid4().hex}.parquet")


def remove_last_commit(settings: Settings) -> None:
    """Delete each checkpoint's last commit to simulate a crash after the batch was written."""
    commit_dirs = list(
        Path(settings.output_dir).glob("_checkpoints/*/queries/*/commits")
    )
    assert commit_dirs
    for commit_dir in commit_dirs:
        batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        (commit_dir / str(batch_id)).unlink()
        (commit_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def wait_until(condition: Callable[[], bool], timeout_seconds: float = 60) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.1)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as UTC datetimes."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def query_duckdb(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(files, hive_partitioning=False).create_view(
                path.stem
            )
        return connection.sql(query).to_arrow_table()


def assert_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert multiset equality; NaNs match, and floats have a tolerance for summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    actual = df.toArrow()
    expected = query_duckdb(query, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_rows(_to_tuples(actual), _to_tuples(expected))


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0,) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return non_float_key, [
            f"{v + 0.0:024.7f}" if isinstance(v, float) else "" for v in row
        ]

    return sorted(rows, key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
