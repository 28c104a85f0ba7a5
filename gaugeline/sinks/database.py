"""Serving database sink with constraint validation and idempotent writes.

Executors write to a staging table in parallel, and a single transaction then merges the rows into
the target on its primary key. Task retries and replayed loads therefore create no duplicates.
The SQL statements are compatible with both PostgreSQL and Derby.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, pmod, xxhash64

from gaugeline import jdbc, tables
from gaugeline.functions.measures import finite_or_null
from gaugeline.operators import quality
from gaugeline.operators.views import ANOMALY_PANEL_COLUMNS
from gaugeline.operators.windows import RECOMPUTED_BATCH_ID
from gaugeline.schemas import (
    DEVICE,
    LINEAGE,
    MANIFEST_ENTRY,
    WINDOW_KEY,
    WINDOW_METRICS,
    Schema,
)
from gaugeline.settings import Database
from gaugeline.sinks.parquet import append
from gaugeline.storage import cached


@dataclass(frozen=True)
class ServingTable:
    """Definition of a table in the serving database.

    Attributes:
        indexed: Columns that get a secondary index for dashboard queries.
        replaced_if: SQL condition under which staged row ``s`` replaces target row ``t``.
            By default, existing rows are never replaced.
    """

    name: str
    columns: Schema
    key: tuple[str, ...]
    required: tuple[str, ...]
    quarantine: tables.Table
    indexed: tuple[str, ...] = ()
    replaced_if: str | None = None


ANOMALY_EVENTS = ServingTable(
    "anomaly_events",
    tables.ANOMALY_EVENTS.columns,
    key=("event_timestamp", "id"),
    required=("device_id", "event_timestamp", "id", "anomaly_type", "severity"),
    quarantine=tables.ANOMALY_QUARANTINE,
    indexed=("device_id",),
)
AGGREGATED_METRICS = ServingTable(
    "aggregated_metrics",
    {**WINDOW_METRICS, **LINEAGE},
    key=tuple(WINDOW_KEY),
    required=(*WINDOW_KEY, "reading_count"),
    quarantine=tables.METRIC_QUARANTINE,
    indexed=("window_start", "window_end"),
    replaced_if=(
        f"CASE WHEN {RECOMPUTED_BATCH_ID} IN (s.batch_id, t.batch_id) OR s.batch_id = t.batch_id "
        "THEN s.reading_count > t.reading_count "
        "ELSE s.batch_id > t.batch_id OR (t.batch_id IS NULL AND s.batch_id IS NOT NULL) END"
    ),
)
MANIFEST = ServingTable(
    "raw_batch_manifest",
    MANIFEST_ENTRY,
    key=("s3_bucket", "s3_key", "id"),
    required=tuple(MANIFEST_ENTRY),
    quarantine=tables.MANIFEST_QUARANTINE,
    indexed=("batch_id", "written_at"),
)
DEVICE_REGISTRY = ServingTable(
    "device_registry",
    DEVICE,
    key=("device_id",),
    required=("device_id", "device_type", "first_seen", "last_seen"),
    quarantine=tables.DEVICE_QUARANTINE,
    replaced_if="s.last_seen >= t.last_seen",
)

# Serialize transactions from streams that share a table to prevent deadlocks.
_TABLE_LOCKS = {
    table.name: Lock()
    for table in (ANOMALY_EVENTS, AGGREGATED_METRICS, MANIFEST, DEVICE_REGISTRY)
}


def quarantine_invalid_rows(
    rows: DataFrame, table: ServingTable, quarantine_dir: str, load: str
) -> DataFrame:
    """Quarantine rows that violate the constraints of ``table`` and return the valid rows."""
    validated_df = quality.with_violation(rows, table.required)
    append(quality.rejected(validated_df), quarantine_dir, table.quarantine, load)
    return quality.filter_valid_rows(validated_df).select(*rows.columns)


def validate_and_merge(
    rows: DataFrame,
    database: Database | None,
    table: ServingTable,
    quarantine_dir: str,
    load: str,
) -> None:
    """Run :func:`quarantine_invalid_rows`, then :func:`merge` the valid rows.

    Does nothing if ``database`` is None. A large load is hash-bucketed by key to bound transaction
    size. If a transaction fails, earlier ones stay committed and a retry adds the remaining rows.
    """
    if database is None:
        return
    with cached(rows.select(*table.columns)) as cached_df:
        if num_buckets := ceil(cached_df.count() / database.rows_per_transaction):
            valid_df = quarantine_invalid_rows(cached_df, table, quarantine_dir, load)
            for bucket in range(num_buckets):
                in_bucket = pmod(xxhash64(*table.key), lit(num_buckets)) == bucket
                merge(valid_df.filter(in_bucket), database, table)


def merge(rows: DataFrame, database: Database, table: ServingTable) -> None:
    """Merge ``rows`` (valid and unique by key) into ``table``, creating it if needed.

    NaN and infinity are stored as null because not every database supports them.
    """
    spark = rows.sparkSession
    double_cols = [name for name, dtype in table.columns.items() if dtype == "double"]
    rows = rows.withColumns(
        {name: finite_or_null(name) for name in double_cols}
    ).select(*table.columns)
    if jdbc.get_dialect(database).pads_text:
        rows, table = _with_key_lengths(rows, table)

    stage = jdbc.qualify_table_name(database, f"stage_{uuid4().hex}")
    lock = _TABLE_LOCKS[
        ANOMALY_EVENTS.name if jdbc.get_dialect(database).locks_catalog else table.name
    ]
    with lock, jdbc.transaction(spark, database) as txn:
        txn.execute(
            f"CREATE TABLE {stage} ({_column_definitions(table, database, staged=True)})"
        )
    try:
        writer = rows.repartition(database.max_connections, *table.key).write
        writer.jdbc(
            database.url, stage, "append", jdbc.get_connection_properties(database)
        )
        with lock, jdbc.transaction(spark, database) as txn:
            target_exists = jdbc.table_exists(txn, database, table.name)
            build_statements = (
                _merge_statements if target_exists else _create_statements
            )
            for statement in build_statements(table, database, stage):
                txn.execute(statement)
    finally:
        with lock, jdbc.transaction(spark, database) as txn:
            txn.execute(f"DROP TABLE {stage}")


def _create_statements(
    table: ServingTable, database: Database, stage: str
) -> list[str]:
    """Return the SQL statements that create the target table and load it from staging.

    The initial load is often a full history, so indexes are built after the insert for speed.
    """
    target = jdbc.qualify_table_name(database, table.name)
    return [
        f"CREATE TABLE {target} ({_column_definitions(table, database)})",
        _insert_statement(table, database, stage),
        f"ALTER TABLE {target} ADD PRIMARY KEY ({', '.join(table.key)})",
        *(
            f"CREATE INDEX {table.name}_by_{name} ON {target} ({name})"
            for name in table.indexed
        ),
        *(
            _anomaly_view_statements(target, database)
            if table.name == ANOMALY_EVENTS.name
            else ()
        ),
    ]


def _anomaly_view_statements(events_table: str, database: Database) -> list[str]:
    """Return DDL for the two anomaly views used by dashboards that query the database directly."""
    yesterday = jdbc.get_dialect(database).yesterday
    queries = {
        "recent_anomalies": (
            f"SELECT {', '.join(ANOMALY_PANEL_COLUMNS)} FROM {events_table} "
            f"WHERE event_timestamp >= {yesterday} ORDER BY event_timestamp DESC"
        ),
        "anomaly_counts_by_device": (
            "SELECT device_id, COUNT(*) AS anomaly_count, MAX(event_timestamp) AS last_anomaly_at "
            f"FROM {events_table} GROUP BY device_id ORDER BY anomaly_count DESC, device_id"
        ),
    }
    return [
        f"CREATE VIEW {jdbc.qualify_table_name(database, name)} AS {sql}"
        for name, sql in queries.items()
    ]


def _merge_statements(table: ServingTable, database: Database, stage: str) -> list[str]:
    target = jdbc.qualify_table_name(database, table.name)
    join_condition = " AND ".join(f"t.{name} = s.{name}" for name in table.key)
    not_matched = f"NOT EXISTS (SELECT 1 FROM {target} t WHERE {join_condition})"
    insert_unmatched = (
        f"{_insert_statement(table, database, stage)} WHERE {not_matched}"
    )
    if not table.replaced_if:
        return [insert_unmatched]
    return [
        f"CREATE INDEX key_{uuid4().hex} ON {stage} ({', '.join(table.key)})",
        f"DELETE FROM {target} t WHERE EXISTS "
        f"(SELECT 1 FROM {stage} s WHERE {join_condition} AND ({table.replaced_if}))",
        insert_unmatched,
    ]


def _insert_statement(table: ServingTable, database: Database, stage: str) -> str:
    target = jdbc.qualify_table_name(database, table.name)
    column_list = ", ".join(table.columns)
    select_list = ", ".join(
        f"CAST({name} AS {sql_type})"
        for name, sql_type in _column_types(table, database).items()
    )
    return f"INSERT INTO {target} ({column_list}) SELECT DISTINCT {select_list} FROM {stage} s"


def _column_definitions(
    table: ServingTable, database: Database, staged: bool = False
) -> str:
    definitions = []
    for name, sql_type in _column_types(table, database).items():
        if name in table.required:
            definitions.append(f"{name} {sql_type} NOT NULL")
        elif staged and table.columns[name] == "string":
            definitions.append(f"{name} {jdbc.get_dialect(database).null_text}")
        else:
            definitions.append(f"{name} {sql_type}")
    return ", ".join(definitions)


def _column_types(table: ServingTable, database: Database) -> dict[str, str]:
    dialect = jdbc.get_dialect(database)
    fixed_types = {
        "bigint": "BIGINT",
        "double": "DOUBLE PRECISION",
        "timestamp": dialect.timestamp,
    }

    def varchar_type(name: str) -> str:
        return f"VARCHAR({quality.TEXT_LIMITS[name] * dialect.units_per_character})"

    return {
        name: fixed_types.get(dtype) or varchar_type(name)
        for name, dtype in table.columns.items()
    }


def _with_key_lengths(
    rows: DataFrame, table: ServingTable
) -> tuple[DataFrame, ServingTable]:
    """Add string lengths to the key so values differing only in trailing spaces stay distinct."""
    string_keys = [name for name in table.key if table.columns[name] == "string"]
    length_cols = {
        f"{name}_length": length(name).cast("bigint") for name in string_keys
    }
    extended_table = replace(
        table,
        columns={**table.columns, **dict.fromkeys(length_cols, "bigint")},
        key=(*table.key, *length_cols),
        required=(*table.required, *length_cols),
    )
    return rows.withColumns(length_cols), extended_table
