"""Read-only JDBC source for the serving database, regardless of which system populated it."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugeline import jdbc
from gaugeline.schemas import Schema
from gaugeline.settings import Database
from gaugeline.sources.parquet import create_empty_df
from gaugeline.tables import (
    AGGREGATED_METRICS,
    ANOMALY_EVENTS,
    DEVICE_REGISTRY,
    MANIFEST,
    Table,
)

_READ_PARTITION_COLUMNS = {
    ANOMALY_EVENTS.name: "event_timestamp",
    AGGREGATED_METRICS.name: "window_start",
    MANIFEST.name: "written_at",
    DEVICE_REGISTRY.name: "first_seen",
}


def read_with_schema(
    spark: SparkSession, database: Database, table: Table
) -> DataFrame:
    """Read a serving table with its declared schema.

    Missing columns are filled with null. A missing table returns an empty DataFrame.
    """
    if not _table_exists(spark, database, table.name):
        return create_empty_df(spark, table.columns)
    return _conform_to_schema(
        read_serving_table(spark, database, table.name), table.columns
    )


def read_latest_with_schema(
    spark: SparkSession, database: Database, table: Table, time_col: str, limit: int
) -> DataFrame:
    """Read the latest ``limit`` rows by ``time_col``, including ties, using a pushdown query."""
    if not _table_exists(spark, database, table.name):
        return create_empty_df(spark, table.columns)
    table_name = jdbc.qualify_table_name(database, table.name)
    top_n_query = f"SELECT {time_col} FROM {table_name} ORDER BY {time_col} DESC FETCH FIRST {limit:d} ROWS ONLY"
    query = f"SELECT * FROM {table_name} WHERE {time_col} >= (SELECT MIN({time_col}) FROM ({top_n_query}) AS newest)"
    return _conform_to_schema(
        _read(spark, database, f"({query}) AS picked"), table.columns
    )


def read_serving_table(spark: SparkSession, database: Database, name: str) -> DataFrame:
    """Read a table or view as is. Serving tables are read in time ranges of similar row count."""
    table = jdbc.qualify_table_name(database, name)
    partition_col = _READ_PARTITION_COLUMNS.get(name)
    bounds = (
        _get_partition_bounds(spark, database, table, partition_col)
        if partition_col
        else []
    )
    if not bounds:
        return _read(spark, database, table)
    predicates = [
        f"{partition_col} < '{bounds[0]}' OR {partition_col} IS NULL",
        *(
            f"{partition_col} >= '{lower}' AND {partition_col} < '{upper}'"
            for lower, upper in pairwise(bounds)
        ),
        f"{partition_col} >= '{bounds[-1]}'",
    ]
    return _read(spark, database, table, predicates)


def aggregate_by_device(
    spark: SparkSession, database: Database, table: Table, **aggregates: str
) -> DataFrame:
    """Compute integer SQL aggregates per ``device_id``, pushed down to the database."""
    schema = {"device_id": "string", **dict.fromkeys(aggregates, "bigint")}
    if not _table_exists(spark, database, table.name):
        return create_empty_df(spark, schema)
    select_list = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in aggregates.items()
    )
    # Group by length too, so IDs differing only in trailing spaces stay distinct in any database.
    query = (
        f"SELECT device_id, {select_list} FROM {jdbc.qualify_table_name(database, table.name)}"
        " GROUP BY device_id, LENGTH(device_id)"
    )
    return _conform_to_schema(_read(spark, database, f"({query}) AS totals"), schema)


def get_max_batch_id(
    spark: SparkSession, database: Database, table: Table
) -> int | None:
    if not _table_exists(spark, database, table.name):
        return None
    query = f"(SELECT MAX(batch_id) AS top FROM {jdbc.qualify_table_name(database, table.name)}) AS picked"
    return _read(spark, database, query).first()[0]


def _get_partition_bounds(
    spark: SparkSession, database: Database, table: str, column: str
) -> list[str]:
    """Return distinct quantiles of ``column`` that split the rows evenly across connections.

    Values use the database's own string representation.
    """
    with jdbc.transaction(spark, database) as txn:
        row_count = int(jdbc.fetch_scalar(txn, f"SELECT COUNT({column}) FROM {table}"))
        sorted_query = (
            f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
        )
        num_partitions = database.max_connections
        bounds = [
            jdbc.fetch_scalar(
                txn,
                f"{sorted_query} OFFSET {row_count * i // num_partitions} ROWS FETCH NEXT ROW ONLY",
            )
            for i in range(1, num_partitions)
        ]
    return list(dict.fromkeys(filter(None, bounds)))


def _table_exists(spark: SparkSession, database: Database, name: str) -> bool:
    with jdbc.transaction(spark, database) as txn:
        return jdbc.table_exists(txn, database, name)


def _read(
    spark: SparkSession,
    database: Database,
    source: str,
    predicates: list[str] | None = None,
) -> DataFrame:
    # Disable predicate pushdown if the database pads strings, as its comparisons differ from Spark's.
    pushdown_options = {
        "pushDownPredicate": str(not jdbc.get_dialect(database).pads_text).lower()
    }
    options = {
        **pushdown_options,
        "fetchsize": "10000",
        **jdbc.get_connection_properties(database),
    }
    df = spark.read.jdbc(
        database.url, source, predicates=predicates, properties=options
    )
    return df.toDF(*(column.lower() for column in df.columns))


def _conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    source_cols = {
        name: col(name) if name in df.columns else lit(None) for name in schema
    }
    return df.select(
        *(source_cols[name].cast(dtype).alias(name) for name, dtype in schema.items())
    )
