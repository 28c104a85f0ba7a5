"""Direct connections for statements that Spark's JDBC source cannot run. Not for data transfer."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from gaugeline.session import is_single_process
from gaugeline.settings import Database

# Derby reports a successful database drop with this SQLSTATE.
_CONNECTION_FAILURE_SQLSTATE = "08006"


class Dialect(NamedTuple):
    """SQL syntax and behavior that differ between the supported databases.

    Attributes:
        timestamp: Column type for timestamps.
        null_text: SQL type that Spark uses to bind a null string.
        yesterday: SQL expression for 24 hours ago.
        units_per_character: Maximum ``VARCHAR`` length units that one character can occupy.
        pads_text: Whether string comparisons ignore trailing spaces.
        locks_catalog: Whether creating a table blocks work on others, requiring serial execution.
    """

    timestamp: str
    null_text: str
    yesterday: str
    units_per_character: int = 1
    pads_text: bool = False
    locks_catalog: bool = False


POSTGRESQL = Dialect(
    "TIMESTAMP WITH TIME ZONE", "TEXT", "CURRENT_TIMESTAMP - INTERVAL '24' HOUR"
)
DERBY = Dialect(
    "TIMESTAMP",
    "CLOB",
    "{fn TIMESTAMPADD(SQL_TSI_HOUR, -24, CURRENT_TIMESTAMP)}",
    units_per_character=2,
    pads_text=True,
    locks_catalog=True,
)


def get_connection_properties(database: Database) -> dict[str, str]:
    credentials = {"user": database.user, "password": database.password}
    return {
        **{name: value for name, value in credentials.items() if value},
        **database.options,
    }


def qualify_table_name(database: Database, name: str) -> str:
    return f"{database.schema}.{name}" if database.schema else name


def get_dialect(database: Database) -> Dialect:
    return DERBY if database.url.startswith("jdbc:derby:") else POSTGRESQL


@contextmanager
def transaction(spark: SparkSession, database: Database) -> Iterator[JavaObject]:
    """Yield a ``java.sql.Statement``, committing on success and rolling back on error."""
    with closing(_connect(spark, database)) as connection:
        connection.setAutoCommit(False)
        try:
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise


def fetch_scalar(statement: JavaObject, query: str) -> str | None:
    with closing(statement.executeQuery(query)) as result_set:
        return result_set.getString(1) if result_set.next() else None


def table_exists(statement: JavaObject, database: Database, name: str) -> bool:
    connection = statement.getConnection()
    metadata = connection.getMetaData()
    normalize_case = str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
    schema = (
        normalize_case(database.schema) if database.schema else connection.getSchema()
    )
    with closing(
        metadata.getTables(None, schema, normalize_case(name), None)
    ) as result_set:
        return result_set.next()


@contextmanager
def private_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary, embedded in-memory Derby database for trial loads. It opens no port."""
    if not is_single_process(spark):
        raise RuntimeError(
            "executors cannot reach an in-process database; set Settings.database"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    _connect(spark, Database(f"{url};create=true")).close()
    try:
        yield Database(url, max_connections=4)
    finally:
        try:
            _connect(spark, Database(f"{url};drop=true"))
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _CONNECTION_FAILURE_SQLSTATE:
                raise


def _connect(spark: SparkSession, database: Database) -> JavaObject:
    """Connect through Spark's JDBC connection factory, which also finds drivers from ``--jars``."""
    jvm_sql = spark._jvm.org.apache.spark.sql
    properties = spark._jvm.PythonUtils.toScalaMap(get_connection_properties(database))
    options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
        database.url, "unused", properties
    )
    return (
        jvm_sql.jdbc.JdbcDialects.get(database.url)
        .createConnectionFactory(options)
        .apply(-1)
    )
