"""Full refresh of typed tables in a relational database over JDBC."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from draftmill.schemas import Field, get_column_names
from draftmill.sources.scratch import materialize, release, is_local_master

URL_SETTING = "spark.draftmill.database.url"

_SQL_TYPES = {
    "float": "DOUBLE PRECISION",
    "integer": "INTEGER",
    "bigint": "BIGINT",
    "timestamp": "TIMESTAMP",
}
_TABLE_NAME_PATTERN = re.compile(r"(?:[A-Za-z]\w*\.)?[A-Za-z]\w*", re.ASCII)
# Derby reports a successful database drop by raising an exception with this SQLSTATE.
_SQLSTATE_DATABASE_DROPPED = "08006"
_ORDINAL_COLUMN = "load_ordinal"


@dataclass(frozen=True)
class Database:
    """A JDBC database client.

    `properties` holds the credentials. `connections` is the maximum number of concurrent task connections.
    `units_per_character` scales VARCHAR widths for databases that measure length in UTF-16 code units or bytes.
    `widest_text` is the default width, in characters, for text columns with no declared width.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000
    units_per_character: int = 1
    widest_text: int = 16_000

    @classmethod
    @contextmanager
    def of_session(cls, spark: SparkSession) -> Iterator[Database]:
        """Yield the database configured on the session, or a temporary one that is dropped on exit.

        The fallback is an in-memory Derby database. It opens no port, so remote executors cannot reach it.
        """
        if url := spark.conf.get(URL_SETTING, None):
            yield cls(url)
            return
        if not is_local_master(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = f"jdbc:derby:memory:{uuid4().hex}"
        connect = spark._jvm.java.sql.DriverManager.getConnection
        connect(f"{url};create=true").close()
        try:
            yield cls(url, connections=2, units_per_character=2)
        finally:
            try:
                connect(f"{url};drop=true")
            except Py4JJavaError as exc:
                if exc.java_exception.getSQLState() != _SQLSTATE_DATABASE_DROPPED:
                    raise

    def reload(
        self,
        df: DataFrame,
        table: str,
        fields: Sequence[Field],
        keep_duplicates: bool = True,
    ) -> None:
        """Overwrite `[schema.]table` with `df`, creating it if needed. An existing table keeps its column types.

        Tasks write to a staging table, then a single transaction replaces the target's rows, so a failure
        leaves the existing data intact. A task retried after committing inserts its rows twice, so the final
        insert deduplicates them. If `keep_duplicates` is set, each row is first assigned a stable unique ID
        so that duplicates already present in `df` are preserved.
        """
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"{table!r} cannot name a database table")
        ordinal = monotonically_increasing_id() if keep_duplicates else lit(0)
        staging_df = df.select(
            *get_column_names(fields), ordinal.alias(_ORDINAL_COLUMN)
        )
        staging_df = materialize(staging_df) if keep_duplicates else staging_df
        staging_table = f"{table}_load_{uuid4().hex[:8]}"
        column_types = {
            f'"{field_def.column}"': self._sql_type(field_def) for field_def in fields
        }
        columns_ddl = ", ".join(
            f"{name} {sql_type}" for name, sql_type in column_types.items()
        )
        casts = ", ".join(
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in column_types.items()
        )
        column_list = ", ".join(column_types)
        with self._transaction(df.sparkSession) as statement:
            _create_schema(statement, table)
        try:
            writer = staging_df.coalesce(self.connections).write.option(
                "batchsize", self.batch_size
            )
            writer.jdbc(self.url, staging_table, properties=dict(self.properties))
            with self._transaction(df.sparkSession) as statement:
                if not _table_exists(statement, table):
                    statement.execute(f"CREATE TABLE {table} ({columns_ddl})")
                statement.execute(f"DELETE FROM {table}")
                statement.execute(
                    f"INSERT INTO {table} ({column_list}) SELECT {column_list} "
                    f'FROM (SELECT DISTINCT "{_ORDINAL_COLUMN}", {casts} FROM {staging_table}) loaded'
                )
        finally:
            release(staging_df)
            with self._transaction(df.sparkSession) as statement:
                if _table_exists(statement, staging_table):
                    statement.execute(f"DROP TABLE {staging_table}")

    def read(self, spark: SparkSession, table: str, partition_col: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on the integer column `partition_col`."""
        with self._transaction(spark) as statement:
            bounds = statement.executeQuery(
                f'SELECT MIN("{partition_col}"), MAX("{partition_col}") FROM {table}'
            )
            bounds.next()
            lower_bound = bounds.getLong(1)
            upper_bound = bounds.getLong(2)
        return spark.read.option("preferTimestampNTZ", True).jdbc(
            self.url,
            table,
            partition_col,
            lower_bound,
            upper_bound,
            self.connections,
            properties=dict(self.properties),
        )

    def has_table(self, spark: SparkSession, table: str) -> bool:
        with self._transaction(spark) as statement:
            return _table_exists(statement, table)

    def _sql_type(self, field_def: Field) -> str:
        if not field_def.is_text:
            return _SQL_TYPES[field_def.data_type]
        if field_def.max_width is None:
            raise ValueError(f"text column {field_def.column} needs a width")
        return f"VARCHAR({field_def.max_width * self.units_per_character})"

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        jdbc_properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, jdbc_properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _resolve_table_identifier(connection: JavaObject, table: str) -> tuple[str, str]:
    """Return the schema and table name, normalized to the identifier case used by the database catalog."""
    identifier = (
        table.upper()
        if connection.getMetaData().storesUpperCaseIdentifiers()
        else table.lower()
    )
    schema, _, name = identifier.rpartition(".")
    return schema or connection.getSchema(), name


def _table_exists(statement: JavaObject, table: str) -> bool:
    connection = statement.getConnection()
    with closing(
        connection.getMetaData().getTables(
            None, *_resolve_table_identifier(connection, table), None
        )
    ) as matches:
        return matches.next()


def _create_schema(statement: JavaObject, table: str) -> None:
    connection = statement.getConnection()
    schema, _ = _resolve_table_identifier(connection, table)
    with closing(connection.getMetaData().getSchemas(None, schema)) as matches:
        exists = matches.next()
    if "." in table and not exists:
        statement.execute(f"CREATE SCHEMA {schema}")
