"""Parquet warehouse tables, laid out as `<root>/<namespace>/<table>`.

Every write is a dynamic partition overwrite. Spark stages the new files and commits them only after the
whole job succeeds, so a failed write leaves the existing data readable and a table can be overwritten
by a query that reads from it. Assumes a single writer per table at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from draftmill.sources.locations import Location
from draftmill.sources.scratch import create_scratch_folder

DEFAULT_NAMESPACE = "analytics"
STAGING = "staging"
QUARANTINE = "quarantine"
REPORTS = "reports"

LOAD_DATE = "load_date"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


class PartitionedTable:
    """A table partitioned by `column` (a date or bucket number), with optional subpartition columns."""

    def __init__(self, location: Location, column: str, *subpartition_columns: str):
        self.location = location
        self.column = column
        self._partition_columns = [column, *subpartition_columns]
        # Store the schema alongside the data so that an empty table can still be read.
        self._schema_file = location / "_schema.json"

    def exists(self) -> bool:
        return self._schema_file.exists()

    def stored(self, partitions: Collection) -> list:
        """Return the subset of `partitions` that exist in storage."""
        dir_names = set(self.location.names()) if partitions and self.exists() else ()
        return [value for value in partitions if self._folder(value) in dir_names]

    def _folder(self, partition: object) -> str:
        return f"{self.column}={partition}"

    def _schema(self) -> StructType | None:
        schema_json = self._schema_file.read_text()
        return (
            None
            if schema_json is None
            else StructType.fromJson(json.loads(schema_json))
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        schema = self._schema()
        if schema is None:
            raise FileNotFoundError(f"no table has been written to {self.location.uri}")
        root = self.location.uri
        paths = (
            [root]
            if partitions is None
            else [f"{root}/{self._folder(value)}" for value in self.stored(partitions)]
        )
        df = (
            self.location.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*paths)
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, creating the table if needed."""
        self.replace(df, [])

    def replace(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite the given partitions with `df`, truncating any that receive no rows.

        Schema changes are allowed only if every existing partition is replaced. Otherwise this raises before writing.
        """
        schema = df.schema.toNullable()
        stored_schema = self._schema()
        partition_dirs = [
            self.location / self._folder(value) for value in self.stored(partitions)
        ]
        if (
            stored_schema
            and _get_column_types(stored_schema) != _get_column_types(schema)
            and len(self.location.names()) > len(partition_dirs)
        ):
            raise ValueError(
                f"{self.location.uri} holds {stored_schema.simpleString()}, not {schema.simpleString()}"
            )
        files_before = [partition_dir.names() for partition_dir in partition_dirs]
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location.uri, partitionBy=self._partition_columns)
        for partition_dir, files in zip(partition_dirs, files_before):
            if files and partition_dir.names() == files:
                df.drop(self.column).limit(0).write.mode("overwrite").parquet(
                    partition_dir.uri
                )
        if stored_schema != schema:
            self._schema_file.write_text(schema.json())

    def merge(
        self,
        df: DataFrame,
        partitions: Collection,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert into the given partitions by applying `merge_fn` to the union of their existing rows and `df`."""
        if self.stored(partitions):
            df = df.unionByName(self.read(partitions))
        if partitions or not self.exists():
            self.overwrite(merge_fn(df))


class Table:
    """A table that is always fully overwritten. It is stored as a single partition so it can be swapped in one step."""

    _COLUMN, _PARTITION = "table_state", "current"

    def __init__(self, location: Location):
        self._stored = PartitionedTable(location, self._COLUMN)
        self.location = location / f"{self._COLUMN}={self._PARTITION}"

    def exists(self) -> bool:
        return self._stored.exists()

    def read(self) -> DataFrame:
        return self._stored.read().drop(self._COLUMN)

    def replace(self, df: DataFrame) -> Table:
        """Overwrite all rows, creating the table if needed."""
        self._stored.replace(
            df.withColumn(self._COLUMN, lit(self._PARTITION)), [self._PARTITION]
        )
        return self


class Warehouse:
    """A collection of tables under one root directory."""

    def __init__(
        self, spark: SparkSession, root: str, default_namespace: str = DEFAULT_NAMESPACE
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.default_namespace = default_namespace

    def namespace(self, custom_namespace: str | None) -> str:
        """Return the trimmed custom namespace, or the default if it is missing or blank."""
        return (custom_namespace or "").strip() or self.default_namespace

    def location(self, namespace: str | None, name: str) -> Location:
        """Return a table's location. Names may come from data, so they are validated to prevent path traversal."""
        parts = (self.namespace(namespace), name)
        for part in parts:
            if part in ("", ".", "..") or "/" in part:
                raise ValueError(f"{part!r} cannot name a namespace or a table")
        return self.root / "/".join(parts)

    def table(self, namespace: str | None, name: str) -> Table:
        return Table(self.location(namespace, name))

    def partitioned_table(
        self, namespace: str | None, name: str, *partition_columns: str
    ) -> PartitionedTable:
        return PartitionedTable(self.location(namespace, name), *partition_columns)

    def daily_table(self, namespace: str | None, name: str) -> PartitionedTable:
        """Return a table partitioned by `load_date`, for the per-day output of a daily task."""
        return self.partitioned_table(namespace, name, LOAD_DATE)

    def publish(
        self, namespace: str | None, name: str, table: Table | PartitionedTable
    ) -> None:
        """Register a stored table in the session catalog as `namespace.name`.

        An existing entry with a different location or schema is replaced, and its files are kept. Views and
        managed tables are never replaced, since dropping them would lose their definition or data.
        """
        database = self.namespace(namespace)
        qualified_name = f"{database}.{name}"
        catalog = self.spark.catalog
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        if catalog.tableExists(qualified_name) and not self._describes(
            qualified_name, table
        ):
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} is taken by a view or a managed table"
                )
            self.spark.sql("DROP TABLE IDENTIFIER(?)", [qualified_name])
        if not catalog.tableExists(qualified_name):
            catalog.createTable(qualified_name, table.location.qualified_uri, "parquet")
        if isinstance(table, PartitionedTable):
            catalog.recoverPartitions(qualified_name)
        catalog.refreshTable(qualified_name)

    def _describes(self, qualified_name: str, table: Table | PartitionedTable) -> bool:
        metadata = json.loads(
            self.spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [qualified_name]
            ).first()[0]
        )
        schemas_match = _get_column_types(
            self.spark.table(qualified_name).schema
        ) == _get_column_types(table.read().schema)
        return (
            schemas_match and metadata.get("location") == table.location.qualified_uri
        )


def open_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Open the warehouse at `root`. Defaults to an empty scratch warehouse that is deleted on application exit."""
    return Warehouse(spark, root or create_scratch_folder(spark, "warehouse"))
