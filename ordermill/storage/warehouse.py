"""Access to an environment's tables and views by layer and name."""

import atexit
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.sql import literal
from ordermill.session import get_shuffle_partitions
from ordermill.storage.catalog import create_view
from ordermill.storage.folders import Folder, create_scratch_folder
from ordermill.storage.keyed import KeyedTable
from ordermill.storage.tables import LogTable, SnapshotTable, Table


def target_name(text: str) -> str:
    """Validate that a target name can be used in a schema name, and return it."""
    if not re.fullmatch("[a-z][a-z0-9_]*", text):
        raise ValueError(
            f"a target has lower-case letters, digits and underscores, not {text!r}"
        )
    return text


def unused_folders(spark: SparkSession, root: str) -> list[str]:
    """List superseded and orphaned folders of all tables under ``root`` without deleting them."""
    schemas = [Folder(spark, root) / name for name in Folder(spark, root).names()]
    tables = [
        SnapshotTable(name, schema / name)
        for schema in schemas
        for name in schema.names()
    ]
    return [
        path for table in tables if table.exists() for path in table.unused_folders()
    ]


class Warehouse:
    """Stores each layer in the schema ``<target>_<layer>``, with its files under ``root``.

    Targets such as ``dev`` and ``prod`` can share a root and a catalog without conflicts.
    ``buckets`` sets the bucket count of new keyed tables and defaults to the session's number of
    shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, target: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        # Qualify the path, as the catalog resolves relative locations against its own directory.
        self.root = Folder(spark, root).qualified()
        self.target = target_name(target)
        self.buckets = buckets
        self._schemas: set[str] = set()
        self._tables: dict[str, Table] = {}

    @staticmethod
    def scratch(spark: SparkSession) -> "ScratchWarehouse":
        """Create an empty warehouse in the shared checkpoint folder that is deleted on exit."""
        return ScratchWarehouse(spark)

    def name(self, layer: str, name: str) -> str:
        """Return a relation's qualified name, creating its schema if it does not exist."""
        schema = f"{self.target}_{layer}"
        if schema not in self._schemas:
            location = literal((self.root / schema).path)
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
            self._schemas.add(schema)
        return f"{schema}.{name}"

    def folder(self, layer: str, name: str) -> Folder:
        """Return the folder that holds a relation's files."""
        return self.root / f"{self.target}_{layer}" / name

    def table(self, layer: str, name: str) -> SnapshotTable:
        """Return a snapshot table, which is fully overwritten on each write."""
        return self._open(SnapshotTable, layer, name)

    def log(self, layer: str, name: str, partition_by: str | None = None) -> LogTable:
        """Return an append-only table."""
        return self._open(LogTable, layer, name, partition_by)

    def keyed(self, layer: str, name: str, key: Sequence[str]) -> KeyedTable:
        """Return a table that supports upserts by key."""
        num_buckets = self.buckets or get_shuffle_partitions(self.spark)
        return self._open(KeyedTable, layer, name, key, num_buckets)

    def create_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        create_view(self.spark, self.name(layer, name), query)
        return self.read(layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table or view through the catalog, as a SQL query would."""
        return self.spark.table(self.name(layer, name))

    def _open[T: Table](self, table_cls: type[T], layer: str, name: str, *args) -> T:
        qualified_name = self.name(layer, name)
        if qualified_name not in self._tables:
            self._tables[qualified_name] = table_cls(
                qualified_name, self.folder(layer, name), *args
            )
        return self._tables[qualified_name]


class ScratchWarehouse(Warehouse):
    """A temporary warehouse whose files and catalog entries are removed on application exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._own_folder = create_scratch_folder(spark)
        super().__init__(
            spark, self._own_folder.path, f"scratch_{self._own_folder.name}"
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(self.discard)

    def discard(self) -> None:
        """Drop the schemas and delete the files now, invalidating DataFrames read from them."""
        if SparkSession.getActiveSession() is None:
            return
        while self._schemas:
            self.spark.sql(f"DROP SCHEMA IF EXISTS {self._schemas.pop()} CASCADE")
        self._own_folder.remove()
