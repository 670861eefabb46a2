"""Parquet tables with atomic writes.

Overwriting a Parquet table deletes the old rows before the new ones exist. Instead, each write goes
to a new folder and is committed by an empty marker file that names the folder. The catalog entry is
derived from the markers, so a later application can reopen a table without a metastore.

A write may carry a *position*: a micro-batch ID or a load run's timestamp. Writing at a position
the table has already reached is a no-op, which makes replayed batches and resumed jobs idempotent.
Concurrent writers are not supported.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordermill.errors import MissingTableError
from ordermill.functions.sql import literal
from ordermill.storage.catalog import set_table_location
from ordermill.storage.folders import Folder, OwnedFolder, write_parquet


class Commit(NamedTuple):
    """A committed data folder. A ``full`` commit supersedes all earlier commits."""

    number: int
    full: bool
    position: int | None
    folder: str

    @property
    def marker(self) -> str:
        """The marker file name, which encodes all four fields."""
        position = "start" if self.position is None else self.position
        return f"{self.number:09d}_{'full' if self.full else 'part'}_{position}_{self.folder}"

    @classmethod
    def from_marker(cls, marker: str) -> Self:
        """Parse a commit from its marker file name."""
        number, commit_type, raw_position, folder = marker.split("_")
        position = None if raw_position == "start" else int(raw_position)
        return cls(int(number), commit_type == "full", position, folder)


class Draft(NamedTuple):
    """Rows that are written but not yet committed, so that they can be validated first."""

    folder: OwnedFolder
    rows: DataFrame


class Table(ABC):
    """Base class that manages a table's drafts, commits and positions."""

    def __init__(self, name: str, folder: Folder) -> None:
        self.spark = folder.spark
        self.name = name
        self.folder = folder
        self._markers = folder / "_commits"
        self._known: list[Commit] = []
        self._published: Commit | None = None

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def position(self) -> int | None:
        """Return the position of the latest commit."""
        commits = self._commits()
        return commits[-1].position if commits else None

    def has_reached(self, position: int | None) -> bool:
        """Return whether the table is at or past ``position``. ``None`` means the first write."""
        if position is None:
            return self.exists()
        current_position = self.position()
        return current_position is not None and current_position >= position

    def register(self) -> Commit:
        """Sync the catalog entry to the latest commit, and return that commit."""
        commits = self._commits()
        if not commits:
            raise MissingTableError(
                f"{self.name} has not been written to {self.folder.path}"
            )
        if commits[-1] != self._published:
            self._publish(
                commits, self.spark.read.parquet(self._path(commits[-1])).schema
            )
            self._published = commits[-1]
        return commits[-1]

    def read(self) -> DataFrame:
        """Return the current snapshot. Later commits do not change the returned DataFrame."""
        return self._scan(self.register())

    def read_if_exists(self) -> DataFrame | None:
        """Return the current snapshot, or ``None`` before the first commit."""
        return self.read() if self.exists() else None

    def write(self, df: DataFrame) -> Draft:
        """Write an uncommitted draft, which is not yet visible to readers."""
        folder = OwnedFolder(self.folder)
        try:
            return Draft(folder, self._write_files(df, folder))
        except Exception:
            folder.remove()
            raise

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders for a retention job to delete once reads finish."""
        in_use = {commit.folder for commit in self._commits()}
        data_folders = [
            name for name in self.folder.names() if not name.startswith(("_", "."))
        ]
        return [
            (self.folder / name).path for name in data_folders if name not in in_use
        ]

    def _write_files(self, df: DataFrame, folder: OwnedFolder) -> DataFrame:
        return write_parquet(df, folder)

    def _commits(self) -> list[Commit]:
        """Return the commits in the current snapshot. Relies on markers being append-only."""
        if self._markers.count() != len(self._known):
            self._known = [Commit.from_marker(name) for name in self._markers.names()]
        commits = self._known
        last_full = max(
            (index for index, commit in enumerate(commits) if commit.full), default=0
        )
        return commits[last_full:]

    def _commit(self, draft: Draft, full: bool, position: int | None) -> None:
        history = self._commits()
        commit = Commit(
            history[-1].number + 1 if history else 1, full, position, draft.folder.name
        )
        self._markers.touch(commit.marker)
        self._known = [*self._known, commit]
        self._publish([commit] if full else [*history, commit], draft.rows.schema)
        self._published = commit

    def _path(self, commit: Commit) -> str:
        return (self.folder / commit.folder).path

    def _scan(self, latest_commit: Commit) -> DataFrame:
        return self.spark.table(self.name)

    @abstractmethod
    def _publish(self, commits: list[Commit], schema: StructType) -> None:
        """Update the catalog entry to expose exactly these commits."""


class SnapshotTable(Table):
    """A table that is fully overwritten by each commit."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the new snapshot. A failed write keeps the old rows."""
        self.commit(self.write(df))
        return self.read()

    def commit(self, draft: Draft, position: int | None = None) -> None:
        """Commit a draft as the table's new snapshot."""
        self._commit(draft, True, position)

    def _publish(self, commits: list[Commit], schema: StructType) -> None:
        set_table_location(self.name, self.folder / commits[-1].folder, schema)


class LogTable(Table):
    """An append-only table in which each commit adds one ``_batch`` partition.

    ``partition_by`` names an integer column that enables partition pruning within each batch.
    When it is set, batches must not be empty.
    """

    def __init__(
        self, name: str, folder: Folder, partition_by: str | None = None
    ) -> None:
        super().__init__(name, folder)
        self.partition_by = partition_by

    def append(self, df: DataFrame, position: int | None) -> None:
        """Append one batch, unless the table has already reached ``position``."""
        self.prepare(df, position)()

    def prepare(self, df: DataFrame, position: int | None) -> Callable[[], None]:
        """Write a batch and return a commit callback, so a job can write early and commit last."""
        if self.has_reached(position):
            return lambda: None
        return partial(self._commit, self.write(df), False, position)

    def read_last_batch(self) -> DataFrame:
        """Return the most recently appended batch."""
        return self.spark.read.parquet(self._path(self.register()))

    def _write_files(self, df: DataFrame, folder: OwnedFolder) -> DataFrame:
        return write_parquet(df, folder, self.partition_by)

    def _publish(self, commits: list[Commit], schema: StructType) -> None:
        self._publish_batches(self.name, commits, schema)

    def _publish_batches(
        self,
        name: str,
        commits: list[Commit],
        schema: StructType,
        bucket_clause: str = "",
    ) -> None:
        partition_cols = (
            f"_batch, {self.partition_by}" if self.partition_by else "_batch"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}, _batch int)"
            f" USING parquet PARTITIONED BY ({partition_cols}) {bucket_clause}"
            f" LOCATION {literal(self.folder.path)}"
        )
        last_published = self._published.number if self._published else 0
        new_partitions = (
            p for c in commits if c.number > last_published for p in self._partitions(c)
        )
        self.spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(new_partitions)}"
        )

    def _partitions(self, commit: Commit) -> list[str]:
        batch_spec = f"_batch = {commit.number}"
        folder = self.folder / commit.folder
        locations = {batch_spec: folder}
        if self.partition_by:
            locations = {
                f"{batch_spec}, {name}": folder / name
                for name in folder.names()
                if "=" in name
            }
        return [
            f"PARTITION ({spec}) LOCATION {literal(loc.path)}"
            for spec, loc in locations.items()
        ]

    def _scan(self, latest_commit: Commit) -> DataFrame:
        return (
            self.spark.table(self.name)
            .where(f"_batch <= {latest_commit.number}")
            .drop("_batch")
        )


class StagingTable:
    """A table for one job's intermediate results, which the job drops or keeps for inspection."""

    def __init__(self, name: str, parent: Folder) -> None:
        self.name = name
        self.folder = OwnedFolder(parent)

    def create(self, df: DataFrame) -> DataFrame:
        """Write and register the table, and return a DataFrame over its files."""
        staged = write_parquet(df, self.folder)
        set_table_location(self.name, self.folder, staged.schema)
        return staged

    def drop(self) -> None:
        """Drop the table and delete the folder written by :meth:`create`."""
        self.folder.spark.sql(f"DROP TABLE {self.name}")
        self.folder.remove()
