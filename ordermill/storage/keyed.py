"""Upserts on plain Parquet, which has no MERGE, using a bucketed log and a merge-on-read view."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordermill.functions.keys import encode_composite_key
from ordermill.functions.sql import is_in
from ordermill.storage.catalog import create_view
from ordermill.storage.folders import TABLE_OPTIONS, Folder, OwnedFolder
from ordermill.storage.tables import Commit, LogTable

# Batches up to this size are matched with an IN filter, which prunes buckets and row groups.
MAX_LISTED_KEYS = 1_000
# The bucketing column. Rows partitioned by it can be joined and grouped on it without a shuffle.
BUCKET_KEY = "_key"


class KeyedTable(LogTable):
    """A table in which each batch replaces all existing rows for the keys it contains.

    An upsert writes only the new batch. Files are bucketed and sorted by key, so that neither reads
    nor key lookups shuffle the table. The bucket count is fixed when the table is first opened.
    """

    def __init__(
        self, name: str, folder: Folder, key: Sequence[str], buckets: int
    ) -> None:
        super().__init__(name, folder)
        # Encode the key as one non-null column, because a null-safe join cannot use bucketing.
        self._key = f"{encode_composite_key(key)} AS _key"
        if not self.lies_in(folder):
            (folder / "_buckets").touch(str(buckets))
        self.buckets = int((folder / "_buckets").names()[0])

    @staticmethod
    def lies_in(folder: Folder) -> bool:
        """Return whether the folder contains a keyed table."""
        return (folder / "_buckets").count() > 0

    def with_key(self, df: DataFrame) -> DataFrame:
        """Add or recompute the ``BUCKET_KEY`` column."""
        return df.drop(BUCKET_KEY).selectExpr("*", self._key)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. May be a no-op if grouped by ``BUCKET_KEY``."""
        return df.repartition(self.buckets, BUCKET_KEY)

    def upsert(
        self,
        df: DataFrame,
        position: int | None,
        cleared: DataFrame | None = None,
        arranged_in: int | None = None,
    ) -> None:
        """Upsert one batch idempotently, also deleting existing rows for the keys in ``cleared``.

        If ``arranged_in`` equals the table's bucket count, the batch is not repartitioned.
        An incorrect value produces more files, but does not affect correctness.
        """
        self.prepare(df, position, cleared, arranged_in)()

    def prepare(
        self,
        df: DataFrame,
        position: int | None,
        cleared: DataFrame | None = None,
        arranged_in: int | None = None,
    ) -> Callable[[], None]:
        """Write the batch for an :meth:`upsert` and return a callback that commits it."""
        return super().prepare(self._as_batch(df, cleared, arranged_in), position)

    @contextmanager
    def upserting(
        self,
        df: DataFrame,
        position: int | None,
        cleared: DataFrame | None = None,
        arranged_in: int | None = None,
    ) -> Iterator[DataFrame]:
        """Like :meth:`upsert`, but yield the written rows and commit once the block succeeds."""
        if self.has_reached(position):
            yield df.drop(BUCKET_KEY)
            return
        draft = self.write(self._as_batch(df, cleared, arranged_in))
        yield draft.rows.where("NOT _cleared").drop("_cleared", BUCKET_KEY)
        self._commit(draft, False, position)

    def read_arranged(self) -> DataFrame:
        """Return the current snapshot, including ``BUCKET_KEY``."""
        return self._latest().drop("_cleared")

    def read_matching(
        self, batch: DataFrame, with_key: bool = False
    ) -> DataFrame | None:
        """Return the rows whose key is in the batch, or ``None`` before the first commit."""
        if not self.exists():
            return None
        keys = batch.selectExpr(self._key)
        if len(key_rows := keys.take(MAX_LISTED_KEYS + 1)) <= MAX_LISTED_KEYS:
            matched = self._latest().where(is_in("_key", {key for (key,) in key_rows}))
        else:
            # Spark would otherwise shuffle the side with fewer partitions, which may be the table.
            matched = self._latest().join(
                self.arrange(keys.distinct()), "_key", "left_semi"
            )
        return (
            matched.drop("_cleared") if with_key else matched.drop("_cleared", "_key")
        )

    def compact(self) -> None:
        """Rewrite the table as a single batch. No job runs compaction automatically."""
        self._commit(self.write(self.arrange(self._latest())), True, self.position())

    def _as_batch(
        self, df: DataFrame, cleared: DataFrame | None, arranged_in: int | None
    ) -> DataFrame:
        batch = self.with_key(df.selectExpr("*", "false AS _cleared"))
        if cleared is not None and self.exists():
            tombstones = cleared.selectExpr("true AS _cleared", self._key)
            batch = batch.unionByName(tombstones, allowMissingColumns=True)
        return batch if arranged_in == self.buckets else self.arrange(batch)

    def _latest(self) -> DataFrame:
        self.register()
        return self.spark.sql(self._select_latest(self._commits()))

    def _select_latest(self, commits: list[Commit]) -> str:
        first = commits[0].number
        last = commits[-1].number
        return f"""
            SELECT * EXCEPT (_batch) FROM {self.name}_batches stored
            LEFT ANTI JOIN (
                SELECT _key, max(_batch) AS _batch FROM {self.name}_batches
                WHERE {first} < {last} AND _batch > {first} AND _batch <= {last} GROUP BY _key
            ) later ON stored._key = later._key AND stored._batch < later._batch
            WHERE _batch >= {first} AND _batch <= {last} AND NOT _cleared"""

    def _write_files(self, df: DataFrame, folder: OwnedFolder) -> DataFrame:
        # Bucketed writes require saveAsTable. Dropping the external table keeps its files.
        temp_table = f"{self.name}_{folder.name}"
        writer = df.write.options(**TABLE_OPTIONS)
        bucketed_writer = writer.bucketBy(self.buckets, "_key").sortBy("_key")
        bucketed_writer.saveAsTable(temp_table, format="parquet", path=folder.path)
        self.spark.sql(f"DROP TABLE {temp_table}")
        return self.spark.read.schema(df.schema).parquet(folder.path)

    def _publish(self, commits: list[Commit], schema: StructType) -> None:
        bucket_clause = (
            f"CLUSTERED BY (_key) SORTED BY (_key) INTO {self.buckets} BUCKETS"
        )
        self._publish_batches(f"{self.name}_batches", commits, schema, bucket_clause)
        view_query = (
            f"SELECT * EXCEPT (_cleared, _key) FROM ({self._select_latest(commits)})"
        )
        create_view(self.spark, self.name, view_query)

    def _scan(self, latest_commit: Commit) -> DataFrame:
        return self.spark.table(self.name)
