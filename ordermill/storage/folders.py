"""Folder utilities for any file system Spark supports, and the cluster's shared scratch space."""

import re
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

SCRATCH_OPTIONS = {"compression": "snappy"}
# Parquet would build a dictionary for these columns in each row group, only to discard it.
_HIGH_CARDINALITY_COLUMNS = (
    "_key",
    "_order_key",
    "_source_row_hash",
    "order_id",
    "order_item_id",
    "customer_id",
    "customer_name",
    "customer_phone",
    "customer_email",
)
TABLE_OPTIONS = {
    # Hex hashes make up much of every table. Zstandard halves their size; Snappy saves nothing.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # A row group is the smallest unit that a task can read.
    "parquet.block.size": str(4 << 20),
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in _HIGH_CARDINALITY_COLUMNS
    },
}


class Folder:
    """A local, HDFS or object-store folder, accessed through the session's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> "Folder":
        """Return this folder with a fully qualified path, including the scheme."""
        file_system, path = self._resolve()
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme, host or trailing slash."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().getPath().rstrip("/")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return sorted(status.getPath().getName() for status in self._listing())

    def count(self) -> int:
        """Count the entries, avoiding the per-entry JVM calls that :meth:`names` makes."""
        return len(self._listing())

    def touch(self, name: str) -> None:
        """Create an empty file, which is atomic on every file system."""
        file_system, path = (self / name)._resolve()
        file_system.create(path, False).close()

    def _listing(self) -> Sequence[JavaObject]:
        file_system, path = self._resolve()
        return file_system.listStatus(path) if file_system.exists(path) else []

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A uniquely named folder created by this run. No other kind of folder is ever deleted."""

    def __init__(self, parent: Folder) -> None:
        self.name = uuid.uuid4().hex
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)


def arrow_location(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or Hadoop URI to an Arrow file system and path for Python tasks."""
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The checkpoint folder, which ``spark.checkpoint.dir`` names and every executor can reach.

    Only a local session, whose executors share this machine, may go without the setting.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="ordermill-")
        )
    return Folder(spark, context.getCheckpointDir())


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a subfolder of the checkpoint folder that is deleted when the application exits."""
    folder = OwnedFolder(get_checkpoint_folder(spark))
    folder.remove_on_exit()
    return folder


def write_parquet(
    rows: DataFrame,
    folder: Folder,
    partition_by: str | None = None,
    options: Mapping[str, str] = TABLE_OPTIONS,
) -> DataFrame:
    """Write rows to a folder that does not exist yet, and return a DataFrame over its files."""
    rows.write.options(**options).parquet(folder.path, partitionBy=partition_by)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def checkpoint(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint folder, so that they survive executor loss.

    Parquet is preferred over ``DataFrame.checkpoint``: downstream steps benefit from column
    pruning, and Spark plans joins using the actual file sizes.
    """
    folder = create_scratch_folder(rows.sparkSession) / "rows"
    return write_parquet(rows, folder, partition_by, SCRATCH_OPTIONS)
