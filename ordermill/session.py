"""SparkSession setup for the CLI, and helpers that work with any session."""

import re
import shutil
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from operator import call
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Performance tuning only: none of these settings affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A build overflows the default codegen cache, and evicted classes need JIT warm-up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
# In a hash aggregation, keys take more than ten times their on-disk size.
SMALL_TASK_BYTES = 16 << 20
PARTITION_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHIP_LIBRARY_LOCK = Lock()
_PARTITION_SIZE_LOCK = Lock()
_active_size_overrides: Counter[SparkSession] = Counter()
_original_partition_sizes: dict[SparkSession, dict[str, str | None]] = {}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ordermill").config(
        map=SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and not sc.getConf().contains(partitions_key):
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def ship_library(spark: SparkSession) -> None:
    """Distribute this package once so that Python workers can import it without installing it."""
    package = Path(__file__).parent
    archive = Path(SparkFiles.getRootDirectory(), "outgoing", f"{package.name}-library")
    with _SHIP_LIBRARY_LOCK:
        # If the package is not a directory, it is in an archive already shipped by ``--py-files``.
        if package.is_dir() and not archive.with_suffix(".zip").exists():
            zip_path = shutil.make_archive(
                str(archive), "zip", package.parent, package.name
            )
            spark.sparkContext.addPyFile(zip_path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples via Arrow, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse in the context. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def cached_in_place(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but eager: Spark only uses a cache's partitioning once materialized."""
    with cached(df) as cached_df:
        cached_df.count()
        yield cached_df


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's target partition sizes at ``SMALL_TASK_BYTES``.

    Contexts may overlap. The last one to exit restores the original settings.
    """
    with _PARTITION_SIZE_LOCK:
        if not _active_size_overrides[spark]:
            _original_partition_sizes[spark] = {
                key: spark.conf.get(key, None) for key in PARTITION_SIZE_CONFIG_KEYS
            }
            for key, size in _original_partition_sizes[spark].items():
                if size is None or _parse_byte_size(size) > SMALL_TASK_BYTES:
                    spark.conf.set(key, SMALL_TASK_BYTES)
        _active_size_overrides[spark] += 1
    try:
        yield
    finally:
        with _PARTITION_SIZE_LOCK:
            _active_size_overrides[spark] -= 1
            if not _active_size_overrides[spark]:
                del _active_size_overrides[spark]
                for key, size in _original_partition_sizes.pop(spark).items():
                    if size is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, size)


def map_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``job`` on each item concurrently, inheriting the caller's Spark job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently[R](spark: SparkSession, *jobs: Callable[[], R]) -> list[R]:
    """Run independent jobs concurrently, waiting for all to finish before returning or raising."""
    return map_concurrently(spark, call, jobs)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch("([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
