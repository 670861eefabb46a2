"""Read a dataset: a folder that stores each of the shop's input tables as ``<name>.parquet``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.operators.audit import require_columns
from ordermill.operators.partitions import (
    get_target_partition_count,
    repartition_small_scan,
)

# Load timestamp of a dataset's full extract, which is also where its delta feed starts.
EXTRACT_LOADED_AT = datetime(2026, 6, 1, tzinfo=UTC)

DECLARED_SCHEMAS = {
    "order_feed": schemas.FEED_SCHEMA,
    "extract_downloads": schemas.DOWNLOAD_SCHEMA,
    "landing_files": schemas.ARRIVAL_SCHEMA,
    "metric_requests": schemas.REQUEST_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def read_order_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full extract, inferring the schema so that missing columns are detected."""
    return repartition_small_scan(
        require_columns(spark.read.parquet(table_path(folder, "order_extract")))
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``DECLARED_SCHEMAS``."""
    return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream an input table's Parquet files using its declared schema.

    A small feed is repartitioned across the cores. Landed file bodies are never shuffled.
    """
    # A file stream rejects the path of a single file, but accepts a glob that matches it.
    stream = spark.readStream.schema(DECLARED_SCHEMAS[name]).parquet(
        f"{folder}/{{{name}.parquet}}"
    )
    num_partitions = "body" not in stream.columns and get_target_partition_count(
        read_table(spark, folder, name)
    )
    return stream.repartition(num_partitions) if num_partitions else stream
