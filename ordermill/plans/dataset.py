"""Build the inputs for queries that run on a dataset's full extract."""

from pyspark.sql import SparkSession

from ordermill.models.catalog import RAW, Relations
from ordermill.models.raw import orders_raw
from ordermill.sources.dataset import EXTRACT_LOADED_AT, read_order_extract
from ordermill.storage.warehouse import Warehouse


def build_extract_relations(spark: SparkSession, dataset_dir: str) -> Relations:
    """Return the raw layer and models for a dataset's extract without materializing them."""
    return Relations(
        {RAW: orders_raw(read_order_extract(spark, dataset_dir), EXTRACT_LOADED_AT)}
    )


def create_extract_warehouse(spark: SparkSession, dataset_dir: str) -> Warehouse:
    """Create a scratch warehouse and load a dataset's extract into its raw table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("raw", RAW).replace(
        build_extract_relations(spark, dataset_dir)[RAW]
    )
    return warehouse
