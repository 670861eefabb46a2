"""Queries that build each model from a dataset's extract and store it in a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import raw
from ordermill.models.catalog import MODELS, Relations
from ordermill.operators.orders import count_items
from ordermill.plans.build import materialize
from ordermill.plans.dataset import build_extract_relations, create_extract_warehouse
from ordermill.plans.load import load_extract
from ordermill.sources.dataset import EXTRACT_LOADED_AT, read_order_extract
from ordermill.storage.warehouse import Warehouse


def orders_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw table and return source values, an item summary, row hash and load timestamp."""
    extract = read_order_extract(spark, sf_dir)
    return raw.summarize_items(
        load_extract(Warehouse.scratch(spark), extract, EXTRACT_LOADED_AT)
    )


def stg_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the staging view of typed order headers."""
    return count_items(_materialize_staging_view(spark, sf_dir, "stg_orders"))


def stg_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the staging view of typed order lines."""
    return _materialize_staging_view(spark, sf_dir, "stg_order_items")


def stg_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the staging view of each customer's latest contact details."""
    return _materialize_staging_view(spark, sf_dir, "stg_customers")


def dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the customer dimension."""
    return materialize(
        Warehouse.scratch(spark), build_extract_relations(spark, sf_dir), "dim_customer"
    )


def fct_order_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the line fact table."""
    return materialize(
        Warehouse.scratch(spark),
        build_extract_relations(spark, sf_dir),
        "fct_order_item",
    )


def fct_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the order fact table, reconciling each header total against its lines."""
    return materialize(
        Warehouse.scratch(spark), build_extract_relations(spark, sf_dir), "fct_order"
    )


def agg_weekly_product_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the view of weekly product sales and top sellers over the materialized line fact."""
    warehouse = Warehouse.scratch(spark)
    relations = build_extract_relations(spark, sf_dir)
    materialize(warehouse, relations, "fct_order_item")
    return materialize(warehouse, relations, "agg_weekly_product_sales")


def _materialize_staging_view(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    warehouse = create_extract_warehouse(spark, sf_dir)
    for source in MODELS[name].inputs:
        if source in MODELS:
            materialize(warehouse, Relations(), source)
    return materialize(warehouse, Relations(), name)
