"""Batch job entry points. Each runs on a dataset in a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.metrics.order_sales import ORDER_SALES
from ordermill.models.catalog import RAW, Relations
from ordermill.operators.orders import count_items
from ordermill.plans import build, catalog, pipeline
from ordermill.plans.dataset import create_extract_warehouse
from ordermill.plans.load import Runs, group_downloads_by_run, load_runs
from ordermill.quality import reconcile
from ordermill.sources.dataset import EXTRACT_LOADED_AT, read_order_extract, read_table
from ordermill.storage.warehouse import Warehouse


def load_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each downloaded extract in order and return the latest accepted raw snapshot."""
    return count_items(_load_all(spark, sf_dir).read("raw", RAW)).drop(
        "order_items_raw"
    )


def load_run_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each load run's status, rejection reason and resulting raw table state."""
    return _load_all(spark, sf_dir).read("raw", "load_runs").drop("kept_staging")


def build_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store all models from the extract, and list the resulting relations."""
    warehouse = create_extract_warehouse(spark, sf_dir)
    build.build_models(warehouse)
    return build.list_relations(warehouse)


def model_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all models, and list each relation, column, metric and rule with its description."""
    warehouse = create_extract_warehouse(spark, sf_dir)
    build.build_models(warehouse)
    ORDER_SALES.publish(warehouse)
    return catalog.build_model_catalog(warehouse)


def checked_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and check models from the downloads; report which passed, failed or were skipped."""
    return build.run_checked_build(_load_all(spark, sf_dir)).summary


def extract_to_weekly_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline on the downloaded CSV files and return the weekly sales report."""
    run = pipeline.run_pipeline(Warehouse.scratch(spark), _runs(spark, sf_dir))
    return run.relations["agg_weekly_product_sales"]


def quarantine_bad_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine orders that would fail an error-level check, and return each with its reason."""
    extract = read_order_extract(spark, sf_dir)
    _, quarantined = pipeline.quarantine_orders(Warehouse.scratch(spark), extract)
    return quarantined.selectExpr(
        "trim(order_id) AS order_id",
        "trim(customer_id) AS customer_id",
        "_source_row_hash",
        "reason",
    )


def trusted_weekly_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly sales for non-quarantined orders, published only if checks find no errors."""
    extract = read_order_extract(spark, sf_dir)
    relations = pipeline.build_and_publish_validated(
        Warehouse.scratch(spark), extract, EXTRACT_LOADED_AT
    )
    return relations["agg_weekly_product_sales"]


def check_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the first load's order fact against the latest load, before and after a rebuild."""
    warehouse = Warehouse.scratch(spark)
    raw_table = warehouse.table("raw", RAW)
    fact_table = warehouse.table("marts", "fct_order")

    def rebuild_fact() -> None:
        fact_table.replace(Relations({RAW: raw_table.read()}).order_fact())

    def build_fact_if_missing() -> None:
        if not fact_table.exists():
            rebuild_fact()

    def get_lineage(phase: str) -> DataFrame:
        lineage = reconcile.check_lineage(raw_table.read(), fact_table.read())
        return lineage.selectExpr(f"'{phase}' AS phase", "*")

    load_runs(warehouse, _runs(spark, sf_dir), build_fact_if_missing)
    build_fact_if_missing()
    lineage_before = get_lineage("before_rebuild")
    rebuild_fact()
    return lineage_before.unionByName(get_lineage("after_rebuild"))


def _runs(spark: SparkSession, sf_dir: str) -> Runs:
    return group_downloads_by_run(read_table(spark, sf_dir, "extract_downloads"))


def _load_all(spark: SparkSession, sf_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    load_runs(warehouse, _runs(spark, sf_dir))
    return warehouse
