"""Entry points for running quality checks, profiling and load monitoring on a dataset."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import cast_amount
from ordermill.models.catalog import RAW
from ordermill.operators import audit
from ordermill.operators.orders import TYPED_HEADER, type_orders
from ordermill.operators.partitions import repartition_small_scan
from ordermill.plans.build import (
    build_mart_tables,
    build_models,
    materialize,
    store_report,
)
from ordermill.plans.dataset import build_extract_relations, create_extract_warehouse
from ordermill.quality import (
    monitoring,
    profiles,
    reconcile,
    report,
    suites,
    violations,
)
from ordermill.sources.dataset import read_order_extract, read_table
from ordermill.storage.warehouse import Warehouse

# Reference time for freshness checks, and each source's delivery timestamp column.
FRESHNESS_AS_OF = datetime(2026, 6, 17, 6, tzinfo=UTC)
DELIVERY_COLUMNS = {
    "order_feed": "_loaded_at",
    "landing_files": "arrived_at",
    "extract_downloads": "run_at",
}


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all checks on the raw table, staging models and marts, and return the stored report."""
    warehouse = create_extract_warehouse(spark, sf_dir)
    return store_report(warehouse, report.run_checks(build_models(warehouse)))


def source_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the raw table checks, which catch defects before they reach any model."""
    return report.run_checks(
        build_extract_relations(spark, sf_dir), suites.SOURCE_CHECKS
    )


def staging_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the checks on the three staging models."""
    return report.run_checks(
        build_extract_relations(spark, sf_dir), suites.STAGING_CHECKS
    )


def mart_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the declared checks on the star schema and the weekly report."""
    marts = build_mart_tables(
        Warehouse.scratch(spark), build_extract_relations(spark, sf_dir)
    )
    return report.run_checks(marts, suites.MART_CHECKS)


def check_week_has_top_seller(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count products and top sellers per week, and flag weeks without a top seller."""
    return violations.weekly_flag_counts(
        build_extract_relations(spark, sf_dir).weekly_report()
    )


def check_order_has_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders that have no line items."""
    return violations.check_order_has_lines(
        build_extract_relations(spark, sf_dir).order_fact()
    )


def check_totals_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the totals of the stored order and line fact tables if they do not match."""
    return violations.check_totals_reconcile(
        *_materialize_marts(spark, sf_dir, "fct_order", "fct_order_item")
    )


def reconcile_layers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare revenue at header, line and weekly grain, each read from its stored mart."""
    marts = _materialize_marts(
        spark, sf_dir, "fct_order", "fct_order_item", "agg_weekly_product_sales"
    )
    return reconcile.reconcile_layers(*marts)


def total_mismatch_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize mismatches between header totals and line totals by week."""
    return reconcile.total_mismatch_by_week(
        build_extract_relations(spark, sf_dir).order_fact()
    )


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each null typed header field with its raw value: null if missing, else unparseable."""
    raw_columns = {name: name for name in TYPED_HEADER} | {
        "order_items": "order_items_raw"
    }
    raw_map = F.expr(
        f"map({', '.join(f'{name!r}, {col}' for name, col in raw_columns.items())})"
    )
    orders = type_orders(
        build_extract_relations(spark, sf_dir)[RAW].withColumn("sent", raw_map)
    )
    return violations.check_not_null(orders, *raw_columns).selectExpr(
        "order_id", "_source_row_hash", "column_name", "sent[column_name] AS raw_value"
    )


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate order ids; ``n_versions`` is 1 for exact duplicates."""
    version_count = F.count_distinct("_source_row_hash").alias("n_versions")
    orders = build_extract_relations(spark, sf_dir)["stg_orders"]
    return violations.check_unique(orders, "order_id", version_count)


def check_unique_combination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate (order id, line number) pairs, which violate the staged lines' grain."""
    lines = build_extract_relations(spark, sf_dir).ordered_products()
    return violations.check_unique_combination(lines, ["order_id", "line_number"])


def check_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return product ids outside the accepted list, which are either new or mistyped."""
    lines = build_extract_relations(spark, sf_dir).ordered_products()
    return violations.check_accepted_values(lines, "product_id", suites.KNOWN_PRODUCTS)


def check_accepted_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return negative header totals, negative prices and non-positive quantities."""
    relations = build_extract_relations(spark, sf_dir)

    def find_violations(relation: str, line_number_expr: str) -> DataFrame:
        checks = suites.STAGING_CHECKS[relation]
        conditions = {
            c.column_name: c.fails for c in checks if c.check_type == "accepted_range"
        }
        map_entries = ", ".join(
            f"'{column}', {cast_amount(column)}" for column in conditions
        )
        return violations.find_column_violations(
            relations[relation], conditions
        ).selectExpr(
            f"'{relation}' AS relation",
            "column_name",
            "order_id",
            f"bigint({line_number_expr}) AS line_number",
            f"map({map_entries})[column_name] AS bad_value",
        )

    return find_violations("stg_orders", "NULL").unionByName(
        find_violations("stg_order_items", "line_number")
    )


def check_relationship(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incoming orders whose customer is not yet in the customer dimension."""
    incoming = type_orders(read_table(spark, sf_dir, "order_feed"))
    customers = build_extract_relations(spark, sf_dir)["dim_customer"]
    orphans = violations.check_relationship(incoming, "customer_id", customers)
    return orphans.select("order_id", "customer_id", "_loaded_at")


def malformed_json_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows whose items JSON would fail a strict load, with the raw text for repair."""
    malformed = audit.find_malformed_json_rows(
        audit.audit(read_order_extract(spark, sf_dir))
    )
    return malformed.select(
        "order_id", "customer_id", "order_items_raw", "_source_row_hash"
    )


def item_cast_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quantities and prices that would fail to cast in a strict build of the order lines."""
    return profiles.find_item_cast_failures(
        build_extract_relations(spark, sf_dir)["stg_orders"]
    )


def item_schema_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the keys and value types observed in the schemaless line items."""
    return profiles.profile_item_schema(build_extract_relations(spark, sf_dir)[RAW])


def contact_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count known contact defects and customers with valid contact details."""
    relations = build_extract_relations(spark, sf_dir)
    return profiles.profile_contact_quality(relations[RAW], relations["dim_customer"])


def approx_feed_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every column of the feed for each load run."""
    return profiles.profile_feed_approx(
        repartition_small_scan(read_table(spark, sf_dir, "order_feed"))
    )


def load_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and store row counts and row hash changes for each load run of the feed."""
    drift = monitoring.compute_load_drift(
        audit.add_row_hash(read_table(spark, sf_dir, "order_feed"))
    )
    return Warehouse.scratch(spark).table("quality", "load_drift").replace(drift)


def late_arriving_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the feed's orders by load run and number of weeks late."""
    return monitoring.summarize_late_arriving_orders(
        read_table(spark, sf_dir, "order_feed")
    )


def source_freshness(
    spark: SparkSession, sf_dir: str, as_of: datetime = FRESHNESS_AS_OF
) -> DataFrame:
    """Return the age and freshness status of each recurring source's latest delivery."""
    sources = {
        name: (read_table(spark, sf_dir, name), column)
        for name, column in DELIVERY_COLUMNS.items()
    }
    return monitoring.source_freshness(sources, as_of)


def _materialize_marts(
    spark: SparkSession, sf_dir: str, *mart_names: str
) -> list[DataFrame]:
    warehouse = Warehouse.scratch(spark)
    relations = build_extract_relations(spark, sf_dir)
    return [materialize(warehouse, relations, name) for name in mart_names]
