"""Report queries that run on the models built from a dataset's extract."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.models.catalog import RAW
from ordermill.operators.orders import type_orders
from ordermill.plans.dataset import build_extract_relations
from ordermill.reports import customers, forecast, products, sales, segments, weekly
from ordermill.sources.dataset import read_table
from ordermill.storage.warehouse import Warehouse


def weekly_top_two(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the two best-selling products of each week, with their share of weekly revenue."""
    return weekly.weekly_top_sellers(
        build_extract_relations(spark, sf_dir).weekly_report(), n=2
    )


def top_seller_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weeks in which the top sellers by revenue and by units differ."""
    return weekly.top_seller_disagreement(
        build_extract_relations(spark, sf_dir).weekly_report()
    )


def top_seller_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's streaks of consecutive weeks as a top seller."""
    return weekly.top_seller_streaks(
        build_extract_relations(spark, sf_dir).weekly_report()
    )


def fill_week_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weekly report with zero-filled rows for weeks in which a product had no sales."""
    return weekly.fill_week_gaps(build_extract_relations(spark, sf_dir).weekly_report())


def weekly_sales_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute week-over-week change, trailing four-week and cumulative revenue per product."""
    report = build_extract_relations(spark, sf_dir).weekly_report()
    return weekly.weekly_sales_trend(weekly.fill_week_gaps(report, ["total_revenue"]))


def weekly_units_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual units per product for the latest eight weeks."""
    return forecast.forecast_from_report(
        build_extract_relations(spark, sf_dir).weekly_report()
    )


def sales_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up revenue, units, orders and customers by year, month and product, with subtotals."""
    lines = build_extract_relations(spark, sf_dir).lines(
        "customer_id", "order_date", "product_id"
    )
    return sales.sales_rollup(lines)


def approx_weekly_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per week, per product and overall."""
    lines = build_extract_relations(spark, sf_dir).lines(
        "customer_id", "week_start", "product_id"
    )
    return sales.approx_weekly_reach(lines)


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per week."""
    return sales.approx_order_value_quantiles(
        build_extract_relations(spark, sf_dir)["stg_orders"]
    )


def daily_order_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the date dimension and return it with daily order totals, including zero-order days."""
    orders = build_extract_relations(spark, sf_dir)["stg_orders"]
    return sales.daily_order_calendar(
        _store_mart("dim_date", sales.dim_date(orders)), orders
    )


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the product dimension."""
    lines = build_extract_relations(spark, sf_dir).lines(
        "order_date", "product_id", "product_name"
    )
    return _store_mart("dim_product", products.dim_product(lines))


def product_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the history of each product's modal daily price."""
    lines = build_extract_relations(spark, sf_dir).lines(
        "order_date", "product_id", "unit_price"
    )
    return products.product_price_history(lines)


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return product pairs that co-occur in orders. No order header columns are needed."""
    return products.products_bought_together(
        build_extract_relations(spark, sf_dir).ordered_products()
    )


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 customer dimension."""
    history = customers.customer_history(build_extract_relations(spark, sf_dir)[RAW])
    return _store_mart("customer_history", history)


def orders_with_customer_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each order in the feed to the customer details as of its order date."""
    history = customers.customer_history(build_extract_relations(spark, sf_dir)[RAW])
    feed_orders = type_orders(read_table(spark, sf_dir, "order_feed"))
    return customers.orders_with_customer_as_of(feed_orders, history)


def unreachable_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return unreachable customers with their order totals and last valid contacts, if any."""
    return customers.unreachable_customers(build_extract_relations(spark, sf_dir)[RAW])


def customer_revenue_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all customers by revenue, with a running total to show revenue concentration."""
    relations = build_extract_relations(spark, sf_dir)
    return customers.customer_revenue_ranking(
        relations["dim_customer"],
        relations["stg_orders"],
        relations.lines("customer_id"),
    )


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.customer_cohort_retention(
        build_extract_relations(spark, sf_dir)["stg_orders"]
    )


def customer_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group customer IDs by shared phones and emails for identity resolution."""
    return customers.customer_identity_groups(
        build_extract_relations(spark, sf_dir)[RAW]
    )


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into five campaign segments by recency, frequency and spend (RFM)."""
    return segments.customer_segments(
        build_extract_relations(spark, sf_dir)["stg_orders"]
    )


def _store_mart(name: str, rows: DataFrame) -> DataFrame:
    return Warehouse.scratch(rows.sparkSession).table("marts", name).replace(rows)
