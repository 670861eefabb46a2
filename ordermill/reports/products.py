"""Product reports from order lines: product dimension, price history and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.sql import to_aliased_columns
from ordermill.operators.cooccurrence import (
    count_cooccurrences,
    build_weighted_itemsets,
)
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.lines import line_count_expr
from ordermill.operators.versions import build_scd2_periods
from ordermill.storage.folders import checkpoint


def dim_product(lines: DataFrame) -> DataFrame:
    """Build a dimension with one row per product. Prices vary by date and stay in the fact table."""
    date_aggs = {"first_sold": "min(order_date)", "last_sold": "max(order_date)"}
    product_aggs = {
        "product_name": "max(product_name)",
        "name_count": "count(product_name)",
        "first_sold": "min(first_sold)",
        "last_sold": "max(last_sold)",
    }
    by_name = lines.where("product_id IS NOT NULL").groupBy(
        "product_id", "product_name"
    )
    return (
        by_name.agg(*to_aliased_columns(date_aggs))
        .groupBy("product_id")
        .agg(*to_aliased_columns(product_aggs))
    )


def product_price_history(lines: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods of each product's modal daily price. Ties go to the higher price."""
    daily_prices = (
        lines.groupBy("product_id", "order_date", "unit_price")
        .agg(F.expr(f"{line_count_expr(lines)} AS n"))
        .dropna()
        .groupBy("product_id", "order_date")
        .agg(
            *to_aliased_columns(
                {"unit_price": "max(struct(n, unit_price)).unit_price", "n": "sum(n)"}
            )
        )
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY product_id ORDER BY order_date DESC) AS onward",
        )
    )
    count_after_period = (
        "lead(onward, 1, 0) OVER (PARTITION BY product_id ORDER BY valid_from)"
    )
    return (
        build_scd2_periods(daily_prices, ["product_id"], "order_date", ["unit_price"])
        .withColumn("line_count", F.expr(f"onward - {count_after_period}"))
        .select("product_id", "valid_from", "valid_to", "unit_price", "line_count")
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in an order, with their order counts and lift."""
    baskets = checkpoint(build_weighted_itemsets(lines, "order_id", "product_id"))
    support_counts = (
        baskets.selectExpr("explode(members) AS product", "weight")
        .groupBy("product")
        .agg(F.sum("weight"))
    )
    pairs = count_cooccurrences(baskets).toDF("product_a", "product_b", "orders_both")
    for side in "ab":
        counts = support_counts.toDF(f"product_{side}", f"orders_{side}")
        pairs = skew_aware_join(pairs, counts, [f"product_{side}"])
    total_orders = baskets.agg(F.sum("weight").cast("double")).scalar()
    lift_denominator = F.expr("double(orders_a) * orders_b")
    return pairs.withColumn(
        "lift", total_orders * F.col("orders_both") / lift_denominator
    )
