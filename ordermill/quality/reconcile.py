"""Cross-layer reconciliation of revenue totals and load lineage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ordermill.functions.money import sum_or_zero
from ordermill.functions.sql import to_aliased_columns
from ordermill.operators.joins import merge_aggregates, skew_aware_join
from ordermill.operators.orders import add_week_start
from ordermill.quality.violations import check_relationship, compute_control_totals


def reconcile_layers(
    order_fact: DataFrame, lines: DataFrame, weekly: DataFrame
) -> DataFrame:
    """Compare revenue at header, line and weekly grain in one row, each from its own relation."""
    totals = [
        compute_control_totals(order_fact, header_revenue=sum_or_zero("order_total")),
        compute_control_totals(lines, line_revenue=sum_or_zero("line_total")),
        compute_control_totals(weekly, weekly_revenue=sum_or_zero("total_revenue")),
    ]
    return merge_aggregates(totals).selectExpr(
        "*",
        "header_revenue - line_revenue AS header_minus_line",
        "header_revenue = line_revenue AND line_revenue = weekly_revenue AS all_equal",
    )


def weekly_control_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per week with orders, to show whether all four marts are in sync."""
    order_aggs = {
        "order_count": "count(*)",
        "mismatched_orders": "count_if(has_total_mismatch)",
    }
    orders = add_week_start(marts["fct_order"])
    order_counts = orders.groupBy("week_start", "customer_id").agg(
        *to_aliased_columns(order_aggs)
    )
    enriched = skew_aware_join(
        order_counts, marts["dim_customer"], ["customer_id"], "left"
    )

    def agg_weekly(df: DataFrame, **agg_exprs: str) -> DataFrame:
        return df.groupBy("week_start").agg(*to_aliased_columns(agg_exprs))

    sum_exprs = {name: f"sum({name})" for name in order_aggs}
    top_sellers = marts["agg_weekly_product_sales"].where("is_top_seller")
    totals = [
        agg_weekly(
            enriched, **sum_exprs, reachable_customers="count_if(has_valid_contact)"
        ),
        agg_weekly(
            marts["fct_order_item"],
            line_count="count(*)",
            total_revenue="sum(line_total)",
        ),
        agg_weekly(top_sellers, top_product_id="min(product_id)"),
    ]
    return merge_aggregates(totals, ["week_start"]).fillna(0, "line_count")


def check_lineage(raw: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Return one row showing whether the order fact was built from the raw table's current load."""
    unmatched = check_relationship(order_fact, "_source_row_hash", raw)
    totals = [
        compute_control_totals(raw, raw_loaded_at="max(_loaded_at)"),
        compute_control_totals(
            order_fact, mart_loaded_at="max(_loaded_at)", mart_rows="count(*)"
        ),
        compute_control_totals(unmatched, untraced_rows="count(*)"),
    ]
    return merge_aggregates(totals).selectExpr(
        "raw_loaded_at",
        "mart_loaded_at",
        "raw_loaded_at <=> mart_loaded_at AS is_current",
        "mart_rows",
        "untraced_rows",
    )


def total_mismatch_by_week(order_fact: DataFrame) -> DataFrame:
    """Count header/line total mismatches per week, and sum the header excess and shortfall."""
    diff_expr = "(order_total - coalesce(computed_total, 0))"
    agg_exprs = {
        "orders": "count(*)",
        "mismatched_orders": "count_if(has_total_mismatch)",
        "undetermined_orders": "count_if(has_total_mismatch IS NULL)",
        "header_excess": f"sum(greatest({diff_expr}, 0))",
        "header_shortfall": f"sum(greatest(-{diff_expr}, 0))",
    }
    return (
        add_week_start(order_fact)
        .groupBy("week_start")
        .agg(*to_aliased_columns(agg_exprs))
    )
