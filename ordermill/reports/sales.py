"""Sales and order aggregates by calendar period, for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import week_start
from ordermill.functions.money import cast_amount
from ordermill.functions.sketches import distinct_sketch
from ordermill.functions.sql import to_column_map, to_aliased_columns
from ordermill.models.marts import WEEKLY_KEY
from ordermill.operators.joins import merge_aggregates
from ordermill.operators.lines import line_count_expr
from ordermill.operators.orders import add_week_start
from ordermill.session import create_local_dataframe

# Each rollup level adds one grouping key to the previous level.
ROLLUP_KEYS = ("sales_year", "sales_month", "product_id")
ROLLUP_LEVELS = ("total", "year", "month", "product")
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def sales_rollup(lines: DataFrame) -> DataFrame:
    """Roll up exact measures by year, month and product, with subtotals identified by ``level``.

    Each order and customer is flagged at its first occurrence in each group of every level. This
    makes distinct counts additive, so only the finest-grain aggregates need to be rolled up.
    """
    additive_aggs = {
        "total_revenue": "sum(line_total)",
        "total_quantity": "sum(quantity)",
        "line_count": line_count_expr(lines),
    }
    unpivoted = lines.selectExpr(
        "*",
        "bigint(year(order_date)) AS sales_year",
        "bigint(month(order_date)) AS sales_month",
        "stack(2, true, order_id, false, customer_id) AS (is_order, id)",
    )
    # Each window partition has at most one row per month and product, regardless of order volume.
    over_clause = f"OVER (PARTITION BY is_order, id ORDER BY {', '.join(ROLLUP_KEYS)})"
    first_row_flags = {}
    for depth, level in enumerate(ROLLUP_LEVELS):
        group_key = f"struct({', '.join(['is_order', *ROLLUP_KEYS[:depth]])})"
        first_row_flags[f"opens_{level}"] = (
            f"NOT {group_key} <=> lag({group_key}) {over_clause}"
        )
    entity_totals = unpivoted.groupBy("is_order", "id", *ROLLUP_KEYS).agg(
        *to_aliased_columns(additive_aggs)
    )

    count_filters = {"order_count": "is_order", "customer_count": "NOT is_order"}
    partial_aggs = {
        name: f"sum({name}) FILTER (WHERE is_order)" for name in additive_aggs
    } | {
        f"{name}_{level}": f"count_if({condition} AND id IS NOT NULL AND opens_{level})"
        for name, condition in count_filters.items()
        for level in ROLLUP_LEVELS
    }
    finest_grain = (
        entity_totals.withColumns(to_column_map(first_row_flags))
        .groupBy(*ROLLUP_KEYS)
        .agg(*to_aliased_columns(partial_aggs))
    )

    def build_level_expr(template: str) -> str:
        level_exprs = ", ".join(map(template.format, reversed(ROLLUP_LEVELS)))
        return f"array({level_exprs})[bit_count(grouping_id())]"

    measures = {name: f"sum({name})" for name in additive_aggs} | {
        "total_quantity": "bigint(sum(total_quantity))",
        **{name: build_level_expr(f"sum({name}_{{}})") for name in count_filters},
    }
    rolled_up = finest_grain.rollup(*ROLLUP_KEYS).agg(
        *to_aliased_columns({"level": build_level_expr("'{}'"), **measures})
    )
    # A rollup of empty input has no grand total row. Add a default that any real total overrides.
    total_schema = (
        "level string, line_count bigint, order_count bigint, customer_count bigint"
    )
    default_total = create_local_dataframe(
        lines.sparkSession, [("total", 0, 0, 0)], total_schema
    )
    return merge_aggregates([rolled_up, default_total], ["level", *ROLLUP_KEYS])


def approx_weekly_reach(lines: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers by week and product, by each alone, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser levels.
    """
    sketch_aggs = {
        "line_count": line_count_expr(lines),
        "orders": distinct_sketch("order_id"),
        "customers": distinct_sketch("customer_id"),
    }
    level_expr = "array('week_product', 'week', 'product', 'total')[int(grouping_id())]"
    measures = {
        "line_count": "sum(line_count)",
        "approx_orders": "hll_sketch_estimate(hll_union_agg(orders))",
        "approx_customers": "hll_sketch_estimate(hll_union_agg(customers))",
    }
    return (
        lines.groupBy(*WEEKLY_KEY)
        .agg(*to_aliased_columns(sketch_aggs))
        .cube(*WEEKLY_KEY)
        .agg(*to_aliased_columns({"level": level_expr, **measures}))
        .select("level", *WEEKLY_KEY, *measures)
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of non-null order totals per week."""
    quantiles = F.percentile_approx("order_total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        add_week_start(orders)
        .groupBy("week_start")
        .agg(F.count("order_total").alias("order_rows"), quantiles.alias("q"))
        .where("order_rows > 0")
        .selectExpr(
            "week_start", "order_rows", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Build a date dimension spanning all orders, with Monday week start and ISO year and week."""
    epoch_days = "sequence(unix_date(min(order_date)), unix_date(max(order_date)))"
    return (
        orders.selectExpr(f"{epoch_days} AS days")
        .selectExpr(
            "explode(transform(days, day -> date_from_unix_date(day))) AS calendar_date"
        )
        .selectExpr(
            "calendar_date",
            f"{week_start('calendar_date')} AS week_start",
            "bigint(extract(YEAROFWEEK FROM calendar_date)) AS iso_year",
            "bigint(weekofyear(calendar_date)) AS iso_week",
        )
    )


def daily_order_calendar(dates: DataFrame, orders: DataFrame) -> DataFrame:
    """Join daily order counts and header revenue to the date dimension, zero-filling empty days."""
    daily_totals = (
        orders.where("order_id IS NOT NULL")
        .groupBy(F.col("order_date").alias("calendar_date"))
        .agg(
            *to_aliased_columns(
                {
                    "order_count": "count(*)",
                    "header_revenue": cast_amount("sum(order_total)"),
                }
            )
        )
    )
    return dates.join(daily_totals, "calendar_date", "left").fillna(
        0, ["order_count", "header_revenue"]
    )
