"""Analyses of the weekly sales report.

The report has one row per week and product, so window partitions are bounded by the number of
products (when partitioned by week) or weeks (by product), regardless of order volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.sql import to_aliased_columns
from ordermill.models.marts import WEEKLY_KEY
from ordermill.operators.ranking import rank_within_partition
from ordermill.storage.folders import checkpoint

# Fill values for weeks in which a product had no sales.
ZERO_SALES_DEFAULTS = {
    "total_revenue": 0,
    "total_quantity": 0,
    "line_item_count": 0,
    "order_count": 0,
    "is_top_seller": False,
}


def weekly_top_sellers(weekly: DataFrame, n: int = 2) -> DataFrame:
    """Return the top ``n`` products per week, including ties, with their weekly revenue share."""
    week_revenue = F.sum("total_revenue").over(Window.partitionBy("week_start"))
    share = F.try_divide(
        F.col("total_revenue").cast("double"), week_revenue.cast("double")
    )
    return weekly.select(
        *WEEKLY_KEY,
        "product_name",
        "total_revenue",
        "revenue_rank",
        share.alias("revenue_share"),
    ).where(F.col("revenue_rank") <= n)


def top_seller_disagreement(weekly: DataFrame) -> DataFrame:
    """Return the top sellers by revenue and by units for weeks in which the two sets differ."""
    mismatch_expr = "any(leads_revenue != leads_units) OVER (PARTITION BY week_start)"
    return (
        rank_within_partition(weekly, ["week_start"], "total_quantity", "unit_rank")
        .selectExpr(
            "*", "revenue_rank = 1 AS leads_revenue", "unit_rank = 1 AS leads_units"
        )
        .where("leads_revenue OR leads_units")
        .withColumn("disagrees", F.expr(mismatch_expr))
        .where("disagrees")
        .select(
            *WEEKLY_KEY,
            "total_revenue",
            "total_quantity",
            "leads_revenue",
            "leads_units",
        )
    )


def top_seller_streaks(weekly: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive weeks in which a product was a top seller."""
    # Gaps and islands: week_start minus row_number weeks is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("product_id").orderBy("week_start")
    )
    agg_exprs = {
        "first_week": "min(week_start)",
        "last_week": "max(week_start)",
        "weeks": "count(*)",
        "streak_revenue": "sum(total_revenue)",
    }
    return (
        weekly.where(
            "is_top_seller AND week_start IS NOT NULL AND product_id IS NOT NULL"
        )
        .withColumn("streak", F.date_sub("week_start", 7 * row_number))
        .groupBy("product_id", "streak")
        .agg(*to_aliased_columns(agg_exprs))
        .drop("streak")
    )


def fill_week_gaps(
    weekly: DataFrame, measures: Sequence[str] = tuple(ZERO_SALES_DEFAULTS)
) -> DataFrame:
    """Return a row for every product and week in the report's date range, zero-filling gaps.

    Missing weeks are exploded from adjacent sales rows, so the added rows are never shuffled and
    the result stays partitioned by product. Pass fewer ``measures`` to skip computing the rest.
    """
    valid_sales = weekly.where("week_start IS NOT NULL AND product_id IS NOT NULL")
    sales = checkpoint(
        valid_sales.selectExpr("product_id", "unix_date(week_start) AS week", *measures)
    )
    window = Window.partitionBy("product_id").orderBy("week")
    boundary_columns = {
        "span": sales.selectExpr(
            "struct(min(week) AS first, max(week) AS last)"
        ).scalar(),
        "previous": F.lag("week").over(window),
        "next": F.lead("week").over(window),
    }
    week_starts = "sequence(if(previous IS NULL, span.first, week), coalesce(next - 7, span.last), 7)"
    fill_exprs = {
        name: f"coalesce(if(monday = week, {name}, NULL), {ZERO_SALES_DEFAULTS[name]})"
        for name in measures
    }
    return (
        sales.withColumns(boundary_columns)
        .selectExpr("*", f"explode({week_starts}) AS monday")
        .select(
            F.date_from_unix_date("monday").alias("week_start"),
            "product_id",
            *to_aliased_columns({"has_sales": "monday = week", **fill_exprs}),
        )
    )


def weekly_sales_trend(gap_filled: DataFrame, trailing_weeks: int = 4) -> DataFrame:
    """Compute weekly change, trailing and cumulative revenue from :func:`fill_week_gaps` output."""
    window = Window.partitionBy("product_id").orderBy("week_start")
    revenue = F.col("total_revenue")
    return gap_filled.select(
        *WEEKLY_KEY,
        revenue,
        (revenue - F.lag(revenue).over(window)).alias("revenue_change"),
        F.sum(revenue)
        .over(window.rowsBetween(1 - trailing_weeks, 0))
        .alias("trailing_revenue"),
        F.sum(revenue).over(window).alias("cumulative_revenue"),
    )
