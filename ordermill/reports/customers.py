"""Customer reports: attribute history, revenue, retention and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import cast_amount
from ordermill.functions.sql import to_aliased_columns
from ordermill.operators.components import connected_components, link_by_shared_value
from ordermill.operators.contacts import (
    RECENCY_COLUMNS,
    add_valid_contact_flag,
    clean_order_contacts,
)
from ordermill.operators.joins import as_of_join, merge_aggregates, skew_aware_join
from ordermill.operators.ranking import rank_with_running_total
from ordermill.operators.versions import build_scd2_periods, latest_per_key
from ordermill.storage.folders import checkpoint

CUSTOMER_DETAIL_COLUMNS = ("customer_name", "customer_phone", "customer_email")


def customer_history(raw_orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with a new version whenever cleaned customer details change.

    Only each customer's latest order of the day is used, so the change detection window holds at
    most one row per day, even for high-volume customers.
    """
    orders = add_valid_contact_flag(clean_order_contacts(raw_orders)).dropna(
        subset=["customer_id", "order_date"]
    )
    details = orders.select(
        "customer_id", *CUSTOMER_DETAIL_COLUMNS, "has_valid_contact", *RECENCY_COLUMNS
    )
    daily_latest = latest_per_key(
        details, ["customer_id", "order_date"], RECENCY_COLUMNS
    )
    return build_scd2_periods(
        daily_latest, ["customer_id"], "order_date", CUSTOMER_DETAIL_COLUMNS
    ).select(
        "customer_id",
        "version_number",
        *CUSTOMER_DETAIL_COLUMNS,
        "has_valid_contact",
        "valid_from",
        "valid_to",
        "is_current",
    )


def orders_with_customer_as_of(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Join typed orders to customer details as of the order date. Unmatched orders get nulls."""
    detail_columns = (
        "version_number",
        "customer_name",
        "customer_email",
        "has_valid_contact",
    )
    return as_of_join(
        orders.select("order_id", "_loaded_at", "customer_id", "order_date"),
        history.select("customer_id", "valid_from", *detail_columns),
        key="customer_id",
        at="order_date",
    )


def unreachable_customers(raw_orders: DataFrame) -> DataFrame:
    """Return customers with no valid current phone or email, with their last valid contacts."""
    recency = f"struct({', '.join(RECENCY_COLUMNS)})"
    agg_exprs = {
        "is_reachable": f"max_by(has_valid_contact, {recency})",
        "customer_name": f"max_by(customer_name, {recency})",
        "order_rows": "count(*)",
        "header_revenue": cast_amount("sum(order_total)"),
        "last_valid_phone": f"max_by(customer_phone, {recency}) FILTER (WHERE is_valid_phone)",
        "last_valid_email": f"max_by(customer_email, {recency}) FILTER (WHERE is_valid_email)",
    }
    orders = add_valid_contact_flag(clean_order_contacts(raw_orders)).where(
        "customer_id IS NOT NULL"
    )
    customers = orders.groupBy("customer_id").agg(*to_aliased_columns(agg_exprs))
    return customers.where("NOT is_reachable").drop("is_reachable")


def customer_revenue_ranking(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Rank all customers by revenue and add cumulative revenue through each rank, ties included."""
    customer_dfs = [
        customers.select("customer_id", "customer_name"),
        lines.groupBy("customer_id").agg(F.sum("line_total").alias("total_revenue")),
        orders.groupBy("customer_id").agg(F.count("order_id").alias("order_count")),
    ]
    totals = (
        merge_aggregates(customer_dfs, ["customer_id"])
        .where("customer_id IS NOT NULL")
        .fillna(0)
    )
    return rank_with_running_total(
        checkpoint(totals), "total_revenue", "revenue_rank", "cumulative_revenue"
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by first order month."""
    # The collected set is bounded by the number of calendar months, regardless of order volume.
    active_months = F.collect_set(F.trunc("order_date", "month")).alias("months")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        orders.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(active_months)
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .groupBy(
            "cohort_month",
            F.expr("bigint(months_between(month, cohort_month)) months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.expr("active_customers / cohort_size"))
    )


def customer_identity_groups(raw_orders: DataFrame) -> DataFrame:
    """Group customer IDs into connected components linked by shared valid phones or emails."""
    contact_exprs = "if(is_valid_phone, customer_phone, NULL), if(is_valid_email, customer_email, NULL)"
    orders = clean_order_contacts(raw_orders).where("customer_id != ''")
    order_contacts = orders.selectExpr(
        "customer_id", f"explode(array({contact_exprs})) AS contact"
    )
    contacts = checkpoint(order_contacts.distinct())
    components = connected_components(
        link_by_shared_value(contacts, "customer_id", "contact")
    )
    components = components.toDF("customer_id", "group_id")
    members = (
        contacts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(group_id, customer_id) AS group_id")
    )
    group_sizes = components.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    return skew_aware_join(members, group_sizes, ["group_id"], "left").fillna(
        1, "group_size"
    )
