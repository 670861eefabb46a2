"""Data profiling to detect drift before a check fails."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.functions.casts import to_money, to_quantity
from ordermill.functions.contacts import CLEANED_CONTACTS, PLACEHOLDERS
from ordermill.functions.items import ITEM_KEYS, items_as_variants, json_type
from ordermill.functions.sketches import distinct_sketch
from ordermill.functions.sql import to_aliased_columns, is_in
from ordermill.operators.joins import merge_aggregates
from ordermill.quality.violations import compute_control_totals
from ordermill.schemas import ORDER_COLUMNS


def profile_contact_quality(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row counting known contact defects in the raw data and reachable customers."""
    phone = CLEANED_CONTACTS["customer_phone"]
    email = CLEANED_CONTACTS["customer_email"]
    defect_counts = compute_control_totals(
        raw,
        raw_rows="count(*)",
        quoted_phones=f"count_if(customer_phone != {phone})",
        mixed_case_emails="count_if(customer_email != lower(customer_email))",
        empty_phones=f"count_if(coalesce({phone}, '') = '')",
        empty_emails=f"count_if(coalesce({email}, '') = '')",
        placeholder_phones=f"count_if({is_in(f'lower({phone})', PLACEHOLDERS)})",
        placeholder_emails=f"count_if({is_in(email, PLACEHOLDERS)})",
    )
    customer_counts = compute_control_totals(
        customers,
        customers="count(*)",
        valid_phone_customers="count_if(is_valid_phone)",
        valid_email_customers="count_if(is_valid_email)",
        unreachable_customers="count_if(NOT has_valid_contact)",
        undetermined_customers="count_if(has_valid_contact IS NULL)",
    )
    return merge_aggregates([defect_counts, customer_counts])


def profile_item_schema(orders: DataFrame) -> DataFrame:
    """Count occurrences of each line item key by JSON type. Non-object items have a null key."""
    return (
        orders.selectExpr(f"explode({items_as_variants()}) AS item")
        .selectExpr("item", "explode_outer(try_cast(item AS map<string, variant>))")
        .selectExpr("key AS item_key", "coalesce(value, item) AS value")
        .selectExpr("item_key", f"{json_type('value')} AS json_type")
        .groupBy("item_key", "json_type")
        .agg(
            *to_aliased_columns(
                {
                    "occurrences": "count_if(item_key IS NOT NULL OR json_type != 'object')"
                }
            )
        )
        .where("occurrences > 0")
        .selectExpr("*", f"{is_in('item_key', ITEM_KEYS)} IS TRUE AS is_expected")
    )


def find_item_cast_failures(orders: DataFrame) -> DataFrame:
    """Return non-null quantities and prices that cannot be cast and would fail a strict build."""
    items_expr = (
        "try_cast(order_items AS array<struct<quantity: variant, price: variant>>)"
    )
    unpivot_expr = "stack(2, 'quantity', item.quantity, 'price', item.price)"
    return (
        orders.selectExpr(
            "order_id", f"posexplode({items_expr}) AS (line_number, item)"
        )
        .selectExpr("*", f"{unpivot_expr} AS (field, value)")
        .selectExpr("*", "cast(value AS string) AS raw_value")
        .where(f"""
            raw_value IS NOT NULL AND CASE field
                WHEN 'quantity' THEN {to_quantity("raw_value")} IS NULL
                ELSE {to_money("raw_value")} IS NULL
            END""")
        .selectExpr(
            "order_id",
            "cast(line_number AS bigint) AS line_number",
            "field",
            f"{json_type('value')} AS json_type",
            "raw_value",
        )
    )


def profile_feed_approx(
    feed: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Profile string columns per load run: nulls, blanks, max length and approximate cardinality.

    Scans the feed once and shuffles only fixed-size sketches.
    """
    profiles = ", ".join(
        f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count_if({name} IS NULL) AS null_count,
            count_if(trim({name}) = '') AS blank_count,
            cast(max(length({name})) AS bigint) AS max_length,
            hll_sketch_estimate({distinct_sketch(name)}) AS approx_distinct)"""
        for name in columns
    )
    run_profiles = feed.groupBy("_loaded_at").agg(
        *to_aliased_columns({"profiles": f"array({profiles})"})
    )
    return run_profiles.selectExpr("_loaded_at", "inline(profiles)")
