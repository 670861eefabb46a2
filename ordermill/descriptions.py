"""Model and column descriptions, stored as metadata in the catalog."""

RELATION_DESCRIPTIONS = {
    "orders_raw": "Every row of the loaded extract, with values as sent and the items parsed.",
    "stg_orders": "One typed header for each raw row, in which unreadable values are null.",
    "stg_order_items": "One typed line for each element of an order's items.",
    "stg_customers": "One row for each customer id, with the cleaned details of its latest order.",
    "dim_customer": "The customers at their latest details, and whether they can be reached.",
    "fct_order_item": "Each order line, once for every header with its order id.",
    "fct_order": "Each order header, with its total set against what its lines add up to.",
    "agg_weekly_product_sales": "Each product's sales in each week, and the week's top sellers.",
}

_COLUMN_DESCRIPTIONS = {
    "customer_id": "The shop's id of the customer, trimmed.",
    "customer_name": "The name given on the customer's latest order, trimmed.",
    "customer_phone": "The latest order's phone, without double quotes but not trimmed.",
    "customer_email": "The latest order's email address, trimmed and in lower case.",
    "is_valid_phone": "Whether the whole phone has the form +code-digits; null without one.",
    "is_valid_email": "Whether the whole email is an address and no placeholder; null without one.",
    "has_valid_contact": "True if the phone or email is valid, false if neither is, else null.",
    "order_id": "The shop's id of the order, trimmed. Dirty data can repeat it.",
    "order_date": "The day of the order; null unless it was sent as a real yyyy-MM-dd date.",
    "order_total": "The amount on the header, rounded to cents; null if unreadable.",
    "order_items": "The lines as parsed JSON, unknown keys included; null if absent or malformed.",
    "_source_row_hash": "SHA-256 of the eight columns as sent, which changes with any of them.",
    "_loaded_at": "The instant of the load run that brought the row.",
    "order_item_id": "A key made from the order id and line number, the same in every build.",
    "line_number": "The line's position in its order, counted from 0.",
    "product_id": "The shop's id of the product, trimmed.",
    "product_name": "The name under which the product was sold on this line, trimmed.",
    "quantity": "The units ordered, rounded to a whole number; null if unreadable.",
    "unit_price": "The price of one unit on the day, rounded to cents; null if unreadable.",
    "line_total": "Quantity times unit price. All revenue is a sum of this.",
    "week_start": "The Monday on or before the order date; null for undated orders.",
    "computed_total": "What the order's lines are worth; null without lines.",
    "line_item_count": "The number of the order's lines; null without any.",
    "total_quantity": "The units on the order's lines; null without lines.",
    "has_total_mismatch": "Whether the header differs from its lines; null without a header total.",
    "total_revenue": "What the product's lines in the week are worth.",
    "order_count": "The different orders that hold the product in the week.",
    "revenue_rank": "The product's place by revenue in its week. Ties share a place.",
    "is_top_seller": "Whether no product earned more in the week.",
}

# Overrides for columns that have a different meaning in a specific relation.
_COLUMN_OVERRIDES = {
    "orders_raw": {
        "customer_id": "The customer's id as sent, padding included.",
        "customer_name": "The name given on this order, as sent.",
        "customer_phone": "The phone given on this order, usually inside double quotes.",
        "customer_email": "The email given on this order, in any case, or a placeholder.",
        "order_id": "The order's id as sent, padding included.",
        "order_date": "The text sent for the day of the order.",
        "order_total": "The text sent for the amount on the header.",
    },
    "agg_weekly_product_sales": {
        "product_name": "The greatest of the product's names in the week, so renaming splits none.",
        "total_quantity": "The units of the product ordered in the week.",
        "line_item_count": "The number of the product's lines in the week.",
    },
}


def get_column_descriptions(relation: str) -> dict[str, str]:
    """Return a model's column descriptions. Helper columns and other relations have none."""
    return (
        _COLUMN_DESCRIPTIONS | _COLUMN_OVERRIDES.get(relation, {})
        if relation in RELATION_DESCRIPTIONS
        else {}
    )
