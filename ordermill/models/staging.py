"""The staging layer, where all type casting and cleaning happens.

Each model has a DataFrame function and a SELECT statement for its catalog view. Both are built
from the same scalar expressions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.functions.contacts import (
    CLEANED_CONTACTS,
    is_valid_email,
    is_valid_phone,
)
from ordermill.functions.items import (
    ITEM_KEYS,
    ITEMS_TEXT,
    LINE_COLUMNS,
    items_as_string_structs,
    parse_line_fields,
)
from ordermill.functions.sql import to_select_list
from ordermill.operators.contacts import (
    RECENCY_COLUMNS,
    clean_contacts,
    flag_valid_email,
    flag_valid_phone,
)
from ordermill.operators.lines import extract_item_fields, flatten_items
from ordermill.operators.orders import TYPED_HEADER, type_orders
from ordermill.operators.versions import latest_per_key
from ordermill.schemas import AUDIT_COLUMNS

STG_ORDERS_COLUMNS = (*TYPED_HEADER, "order_items", *AUDIT_COLUMNS)
STG_ORDER_ITEMS_COLUMNS = ("order_id", "line_number", *LINE_COLUMNS.values())
STG_CUSTOMERS_COLUMNS = (*CLEANED_CONTACTS, "is_valid_phone", "is_valid_email")


def stg_orders(raw: DataFrame) -> DataFrame:
    """Return one typed order header per raw row, with the parsed items passed through."""
    return type_orders(raw).select(*STG_ORDERS_COLUMNS, ITEMS_TEXT)


def stg_orders_view(raw: str) -> str:
    """Return the view SQL for :func:`stg_orders` over the relation named ``raw``."""
    passthrough_columns = ", ".join(["order_items", *AUDIT_COLUMNS, ITEMS_TEXT])
    return f"SELECT {to_select_list(TYPED_HEADER)}, {passthrough_columns} FROM {raw}"


def stg_order_items(
    orders: DataFrame, strict: bool = False, keys: Sequence[str] = ITEM_KEYS
) -> DataFrame:
    """Return typed order lines. With ``strict``, an unparseable quantity or price fails the job."""
    lines = flatten_items(orders.select("order_id", "order_items", ITEMS_TEXT), keys)
    return extract_item_fields(lines, strict)


def stg_order_items_view(orders: str) -> str:
    """Return the view SQL for :func:`stg_order_items` over the relation named ``orders``."""
    return f"""
        SELECT order_id, cast(place AS bigint) AS line_number, {to_select_list(parse_line_fields("item"))}
        FROM {orders} LATERAL VIEW posexplode({items_as_string_structs()}) AS place, item"""


def get_latest_customer_details(raw: DataFrame) -> DataFrame:
    """Return :func:`stg_customers` plus the ``RECENCY_COLUMNS`` of each customer's latest order."""
    details = type_orders(raw).select(*CLEANED_CONTACTS, *RECENCY_COLUMNS)
    return (
        latest_per_key(details, ["customer_id"], RECENCY_COLUMNS)
        .transform(clean_contacts)
        .transform(flag_valid_phone)
        .transform(flag_valid_email)
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """Return cleaned contact details and validity flags from each customer's latest order.

    All values come from that order, even if an older one had better contact details.
    """
    return get_latest_customer_details(raw).select(*STG_CUSTOMERS_COLUMNS)


def stg_customers_view(raw: str) -> str:
    """Return the view SQL for :func:`stg_customers` over the relation named ``raw``."""
    details = "customer_name, customer_phone, customer_email"
    recency = ", ".join(RECENCY_COLUMNS).replace(
        "_source_row_hash", "unhex(_source_row_hash)"
    )
    return f"""
        WITH typed AS (
            SELECT {to_select_list(TYPED_HEADER)}, {details}, {", ".join(AUDIT_COLUMNS)} FROM {raw}
        ), latest AS (
            SELECT customer_id, max_by(struct({details}), struct({recency})) AS winner
            FROM typed GROUP BY customer_id
        ), cleaned AS (
            SELECT {to_select_list(CLEANED_CONTACTS)} FROM (SELECT customer_id, winner.* FROM latest)
        )
        SELECT *,
            {is_valid_phone("customer_phone")} AS is_valid_phone,
            {is_valid_email("customer_email")} AS is_valid_email
        FROM cleaned"""
