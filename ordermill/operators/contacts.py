"""Operators that clean and validate the customer contact details on each order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import contacts
from ordermill.functions.sql import to_column_map
from ordermill.operators.orders import type_orders

# Sort key for finding a customer's latest order. A snapshot has a single load timestamp, so the
# order id and row hash are needed as deterministic tie-breakers for same-day orders.
RECENCY_COLUMNS = ("order_date", "_loaded_at", "order_id", "_source_row_hash")


def clean_contacts(rows: DataFrame) -> DataFrame:
    """Trim id and name, strip the phone's quotes, and trim and lower-case the email."""
    return rows.withColumns(to_column_map(contacts.CLEANED_CONTACTS))


def flag_valid_phone(
    rows: DataFrame, pattern: str = contacts.PHONE_PATTERN
) -> DataFrame:
    """Add ``is_valid_phone`` for the cleaned phone."""
    is_valid_expr = contacts.is_valid_phone("customer_phone", pattern)
    return rows.withColumn("is_valid_phone", F.expr(is_valid_expr))


def flag_valid_email(
    rows: DataFrame,
    pattern: str = contacts.EMAIL_PATTERN,
    placeholders: Sequence[str] = contacts.PLACEHOLDERS,
) -> DataFrame:
    """Add ``is_valid_email`` for the cleaned email."""
    is_valid_expr = contacts.is_valid_email("customer_email", pattern, placeholders)
    return rows.withColumn("is_valid_email", F.expr(is_valid_expr))


def add_valid_contact_flag(rows: DataFrame) -> DataFrame:
    """Add ``has_valid_contact``: true if either flag is true, false if both are false, else null."""
    return rows.withColumn(
        "has_valid_contact", F.expr("is_valid_phone OR is_valid_email")
    )


def clean_order_contacts(raw: DataFrame) -> DataFrame:
    """Cast header columns, clean contact details and add validity flags for every raw row."""
    return (
        type_orders(raw)
        .transform(clean_contacts)
        .transform(flag_valid_phone)
        .transform(flag_valid_email)
    )
