"""Cleaning and validation of contact details. Invalid values are flagged, never removed."""

from collections.abc import Sequence

from ordermill.functions.sql import full_match, is_in

# Valid phone and email formats, and the placeholders entered for missing values.
PHONE_PATTERN = r"\+[0-9]{1,3}-[0-9]{6,10}"
EMAIL_PATTERN = r"[a-z0-9._%+\-]+@[a-z0-9.\-]+\.[a-z]{2,}"
PLACEHOLDERS = ("n/a", "na", "none", "unknown", "invalid-email")

# Phone numbers arrive wrapped in literal quotes. They are not trimmed, so padding fails validation.
CLEANED_CONTACTS = {
    "customer_id": "trim(customer_id)",
    "customer_name": "trim(customer_name)",
    "customer_phone": """replace(customer_phone, '"', '')""",
    "customer_email": "lower(trim(customer_email))",
}


def is_valid_phone(phone: str, pattern: str = PHONE_PATTERN) -> str:
    """Check whether a cleaned phone number is valid; null for null input."""
    return full_match(phone, pattern)


def is_valid_email(
    email: str, pattern: str = EMAIL_PATTERN, placeholders: Sequence[str] = PLACEHOLDERS
) -> str:
    """Check whether a cleaned email address is valid; null for null input."""
    return f"({full_match(email, pattern)} AND NOT {is_in(email, placeholders)})"
