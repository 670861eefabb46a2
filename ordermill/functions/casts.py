"""Strict casts from strings that return null for invalid input.

Spark's built-in casts are too lenient for dirty input: they parse ``2024-01`` and
``2024-01-02 tbc`` as dates, and accept tabs and full-width digits in numbers. Each input is
therefore validated against a regex before casting.
"""

from ordermill.functions.sql import full_match

ISO_DATE_PATTERN = " *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *"
_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
DECIMAL_PATTERN = f" *{_MANTISSA_PATTERN} *"
SCIENTIFIC_PATTERN = f" *{_MANTISSA_PATTERN}[eE][+-]?[0-9]++ *"


def to_date(text: str) -> str:
    """Parse a valid date in strict yyyy-MM-dd format, ignoring surrounding spaces."""
    return f"CASE WHEN {full_match(text, ISO_DATE_PATTERN)} THEN try_cast({text} AS date) END"


def to_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a decimal, rounding half away from zero; null on overflow."""
    cast_expr = f"try_cast({text} AS decimal({precision},{scale}))"
    # Rescaling 1e-999999999 exhausts the JVM, so use a double to detect values that round to zero.
    is_negligible = f"abs(try_cast({text} AS double)) < 1e-{scale + 1}"
    return (
        f"CASE WHEN {full_match(text, DECIMAL_PATTERN)} THEN {cast_expr}"
        f" WHEN {full_match(text, SCIENTIFIC_PATTERN)} THEN if({is_negligible}, 0BD, {cast_expr}) END"
    )


def to_money(text: str) -> str:
    """Parse a price or order header total as decimal(12,2)."""
    return to_decimal(text, 12, 2)


def to_quantity(text: str) -> str:
    """Parse an integer quantity. Casting via decimal rounds 2.7 to 3 instead of truncating it."""
    return f"try_cast({to_decimal(text, 19, 0)} AS bigint)"
