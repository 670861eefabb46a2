"""Exact decimal arithmetic for monetary amounts. All products and sums use ``AMOUNT_TYPE``."""

AMOUNT_TYPE = "decimal(38,2)"
UNITS_TYPE = "decimal(38,0)"


def cast_amount(value: str) -> str:
    """Cast a value to ``AMOUNT_TYPE``."""
    return f"cast({value} AS {AMOUNT_TYPE})"


def cast_units(quantity: str) -> str:
    """Cast a quantity to a type wide enough to sum without overflow."""
    return f"cast({quantity} AS {UNITS_TYPE})"


def line_value(quantity: str, unit_price: str) -> str:
    """Compute a line item's total. Any discount or tax logic should be added only here."""
    return cast_amount(f"{quantity} * {unit_price}")


def sum_or_zero(value: str) -> str:
    """Sum an amount, defaulting to 0 when there are no non-null values."""
    return cast_amount(f"coalesce(sum({value}), 0)")
