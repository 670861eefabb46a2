"""Helpers for quoting literals and building SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

type Constant = str | bool | int | Decimal | date


def literal(value: Constant) -> str:
    """Format a Python constant as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def is_in(value: str, constants: Iterable[Constant]) -> str:
    """Build an IN predicate for ``value``; false if ``constants`` is empty."""
    in_list = ", ".join(map(literal, constants))
    return f"({value} IN ({in_list}))" if in_list else "false"


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches. A ``$`` anchor would allow a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def look_up(key: str, mapping: Mapping[str, Constant]) -> str:
    """Look up ``key`` in a constant map; null if it is missing."""
    pairs = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in mapping.items()
    )
    return f"try_element_at(map({pairs}), {key})"


def to_select_list(expressions: Mapping[str, str]) -> str:
    """Format named expressions as a SQL SELECT list."""
    return ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert named expressions to aliased columns for ``select`` or ``agg``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def to_column_map(expressions: Mapping[str, str]) -> dict[str, Column]:
    """Convert named expressions to a column mapping for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}
