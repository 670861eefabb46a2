"""Validation checks and audit columns for ingestion into the raw layer."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import InvalidExtractError
from ordermill.functions.items import (
    ITEMS_TEXT,
    is_malformed,
    parse_json,
    quote_long_numbers,
    raw_text_if_lossy,
)
from ordermill.functions.keys import row_hash
from ordermill.functions.sql import to_column_map
from ordermill.schemas import ORDER_COLUMNS


def require_columns(
    rows: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Select exactly ``columns``, dropping extra columns and raising if any are missing."""
    _raise_on_missing_columns(rows, columns)
    return rows.select(*columns)


def require_non_empty(rows: DataFrame) -> DataFrame:
    """Raise on an empty extract, which would otherwise overwrite a valid snapshot."""
    if rows.isEmpty():
        raise InvalidExtractError("the extract has no rows")
    return rows


def normalize_columns(
    rows: DataFrame,
    renames: Mapping[str, str],
    convert_case: Callable[[str], str] = str.lower,
) -> DataFrame:
    """Rename the given columns, which must exist, and normalize the case of all column names."""
    _raise_on_missing_columns(rows, list(renames))
    return rows.toDF(*(convert_case(renames.get(name, name)) for name in rows.columns))


def add_row_hash(rows: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Add ``_source_row_hash``, a hash of the exact source text for change detection."""
    return rows.withColumn("_source_row_hash", F.expr(row_hash(columns)))


def add_loaded_at(rows: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the same ``_loaded_at`` timestamp to every row, defaulting to the current time."""
    if loaded_at is not None and loaded_at.tzinfo is None:
        raise ValueError("the load instant needs a time zone")
    return rows.withColumn("_loaded_at", F.lit(loaded_at or datetime.now(UTC)))


def audit(rows: DataFrame) -> DataFrame:
    """Hash the order columns and rename the unparsed ``order_items`` to ``order_items_raw``."""
    return normalize_columns(add_row_hash(rows), {"order_items": "order_items_raw"})


def parse_items(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``order_items_raw`` into the variant column ``order_items``.

    The source text stays in ``order_items_raw`` if parsing returns null, and moves to
    ``_items_text`` if the conversion may be lossy. This avoids data loss with minimal duplication.
    With ``strict``, malformed JSON fails the job instead.
    """
    items_expr = parse_json("order_items")
    if strict:
        error_expr = (
            "raise_error(concat('malformed order_items in row ', _source_row_hash))"
        )
        items_expr = f"coalesce({items_expr}, CASE WHEN trim(order_items_raw) != '' THEN {error_expr} END)"
    raw_text_exprs = {
        "order_items_raw": "CASE WHEN order_items IS NULL THEN order_items_raw END",
        ITEMS_TEXT: raw_text_if_lossy("order_items_raw"),
    }
    return (
        rows.withColumn("order_items", F.expr(quote_long_numbers("order_items_raw")))
        .withColumn("order_items", F.expr(items_expr))
        .withColumns(to_column_map(raw_text_exprs))
    )


def find_malformed_json_rows(
    rows: DataFrame, column: str = "order_items_raw"
) -> DataFrame:
    """Return rows that would fail a strict load, from the raw table or a retained staging table."""
    return rows.where(is_malformed(column))


def _raise_on_missing_columns(rows: DataFrame, columns: Sequence[str]) -> None:
    if missing := sorted(name for name in columns if name not in rows.columns):
        raise InvalidExtractError(f"the extract lacks the columns {', '.join(missing)}")
