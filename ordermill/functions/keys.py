"""Content hashes and surrogate keys."""

from collections.abc import Sequence


def row_hash(columns: Sequence[str]) -> str:
    """Compute the hex SHA-256 of string columns joined by the unit separator, with null as ''."""
    values = ", ".join(f"coalesce({column}, '')" for column in columns)
    return f"sha2(concat_ws(chr(31), {values}), 256)"


def encode_composite_key(columns: Sequence[str]) -> str:
    """Encode columns as a null-safe, collision-free string key.

    Length prefixes distinguish ('a-1', '2') from ('a', '1-2'), which a delimiter cannot guarantee.
    """
    string_exprs = (f"cast({column} AS string)" for column in columns)
    parts = (
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in string_exprs
    )
    return f"concat({', '.join(parts)})"


def surrogate_key(columns: Sequence[str]) -> str:
    """Build a deterministic, fixed-width key from the column values."""
    return f"md5({encode_composite_key(columns)})"


def is_usable_id(identifier: str) -> str:
    """Check whether an id is usable as a join key: neither null nor blank."""
    return f"(coalesce(trim({identifier}), '') != '')"
