"""Incremental sums that support retracting rows.

A SQL sum over no values is null, not 0, so each sum has a column that counts its non-null terms.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.sql import to_column_map, to_aliased_columns


def union_with_sign(added: DataFrame, retracted: DataFrame | None) -> DataFrame:
    """Union added and retracted rows, with a ``sign`` of 1 and -1 respectively."""
    signed = added.withColumn("sign", F.lit(1))
    if retracted is None:
        return signed
    return signed.unionByName(retracted.withColumn("sign", F.lit(-1)))


def to_deltas(
    signed: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Convert each signed row to deltas for the sums of ``measures`` and their term counts."""
    sums = {name: f"if(sign > 0, {expr}, -{expr})" for name, expr in measures.items()}
    counts = {
        _term_count_column(name): f"if({expr} IS NULL, 0, sign)"
        for name, expr in measures.items()
    }
    return signed.select(*keys, *to_aliased_columns(sums | counts))


def sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the deltas into one row per key."""
    sums = {name: f"sum({name})" for name in deltas.columns if name not in keys}
    return deltas.groupBy(*keys).agg(*to_aliased_columns(sums))


def finalize_totals(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply :func:`sum_deltas` to all deltas to date, setting sums with no terms left to null."""
    measure_cols = [
        name for name in deltas.columns if _term_count_column(name) in deltas.columns
    ]
    null_if_empty = {
        name: f"if({_term_count_column(name)} > 0, {name}, NULL)"
        for name in measure_cols
    }
    return sum_deltas(deltas, keys).withColumns(to_column_map(null_if_empty))


def _term_count_column(name: str) -> str:
    return f"_terms_of_{name}"
