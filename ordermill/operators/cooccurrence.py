"""Exact pairwise co-occurrence counts within groups, computed without a self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_weighted_itemsets(
    rows: DataFrame, group_col: str, item_col: str
) -> DataFrame:
    """Return each distinct sorted itemset (``members``) and its group count (``weight``).

    Sets are deduplicated and partially aggregated map-side, so their size is bounded by the number
    of distinct items (e.g. the product catalogue) rather than the number of rows in a group.
    """
    return (
        rows.where(F.col(group_col).isNotNull() & F.col(item_col).isNotNull())
        .groupBy(group_col)
        .agg(F.sort_array(F.collect_set(item_col)).alias("members"))
        .groupBy("members")
        .agg(F.count("*").alias("weight"))
    )


def count_cooccurrences(itemsets: DataFrame) -> DataFrame:
    """For each item pair with ``first < second``, sum the weights of the itemsets containing both.

    Each itemset is expanded into the suffix after each item, and identical suffixes are merged.
    This spreads a large itemset over many tasks and processes shared suffixes only once. Suffixes
    are exploded directly into the partial aggregation, so only distinct pairs are shuffled.
    """
    return (
        itemsets.selectExpr(
            "*", "posexplode(slice(members, 1, size(members) - 1)) AS (place, first)"
        )
        .groupBy("first", F.expr("slice(members, place + 2, size(members)) AS tail"))
        .agg(F.sum("weight").alias("weight"))
        .selectExpr("first", "explode(tail) AS second", "weight")
        .groupBy("first", "second")
        .agg(F.sum("weight").alias("weight"))
    )
