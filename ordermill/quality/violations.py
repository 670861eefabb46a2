"""Data quality checks that return violating rows. An empty result means the check passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import cast_units
from ordermill.functions.sql import Constant, literal, to_aliased_columns, is_in
from ordermill.operators.joins import merge_aggregates, skew_aware_join
from ordermill.operators.lines import line_count_expr

# An order without line items has null totals rather than zeros.
NO_LINES_CONDITION = "line_item_count IS NULL"


def not_in_values_expr(column: str, values: Sequence[Constant]) -> str:
    """Build a SQL predicate matching non-null values that are not in ``values``."""
    return f"{column} IS NOT NULL AND NOT {is_in(column, values)}"


def out_of_range_expr(column: str, min_value: Constant, inclusive: bool = True) -> str:
    """Build a SQL predicate matching non-null values that violate a lower bound."""
    return f"{column} {'<' if inclusive else '<='} {literal(min_value)}"


def find_column_violations(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Return each row once per failing column, named in ``column_name``, in a single scan."""
    name_exprs = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    flagged = df.selectExpr("*", f"explode(array({name_exprs})) AS column_name")
    return flagged.where("column_name IS NOT NULL")


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per null value in ``columns``, with the column named in ``column_name``."""
    return find_column_violations(
        df, {column: f"{column} IS NULL" for column in columns}
    )


def check_unique_combination(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with ``n_records`` and ``extra_aggs``. Nulls compare as equal."""
    key_counts = df.groupBy(*columns).agg(F.count("*").alias("n_records"), *extra_aggs)
    return key_counts.where("n_records > 1")


def check_unique(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return duplicate non-null values with ``n_records`` and ``extra_aggs``."""
    return check_unique_combination(
        df.where(f"{column} IS NOT NULL"), [column], *extra_aggs
    )


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[Constant]
) -> DataFrame:
    """Return the distinct non-null values that are not in ``values``, with ``n_records``."""
    violations = df.where(not_in_values_expr(column, values))
    return violations.groupBy(column).agg(F.count("*").alias("n_records"))


def check_accepted_range(
    df: DataFrame, column: str, min_value: Constant, inclusive: bool = True
) -> DataFrame:
    """Return rows where ``column`` violates the lower bound."""
    return df.where(out_of_range_expr(column, min_value, inclusive))


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str | None = None
) -> DataFrame:
    """Return child rows with an unmatched non-null foreign key. Parent keys need not be unique."""
    parent_keys = parent.select(F.col(parent_key or column).alias(column)).distinct()
    return skew_aware_join(
        child.where(f"{column} IS NOT NULL"), parent_keys, [column], "left_anti"
    )


def weekly_flag_counts(weekly: DataFrame) -> DataFrame:
    """Count products and top sellers per week in any weekly report. Tied top sellers are valid."""
    agg_exprs = {
        "product_count": "count(*)",
        "top_seller_count": "count_if(is_top_seller)",
        "is_violation": "count_if(is_top_seller) = 0",
    }
    return weekly.groupBy("week_start").agg(*to_aliased_columns(agg_exprs))


def check_week_has_top_seller(weekly: DataFrame) -> DataFrame:
    """Return weeks with no product flagged as a top seller."""
    return weekly_flag_counts(weekly).where("is_violation")


def check_order_has_lines(order_fact: DataFrame) -> DataFrame:
    """Return orders without line items. Their header totals are missing from revenue reports."""
    return order_fact.where(NO_LINES_CONDITION).select(
        "order_id", "customer_id", "order_date", "order_total", "line_item_count"
    )


def compute_control_totals(df: DataFrame, **measures: str) -> DataFrame:
    """Aggregate the whole DataFrame into a single row of named measures."""
    return df.agg(*to_aliased_columns(measures))


def check_totals_reconcile(order_fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row of claimed and actual totals if the facts differ in lines, units or revenue.

    Units are compared exactly, but reported as null if they overflow a 64-bit integer.
    """
    claimed = compute_control_totals(
        order_fact,
        lines_claimed="coalesce(sum(line_item_count), 0)",
        quantity_claimed=f"coalesce(sum({cast_units('total_quantity')}), 0)",
        revenue_claimed="coalesce(sum(computed_total), 0)",
    )
    actual = compute_control_totals(
        lines,
        lines_actual=line_count_expr(lines),
        quantity_actual=f"sum({cast_units('quantity')})",
        revenue_actual="sum(line_total)",
    )
    column_pairs = list(zip(claimed.columns, actual.columns))
    return (
        merge_aggregates([claimed, actual])
        .where(
            " OR ".join(
                f"{claimed_col} != {actual_col}"
                for claimed_col, actual_col in column_pairs
            )
        )
        .withColumns({name: F.col(name).try_cast("bigint") for name in column_pairs[1]})
        .select(*(name for pair in column_pairs for name in pair))
    )
