"""Compute a model's metrics from its marts, each at the correct grain.

A single wide join would fan out and count an order once per line. Each metric is therefore
aggregated from its own mart, unless the query groups or filters at a finer grain, in which case
it is a distinct count of keys at that grain.
"""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.errors import UsageError
from ordermill.functions.money import UNITS_TYPE, cast_amount, cast_units
from ordermill.functions.sql import Constant, to_column_map, to_aliased_columns
from ordermill.metrics.model import Attribute, Entity, Metric, MetricModel
from ordermill.metrics.order_sales import ORDER_SALES
from ordermill.operators.joins import merge_aggregates, skew_aware_join
from ordermill.operators.lines import line_count_expr

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda column, values: column.isin(*values),
    "known": lambda column, expected: column.isNotNull() == expected,
}


class Filter(NamedTuple):
    """A predicate on a declared dimension or fact, such as ``Filter("sku", "in", ["A1"])``."""

    name: str
    comparison: str
    value: Constant | Sequence[Constant]


class MetricLayer:
    """A metric model bound to the relations that its entities reference."""

    def __init__(
        self, relations: Mapping[str, DataFrame], model: MetricModel = ORDER_SALES
    ) -> None:
        self.relations = relations
        self.model = model

    def query_metrics(
        self,
        metrics: Sequence[str] = (),
        by: Sequence[str] = (),
        where: Sequence[Filter] = (),
    ) -> DataFrame:
        """Compute metrics (default: all) grouped by ``by``, over rows that match every filter."""
        metrics_df = self._figures(metrics, by, where)
        integer_cols = [
            name for name, dtype in metrics_df.dtypes if dtype == UNITS_TYPE
        ]
        return metrics_df.withColumns(
            {name: F.col(name).cast("bigint") for name in integer_cols}
        )

    def metric_values(
        self,
        metrics: Sequence[str] = (),
        by: Sequence[str] = (),
        where: Sequence[Filter] = (),
    ) -> DataFrame:
        """Like :meth:`query_metrics`, but unpivoted into ``metric`` and ``metric_value``."""
        metrics_df = self._figures(metrics, by, where)
        metric_cols = [
            metric.name
            for metric in self.model.metrics
            if metric.name in metrics_df.columns
        ]
        group_cols = [name for name in metrics_df.columns if name not in metric_cols]
        amounts_df = metrics_df.withColumns(
            to_column_map({name: cast_amount(name) for name in metric_cols})
        )
        return amounts_df.unpivot(group_cols, metric_cols, "metric", "metric_value")

    def top_by_metric(self, metrics: Sequence[str], by: str, n: int = 1) -> DataFrame:
        """Return the top ``n`` groups per metric, breaking ties by ascending group, nulls last."""
        group_col = self.model.dimension(by).name
        # The row number limit is pushed down to each task before the shuffle.
        rank_window = Window.partitionBy("metric").orderBy(
            F.desc("metric_value"), F.asc_nulls_last(group_col)
        )
        return (
            self.metric_values(metrics, [by])
            .where("metric_value IS NOT NULL")
            .withColumn("place", F.row_number().over(rank_window))
            .where(F.col("place") <= n)
            .select("metric", group_col, "metric_value")
        )

    def labels(self, by: str) -> DataFrame | None:
        """Return the maximum ``label`` per dimension value, or None if no label is defined."""
        dimension = self.model.dimension(by)
        if not dimension.label:
            return None
        df = self._rows(self.model.entity(dimension.entity), [dimension])
        return df.groupBy(dimension.name).agg(F.max(dimension.label).alias("label"))

    def select_facts(
        self,
        facts: Sequence[str],
        dimensions: Sequence[str],
        identifiers: Sequence[str] = (),
    ) -> DataFrame:
        """Select the finest mart's ``identifiers``, then the unaggregated dimensions and facts."""
        attributes = [
            *map(self.model.dimension, dimensions),
            *map(self.model.fact, facts),
        ]
        grain = self.model.finest(attr.entity for attr in attributes)
        df = self.join_star(self._rows(grain, attributes), grain, attributes)
        return df.select(*identifiers, *(attr.name for attr in attributes))

    def join_star(
        self, df: DataFrame, grain: Entity, attributes: Sequence[Attribute]
    ) -> DataFrame:
        """Left join the attributes of ancestor entities, preserving the row count.

        Duplicate parent keys are deduplicated by taking the maximum of each attribute.
        """
        for parent in self.model.ancestors(grain.name):
            parent_cols = (
                attr.name for attr in attributes if attr.entity == parent.name
            )
            if lookup_cols := [name for name in parent_cols if name != parent.key]:
                lookup_df = self._rows(parent, attributes).select(
                    parent.key, *lookup_cols
                )
                if parent.key_repeats:
                    lookup_df = lookup_df.groupBy(parent.key).agg(
                        *(F.max(c).alias(c) for c in lookup_cols)
                    )
                df = skew_aware_join(df, lookup_df, [parent.key], "left")
        return df

    def _figures(
        self, metrics: Sequence[str], by: Sequence[str], where: Sequence[Filter]
    ) -> DataFrame:
        requested_metrics = (
            list(dict.fromkeys(map(self.model.metric, metrics))) or self.model.metrics
        )
        group_cols = list(dict.fromkeys(self.model.dimension(name).name for name in by))
        filters = [self._resolve(condition) for condition in where]
        attribute_names = dict.fromkeys(
            [*group_cols, *(condition.name for condition in filters)]
        )
        attributes = [self.model.attribute(name) for name in attribute_names]

        metrics_by_grain = defaultdict(list)
        for metric in requested_metrics:
            grain = self.model.finest(term.entity for term in (metric, *attributes))
            metrics_by_grain[grain].append(metric)
        aggregates = [
            self._aggregate(grain, grain_metrics, attributes, filters, group_cols)
            for grain, grain_metrics in metrics_by_grain.items()
        ]
        count_defaults = {
            metric.name: 0 for metric in requested_metrics if metric.aggregate != "sum"
        }
        result = merge_aggregates(aggregates, group_cols).select(
            *group_cols, *(metric.name for metric in requested_metrics)
        )
        return result.fillna(count_defaults) if count_defaults else result

    def _rows(self, entity: Entity, attributes: Sequence[Attribute]) -> DataFrame:
        entity_attrs = (attr for attr in attributes if attr.entity == entity.name)
        derived_exprs = {
            attr.name: attr.expression for attr in entity_attrs if attr.expression
        }
        return self.relations[entity.relation].withColumns(to_column_map(derived_exprs))

    def _resolve(self, condition: Filter) -> Filter:
        if condition.comparison not in COMPARISONS:
            raise UsageError(f"compare with one of {' '.join(COMPARISONS)}")
        return condition._replace(name=self.model.attribute(condition.name).name)

    def _aggregate(
        self,
        grain: Entity,
        metrics: Sequence[Metric],
        attributes: Sequence[Attribute],
        filters: Sequence[Filter],
        group_cols: Sequence[str],
    ) -> DataFrame:
        df = self._rows(grain, attributes)
        if not self.model.ancestors(grain.name):
            # Dimension rows with a null key cannot be referenced, so they must not form a group.
            df = df.where(F.col(grain.key).isNotNull())
        foreign_keys = [parent.key for parent in self.model.ancestors(grain.name)]
        local_cols = [
            attr.name
            for attr in attributes
            if attr.entity == grain.name or attr.name in foreign_keys
        ]
        df = _apply_filters(
            df, [condition for condition in filters if condition.name in local_cols]
        )

        measures = {metric.name: self._measure(metric, grain, df) for metric in metrics}
        join_keys = {
            self.model.entity(attr.entity).key
            for attr in attributes
            if attr.name not in local_cols
        }
        if join_keys and all(metric.entity == grain.name for metric in metrics):
            # Pre-aggregate additive metrics to avoid hot keys in the join.
            pre_agg_cols = sorted(
                join_keys.union(name for name in group_cols if name in local_cols)
            )
            df = df.groupBy(*pre_agg_cols).agg(*to_aliased_columns(measures))
            measures = {name: f"sum({name})" for name in measures}

        df = self.join_star(df, grain, attributes)
        df = _apply_filters(
            df, [condition for condition in filters if condition.name not in local_cols]
        )
        return df.groupBy(*group_cols).agg(*to_aliased_columns(measures))

    def _measure(self, metric: Metric, grain: Entity, df: DataFrame) -> str:
        key = self.model.entity(metric.entity).key
        is_native_grain = metric.entity == grain.name
        if metric.aggregate == "keys":
            return f"count({key})" if is_native_grain else f"count(DISTINCT {key})"
        if not is_native_grain:
            raise UsageError(
                f"{metric.name} cannot be split by attributes of {grain.name}"
            )
        if metric.aggregate == "rows":
            return line_count_expr(df)
        is_integer = dict(df.dtypes)[metric.fact] == "bigint"
        return f"sum({cast_units(metric.fact) if is_integer else metric.fact})"


def _apply_filters(df: DataFrame, filters: Sequence[Filter]) -> DataFrame:
    for name, comparison, value in filters:
        df = df.where(COMPARISONS[comparison](F.col(name), value))
    return df
