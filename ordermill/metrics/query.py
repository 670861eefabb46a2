"""A metric query that can be run, described in English or rendered as a CLI command."""

import shlex
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import UsageError
from ordermill.metrics.layer import Filter, MetricLayer
from ordermill.operators.ranking import top_n_with_ties

_COMPARISON_LABELS = {
    "=": "is",
    "in": "is one of",
    ">=": "is on or after",
    "<": "is before",
}


@dataclass(frozen=True)
class MetricQuery:
    """Metrics by dimensions. ``top`` ranks the last dimension, partitioned by the others."""

    metrics: tuple[str, ...]
    by: tuple[str, ...] = ()
    where: tuple[Filter, ...] = ()
    top: int | None = None
    lowest: bool = False

    def run(self, layer: MetricLayer) -> DataFrame:
        """Return dimensions, ``metric`` and ``metric_value``. Top-N keeps ties; nulls rank last."""
        metrics_df = layer.metric_values(self.metrics, self.by, self.where)
        if self.top is None:
            return metrics_df
        if not self.by:
            raise UsageError("a ranking needs a dimension to rank")
        *partition_cols, ranked_col = metrics_df.columns[:-2]
        sort_order = (F.asc_nulls_last if self.lowest else F.desc_nulls_last)(
            "metric_value"
        )
        return top_n_with_ties(
            metrics_df, ["metric", *partition_cols], sort_order, ranked_col, self.top
        )

    def restatement(self) -> str:
        """Return a plain-English description of the query."""
        parts = [
            " by ".join(
                " and ".join(names) for names in (self.metrics, self.by) if names
            )
        ]
        if self.top is not None:
            partition_clause = "".join(f" within each {name}" for name in self.by[:-1])
            parts.append(
                f"the {self.top} {'lowest' if self.lowest else 'highest'}{partition_clause}"
            )
        for name, comparison, value in self.where:
            predicate = f"{_COMPARISON_LABELS.get(comparison, comparison)} {_format_filter_value(comparison, value)}"
            parts.append(
                f"where {name} {'is known' if comparison == 'known' and value else predicate}"
            )
        return ", ".join(parts)

    def command(self) -> str:
        """Return the equivalent CLI command. The user must add ``--root`` to run it."""
        args = ["ordermill", "metrics", *self.metrics]
        for name in self.by:
            args += ["--by", name]
        for name, comparison, value in self.where:
            args += [
                "--where",
                name,
                comparison,
                _format_filter_value(comparison, value),
            ]
        if self.top is not None:
            args += ["--bottom" if self.lowest else "--top", str(self.top)]
        return shlex.join(args)


def _format_filter_value(comparison: str, value: object) -> str:
    if isinstance(value, bool):
        return str(value).lower()
    return ",".join(map(str, value)) if comparison == "in" else str(value)
