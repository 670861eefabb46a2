"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of n edges takes
about log n iterations, and the edge count never grows. A node's neighbours are never collected
into a list: each step is a ``min`` aggregate and a join that Spark can split across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import skew_aware_join
from ordermill.storage.folders import checkpoint


def link_by_shared_value(rows: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges from each node to the minimum node with the same value, not between all pairs."""
    min_nodes = rows.groupBy(value_col).agg(F.min(node_col).alias("parent"))
    edges = skew_aware_join(rows, min_nodes, [value_col]).select(
        F.col(node_col).alias("node"), "parent"
    )
    return edges.where("node != parent").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its connected component.

    Each input edge must point from a ``node`` to a smaller ``parent``. The result has one row for
    every connected node except the minimum of each component.
    """
    edges = checkpoint(edges)
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to the minimum parent of its parent, if there is one."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = skew_aware_join(edges, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(grandparent, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    joined = skew_aware_join(edges, min_parents, ["node"])
    endpoint_exprs = ("if(parent = least, node, parent) AS node", "least AS parent")
    return joined.selectExpr(*endpoint_exprs).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    node_status = endpoints.groupBy("id").agg(
        F.expr("any(has_parent) AND count(*) > 1 AS is_unsettled")
    )
    return node_status.where("is_unsettled").isEmpty()
