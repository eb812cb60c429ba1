"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in
a polylogarithmic number of steps even on a long chain, and never increases the edge count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickloom.operators.skew import MAX_GROUP_ROWS, join_lookup
from tickloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns, one per endpoint. Roots and isolated nodes are omitted.
    """
    current_edges = materialize(_canonicalize_edges(edges.toDF("one", "other")))
    while True:
        edges_by_node = _symmetrize_edges(current_edges).groupBy("node")
        degrees = edges_by_node.agg(
            expr("count(*) AS degree"), expr("bool_or(neighbour < node) AS has_parent")
        )
        # The graph has converged to disjoint stars once no node with a parent has other neighbours.
        needs_iteration, max_degree = degrees.selectExpr(
            "bool_or(has_parent AND degree > 1)", "max(degree)"
        ).first()
        if not needs_iteration:
            return current_edges.toDF("node", "root")
        is_skewed = max_degree > MAX_GROUP_ROWS.of(edges.sparkSession)
        current_edges = materialize(
            _small_star(_large_star(current_edges, is_skewed), is_skewed)
        )


def _large_star(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges), is_skewed).filter(
        "neighbour > node"
    )
    return neighbours.selectExpr("neighbour", "least(smallest, node)").toDF(
        "node", "neighbour"
    )


def _small_star(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = _with_min_neighbour(edges, is_skewed)
    return _canonicalize_edges(
        neighbours.selectExpr(
            "if(neighbour = smallest, node, neighbour) AS one", "smallest AS other"
        )
    )


def _with_min_neighbour(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Add each node's smallest neighbour using a window, or an aggregate and join if skewed."""
    if not is_skewed:
        return edges.withColumn(
            "smallest", F.min("neighbour").over(Window.partitionBy("node"))
        )
    edges = materialize(edges)
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    return join_lookup(edges, min_neighbours, ["node"])


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Direct edges from the larger to the smaller node, dropping self-loops and duplicates."""
    directed_edges = edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS neighbour"
    )
    return directed_edges.filter("node <> neighbour").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))
