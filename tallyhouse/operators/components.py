"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list
never grows, and the number of iterations is logarithmic in the path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import stage_as_table


def build_shared_key_edges(nodes_df: DataFrame, node_col: str, *keys: str) -> DataFrame:
    """Link each node to the minimum node with the same key, which avoids generating all pairs."""
    hubs_df = (
        nodes_df.groupBy(*keys)
        .agg(F.min(node_col).alias("_hub"), F.max(node_col).alias("_highest"))
        .filter("_hub != _highest")
    )
    return join_null_safe(nodes_df, hubs_df, keys).select(node_col, "_hub")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by its minimum node.

    The minimum nodes themselves and isolated nodes are omitted from the result.
    """
    edges_df = edges_df.toDF("a", "b").filter("a != b")
    edges_df = stage_as_table(
        edges_df.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = stage_as_table(_small_star(_large_star(edges_df)))
    return edges_df.selectExpr("high AS node", "low AS component")


def with_component(df: DataFrame, node_col: str, edges_df: DataFrame) -> DataFrame:
    """Add a ``component`` column with the minimum node in each row's connected component."""
    components_df = connected_components(edges_df).withColumnRenamed("node", node_col)
    labelled_df = join_null_safe(df, components_df, [node_col], "left")
    return labelled_df.withColumn("component", F.coalesce("component", node_col))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = join_null_safe(edges_df, min_neighbours_df, ["low"], "left")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = join_null_safe(edges_df, _min_neighbours(edges_df), ["high"])
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("any(has_lower) AND count(*) > 1 AS unsettled")
    )
    return nodes_df.filter("unsettled").count() == 0
