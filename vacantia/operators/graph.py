"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond", 2014.
The number of iterations grows logarithmically with path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.joins import salted_join, splittable_join
from vacantia.session import discard, materialize


def connected_components_by_value(
    node_values: DataFrame, node: str, value: str
) -> DataFrame:
    """Find the connected components of nodes linked by shared values, directly or transitively.

    Returns `node` and `root`, the smallest node in its component, for every non-root node. Each node is linked only
    to the smallest node with the same value, which avoids a quadratic number of edges for widely shared values.
    """
    min_nodes = node_values.groupBy(value).agg(F.min(node).alias("low"))
    return connected_components_by_edge(
        salted_join(node_values, min_nodes, value), node, "low"
    )


def connected_components_by_edge(
    edge_list: DataFrame, node: str, neighbor: str
) -> DataFrame:
    """Like `connected_components_by_value`, but for a list of (`node`, `neighbor`) edges."""
    ordered = edge_list.select(
        F.greatest(node, neighbor).alias("high"), F.least(node, neighbor).alias("low")
    )
    edges = materialize(ordered.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        previous = edges
        edges = materialize(_small_star(_large_star(edges)))
        discard(previous)
    return edges.select(F.col("high").alias(node), F.col("low").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, which points to a root."""
    endpoints = edges.select(
        F.inline(
            F.array(
                *(
                    F.struct(F.col(end).alias("node"), F.lit(end).alias("end"))
                    for end in ("high", "low")
                )
            )
        )
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"),
        F.count_if(F.col("end") == "high").alias("downward"),
    )
    return degrees.filter((F.col("downward") > 0) & (F.col("edges") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_nodes = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return splittable_join(edges, min_nodes, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    src = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(F.col("low"))
    return (
        splittable_join(edges, min_nodes, "high")
        .select(src.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )
