"""Graph algorithms built on joins and aggregations. No step collects adjacency lists, so high-degree nodes are safe."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from shopwake.operators.changelog import union_all
from shopwake.operators.joins import fits_broadcast, join_dimension
from shopwake.workspace import cut_lineage, materialize


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = cut_lineage
) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which shorten paths geometrically and never increase the edge count.
    ``checkpoint`` persists the edges after each step.
    """
    oriented_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    oriented_edges = checkpoint(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpoint(
            _small_star(checkpoint(_large_star(oriented_edges)))
        )
    return oriented_edges.select(col("high").alias("node"), col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node itself."""
    joined = join_dimension(
        edges, _find_min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = join_dimension(edges, _find_min_neighbours(edges), ["high"], "inner")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank (``node, score``) for distinct ``node`` values and ``edges (source, target, weight)``.

    Dangling nodes distribute their score evenly over all nodes. Scores sum to 1, so the dangling and teleport mass
    together equal the mass not propagated along edges. If the scores fit in a broadcast, the edges are not reshuffled.
    """
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", lit(0.0))

    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = join_dimension(edges, out_weights, ["source"], "inner").select(
        col("source").alias("node"),
        "target",
        (col("weight") / col("outgoing") * damping).alias("share"),
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.select(
        "node", col("node").alias("target"), lit(0.0).alias("share")
    )
    transitions = materialize(union_all([transitions, self_loops]))

    scores = nodes.withColumn("score", lit(1.0 / node_count))
    for _ in range(iterations):
        if fits_broadcast(node_count):
            contribs = transitions.join(broadcast(scores), "node")
        else:
            contribs = join_dimension(transitions, scores, ["node"], "inner")
        inflows = cut_lineage(
            contribs.groupBy(col("target").alias("node")).agg(
                F.sum(col("share") * col("score")).alias("inflow")
            )
        )
        total_inflow = inflows.agg(F.sum("inflow")).first()[0]
        scores = inflows.select(
            "node", (col("inflow") + (1.0 - total_inflow) / node_count).alias("score")
        )
    return scores
