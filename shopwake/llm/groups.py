"""Group linked near-duplicates into connected components.

The number of links is quadratic in group size, so tasks do not emit them directly. Each task merges its links in a
``UnionFind`` and emits one edge per node, and Spark combines the spanning forests from all tasks.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from shopwake.llm.frames import store
from shopwake.operators.graph import connected_components
from shopwake.operators.joins import join_dimension


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots[i]`` is the smallest member of the set containing ``i``."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of ``left[k]`` and ``right[k]`` for all ``k``."""
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``nodes (node, first_id, ...)``.

    The ID is the minimum ``first_id`` in the node's connected component, as defined by ``edges (a, b)``.
    """
    roots = connected_components(edges, store)
    nodes_with_roots = store(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    component_ids = nodes_with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_dimension(nodes_with_roots, component_ids, ["root"]).drop("root")
