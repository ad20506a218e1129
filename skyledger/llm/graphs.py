"""Group linked rows into connected components without enumerating every edge of a dense component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.operators.reuse import materialise


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` holds the smallest member of each element's set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every i."""
        roots = self.roots
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
        self.roots = roots


def smallest_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``component`` and its minimum ``value``, as ``smallest``, for each ``node`` that has an edge.

    ``nodes`` has one row per bigint ``node``, with a ``value`` of any orderable type. ``edges`` has the columns
    ``a`` and ``b``. The result is materialised to shared storage.
    """
    members = materialise(
        connected_components(edges).join(nodes.select("node", "value"), "node"),
        "group_members",
    )
    min_values = members.groupBy("component").agg(F.min("value").alias("smallest"))
    # Materialise first so the join gets its own exchange, which AQE can split when a huge component causes skew.
    joined = members.drop("value").join(
        materialise(min_values, "group_leaders"), "component"
    )
    return materialise(joined, "groups")
