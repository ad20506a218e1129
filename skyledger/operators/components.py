"""Connected components of a large graph, computed by iterative edge contraction."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.reuse import materialise

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, given an edge list with bigint columns ``a`` and ``b``.

    Each task contracts its partition of edges to one root per local component. A node that occurs in
    several partitions links their roots, and these links form the next, smaller graph. Roots are chosen in
    pseudorandom order, so even a long chain shrinks by a constant factor. Convergence is much faster if
    adjacent nodes have similar ids. Every iteration is materialised to shared storage.
    """
    root_mappings = []
    while True:
        edges = materialise(edges, "graph_edges")
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        partitioned = (
            edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        roots = partitioned.mapInArrow(
            _make_edge_contractor(len(root_mappings)), "node bigint, component bigint"
        )
        if num_partitions == 1:
            break
        roots = materialise(roots, "graph_roots")
        node_to_root = materialise(
            roots.groupBy("node").agg(F.min("component").alias("root")), "graph_labels"
        )
        root_edges = roots.join(node_to_root, "node").select(
            F.col("root").alias("a"), F.col("component").alias("b")
        )
        edges = root_edges.filter(F.col("a") != F.col("b")).distinct()
        root_mappings.append(node_to_root)

    labels = roots
    for node_to_root in reversed(root_mappings):
        relabelled = node_to_root.join(
            labels.withColumnRenamed("node", "root"), "root", "left"
        )
        labels = relabelled.select(
            "node", F.coalesce("component", "root").alias("component")
        )
    return labels


def _make_edge_contractor(
    seed: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    # Multiplying by an odd number permutes the 64-bit integers, and every task uses the same permutation.
    multiplier = np.uint64(pow(0x9E3779B97F4A7C15, seed + 1, 1 << 64))

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not edge_arrays:
            return
        endpoints = np.concatenate(edge_arrays, axis=1).ravel()
        _, indices, inverse = np.unique(
            endpoints.view(np.uint64) * multiplier,
            return_index=True,
            return_inverse=True,
        )
        nodes, (left, right) = endpoints[indices], inverse.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[left] != parent[right]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[left], parent[right]),
                np.minimum(parent[left], parent[right]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        yield pa.record_batch({"node": nodes, "component": nodes[parent]})

    return contract_edges
