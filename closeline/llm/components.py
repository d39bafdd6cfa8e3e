"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.joins import lookup_join
from closeline.llm.arrays import parent_indices
from closeline.llm.batches import limit_arrow_batch_size, flatten_list_array
from closeline.llm.rows import Materializer


def build_spanning_edges(adjacency: DataFrame, materializer: Materializer) -> DataFrame:
    """Reduce adjacency lists (`node`, `neighbours`) to edges from `node` to a smaller `root`, preserving connectivity.

    Each batch is reduced independently to at most one edge per node, so the pairs of a dense cluster
    are never shuffled or stored. A retried task may produce different edges, and mixing output from
    different attempts could break connectivity, so the edges are materialized before any shuffle.
    """

    def reduce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neighbours, offsets = flatten_list_array(batch["neighbours"])
            nodes, roots = _find_component_roots(
                batch["node"].to_numpy()[parent_indices(offsets)], neighbours.to_numpy()
            )
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

    limit_arrow_batch_size(adjacency.sparkSession)
    return materializer(
        adjacency.select("node", "neighbours").mapInArrow(
            reduce_batches, "node long, root long"
        )
    )


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    `edges` must point from a `node` to a smaller `root`. Alternates large-star and small-star steps
    (Kiveris et al., 2014) until the graph is a star forest. The edge count never grows, the iteration count
    is logarithmic in component size, and the edges of high-degree nodes are aggregated or salted, never collected.
    """
    edges = materializer(edges.distinct())
    while not _is_star_forest(edges):
        with_self_loops = edges.unionByName(edges.selectExpr("root AS node", "root"))
        min_roots = materializer(
            with_self_loops.groupBy("node")
            .agg(F.min("root").alias("least"))
            .withColumnRenamed("node", "root")
        )
        edges = materializer(
            lookup_join(edges, min_roots, "root")
            .selectExpr("node", "least AS root")
            .distinct()
        )

        min_roots = materializer(
            edges.groupBy("node").agg(F.min("root").alias("least"))
        )
        rewired_edges = lookup_join(edges, min_roots, "node").selectExpr(
            "IF(root = least, node, root) AS node", "least AS root"
        )
        edges = materializer(rewired_edges.distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, has_root)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.sum("has_root").alias("roots")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return nodes, nodes[roots]
