"""Connected components of an edge list, used by the operators that cluster near duplicates."""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.arrays import Batches, coalesce_batches, columns_to_numpy
from musterbook.operators.joins import skew_join
from musterbook.session import materialize

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, block_links: int = 500_000) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component. Roots get no row of their own.

    ``edges`` has the same two columns, in either order, and should be materialized because it is read twice. Each
    iteration contracts blocks of ``block_links`` edges to stars in memory, then merges stars across blocks with a
    small-star and a large-star step (Kiveris et al., 2014). The iteration count is logarithmic in component size. A
    node's edges are never collected in one place: they go through partial aggregates and joins that Spark can split.
    """
    num_edges = edges.count()
    while True:
        blocks = edges.coalesce(max(1, ceil(num_edges / block_links)))
        stars = materialize(
            blocks.mapInArrow(partial(_contract_edges, block_links), EDGE_SCHEMA)
        )
        num_edges, num_unconverged = _convergence_stats(stars)
        if not num_unconverged:
            return stars
        edges = materialize(_large_star(_small_star(stars)))


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same connectivity, linking each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_edges(block_links: int, batches: Batches) -> Batches:
    for block in coalesce_batches(batches, block_links):
        yield pa.record_batch(
            list(spanning_stars(*columns_to_numpy(block, "node", "root"))),
            ["node", "root"],
        )


def _convergence_stats(stars: DataFrame) -> tuple[int, int]:
    """Count the edges and the unconverged nodes, which point to a root and also have another edge."""
    endpoints = stars.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("hangs").alias("roots"), F.count("*").alias("links")
    )
    return tuple(
        degrees.agg(
            F.sum("roots"), F.count_if((F.col("roots") > 0) & (F.col("links") > 1))
        ).first()
    )


def _min_roots(edges: DataFrame) -> DataFrame:
    """Return each node's minimum root, with a sort-merge join hint.

    Edges compress so well that Spark's file-size estimate would otherwise lead it to broadcast millions of rows.
    """
    return edges.groupBy("node").agg(F.min("root").alias("least")).hint("merge")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    joined = skew_join(edges, _min_roots(edges), ["node"])
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to the minimum root of its current root, if there is one."""
    joined = skew_join(
        edges, _min_roots(edges).withColumnRenamed("node", "root"), ["root"], "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))
