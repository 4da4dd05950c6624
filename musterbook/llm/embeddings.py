"""Near-duplicate embedding detection: spherical-cap filters generate candidates, cosine similarity verifies them."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.arrays import (
    Batches,
    flatten_lists,
    group_offsets,
    coalesce_batches,
    list_array,
    columns_to_numpy,
    lengths_to_offsets,
    parent_indices,
)
from musterbook.llm.cap_filters import CodeShape, ProductCodes, normalize_rows
from musterbook.llm.components import connected_components, spanning_stars
from musterbook.operators.joins import skew_join
from musterbook.session import materialize

_TILE_KEY = ["filter", "size", "low", "high"]


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    tile_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate vectors in the ``embedding`` column into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the component) and ``kept``.

    Two vectors are linked only if their double-precision cosine similarity is at least ``threshold``. A pair exactly
    at the threshold is found with probability ``recall``, more similar pairs with higher probability, and exact
    duplicates always. Large filter buckets are split into tiles of about ``tile_rows`` by ``tile_rows`` vectors and
    distributed across tasks. Each tile emits link counts and a spanning forest instead of all its pairs, and a pair
    is counted only in its first shared filter.

    Vectors that are null, empty or all zero, or contain a null, infinite or NaN element, are never linked, nor are
    vectors of different dimensions. Rows are deduplicated by id, keeping the maximum valid vector. Rows with a null
    id are dropped, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )
    prepared = materialize(_prepare_vectors(vectors))
    by_embedding = prepared.where("embedding IS NOT NULL").groupBy("embedding")
    distinct = materialize(
        by_embedding.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    num_vectors, max_dim = distinct.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    shape = CodeShape.fitting(num_vectors, max_dim or 0, threshold, recall, seed)
    decoded = materialize(
        distinct.mapInArrow(
            partial(_decode, shape), "node long, size int, filters array<long>"
        )
    )

    tiles = _assign_tiles(decoded, tile_rows).join(
        distinct.join(decoded.drop("size"), "node"), "node"
    )
    prior_filters = F.slice(
        "filters", 1, F.array_position("filters", F.col("filter")).cast("int") - 1
    )
    tiles = (
        tiles.withColumn("filters", prior_filters)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "side")
    )
    matches = materialize(
        tiles.mapInArrow(
            partial(_verify_candidates, threshold), "node long, root long, links long"
        )
    )

    roots = connected_components(
        materialize(matches.where("node != root").select("node", "root").distinct())
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = distinct.join(link_counts, "node", "left").join(roots, "node", "left")
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    component = F.coalesce("root", "node", "vec_id")
    return skew_join(prepared, node_stats, ["embedding"], "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the maximum finite, nonzero vector, or null if there is none."""
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    # Spark orders NaN above infinity, so this check also rejects NaN.
    is_valid = F.forall(embedding, lambda x: F.abs(x) < float("inf")) & F.exists(
        embedding, lambda x: x != 0
    )
    rows = vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.when(is_valid, embedding).alias("v")
    )
    return rows.groupBy("vec_id").agg(F.max("v").alias("embedding"))


def _decode(shape: CodeShape, batches: Batches) -> Batches:
    codes_by_dim = {}
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            if dim not in codes_by_dim:
                codes_by_dim = {dim: ProductCodes(shape, dim)}
            dim_batch = batch.filter(dims == dim)
            for start in range(0, len(dim_batch), 256):
                chunk = dim_batch[start : start + 256]
                values = flatten_lists(chunk["embedding"])[0].astype(np.float64)
                rows, filters = codes_by_dim[dim].decode(
                    normalize_rows(values.reshape(-1, dim))
                )
                filter_lists = list_array(
                    filters, lengths_to_offsets(np.bincount(rows, minlength=len(chunk)))
                )
                columns = [
                    chunk["node"],
                    np.full(len(chunk), dim, np.int32),
                    filter_lists,
                ]
                yield pa.record_batch(columns, ["node", "size", "filters"])


def _assign_tiles(decoded: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each shared filter's vectors into blocks (``side``) and create a tile per block pair, including self-pairs."""
    memberships = decoded.select("node", "size", F.explode("filters").alias("filter"))
    shared_filters = memberships.groupBy("filter", "size").count().where("count > 1")
    num_blocks = F.ceil(F.col("count") / tile_rows)
    blocks = skew_join(memberships, shared_filters, ["filter", "size"]).withColumn(
        "side", F.pmod(F.xxhash64("node"), num_blocks)
    )
    block_pairs = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), num_blocks - 1))
    )
    tile_cols = F.least("side", "other").alias("low"), F.greatest(
        "side", "other"
    ).alias("high")
    return block_pairs.select(*memberships.columns, "side", *tile_cols)


def _verify_candidates(threshold: float, batches: Batches) -> Batches:
    """Yield each linked vector's spanning-tree root and link count per tile, weighting neighbours by ``copies``."""
    for batch in coalesce_batches(batches, 2000, _TILE_KEY):
        nodes, copies, sides, lows, highs = columns_to_numpy(
            batch, "node", "copies", "side", "low", "high"
        )
        (values, value_offsets), (filters, filter_offsets) = flatten_lists(
            batch["embedding"]
        ), flatten_lists(batch["filters"])
        roots, link_counts = nodes.copy(), np.zeros(len(batch), np.int64)
        for start, end in pairwise(
            group_offsets(*columns_to_numpy(batch, *_TILE_KEY)).tolist()
        ):
            adjacency = (
                _cosine_similarities(
                    values[value_offsets[start] : value_offsets[end]].reshape(
                        end - start, -1
                    )
                )
                >= threshold
            )
            block_ids = (
                sides[start:end]
                if lows[start] < highs[start]
                else np.arange(end - start)
            )
            adjacency &= block_ids[:, None] < block_ids
            if adjacency.any():
                adjacency &= ~_pairwise_overlap(
                    filters[filter_offsets[start] : filter_offsets[end]],
                    np.diff(filter_offsets[start : end + 1]),
                )
            if adjacency.any():
                link_counts[start:end] = (adjacency | adjacency.T) @ copies[start:end]
                child_indices, root_indices = spanning_stars(*np.nonzero(adjacency))
                roots[start + child_indices] = nodes[start + root_indices]
        yield pa.record_batch(
            [column[link_counts > 0] for column in (nodes, roots, link_counts)],
            ["node", "root", "links"],
        )


def _cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    """Compute the pairwise cosine similarity matrix.

    Vectors are first scaled by powers of two, which keeps their squares in range without adding rounding error.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    dot_products = scaled @ scaled.T
    return dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )


def _pairwise_overlap(items: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of lists that share an item."""
    _, columns, counts = np.unique(items, return_inverse=True, return_counts=True)
    incidence = np.zeros((len(lengths), np.count_nonzero(counts > 1) + 1), np.float32)
    incidence[
        parent_indices(lengths), (np.cumsum(counts > 1) * (counts > 1))[columns]
    ] = 1
    return incidence[:, 1:] @ incidence[:, 1:].T > 0
