"""Tests for near-duplicate embedding detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from musterbook.llm.cap_filters import CodeShape, ProductCodes, normalize_rows
from musterbook.llm.embeddings import embedding_groups
from musterbook.llm.queries import near_duplicate_embeddings
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.llm.samples import (
    write_tables,
    reference_connected_components,
    read_test_table,
    with_conflicting_columns,
)


def make_embeddings_table(vectors):
    return pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})


def reference_groups(vectors):
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        row: (adjacency[row].sum(), root, root == row) for row, root in roots.items()
    }


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_exact_and_near_duplicate_groups_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = np.array(read_test_table("embeddings")["embedding"].to_pylist())
    neighbors = make_vectors_at_cosine(rng, vectors[rng.integers(0, 40, 200)], 0.985)
    vectors = rng.permutation(
        np.vstack([vectors, neighbors, neighbors[:30], neighbors[:5], 7 * vectors[:9]])
    ).astype(np.float32)

    result = near_duplicate_embeddings(
        spark, write_tables(tmp_path, embeddings=make_embeddings_table(vectors))
    )

    assert collect_by_key(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == reference_groups(vectors)


def test_dense_cluster_spanning_tiles_counts_each_edge_once(spark):
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(240, 64)))
    vectors[::3] = make_vectors_at_cosine(rng, np.tile(vectors[0], (80, 1)), 0.99)

    result = embedding_groups(
        spark.createDataFrame(make_embeddings_table(vectors)), tile_rows=9
    )

    assert collect_by_key(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == reference_groups(vectors)


@pytest.mark.parametrize("dimensions", [32, 64, 300])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    anchors = normalize_rows(rng.normal(size=(800, dimensions)))
    vectors = np.vstack(
        [
            anchors,
            make_vectors_at_cosine(rng, anchors[:400], 0.900001),
            make_vectors_at_cosine(rng, anchors[400:], 0.899999),
        ]
    )

    link_counts = collect_by_key(
        embedding_groups(spark.createDataFrame(make_embeddings_table(vectors))),
        "vec_id",
        "n_links",
    )

    assert sum(link_counts[row] for row in range(400)) >= 0.97 * 400
    assert max(link_counts.values()) == 1 and not any(
        link_counts[row] for row in range(400, 800)
    )


def test_list_decoding_finds_all_codewords_above_threshold():
    codes = ProductCodes(CodeShape(blocks=3, words=12, codes=1, seed=0), 64)
    vectors = normalize_rows(np.random.default_rng(2).normal(size=(50, 64)))
    codewords = np.array(
        [
            sum(block_words)
            for block_words in product(*codes.books[0].transpose(0, 2, 1))
        ]
    )

    assert np.array_equal(
        codes.decode(vectors), np.nonzero(vectors @ codewords.T >= codes.height)
    )


def test_zero_and_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
        (23, [1.0, 2.0, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (24, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )

    assert collect_sorted_rows(embedding_groups(vectors)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)),
        *((vec_id, 0, vec_id, True) for vec_id in (23, 24)),
    ]
