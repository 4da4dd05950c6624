"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs reference."""

from __future__ import annotations

from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import regex
from xxhash import xxh64_intdigest

from musterbook.llm.components import connected_components
from musterbook.llm.pigeonhole import (
    ProbePlan,
    bit_matrix,
    optimize_thresholds,
    partition_correlated_bits,
    group_histograms,
)
from musterbook.llm.queries import near_duplicate_documents
from musterbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    simhash_groups,
)
from musterbook.session import materialize
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.llm.samples import (
    make_documents_df,
    make_documents_table,
    make_near_duplicate,
    write_tables,
    reference_connected_components,
    generate_text,
    load_texts_with_edge_cases,
    with_conflicting_columns,
)
from tests.plans import get_query_plan


def reference_fingerprint(text):
    words = regex.findall(
        r"[^\x20\x09-\x0D]+",
        regex.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def test_groups_match_all_pairs_reference(spark, tmp_path):
    texts = load_texts_with_edge_cases() | {
        1000 + seed: make_near_duplicate(generate_text(0, 300), seed, seed % 6)
        for seed in range(80)
    }
    texts[2000] = generate_text(1, 70_000)
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_groups(fingerprints, 4)

    result = near_duplicate_documents(
        spark, write_tables(tmp_path, documents=make_documents_table(texts))
    )

    assert collect_by_key(result, "doc_id", "fingerprint", "component_id") == {
        doc_id: (f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in texts
    }
    assert len(set(groups.values())) < len(set(fingerprints.values())) < len(texts)


@pytest.mark.parametrize(
    ("distance", "parts", "tile_rows"),
    [(4, 3, 4), (3, 2, 512), (6, 5, 16), (1, 4, 512)],
)
def test_components_match_reference_for_dense_clusters(
    spark, distance, parts, tile_rows
):
    rng, values = Random(distance), set()
    for _ in range(6):
        cluster = [rng.getrandbits(64)]
        for _ in range(100):
            flipped_bits = rng.sample(
                range(64), rng.choice([1, distance, distance, distance + 1])
            )
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        values.update(value - 2**63 for value in cluster)
    fingerprints = dict(enumerate(values))

    fingerprints_df = spark.createDataFrame(
        fingerprints.items(), "node long, fingerprint long"
    )
    edges = collect_sorted_rows(
        fingerprint_links(fingerprints_df, distance, parts, tile_rows)
    )

    assert reference_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


def test_probes_are_not_broadcast_even_for_small_inputs(spark):
    fingerprints_df = materialize(
        spark.range(200).selectExpr("id AS node", "xxhash64(id) AS fingerprint")
    )

    assert "Broadcast" not in get_query_plan(fingerprint_links(fingerprints_df))


def test_assigns_groups_without_broadcast(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id % 5, 40) for doc_id in range(20)}

    result = near_duplicate_documents(
        spark, write_tables(tmp_path, documents=make_documents_table(texts))
    )

    assert "Broadcast" not in get_query_plan(result)
    assert collect_by_key(result, "doc_id", "component_id") == {
        doc_id: doc_id % 5 for doc_id in texts
    }


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    optimal_thresholds = optimize_thresholds(costs)

    assert (optimal_thresholds.sum(axis=0) == 4 - 3 + 1).all()
    for i, thresholds in enumerate(optimal_thresholds.T):
        feasible_costs = [
            costs[range(3), allocation, i].sum()
            for allocation in product(range(6), repeat=3)
            if sum(allocation) == 5
        ]
        assert costs[range(3), thresholds + 1, i].sum() == pytest.approx(
            min(feasible_costs)
        )


def test_correlated_bits_form_one_partition_that_skewed_fingerprints_skip():
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 200_000)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints[::2] &= ~correlated_mask
    bits = bit_matrix(fingerprints)

    bit_partitions = partition_correlated_bits(
        bits.T.astype(float) @ bits, len(fingerprints), 3
    )
    thresholds = ProbePlan(
        bit_partitions, group_histograms(bit_partitions, fingerprints), 4
    ).thresholds(bits[:1000])

    assert sorted(bit_partitions[0]) == list(range(0, 63, 3))
    assert (thresholds[0, ::2] == -1).all() and (thresholds[0, 1::2] >= 0).all()


def test_merges_components_across_blocks(spark):
    rng = Random(2)
    chain = rng.sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(900, 1100)),
        (5000, 5000),
        (7, 7),
    ]
    rng.shuffle(edges)

    roots = connected_components(
        spark.createDataFrame(edges, "node long, root long"), block_links=40
    )

    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_by_key(roots, "node", "root") == {
        node: root for node, root in expected.items() if node != root
    }


def test_merges_components_across_blocks_without_broadcast(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr("musterbook.llm.components.materialize", materialize_spy)
    chain = materialize(
        spark.range(1, 41, numPartitions=4).selectExpr("id AS node", "id - 1 AS root")
    )

    roots = connected_components(chain, block_links=10)

    assert collect_by_key(roots, "node", "root") == dict.fromkeys(range(1, 41), 0)
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, generate_text(1, 40)),
        (3, generate_text(1, 40)),
        (4, generate_text(1, 40).upper()),
        (5, None),
        (6, " "),
        (None, generate_text(2, 40)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "component_id") == [
        (3, "the caller's"),
        (5, "the caller's"),
    ]
    assert collect_sorted_rows(simhash_groups(docs), "doc_id", "component_id") == [
        (3, 3),
        (3, 3),
        (4, 3),
        (5, 5),
        (6, 5),
    ]
