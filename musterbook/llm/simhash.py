"""Near-duplicate detection using SimHash fingerprints, matched with the general pigeonhole principle."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from musterbook.llm.arrays import (
    Batches,
    group_offsets,
    coalesce_batches,
    columns_to_numpy,
    parent_indices,
    slice_by_weight,
    concat_ranges,
)
from musterbook.llm.components import EDGE_SCHEMA, connected_components, spanning_stars
from musterbook.llm.corpus import select_texts
from musterbook.llm.pigeonhole import (
    BITS,
    ProbePlan,
    bit_matrix,
    partition_correlated_bits,
    group_histograms,
)
from musterbook.llm.sums import sum_partition_arrays
from musterbook.operators.joins import skew_join
from musterbook.session import materialize

HASH_SEED = 42


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    num_bit_groups: int = 3,
    tile_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and ``component_id``
    is the smallest id in the connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle forms a single shingle. Null
    or blank text has fingerprint 0 and is matched like any other, and a bit with tied votes is 0. Duplicate rows each
    produce an output row, rows with a null id are dropped, and other columns are ignored. No match is missed,
    regardless of ``num_bit_groups`` and ``tile_rows``; see :func:`fingerprint_links`.
    """
    texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    fingerprints = materialize(
        texts.mapInArrow(
            partial(_fingerprint_batches, shingle_words),
            "doc_id long, fingerprint long",
        )
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(
        materialize(fingerprint_links(nodes, max_distance, num_bit_groups, tile_rows))
    )
    # Use sort-merge joins: each side has up to one row per document and is many times its file size when broadcast.
    with_roots = nodes.join(roots.hint("merge"), "node", "left")
    components = with_roots.select(
        "fingerprint", F.coalesce("root", "node").alias("least")
    )
    joined = skew_join(fingerprints.hint("merge"), components, ["fingerprint"])
    return joined.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`simhash_groups` cluster, preserving all columns."""
    canonical_ids = (
        simhash_groups(docs, shingle_words, max_distance)
        .where("doc_id = component_id")
        .select("component_id")
    )
    return docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["component_id"], "left_semi"
    ).dropDuplicates(["doc_id"])


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = 4,
    num_bit_groups: int = 3,
    tile_rows: int = 512,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within Hamming distance ``max_distance``.

    ``fingerprints`` is a materialized table of ``node`` and distinct ``fingerprint``. Statistics over the whole table
    are used to choose the bit groups and estimate candidate counts. Skewed buckets are split across tasks in tiles of
    about ``tile_rows`` probes by ``tile_rows`` index entries. Tasks return a spanning forest instead of all matches.
    """
    if not 2 <= num_bit_groups <= BITS:
        raise ValueError(
            f"The bits can be cut into 2 to {BITS} parts, not {num_bit_groups}."
        )
    bit_groups = partition_correlated_bits(
        _aggregate_statistic(fingerprints, _bit_cooccurrence),
        fingerprints.count(),
        num_bit_groups,
    )
    plan = ProbePlan(
        bit_groups,
        _aggregate_statistic(fingerprints, partial(group_histograms, bit_groups)),
        max_distance,
    )
    bucketed = fingerprints.mapInArrow(
        partial(_bucket_rows, plan),
        "bucket long, probe boolean, node long, fingerprint long",
    )
    tiles = (
        _assign_tiles(bucketed, tile_rows)
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "probe")
    )
    return tiles.mapInArrow(partial(_verify_candidates, max_distance), EDGE_SCHEMA)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 50_000):
        votes += bit_matrix(hashes[start : start + 50_000]).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )


def _bit_cooccurrence(fingerprints: np.ndarray) -> np.ndarray:
    bits = bit_matrix(fingerprints).astype(np.float64)
    return bits.T @ bits


def _aggregate_statistic(
    fingerprints: DataFrame, statistic_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    shape = statistic_fn(np.zeros(0, np.int64)).shape
    return sum_partition_arrays(
        fingerprints,
        shape,
        lambda batches: (
            statistic_fn(batch["fingerprint"].to_numpy()) for batch in batches
        ),
    )


def _bucket_rows(plan: ProbePlan, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        nodes, fingerprints = columns_to_numpy(batch, "node", "fingerprint")
        for row_indices, buckets, is_probe in plan.buckets(fingerprints):
            columns = [
                buckets,
                np.full(len(row_indices), is_probe),
                nodes[row_indices],
                fingerprints[row_indices],
            ]
            yield pa.record_batch(columns, ["bucket", "probe", "node", "fingerprint"])


def _assign_tiles(bucketed: DataFrame, tile_rows: int) -> DataFrame:
    """Split each bucket into a tile grid, replicating each probe across one row and each entry across one column."""
    is_probe = F.col("probe")
    height = F.col("height")
    width = F.col("width")
    grids = bucketed.groupBy("bucket").agg(
        F.ceil(F.count_if(is_probe) / tile_rows).alias("height"),
        F.ceil(F.count_if(~is_probe) / tile_rows).alias("width"),
    )
    # Use a sort-merge join: Spark estimates one row per fingerprint instead of dozens and would broadcast this side.
    with_grids = skew_join(
        bucketed.hint("merge"), grids.where((height > 0) & (width > 0)), ["bucket"]
    )
    grid_row = F.pmod(F.xxhash64("node"), height)
    grid_column = F.pmod(F.xxhash64("node"), width)
    probe_tiles = F.sequence(grid_row * width, (grid_row + 1) * width - 1)
    entry_tiles = F.sequence(grid_column, height * width - 1, width)
    return with_grids.select(
        *bucketed.columns,
        F.explode(F.when(is_probe, probe_tiles).otherwise(entry_tiles)).alias("tile"),
    )


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    """Check each probe's Hamming distance to the entries in its tile. Entries must precede probes within a tile."""
    for batch in coalesce_batches(batches, 20_000, ["bucket", "tile"]):
        buckets, tiles, is_probe, nodes, fingerprints = columns_to_numpy(
            batch, "bucket", "tile", "probe", "node", "fingerprint"
        )
        offsets = group_offsets(buckets, tiles)
        probes = np.flatnonzero(is_probe)
        tile_indices = parent_indices(np.diff(offsets))
        entry_starts = offsets[tile_indices[probes]]
        entry_counts = np.bincount(tile_indices[~is_probe], minlength=len(offsets))[
            tile_indices[probes]
        ]
        for chunk in slice_by_weight(entry_counts, 1 << 20):
            left = np.repeat(probes[chunk], entry_counts[chunk])
            right = concat_ranges(entry_starts[chunk], entry_counts[chunk])
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            yield pa.record_batch(
                list(spanning_stars(nodes[left[is_match]], nodes[right[is_match]])),
                ["node", "root"],
            )
