"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized to partition all pending ranges at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from musterbook.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

SymbolReader = Callable[[np.ndarray, np.ndarray], np.ndarray]


def multikey_quicksort(
    read_symbols: SymbolReader, key_length: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the items, and a mask of sorted positions whose key equals the previous key.

    ``read_symbols(items, depths)`` returns the symbol at the given depth of each item's key. Items are grouped into
    consecutive ranges with lengths ``sizes``, and each range is sorted independently. A range is three-way partitioned
    around a pivot symbol, and only the partition equal to the pivot advances to the next symbol. The sort is stable.
    """
    order = np.arange(sizes.sum())
    equals_previous = np.zeros(sizes.sum(), bool)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 1]
    depths = np.zeros(np.count_nonzero(sizes > 1), np.int64)
    sizes = sizes[sizes > 1]
    rng = np.random.default_rng(0)
    while len(sizes):
        positions = concat_ranges(starts, sizes)
        range_ids = parent_indices(sizes)
        items = order[positions]
        symbols = read_symbols(items, depths[range_ids])
        pivots = symbols[
            lengths_to_offsets(sizes)[:-1] + (rng.random() * sizes).astype(np.int64)
        ][range_ids]
        partition_ids = 3 * range_ids + (symbols >= pivots) + (symbols > pivots)
        order[positions] = items[np.argsort(partition_ids, kind="stable")]

        counts = np.bincount(partition_ids)
        pending = np.flatnonzero(counts > 1)
        starts = positions[lengths_to_offsets(counts)[pending]]
        sizes = counts[pending]
        depths = depths[pending // 3] + (pending % 3 == 1)
        if (at_key_end := depths == key_length).any():
            equals_previous[
                concat_ranges(starts[at_key_end] + 1, sizes[at_key_end] - 1)
            ] = True
            starts = starts[~at_key_end]
            sizes = sizes[~at_key_end]
            depths = depths[~at_key_end]
    return order, equals_previous
