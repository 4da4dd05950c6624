"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length id encoding with random access.

Each id is split into chunks, least significant bits first. Level 0 stores the first chunk of every id, level 1 the
second chunk of those that have one, and so on. A continuation bitmap per level marks ids with more chunks, and the rank
of an id's bit is its position in the next level. A rank directory sampled every 512 bits makes this lookup O(1).

Layout, in little-endian 64-bit words: the number of levels; each level's width and count; then for each level its
packed chunks plus one padding word and, except for the last level, its bitmap and rank directory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from musterbook.llm.arrays import lengths_to_offsets, sliding_uint64_view

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_FLAG_BITS = 1 + 64 / _BLOCK_BITS


def chunk_widths(ids: np.ndarray) -> list[int]:
    """Find the per-level chunk widths that minimize the encoded size of ``ids``, using dynamic programming."""
    max_bits = max(1, int(ids.max(initial=0)).bit_length())
    counts_by_bit = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << low) for low in range(1, max_bits)),
    ]
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                counts_by_bit[low] * (high - low + _FLAG_BITS * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


def encode(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids using the layout described in the module docstring."""
    widths = chunk_widths(ids)
    header, body = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(ids)]
        body.append(_pack_chunks(ids & ((1 << width) - 1), width))
        if level < len(widths):
            ids = ids >> width
            bitmap = np.packbits(
                np.pad(ids > 0, (0, -len(ids) % _BLOCK_BITS)), bitorder="little"
            ).view("<u8")
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
            body += [bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u8")]
            ids = ids[np.flatnonzero(ids > 0)]
    return b"".join(part.tobytes() for part in (np.array(header, "<u8"), *body))


class DirectCodes:
    """Zero-copy reader for encoded ids. On a memory-mapped file, a lookup reads only a few words per level."""

    def __init__(self, buffer: bytes | memoryview):
        words = np.frombuffer(buffer, "<u8")
        level_headers = words[1 : 1 + 2 * int(words[0])].reshape(-1, 2).tolist()
        self._levels = []
        remaining = words[1 + 2 * len(level_headers) :]
        for level, (width, count) in enumerate(level_headers, 1):
            num_blocks = -(-count // _BLOCK_BITS) if level < len(level_headers) else 0
            *sections, remaining = np.split(
                remaining,
                np.cumsum(
                    [_chunk_words(count, width), num_blocks * _BLOCK_WORDS, num_blocks]
                ),
            )
            self._levels.append(_Level(width, count, *sections))

    def __len__(self) -> int:
        return self._levels[0].size

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the ids at the given positions."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError(f"There are {len(self)} ids.")
        ids = np.zeros(len(positions), "<u4")
        pending = np.arange(len(positions))
        shift = 0
        for level in self._levels:
            ids[pending] |= level.chunks_at(positions) << shift
            if level is not self._levels[-1]:
                has_next = level.goes_on(positions)
                pending = pending[has_next]
                positions = level.rank(positions[has_next])
                shift = shift + level.width
        return ids

    def all(self) -> np.ndarray:
        """Decode all ids in order."""
        ids = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            high_bits, ids = ids, level.all_chunks()
            has_next = np.unpackbits(
                level.bitmap.view(np.uint8), bitorder="little"
            ).view(bool)
            ids[np.flatnonzero(has_next)] |= high_bits << level.width
        return ids


class _Level(NamedTuple):
    width: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        words = sliding_uint64_view(self.chunks.view(np.uint8))[bit_offsets >> 3]
        return (
            words >> (bit_offsets & 7).astype(np.uint64) & ((1 << self.width) - 1)
        ).astype("<u4")

    def all_chunks(self) -> np.ndarray:
        words = sliding_uint64_view(self.chunks.view(np.uint8))
        groups = np.empty((-(-self.size // 8), 8), "<u4")
        for lane in range(8):
            byte_offset, bit_offset = divmod(lane * self.width, 8)
            groups[:, lane] = words[byte_offset :: self.width][
                : len(groups)
            ] >> bit_offset & ((1 << self.width) - 1)
        return groups.ravel()[: self.size]

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position: in earlier blocks, earlier words of its block, and its own word."""
        block_index = positions // _BLOCK_BITS
        word_index = positions % _BLOCK_BITS >> 6
        popcounts = np.bitwise_count(self.bitmap.reshape(-1, _BLOCK_WORDS)[block_index])
        prefix_counts = (
            popcounts * (np.arange(_BLOCK_WORDS) < word_index[:, None])
        ).sum(axis=1)
        low_bits = self.bitmap[positions >> 6] & (
            (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        )
        return (
            self.directory[block_index] + prefix_counts + np.bitwise_count(low_bits)
        ).astype(np.int64)


def _chunk_words(count: int, width: int) -> int:
    return -(-count // 64) * width + 1


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks in groups of eight. A group fills exactly ``width`` bytes, so each lane has a fixed offset."""
    groups = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 8)
    packed = np.zeros((width, len(groups)), np.uint8)
    for lane in range(8):
        byte_offset, bit_offset = divmod(lane * width, 8)
        shifted = groups[:, lane].astype(np.uint64) << bit_offset
        for byte_index in range(-(-(bit_offset + width) // 8)):
            packed[byte_offset + byte_index] |= (shifted >> 8 * byte_index).astype(
                np.uint8
            )
    return np.pad(packed.T.ravel(), (0, 8))
