"""Text suffixes, truncated to a fixed length and grouped into runs for bulk shuffling and sorting.

Shuffling every suffix with its bytes would multiply the corpus size by that length. Instead, each suffix has an
*anchor*, the offset of its eight-byte window with the lowest hash (its minimizer, Roberts et al., 2004). Its sort key
starts with the *lead*, the bytes beginning at the anchor, so equal suffixes have equal keys. Consecutive suffixes
usually share an anchor and form a *run*, stored as one row with a single copy of its bytes. The lead is followed by the
*core*: anchors are binned by offset into a few *bands*, and the core is the bytes common to all suffixes in a band.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from musterbook.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    change_mask,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sliding_uint64_view,
)
from musterbook.llm.multikey import multikey_quicksort

_NUM_BANDS = 4
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


def lead_size(length: int) -> int:
    """Return the lead size in bytes: about a third of the suffix length, aligned to 64-bit words.

    This is long enough to be selective and short enough to produce long runs.
    """
    return max(8, length // 24 * 8)


def band_width(length: int) -> int:
    """Return the number of anchor offsets per band."""
    return (length - lead_size(length)) // _NUM_BANDS + 1


@dataclass(frozen=True)
class Runs:
    """A columnar batch of runs, each holding ``count`` suffixes of ``length`` bytes.

    A run's first suffix starts at byte ``start`` of document ``doc_id`` and at index ``at`` of ``data``. ``anchor``
    is the byte offset of the anchor within that suffix.
    """

    data: np.ndarray
    length: int
    doc_id: np.ndarray
    start: np.ndarray
    at: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of_texts(
        cls, doc_ids: np.ndarray, texts: pa.Array, length: int
    ) -> tuple[Runs, np.ndarray]:
        """Split texts into runs. Return the runs in order and the offsets delimiting each text's runs."""
        data, offsets = flatten_bytes(texts)
        change_points, anchors = _find_anchor_changes(data, length)
        ends = np.maximum(offsets[:-1], offsets[1:] - length + 1)
        bounds = np.sort(np.concatenate([change_points, offsets, ends]))
        starts, counts = bounds[:-1], np.diff(bounds)
        row_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
        starts, counts, row_indices = (
            column[(counts > 0) & (starts < ends[row_indices])]
            for column in (starts, counts, row_indices)
        )
        anchor_offsets = (
            anchors[np.searchsorted(change_points, starts, "right") - 1] - starts
        )
        runs = cls(
            np.pad(data, (0, 2 * length + 8)),
            length,
            doc_ids[row_indices],
            starts - offsets[row_indices],
            starts,
            counts,
            anchor_offsets,
        )
        return runs, lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))

    @classmethod
    def of_rows(cls, batch: pa.RecordBatch, length: int) -> Runs:
        """Deserialize runs from a record batch produced by :meth:`rows`."""
        data, offsets = flatten_bytes(batch["bytes"])
        columns = {
            name: batch[name].to_numpy().astype(np.int64)
            for name in ("doc_id", "start", "count", "anchor")
        }
        return cls(
            np.pad(data, (0, 2 * length + 8)), length, at=offsets[:-1], **columns
        )

    def rows(self) -> pa.RecordBatch:
        sizes = self.count + self.length - 1
        window = self._window(self.at, 2 * self.length)
        content = binary_array(
            window[np.arange(2 * self.length) < sizes[:, None]],
            lengths_to_offsets(sizes),
        )
        position_columns = {
            name: getattr(self, name).astype(np.int32)
            for name in ("start", "count", "anchor")
        }
        return pa.record_batch(
            {"doc_id": self.doc_id, **position_columns, "bytes": content}
        )

    def __len__(self) -> int:
        return len(self.at)

    def __getitem__(self, index: np.ndarray | slice) -> Runs:
        columns = (self.doc_id, self.start, self.at, self.count, self.anchor)
        return Runs(self.data, self.length, *(column[index] for column in columns))

    def suffixes(self, anchor_range: range | None = None) -> tuple[Runs, np.ndarray]:
        """Explode into single-suffix runs and return them with their parent run indices.

        If ``anchor_range`` is given, include only suffixes whose anchor offset is in that range.
        """
        anchor_range = anchor_range or range(self.length)
        starts = np.maximum(0, self.anchor - anchor_range.stop + 1)
        counts = np.maximum(
            0, np.minimum(self.count, self.anchor - anchor_range.start + 1) - starts
        )
        run_indices = parent_indices(counts)
        offsets = concat_ranges(starts, counts)
        return self[run_indices]._part(offsets, np.ones_like(offsets)), run_indices

    def banded(self) -> Runs:
        """Split the runs wherever the anchor offset crosses a band boundary."""
        width = band_width(self.length)
        min_bands = (self.anchor - self.count + 1) // width
        band_counts = self.anchor // width - min_bands + 1
        runs = self[parent_indices(band_counts)]
        ends = runs.anchor - concat_ranges(min_bands, band_counts) * width + 1
        starts = np.maximum(ends - width, 0)
        return runs._part(starts, np.minimum(ends, runs.count) - starts)

    def leads(self) -> np.ndarray:
        return _to_byte_strings(
            self._window(self.at + self.anchor, lead_size(self.length))
        )

    def lead_hashes(self) -> np.ndarray:
        return self._hashes(self.at + self.anchor, lead_size(self.length))

    def cores(self) -> np.ndarray:
        """Return the key prefix (lead, band, core) shared by each run's suffixes. Requires single-band runs."""
        return _to_byte_strings(self._cores())

    def core_hashes(self) -> np.ndarray:
        return self._hashes(*self._core_bounds())

    def first_suffix_hashes(self) -> np.ndarray:
        return self._hashes(self.at, self.length)

    def placed_keys(self) -> np.ndarray:
        """Return byte-string sort keys for single-suffix runs, with corpus position as the tiebreaker."""
        positions = (
            np.stack([self.doc_id ^ np.iinfo(np.int64).min, self.start], axis=1)
            .astype(">i8")
            .view(np.uint8)
        )
        return _to_byte_strings(
            np.hstack([self._cores(), self._window(self.at, self.length), positions])
        )

    def sorted(self) -> tuple[Runs, np.ndarray]:
        """Return the runs sorted by key and then position, and a mask of those equal to their predecessor."""
        runs = self[np.lexsort((self.start, self.doc_id))]
        keys = runs._keys().view(">u8").astype(np.uint64)
        order, equals_previous = multikey_quicksort(
            lambda indices, depths: keys[indices, depths],
            keys.shape[1],
            np.array([len(keys)]),
        )
        return runs[order], equals_previous

    def sorted_within(self, group_sizes: np.ndarray) -> tuple[Runs, np.ndarray]:
        """Like :meth:`sorted`, but sort single-suffix runs within contiguous groups.

        Each group must share a lead and anchor and already be ordered by position.
        """
        words = sliding_uint64_view(self.data, ">")
        last_word_offset = self.length - 8

        def get_symbols(indices: np.ndarray, depths: np.ndarray) -> np.ndarray:
            return words[
                self.at[indices] + np.minimum(8 * depths, last_word_offset)
            ].astype(np.uint64)

        order, equals_previous = multikey_quicksort(
            get_symbols, -(-self.length // 8), group_sizes
        )
        return self[order], equals_previous

    def repeats(self, equals_previous: np.ndarray) -> Runs:
        """Return the runs that duplicate a run at an earlier position. The runs must already be sorted.

        Duplicate input rows share a position, so they don't count as repeats of each other.
        """
        first_indices = np.maximum.accumulate(
            np.where(equals_previous, 0, np.arange(len(equals_previous)))
        )
        return self[
            (self.doc_id != self.doc_id[first_indices])
            | (self.start != self.start[first_indices])
        ]

    def _part(self, offset: np.ndarray, count: np.ndarray) -> Runs:
        return replace(
            self,
            start=self.start + offset,
            at=self.at + offset,
            count=count,
            anchor=self.anchor - offset,
        )

    def _core_bounds(self) -> tuple[np.ndarray, int]:
        width = band_width(self.length)
        return self.at + self.anchor % width, self.length - width + 1

    def _cores(self) -> np.ndarray:
        lead = self._window(self.at + self.anchor, lead_size(self.length))
        band = (self.anchor // band_width(self.length)).astype(np.uint8)
        return np.hstack([lead, band[:, None], self._window(*self._core_bounds())])

    def _keys(self) -> np.ndarray:
        """Build one row of key bytes per run (lead, anchor, count, content), padded to whole 64-bit words."""
        lead_length = lead_size(self.length)
        width = -(-(2 * self.length - lead_length) // 8) * 8
        content = self._window(self.at, width) * (
            np.arange(width) < (self.count + self.length - 1)[:, None]
        )
        anchor_and_count = (
            np.stack([self.anchor, self.count], axis=1).astype(">u4").view(np.uint8)
        )
        return np.hstack(
            [
                self._window(self.at + self.anchor, lead_length),
                anchor_and_count,
                content,
            ]
        )

    def _window(self, starts: np.ndarray, size: int) -> np.ndarray:
        return sliding_window_view(self.data, size)[starts]

    def _hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        words = sliding_uint64_view(self.data)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, size, 8):
            hashes = (hashes ^ words[starts + min(offset, size - 8)]) * GOLDEN_RATIO_64
            hashes ^= hashes >> np.uint64(29)
        return hashes.view(np.int64)


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix positions where the anchor changes, and the new anchors. Ties go to the leftmost position."""
    window_size = length - lead_size(length) + 1
    num_suffixes = len(data) - length + 1
    words = sliding_uint64_view(data)
    positions = np.arange(_BLOCK_SIZE + window_size, dtype=np.uint64)
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for block_start in range(0, num_suffixes, _BLOCK_SIZE):
        minimizers = (
            words[
                block_start : min(block_start + _BLOCK_SIZE, num_suffixes)
                + window_size
                - 1
            ]
            * GOLDEN_RATIO_64
        )
        minimizers = minimizers & ~_POSITION_MASK | positions[: len(minimizers)]
        current_width = 1
        while current_width < window_size:
            step = min(current_width, window_size - current_width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            current_width = current_width + step
        block_changes = np.flatnonzero(change_mask(minimizers))
        change_points.append(block_start + block_changes)
        anchors.append(
            block_start + (minimizers[block_changes] & _POSITION_MASK).astype(np.int64)
        )
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    return change_points[change_mask(anchors)], anchors[change_mask(anchors)]
