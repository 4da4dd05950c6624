"""NumPy and Arrow helpers for the work inside a task. Lists of uneven length are one flat array and its offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# 2^64 divided by the golden ratio: multiplying by it spreads a word's bits into the high ones.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each list begins in the flat array, and last where it ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each place of the flat array, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them. The first does."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def group_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the stretches of equal rows."""
    return np.append(np.flatnonzero(change_mask(*columns)), len(columns[0]))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``. An item that is heavier by itself is a slice of its own."""
    totals, begin = lengths_to_offsets(weights), 0
    while begin < len(weights):
        end = max(
            begin + 1, int(np.searchsorted(totals, totals[begin] + limit, "right")) - 1
        )
        yield slice(begin, end)
        begin = end


def slice_by_text_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Slices with at most ``limit`` bytes of text. A row counts 64 bytes more, which bounds their number too."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 64, limit)


def split_batches(batches: Iterable[pa.RecordBatch], limit: int) -> Batches:
    """Batches cut down by the bytes of their ``text``, so that memory doesn't depend on the length of documents."""
    for batch in batches:
        for rows in slice_by_text_bytes(batch["text"], limit):
            yield batch[rows]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int, keys: Sequence[str] = ()
) -> Batches:
    """Batches gathered until they have ``rows`` rows, never parting neighbours that are equal in ``keys``."""
    held, count = [], 0
    for batch in batches:
        if count + len(batch) >= rows and len(batch):
            cut = (
                int(group_offsets(*columns_to_numpy(batch, *keys))[-2])
                if keys
                else len(batch)
            )
            if cut:
                yield pa.concat_batches([*held, batch[:cut]])
                held, count, batch = [], 0, batch[cut:]
        held.append(batch)
        count += len(batch)
    if count:
        yield pa.concat_batches(held)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The items of lists of numbers, and their offsets. Null is empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """A view whose item i is the 64-bit word that begins at byte i."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))
