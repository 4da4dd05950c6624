"""Online, bounded-space bin packing of tokenized documents into training sequences."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from musterbook.llm.arrays import Batches
from musterbook.llm.corpus import select_texts
from musterbook.llm.tokenizing import DocumentEncoder
from musterbook.session import materialize

ID_BYTES = 4
# Number of partitions whose leftover sequences are merged by one task.
MERGE_FAN_IN = 16

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "leftover": pa.bool_(),
    }
)
# Sequence ids hold the packer id (high bits) and a serial number (low bits). Merge packer ids start at _MERGER_ID_OFFSET.
_SERIAL_BITS = 32
_MERGER_ID_OFFSET = 1 << 30


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 256,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Each document's token ids, followed by ``end_id``, appear exactly once. Only documents longer than a sequence are
    split, into full sequences and a remainder. Each partition runs best-fit packing with up to ``open_windows`` open
    sequences, closing the fullest when that limit is reached and a piece fits in none. Sequences still open at the end
    are repacked, longest piece first, with the leftovers of other partitions. Only those leftovers are shuffled, and
    the sequences are materialized first so that ids stay stable if an executor is lost.

    Returns ``sequence_id`` (unique, not consecutive), ``ids`` (little-endian uint32, unpadded), ``n_tokens`` and
    ``pieces``. A null or empty text produces only ``end_id``. Duplicate rows are packed separately, rows with a null
    id are dropped, and other columns are ignored. Ties between equally full windows go to the one that reached that
    size first.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError(
            "A sequence holds at least one token, and at least one is open."
        )
    encoder = DocumentEncoder(tokenizer_path, end_id)
    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    packed = materialize(
        select_texts(docs).mapInArrow(
            partial(_pack_partition, encoder, capacity, open_windows), schema
        )
    )
    merge_group = F.floor(F.shiftright("sequence_id", _SERIAL_BITS) / MERGE_FAN_IN)
    leftovers = sequence_pieces(packed.where("leftover")).withColumn(
        "merger", merge_group
    )
    merged = leftovers.groupBy("merger").applyInArrow(
        lambda pieces: _merge_leftovers(capacity, pieces), schema
    )
    sequences = packed.where("NOT leftover").unionByName(merged)
    return sequences.select(
        "sequence_id",
        "ids",
        (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        "pieces",
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece.

    Each row has the piece's token ``ids``, its ``start`` in the document, the document's token count ``doc_tokens``,
    and the piece's ``offset`` in the sequence.
    """
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    byte_offset, byte_length = (
        (F.col(name) * ID_BYTES).cast("int") for name in ("offset", "length")
    )
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, byte_length))


class Piece(NamedTuple):
    doc_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[tuple[Window, bool]]:
    """Pack pieces by best fit, yielding each window as it closes and whether it was flushed at the end of the input."""
    sorted_windows = []
    free_space_key = attrgetter("room")
    for piece in pieces:
        index = bisect_left(sorted_windows, piece.length, key=free_space_key)
        if index == open_windows and piece.length < capacity:
            yield sorted_windows.pop(0), False
        window = (
            sorted_windows.pop(index)
            if index < len(sorted_windows)
            else Window(capacity)
        )
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(sorted_windows, window, key=free_space_key)
        else:
            yield window, False
    for window in sorted_windows:
        yield window, True


def _pack_partition(
    encoder: DocumentEncoder, capacity: int, open_windows: int, batches: Batches
) -> Batches:
    def iter_pieces() -> Iterator[Piece]:
        for doc_ids, token_ids, offsets in encoder.encode(batches):
            for doc_id, doc_start, doc_end in zip(
                doc_ids.tolist(), offsets.tolist(), offsets[1:].tolist()
            ):
                for start in range(doc_start, doc_end, capacity):
                    chunk = token_ids[start : min(start + capacity, doc_end)]
                    yield Piece(
                        doc_id,
                        start - doc_start,
                        len(chunk),
                        doc_end - doc_start,
                        chunk.tobytes(),
                    )

    return _build_sequence_batches(
        TaskContext.get().partitionId(),
        pack_best_fit(iter_pieces(), capacity, open_windows),
    )


def _merge_leftovers(capacity: int, leftovers: pa.Table) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        ("sequence_id", "ascending"),
        ("offset", "ascending"),
    ]
    pieces = [
        Piece(**row)
        for row in leftovers.sort_by(sort_keys).select(Piece._fields).to_pylist()
    ]
    windows = pack_best_fit(pieces, capacity, len(pieces))
    return pa.Table.from_batches(
        _build_sequence_batches(
            _MERGER_ID_OFFSET + leftovers["merger"][0].as_py(), windows
        ),
        _SEQUENCE_SCHEMA,
    )


def _build_sequence_batches(
    packer_id: int, windows: Iterable[tuple[Window, bool]]
) -> Batches:
    def iter_rows() -> Iterator[dict]:
        for sequence_id, (window, is_leftover) in enumerate(
            windows, packer_id << _SERIAL_BITS
        ):
            offsets = accumulate((piece.length for piece in window.pieces), initial=0)
            pieces = [
                (*piece[:-1], offset) for piece, offset in zip(window.pieces, offsets)
            ]
            ids = b"".join(piece.ids for piece in window.pieces)
            yield {
                "sequence_id": sequence_id,
                "ids": ids,
                "pieces": pieces,
                "leftover": is_leftover,
            }

    rows = iter_rows()
    while batch_rows := list(islice(rows, 500)):
        yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)
