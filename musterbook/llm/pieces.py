"""SentencePiece encoding and decoding for DataFrames, using a transducer compiled from the model file."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.arrays import (
    Batches,
    flatten_lists,
    list_array,
    slice_by_weight,
    split_batches,
)
from musterbook.llm.corpus import select_texts
from musterbook.llm.piece_model import PieceModel
from musterbook.llm.piece_transducer import SPACE, PieceTransducer
from musterbook.llm.tokenizing import TEXT_BATCH_BYTES, WordCache


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each document's full text with SentencePiece, returning ``doc_id``, ``ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. It is false if the model trims spaces from the text,
    or if the text contains U+2581, the model's whitespace marker.

    Null or empty text yields no tokens. Ties between equal-cost paths go to the one with the longest trailing pieces.
    Duplicate rows each produce a result, rows with a null id are dropped, and other columns are ignored. No shuffle
    is required.
    """
    transducer = PieceTransducer(PieceModel.read(model_path))
    return select_texts(docs).mapInArrow(
        partial(_encode, transducer), "doc_id long, ids array<int>, round_trip boolean"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null lists and control ids decode to an empty string. Null or out-of-vocabulary ids decode as the unknown piece,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    transducer = PieceTransducer(PieceModel.read(model_path))
    ids = F.transform(
        "ids",
        lambda piece_id: F.coalesce(
            piece_id.try_cast("int"), F.lit(transducer.unknown)
        ),
    )
    ids_df = encoded_df.select(F.col("doc_id").cast("long"), ids.alias("ids"))
    decoded_df = ids_df.mapInArrow(
        partial(_decode, transducer), "doc_id long, text binary"
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )


def _encode(transducer: PieceTransducer, batches: Batches) -> Batches:
    cache = WordCache(transducer.encode_words)
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        data, offsets = transducer.normaliser.compose(batch["text"])
        word_starts = 1 + np.flatnonzero(
            (data[1:] == SPACE) & (data[:-1] != SPACE) & transducer.splits_words
        )
        ids, offsets = cache.encode(data, offsets, word_starts)
        round_trip = pc.equal(
            transducer.decode(ids, offsets), batch["text"].cast(pa.binary())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": list_array(ids, offsets),
                "round_trip": round_trip,
            }
        )


def _decode(transducer: PieceTransducer, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_weight(
            batch["ids"].value_lengths().fill_null(0).to_numpy(), 1 << 20
        ):
            text = transducer.decode(*flatten_lists(batch["ids"][row_slice]))
            yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], "text": text})
