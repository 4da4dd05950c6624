"""Tests for SentencePiece encoding and decoding, using the sentencepiece library as the reference."""

from __future__ import annotations

import struct
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from musterbook.llm.piece_model import BPE, BYTE, NORMAL, UNIGRAM, UNKNOWN, PieceModel
from musterbook.llm.pieces import decode_pieces, encode_pieces
from musterbook.llm.queries import PIECE_VOCABULARY, document_pieces
from musterbook.llm.tokenizing import vocabulary_path
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.llm.samples import (
    make_documents_df,
    make_documents_table,
    write_tables,
    generate_text,
    load_texts_with_edge_cases,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))


def write_model_file(path, scores, model_type, trims, fallback=True):
    """Write a synthetic SentencePiece model with the given piece scores and return its path."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 0x80
            else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
        )

    def encode_field(number, value):
        if isinstance(value, float):
            return encode_varint(number << 3 | 5) + struct.pack("<f", value)
        if isinstance(value, bytes):
            return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
        return encode_varint(number << 3) + encode_varint(value)

    entries = [
        ("<unk>", 0.0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256)),
    ]
    entries += [(piece, score, NORMAL) for piece, score in scores.items()]
    pieces = b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + encode_field(2, score)
            + encode_field(3, piece_type),
        )
        for text, score, piece_type in entries
    )
    path.write_bytes(
        pieces
        + encode_field(2, encode_field(3, model_type) + encode_field(35, fallback))
        + encode_field(3, encode_field(4, trims))
    )
    return str(path)


def test_token_ids_match_sentencepiece_and_round_trip(spark, tmp_path, library):
    rng = Random(0)
    vocabulary = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.get_piece_size())
    ]
    texts = load_texts_with_edge_cases() | {
        1000 + i: "".join(rng.choices(vocabulary, k=60)) for i in range(1500)
    }
    texts |= {
        3000 + size: f"a{' ' * size}b{'-' * size}{'a' * size}{' ' * size}"
        for size in range(70)
    }
    texts |= {
        4000: generate_text(1, 50_000, "de"),
        4001: generate_text(2, 5000).replace(" ", ""),
        4002: "the ▁ sign▁itself",
    }

    result = document_pieces(
        spark, write_tables(tmp_path, documents=make_documents_table(texts))
    )

    assert collect_by_key(result, "doc_id", "ids", "round_trip") == {
        doc_id: (library.encode(text or ""), doc_id != 4002)
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("kind", "trims"), [(UNIGRAM, True), (UNIGRAM, False), (BPE, True), (BPE, False)]
)
def test_custom_unigram_and_bpe_models_match_sentencepiece(
    spark, tmp_path, kind, trims
):
    rng = Random(kind)
    pieces = [
        "a",
        "b",
        "c",
        "▁",
        *("".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(120)),
    ]
    # Use few distinct BPE scores to force ties between merges. The unigram scores sum exactly in single precision.
    scores = {
        piece: -rng.randint(1, 6 if kind == BPE else 60_000) / 4096 for piece in pieces
    }
    path = write_model_file(tmp_path / "small.model", scores, kind, trims)
    texts = {
        doc_id: "".join(rng.choices("aaabbbcc  é", k=doc_id % 40))
        for doc_id in range(500)
    }

    actual = collect_by_key(
        encode_pieces(make_documents_df(spark, texts), path), "doc_id", "ids"
    )

    processor = SentencePieceProcessor(model_file=path)
    assert actual == {doc_id: processor.encode(text) for doc_id, text in texts.items()}


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel.read(
            write_model_file(
                tmp_path / "small.model",
                {"a": -1.0},
                UNIGRAM,
                trims=True,
                fallback=False,
            )
        )


def test_decoding_matches_sentencepiece(spark, library):
    rng = Random(1)
    id_lists = [
        [1, *library.encode(text or ""), 2]
        for text in load_texts_with_edge_cases().values()
    ]
    id_lists += [
        [rng.choice([0, 2, 35, 259, 28705]), *rng.choices(range(259, 32_000), k=9)]
        for _ in range(200)
    ]
    edge_cases = {-1: None, -2: [], -3: [None, 32_000, -5], -4: [3 + 0xFF]}
    encoded_df = spark.createDataFrame(
        [*enumerate(id_lists), *edge_cases.items()], "doc_id long, ids array<int>"
    )

    actual = collect_by_key(
        decode_pieces(encoded_df, vocabulary_path(PIECE_VOCABULARY)), "doc_id", "text"
    )

    assert actual == {
        **dict(enumerate(library.decode(id_lists))),
        -1: "",
        -2: "",
        -3: " ⁇ " * 3,
        -4: "�",
    }


def test_encodes_each_duplicate_row(spark, library):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, "same"), (1, "same"), (None, "left out")])
    )

    assert (
        collect_sorted_rows(encode_pieces(docs, vocabulary_path(PIECE_VOCABULARY)))
        == [(1, library.encode("same"), True)] * 2
    )
