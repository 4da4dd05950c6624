"""Tests for sequence packing and token files, using full-text tokenizer output as the reference."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from musterbook.llm import direct_codes
from musterbook.llm.packing import Piece, pack_best_fit, pack_documents, sequence_pieces
from musterbook.llm.queries import BYTE_VOCABULARY, packed_documents, stored_tokens
from musterbook.llm.token_files import read_tokens, lookup_tokens, write_tokens
from musterbook.llm.tokenizing import DocumentEncoder, vocabulary_path
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_table,
    write_tables,
    generate_text,
    load_texts_with_edge_cases,
    with_conflicting_columns,
)
from tests.plans import LARGE_DATA_CONF, session_settings


def reference_token_ids(texts, eos_id, vocabulary=BYTE_VOCABULARY):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for doc_id, text in texts.items()
    }


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    rng = np.random.default_rng(0)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "a",
        "the",
        "'s",
        "'",
        "1",
        "é",
        "日",
        ".",
        "<|endoftext|>",
    ]
    texts = dict(
        enumerate(
            [
                *filter(None, EDGE_CASE_TEXTS),
                *("".join(rng.choice(fragments, 25)) for _ in range(2000)),
            ]
        )
    )
    batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})

    encoded = DocumentEncoder(vocabulary_path(vocabulary), 7).encode(
        iter([batch[:900], batch[900:]])
    )

    actual = [
        ids.tolist()
        for _, flat_ids, offsets in encoded
        for ids in np.split(flat_ids, offsets[1:-1])
    ]
    assert actual == list(reference_token_ids(texts, 7, vocabulary).values())


@pytest.mark.parametrize(
    "prefix_space, strips", [(False, False), (True, False), (False, True)]
)
def test_encoding_matches_tokenizer_with_added_tokens_and_whitespace_options(
    tmp_path, prefix_space, strips
):
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    path = str(tmp_path / "changed.json")
    tokenizer.pre_tokenizer.add_prefix_space = prefix_space
    tokenizer.add_tokens([AddedToken("«é»", lstrip=strips)])
    tokenizer.save(path)
    texts = ["one «é» two«é» three", "four five  «é» six", "one two"]

    [(_, flat_ids, offsets)] = DocumentEncoder(path, 7).encode(
        [pa.record_batch({"doc_id": [1, 2, 3], "text": texts})]
    )

    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [ids.tolist() for ids in np.split(flat_ids, offsets[1:-1])] == expected


def test_pieces_cover_documents_and_fill_sequences(spark, tmp_path):
    texts = load_texts_with_edge_cases("sf0.01") | {
        5000: generate_text(1, 50_000),
        5001: " a" * 2047,
        5002: " a" * 2048,
    }
    ids_by_doc = reference_token_ids(texts, 1)

    pieces = packed_documents(
        spark, write_tables(tmp_path, documents=make_documents_table(texts))
    ).collect()

    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            as_bytes(ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length])
        )
        assert piece.length == min(2048, piece.doc_tokens - piece.start)
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)


def test_best_fit_closes_fullest_window_when_piece_does_not_fit():
    pieces = [Piece(0, 0, length, length, b"") for length in (5, 7, 10, 2, 6, 4, 3)]

    windows = [
        ([piece.length for piece in window.pieces], is_open)
        for window, is_open in pack_best_fit(pieces, 10, 2)
    ]

    assert windows == [([10], False), ([7, 2], False), ([6, 4], False), ([5, 3], True)]


def test_merges_partial_sequences_across_partitions(spark):
    rows = [
        *((doc_id, " a" * 7) for doc_id in range(38)),
        (0, " a" * 7),
        (38, " a" * 7),
        (None, "left out"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows, partitions=20))

    sequences = pack_documents(
        docs, vocabulary_path(BYTE_VOCABULARY), 1, capacity=64, open_windows=2
    )

    assert sequences.count() == sequences.select("sequence_id").distinct().count() <= 6
    expected_ids = as_bytes(reference_token_ids({0: " a" * 7}, 1)[0])
    assert collect_sorted_rows(sequence_pieces(sequences), "doc_id", "ids") == [
        (doc_id, expected_ids) for doc_id in (0, *range(39))
    ]


def test_token_files_round_trip_documents_with_correct_offsets(spark, tmp_path):
    texts = dict(
        sorted(
            (
                load_texts_with_edge_cases() | {5000: generate_text(1, 50_000, "ru")}
            ).items()
        )
    )
    ids_by_doc = reference_token_ids(texts, 2)

    with session_settings(spark, LARGE_DATA_CONF):
        actual = collect_sorted_rows(
            stored_tokens(
                spark, write_tables(tmp_path, documents=make_documents_table(texts))
            )
        )

    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert actual == [
        (doc_id, offset, len(ids_by_doc[doc_id]), crc32(as_bytes(ids_by_doc[doc_id])))
        for doc_id, offset in zip(ids_by_doc, offsets)
    ]


def test_looks_up_tokens_by_position(spark, tmp_path):
    rows = [
        (0, None),
        (1, "same"),
        (1, "same"),
        *((doc_id, generate_text(doc_id, 150, "fr")) for doc_id in range(2, 30)),
    ]
    ids_by_doc = reference_token_ids(dict(rows), 2)
    output_dir = str(tmp_path / "with space")
    token_stream = [
        (doc_id, token) for doc_id, _ in rows for token in ids_by_doc[doc_id]
    ]

    with session_settings(spark, LARGE_DATA_CONF):
        docs = with_conflicting_columns(
            make_documents_df(spark, [*rows, (None, "left out")])
        )
        write_tokens(
            docs, output_dir, vocabulary_path(BYTE_VOCABULARY), 2, segment_tokens=700
        )
    # Simulate a partial file left by a failed write attempt; the contents are synthetic.
    (tmp_path / "with space" / "tokens" / "0000000000-unfinished.dac").write_bytes(
        b"TOKD"
    )

    positions_df = spark.range(-2, len(token_stream) + 2).toDF("position")
    assert collect_sorted_rows(lookup_tokens(positions_df, output_dir)) == [
        (position, *entry) for position, entry in enumerate(token_stream)
    ]
    assert read_tokens(spark, output_dir).count() == len(rows)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32), min_size=1, max_size=4), st.integers(0, 3000))
def test_direct_codes_round_trip_and_support_random_access(bit_lengths, count):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, 1 << rng.choice(bit_lengths, count)).astype("<u4")
    positions = rng.permutation(count)

    codes = direct_codes.DirectCodes(direct_codes.encode(ids))

    assert np.array_equal(codes.all(), ids) and np.array_equal(
        codes.at(positions), ids[positions]
    )


def test_small_ids_are_encoded_compactly():
    ids = np.where(np.arange(100_000) % 50, 13, 50_000).astype("<u4")

    assert direct_codes.chunk_widths(ids) == [4, 12]
    assert 8 * len(direct_codes.encode(ids)) < 5.5 * len(ids)
