"""Batch tokenization. Most words in a corpus repeat, so each task caches the token ids of distinct words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from musterbook.llm.arrays import (
    Batches,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    split_batches,
    slice_by_text_bytes,
)

TEXT_BATCH_BYTES = 4 << 20

_WORDS_PER_CHUNK = 64


def vocabulary_path(file_name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


class WordCache:
    """Encodes texts word by word, using a cache that is cleared when its words and token ids exceed ``max_bytes``."""

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], max_bytes: int = 24 << 20
    ):
        self._encode_words = encode_words
        self._limit = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. ``split_points`` are positions in ``data`` that no token crosses."""
        if self._words.nbytes + self._ids.nbytes > self._limit:
            self._words, self._ids = self._words[:0], self._ids[:0]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = binary_array(data, bounds).dictionary_encode()
        cache_indices = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        encoded = (
            self._encode_words(uncached_words[chunk])
            for chunk in slice_by_text_bytes(uncached_words, 1 << 20)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, uncached_words]
        ), pa.concat_arrays([self._ids, *encoded])
        token_ids, word_offsets = flatten_lists(
            self._ids.take(cache_indices[words.indices.to_numpy()])
        )
        return token_ids, word_offsets[np.searchsorted(bounds, offsets)]


class DocumentEncoder:
    """Encodes documents using a ``tokenizers`` definition, serialized with each task, and an end-of-document id."""

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield document ids, token ids and token offsets. The ids match those from encoding each full text alone."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if can_split_words := _splits_at_spaces(tokenizer) and _spells_every_byte(
            tokenizer
        ):
            cache = WordCache(
                partial(_encode_joined, tokenizer, _token_sizes(tokenizer))
            )
        else:
            cache = WordCache(partial(_encode_each, tokenizer))
        for batch in split_batches(batches, TEXT_BATCH_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            split_points = 1 + np.flatnonzero(
                _is_word_break(data[:-1], data[1:]) & can_split_words
            )
            token_ids, offsets = cache.encode(data, offsets, split_points)
            terminated_ids = np.insert(token_ids, offsets[1:], self._end_id).astype(
                "<u4"
            )
            yield batch["doc_id"].to_numpy(), terminated_ids, offsets + np.arange(
                len(offsets)
            )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(
        texts.cast(pa.string()).to_pylist(), add_special_tokens=False
    )
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _encode_joined(
    tokenizer: Tokenizer, token_sizes: np.ndarray, words: pa.Array
) -> pa.Array:
    """Like :func:`_encode_each`, but concatenate words, since per-text overhead exceeds the cost of encoding a word."""
    data, offsets = flatten_bytes(words)
    inner_offsets = offsets[1:-1]
    is_chunk_boundary = ~_is_word_break(data[inner_offsets - 1], data[inner_offsets])
    is_chunk_boundary[::_WORDS_PER_CHUNK] = True
    chunks = binary_array(
        data, np.concatenate([[0], inner_offsets[is_chunk_boundary], [len(data)]])
    )
    token_ids, _ = flatten_lists(_encode_each(tokenizer, chunks))
    return list_array(
        token_ids, np.searchsorted(lengths_to_offsets(token_sizes[token_ids]), offsets)
    )


def _is_word_break(previous_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of positions where a space follows a visible ASCII character."""
    return (next_bytes == 0x20) & (previous_bytes > 0x20) & (previous_bytes < 0x7F)


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer always splits at a space that follows a visible character."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not any(" " in token.content or token.rstrip for token in added_tokens)
    )


def _spells_every_byte(tokenizer: Tokenizer) -> bool:
    """Check whether a byte-level tokenizer is lossless: its tokens cover the input with no bytes added or dropped."""
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and not tokenizer.pre_tokenizer.add_prefix_space
        and not any(token.lstrip for token in added_tokens)
        and all(model.token_to_id(byte) is not None for byte in ByteLevel.alphabet())
    )
