"""Quality filters: remove boilerplate lines shared across a host's documents, and drop documents with little else."""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from musterbook.llm.arrays import GOLDEN_RATIO_64, Batches, flatten_bytes, split_batches
from musterbook.llm.corpus import (
    restore_columns,
    text_or_empty,
    select_texts,
    unique_column_name,
    with_text,
)
from musterbook.operators.joins import NUM_SALT_BUCKETS, skew_join
from musterbook.session import materialize

SYMBOLS = b"#*$%&|<>"

_SPACES = string.whitespace.encode()
_IGNORED_BYTES = _SPACES + string.punctuation.encode()
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE_TYPE = pa.struct(
    [("number", pa.int32()), ("line", pa.int64()), ("words", pa.int32())]
)
_KEY_SCHEMA = pa.schema([(name, pa.int64()) for name in ("doc_id", "content", "host")])
_PROFILE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
        ("lines", pa.list_(_LINE_TYPE)),
        ("sketch", pa.binary()),
    ]
)
# One odd multiplier per sketch byte. Each defines a different permutation of the 32-bit hashes.
_MINHASH_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(bytes([seed])) >> 32 | 1 for seed in range(128)], np.uint32
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it appears in more than ``line_documents`` documents of its host, regardless of host size.
    Near-duplicates (word bigram Jaccard similarity of at least ``copy_similarity``) count as one document. If
    ``line_share`` is set, the line must also appear in more than that fraction of the host's distinct texts.

    A document is ``depleted`` if boilerplate removal leaves fewer than ``kept_words`` words, or less than
    ``kept_share`` of its words. It fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``repeat_percent`` percent of them are in repeated n-grams.
    """

    line_documents: int = 5
    line_share: float | None = None
    kept_words: int = 10
    kept_share: float = 0.3
    min_words: int = 20
    repeat_window: int = 8
    repeat_percent: int = 30
    copy_similarity: float = 0.6


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return per-document metrics, ``removed_lines`` (0-based), and ``base_failed``, ``depleted`` and ``kept`` flags.

    Words are split on ASCII whitespace. Lines are compared after lowercasing, removing whitespace and ASCII
    punctuation, and mapping all digits to zero. Exact and near-duplicates count once towards a line's frequency, so
    duplicated content is not mistaken for boilerplate; similarity is estimated with MinHash. Null hosts are treated
    as a single host.

    Null or empty text has no words and fails. A count equal to a threshold passes. Duplicate rows each produce a
    result, rows with a null id are dropped, and other columns are ignored. The text is read once and never shuffled.
    """
    keys = F.xxhash64(text_or_empty()).alias("content"), F.xxhash64(
        F.col(host).cast("string")
    ).alias("host")
    schema = from_arrow_schema(pa.unify_schemas([_KEY_SCHEMA, _PROFILE_SCHEMA]))
    profiles_df = materialize(
        select_texts(docs, *keys).mapInArrow(
            partial(_profile_batches, limits.repeat_window), schema
        )
    )
    lines_df = profiles_df.select(*_KEY_SCHEMA.names, F.inline("lines"))
    candidates_df = materialize(
        skew_join(
            lines_df,
            _find_frequent_lines(profiles_df, lines_df, limits),
            ["host", "line"],
            "left_semi",
        )
    )
    boilerplate_df = skew_join(
        candidates_df,
        _find_boilerplate_lines(profiles_df, candidates_df, limits),
        ["host", "line"],
        "left_semi",
    )
    removed_df = boilerplate_df.groupBy(*_KEY_SCHEMA.names).agg(
        F.collect_set(F.struct("number", "words")).alias("removed")
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce(
        F.aggregate("removed.words", F.lit(0).cast("long"), lambda acc, x: acc + x),
        F.lit(0),
    )
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        n_words - n_removed
        < F.greatest(F.lit(limits.kept_words), limits.kept_share * n_words)
    )
    return profiles_df.join(removed_df, _KEY_SCHEMA.names, "left").select(
        "doc_id",
        F.col("content").alias("text_hash"),
        *_COUNT_COLUMNS,
        F.coalesce(F.sort_array("removed.number"), F.array()).alias("removed_lines"),
        n_removed.alias("removed_words"),
        base_failed.alias("base_failed"),
        depleted.alias("depleted"),
        (~base_failed & ~depleted).alias("kept"),
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with boilerplate removed and all columns preserved."""
    hash_col, removed_col, lines_col = (
        unique_column_name(docs, name) for name in ("content", "removed", "lines")
    )
    passed_df = evaluate_quality(docs, host, limits).where("kept")
    passed_df = passed_df.groupBy("doc_id", F.col("text_hash").alias(hash_col)).agg(
        F.min("removed_lines").alias(removed_col)
    )
    joined_df = docs.withColumn(hash_col, F.xxhash64(text_or_empty())).join(
        passed_df, ["doc_id", hash_col]
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_col
    )
    text = F.array_join(
        F.transform(retained_indices, lambda i: F.col(lines_col)[i]), "\n"
    )
    return restore_columns(
        with_text(
            joined_df.withColumn(lines_col, F.split(text_or_empty(), "\n")), text
        ),
        docs,
    )


def _find_frequent_lines(
    profiles_df: DataFrame, lines_df: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the lines whose distinct text count within a host exceeds the thresholds.

    Distinct counts distribute a hot host or line by document before the final aggregation, which limits skew.
    """
    doc_count = F.count_distinct("content")
    counts_df = lines_df.groupBy("host", "line").agg(doc_count.alias("documents"))
    frequent_df = counts_df.where(F.col("documents") > limits.line_documents)
    if limits.line_share:
        host_thresholds_df = profiles_df.groupBy("host").agg(
            (limits.line_share * doc_count).alias("share")
        )
        frequent_df = skew_join(frequent_df, host_thresholds_df, ["host"]).where(
            F.col("documents") > F.col("share")
        )
    return frequent_df.select("host", "line")


def _find_boilerplate_lines(
    profiles_df: DataFrame, candidates_df: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the candidate lines that still exceed the threshold when near-duplicate documents count as one.

    Each line's documents are first deduplicated within salt buckets, so only a few per bucket reach the final task.
    """
    sketches_df = profiles_df.select("content", "sketch").distinct()
    line_docs_df = skew_join(
        candidates_df.select("host", "line", "content").distinct(),
        sketches_df,
        ["content"],
    )
    line_docs_df = line_docs_df.withColumn(
        "part", F.pmod("content", F.lit(NUM_SALT_BUCKETS))
    )
    for keys in (["host", "line", "part"], ["host", "line"]):
        sorted_df = line_docs_df.repartition(*keys).sortWithinPartitions(
            *keys, "content"
        )
        line_docs_df = sorted_df.mapInArrow(
            partial(_deduplicate_by_sketch, keys, limits), sorted_df.schema
        )
    return (
        line_docs_df.groupBy("host", "line")
        .count()
        .where(F.col("count") > limits.line_documents)
        .drop("count")
    )


def _deduplicate_by_sketch(
    keys: list[str], limits: QualityThresholds, batches: Batches
) -> Batches:
    """Greedily drop near-duplicates from rows sorted by ``keys``, keeping at most ``line_documents + 1`` per key."""
    current_key, representatives = None, []
    for batch in batches:
        sketches, keep_mask = flatten_bytes(batch["sketch"])[0].reshape(
            -1, len(_MINHASH_MULTIPLIERS)
        ), np.zeros(len(batch), bool)
        for row, key in enumerate(zip(*(batch[name].to_pylist() for name in keys))):
            if key != current_key:
                current_key, representatives = key, []
            similarities = (
                np.count_nonzero(sketches[row] == other) / len(_MINHASH_MULTIPLIERS)
                for other in representatives
            )
            if len(representatives) <= limits.line_documents and all(
                sim < limits.copy_similarity for sim in similarities
            ):
                representatives.append(sketches[row].copy())
                keep_mask[row] = True
        yield batch.filter(keep_mask)


def _profile_batches(window: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, 4 << 20):
        profile_columns = zip(
            *(_profile_text(text, window) for text in batch["text"].to_pylist())
        )
        columns = [
            *batch.select(_KEY_SCHEMA.names).columns,
            *map(pa.array, profile_columns, _PROFILE_SCHEMA.types),
        ]
        yield pa.record_batch(columns, _KEY_SCHEMA.names + _PROFILE_SCHEMA.names)


def _profile_text(text: str, window: int) -> tuple:
    data = text.encode()
    words = []
    lines = []
    distinct_lines = set()
    for line_number, line in enumerate(data.split(b"\n")):
        if line_words := line.split():
            normalised = line.decode().lower().encode().translate(
                _DIGITS_TO_ZERO, _IGNORED_BYTES
            ) or b"".join(line_words)
            lines.append(
                (line_number, xxh3_64_intdigest(normalised) >> 1, len(line_words))
            )
            distinct_lines.add(line)
            words += line_words
    n_spaces, n_symbols = (
        len(data) - len(data.translate(None, chars)) for chars in (_SPACES, SYMBOLS)
    )
    counts = (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        len(lines) - len(distinct_lines),
        _count_repeated_words(words, window),
    )
    return *counts, lines, _minhash_sketch(text)


def _minhash_sketch(text: str) -> bytes:
    """Compute a MinHash sketch of the word bigrams, with one byte per permutation.

    The fraction of matching bytes between two sketches approximates the Jaccard similarity of their texts.
    """
    word_hashes = np.fromiter(
        map(crc32, [b"", *text.lower().encode().split(), b""]), np.uint64
    )
    bigrams = (
        (word_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[1:]) * GOLDEN_RATIO_64 >> 32
    ).astype(np.uint32)
    min_hashes = [
        (_MINHASH_MULTIPLIERS[:, None] * bigrams[start : start + 4096]).min(axis=1)
        for start in range(0, len(bigrams), 4096)
    ]
    return (
        (np.minimum.reduce(min_hashes) * GOLDEN_RATIO_64 >> 56)
        .astype(np.uint8)
        .tobytes()
    )


def _count_repeated_words(words: list[bytes], window: int) -> int:
    """Count the words covered by an n-gram of length ``window`` that occurs more than once."""
    ngrams = list(zip(*(words[offset:] for offset in range(window))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(window))))
