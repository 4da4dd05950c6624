"""Language identification: sparse multinomial logistic regression on TF-IDF of hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.llm.arrays import (
    Batches,
    group_offsets,
    list_array,
    split_batches,
    slice_by_text_bytes,
)
from musterbook.llm.corpus import (
    limit_arrow_batch_size,
    text_or_empty,
    unique_column_name,
)
from musterbook.llm.sums import sum_partition_arrays
from musterbook.session import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
MAX_LANGUAGES = 500

# Small enough to fit in the CPU cache, and to pack the row index and feature index into one 32-bit key.
_TEXT_BATCH_BYTES = 256 << 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    At most ``rows_per_language`` distinct, untruncated texts are sampled per language, and one in every
    ``calibrate_every`` is held out for temperature scaling. In each of the ``passes`` epochs, shards of about
    ``shard_rows`` texts run FTRL-Proximal (McMahan et al., 2013) in mini-batches of ``step_rows``, and their states
    are averaged. ``alpha`` and ``beta`` set the learning rates; ``l1`` and ``l2`` are the elastic net penalties.
    """

    rows_per_language: int = 3000
    calibrate_every: int = 8
    passes: int = 2
    shard_rows: int = 2000
    step_rows: int = 8
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the sparse FTRL weights from the accumulated adjusted gradients and squared gradients."""
        grad_sums, squared_grad_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size is bounded by the number of features times the number of languages.

    ``weights`` has one row per language. Column 0 is all zeros, followed by one column per feature with a nonzero
    weight. ``columns`` maps each feature to its column index.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        rows, features, values = _tf_idf(texts, self.idf)
        columns = self.columns[features]
        return np.stack(
            [
                np.bincount(rows, values * weights[columns], len(texts))
                for weights in self.weights
            ],
            axis=1,
        )

    def prediction(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and its probability, ``score``. Ties are broken by ascending language name."""
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        @F.arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            logits = [
                self.logits(texts[rows].to_pylist())
                for rows in slice_by_text_bytes(texts, _TEXT_BATCH_BYTES)
            ]
            probs = _softmax(
                np.vstack([np.zeros((0, len(self.languages))), *logits])
                / self.temperature
            )
            predicted_langs = pa.array(self.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predicted_langs, probs.max(axis=1)], ["lang_pred", "score"]
            )

        return F.when(_has_letter(text), predict(text)).otherwise(undetermined)


def train_language_model(
    docs: DataFrame, training: Training = Training()
) -> LanguageModel:
    """Train a classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows, and the classifier is fitted on the bounded sample described
    in :class:`Training`. Neither depends on row order or partitioning. If no rows qualify, the model has no languages
    and predicts ``und`` for every text.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(text_or_empty().alias("text"), F.col("lang").cast("string"))
    labelled = labelled.where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    count_exprs = F.count("*").alias("rows"), F.count_distinct(
        F.xxhash64("text")
    ).alias("texts")
    lang_counts = (
        labelled.groupBy("lang")
        .agg(*count_exprs)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} values.")
    languages = tuple(row.lang for row in lang_counts)
    if not languages:
        return LanguageModel((), np.zeros(0), np.zeros(0), np.zeros((0, 0)))

    doc_freqs = sum_partition_arrays(
        labelled.select("text"), (FEATURES,), _document_frequencies
    )
    idf = (
        1 + np.log((1 + sum(row.rows for row in lang_counts)) / (1 + doc_freqs))
    ).astype(np.float32)
    sample = materialize(
        _sample_per_language(
            labelled,
            {row.lang: row.texts for row in lang_counts},
            training.rows_per_language,
        )
    )
    is_holdout = F.col("place") % training.calibrate_every == 0
    weights = _fit(sample.where(~is_holdout), idf, len(languages), training)
    is_active = weights.any(axis=1)
    model = LanguageModel(
        languages,
        idf,
        np.cumsum(is_active) * is_active,
        np.pad(weights[is_active].T, ((0, 0), (1, 0))),
    )
    return replace(model, temperature=_calibrate(model, sample.where(is_holdout)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, predicted from each row's full text.

    All rows are preserved, including duplicates and rows with a null id. Existing columns with those names are
    overwritten. A text that is null or has no letters gets ``und`` with score 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    temp_col = unique_column_name(docs, "found")
    predicted = docs.withColumn(temp_col, model.prediction(text_or_empty()))
    return predicted.withColumns(
        {name: F.col(temp_col)[name] for name in ("lang_pred", "score")}
    ).drop(temp_col)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose text contains a letter and whose top language probability is at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only texts without letters are dropped.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text = text_or_empty()
    is_confident = (
        model.prediction(text)["score"] >= min_score if model.languages else F.lit(True)
    )
    return docs.where(_has_letter(text) & is_confident)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimizes log loss (Guo et al., 2017).

    Labels are smoothed with Laplace's rule of succession to avoid overconfidence when the sample has no errors.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    num_classes = logits.shape[1]
    targets = (1 - smoothing) * np.eye(num_classes)[labels] + smoothing / num_classes
    low, high = 0.01, 100.0
    for _ in range(30):
        mid = (low * high) ** 0.5
        is_overconfident = ((_softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return mid


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _count_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, feature, count) arrays for the hashed n-grams of each lowercased, space-padded text."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS,
        [len(text) for text in padded],
    )
    keys = []
    hashes = np.zeros(len(code_points), np.uint32)
    for last_offset in range(MAX_NGRAM_LENGTH):
        num_ngrams = max(len(code_points) - last_offset, 0)
        hashes = (
            hashes[:num_ngrams]
            ^ (hashes[:num_ngrams] >> 15)
            ^ code_points[last_offset:]
        ) * _HASH_MULTIPLIER
        keys.append(
            (rows[:num_ngrams] | hashes >> (32 - FEATURE_BITS))[
                rows[:num_ngrams] == rows[last_offset:]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    offsets = group_offsets(keys)
    unique_keys = keys[offsets[:-1]].astype(np.int64)
    return unique_keys >> FEATURE_BITS, unique_keys & (FEATURES - 1), np.diff(offsets)


def _tf_idf(
    texts: Sequence[str], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute L2-normalized TF-IDF with sublinear term frequencies, as (row, feature, value) arrays."""
    rows, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[features]
    return rows, features, values / np.sqrt(np.bincount(rows, values * values))[rows]


def _document_frequencies(batches: Batches) -> Iterator[np.ndarray]:
    doc_freqs = np.zeros(FEATURES, np.int64)
    for batch in split_batches(batches, _TEXT_BATCH_BYTES):
        np.add.at(doc_freqs, _count_ngrams(batch["text"].to_pylist())[1], 1)
    yield doc_freqs


def _sample_per_language(
    labelled: DataFrame, distinct_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample up to ``quota`` distinct texts per language, prefiltering by hash so only about that many are shuffled.

    ``distinct_counts`` maps each language to its number of distinct texts. Duplicates share a hash, so they are
    sampled as one text.
    """
    label = (
        F.array_position(F.lit(list(distinct_counts)), F.col("lang")).cast("int") - 1
    )
    hashed = labelled.select(
        "text", label.alias("label"), F.xxhash64("text").alias("draw")
    )
    fraction = F.lit([1.1 * quota / count for count in distinct_counts.values()])[
        F.col("label")
    ]
    sampled = hashed.where(
        F.pmod("draw", F.lit(1 << 40)) < fraction * (1 << 40)
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return sampled.withColumn("place", row_number).where(F.col("place") <= quota)


def _fit(
    sample: DataFrame, idf: np.ndarray, num_classes: int, training: Training
) -> np.ndarray:
    num_shards = max(1, ceil(sample.count() / training.shard_rows))
    state = np.zeros((2, FEATURES, num_classes))
    for epoch in range(training.passes):
        shuffle_key = F.xxhash64("draw", "label", F.lit(epoch))
        sharded = sample.repartitionById(
            num_shards, F.pmod(shuffle_key, F.lit(num_shards)).cast("int")
        ).sortWithinPartitions(shuffle_key)
        seen = np.flatnonzero(state[1].any(axis=1))
        state += (
            sum_partition_arrays(
                sharded,
                state.shape,
                partial(_train_ftrl_shard, training, idf, seen, state[:, seen]),
            )
            / num_shards
        )
    return training.weights(state)


def _train_ftrl_shard(
    training: Training,
    idf: np.ndarray,
    seen: np.ndarray,
    before: np.ndarray,
    batches: Batches,
) -> Iterator[np.ndarray]:
    """Run FTRL on one shard and yield the state delta.

    The state is initialized to ``before`` for the feature indices in ``seen``, and to 0 for all others.
    """
    state = np.zeros((2, FEATURES, before.shape[2]))
    state[:, seen] = before
    for batch in batches:
        for start in range(0, len(batch), training.step_rows):
            minibatch = batch[start : start + training.step_rows]
            rows, features, values = _tf_idf(minibatch["text"].to_pylist(), idf)
            active_features, columns = np.unique(features, return_inverse=True)
            inputs = np.zeros((len(minibatch), len(active_features)))
            inputs[rows, columns] = values
            weights = training.weights(state[:, active_features])
            squared_grad_sums = state[1, active_features]
            errors = _softmax(inputs @ weights)
            errors[np.arange(len(minibatch)), minibatch["label"].to_numpy()] -= 1
            gradient = inputs.T @ errors
            sigma = (
                np.sqrt(squared_grad_sums + gradient**2) - np.sqrt(squared_grad_sums)
            ) / training.alpha
            state[0, active_features] += gradient - sigma * weights
            state[1, active_features] += gradient**2
    state[:, seen] -= before
    yield state


def _calibrate(model: LanguageModel, holdout: DataFrame) -> float:
    num_classes = len(model.languages)

    def compute_logits(batches: Batches) -> Batches:
        for batch in split_batches(batches, _TEXT_BATCH_BYTES):
            logits = list_array(
                model.logits(batch["text"].to_pylist()).ravel(),
                num_classes * np.arange(len(batch) + 1),
            )
            yield pa.record_batch({"label": batch["label"], "logits": logits})

    scored = holdout.mapInArrow(
        compute_logits, "label int, logits array<double>"
    ).toArrow()
    logits = (
        scored["logits"].combine_chunks().flatten().to_numpy().reshape(-1, num_classes)
    )
    return fit_temperature(logits, scored["label"].to_numpy())
