"""Exact substring deduplication using a distributed suffix sort.

1. Sample suffixes from the corpus as splitters, which range-partition the sort order into buckets.
2. Split the texts into runs of suffixes (see :mod:`suffix_runs`). A run with a unique lead (sort key prefix) cannot
   contain a duplicate, so it is filtered out before its bytes are shuffled.
3. Sort each bucket with multikey quicksort. A suffix that equals its predecessor is a duplicate.
4. Each splitter is the last suffix of its bucket, so the next bucket compares its first suffixes against it.

Equal suffixes are ordered by corpus position. A splitter can therefore fall among the copies of one passage, or among
the many contexts of one frequent line, and neither has to fit into a single bucket. Adjacent buckets are assigned to
different tasks, which spreads such skewed key ranges across many tasks.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from musterbook.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    change_mask,
    flatten_lists,
    group_offsets,
    coalesce_batches,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    split_batches,
)
from musterbook.llm.corpus import limit_arrow_batch_size, with_text
from musterbook.llm.suffix_runs import Runs

TASK_BYTES = 32 << 20
BUCKETS_PER_TASK = 16
# Caps the splitters sent to every task at about 130 MB. Past the cap, buckets grow but are sorted slice by slice.
MAX_BUCKETS = 250_000
MAX_SAMPLE = 4 * MAX_BUCKETS

_SORT_BATCH_RUNS = 40_000
_SORT_BATCH_SUFFIXES = 200_000
_RUN_SCHEMA = (
    "doc_id long, start int, count int, anchor int, bytes binary, bucket int, slice int"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CUT_RESULT_SCHEMA = pa.schema(
    {
        "n_bytes": pa.int64(),
        "spans": _SPANS_TYPE,
        "kept": pa.binary(),
        "mended": pa.string(),
    }
)


def remove_repeats(
    docs: DataFrame, length: int = 100, num_buckets: int | None = None
) -> DataFrame:
    """Remove every ``length``-byte substring that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings are matched
    against the original input, may overlap and never cross documents. The result has ``doc_id``, ``n_bytes``,
    ``spans`` (the merged removed ranges, end-exclusive), ``kept`` (the remaining bytes) and ``text`` (the remaining
    text, without any partially removed characters).

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Rows that share an id count as one
    document, and each produces an output row. Rows with a null id are dropped, and other columns are ignored.
    ``num_buckets`` scales with the corpus size by default and doesn't affect the result.
    """
    return _remove_spans(
        _with_repeat_spans(_select_text_bytes(docs), length, num_buckets)
    )


def drop_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Deduplicate text as in :func:`remove_repeats`, preserving all input columns.

    Documents whose text is removed entirely are dropped. Documents with nothing removed are unchanged, even if their
    text is null or empty. One row is kept per id, and rows with a null id are dropped. The other columns are carried
    alongside the text so that it is shuffled only once.
    """
    has_text = F.col("text").isNotNull()
    with_spans = _with_repeat_spans(
        _select_text_bytes(
            docs, F.struct("*").withField("text", has_text).alias("row")
        ),
        length,
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    )
    deduplicated = _remove_spans(
        with_spans.withColumn("copy", row_number).where("copy = 1")
    ).where("text != '' OR n_bytes = 0")
    row = F.col("row").withField("text", F.when(F.col("row.text"), F.col("text")))
    return with_text(
        deduplicated.select(row.alias("row")).select("row.*"), F.col("text")
    )


def _select_text_bytes(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_bytes.alias("text"), *extra_columns
    )


def _with_repeat_spans(
    texts: DataFrame, length: int, num_buckets: int | None = None
) -> DataFrame:
    """Add ``spans``, the duplicate byte ranges, which may overlap. Both joins reuse one shuffle of ``texts``."""
    if not 8 <= length <= 10_000:
        raise ValueError(f"Repeats can be 8 to 10,000 bytes long, not {length}.")
    splitters = _sample_splitters(texts, length, num_buckets)
    candidates = _runs_with_shared_leads(texts.select("doc_id", "text"), length)
    runs = texts.join(candidates, "doc_id").mapInArrow(
        partial(_assign_buckets, splitters), _RUN_SCHEMA
    )
    partition_id = F.col("bucket") % splitters.tasks
    partitioned = runs.repartitionById(
        splitters.tasks, partition_id
    ).sortWithinPartitions("bucket", "slice")
    duplicates = partitioned.mapInArrow(
        partial(_sort_buckets, splitters), "doc_id long, start int, count int"
    )
    span = F.struct(
        "start", (F.col("start") + F.col("count") + length - 1).alias("end")
    )
    return texts.join(
        duplicates.groupBy("doc_id").agg(F.collect_list(span).alias("spans")),
        "doc_id",
        "left",
    )


def _remove_spans(with_spans: DataFrame) -> DataFrame:
    schema = StructType(
        [
            *with_spans.drop("text", "spans").schema,
            *from_arrow_schema(_CUT_RESULT_SCHEMA),
        ]
    )
    cleaned = with_spans.mapInArrow(_cut_spans, schema)
    return cleaned.withColumn(
        "text", F.coalesce("mended", F.col("kept").cast("string"))
    ).drop("mended")


class _Splitters:
    """Sorted suffixes used as bucket boundaries. Bucket b covers the key range (splitter b - 1, splitter b]."""

    def __init__(self, suffixes: Runs, tasks: int):
        self.length = suffixes.length
        self.buckets = len(suffixes) + 1
        self.tasks = min(tasks, self.buckets)
        self.rows = suffixes.rows()
        self._leads = suffixes.leads()
        self._cores = suffixes.cores()
        self._keys = suffixes.placed_keys()

    def deal(self, runs: Runs) -> Batches:
        """Assign each run a bucket and a hash slice. Within a bucket, duplicates always share a slice.

        The lead determines the bucket unless a splitter has the same lead. In that case the run is split into bands,
        and further into individual suffixes only if a splitter also has the same core.
        """
        runs = yield from self._earliest(runs)
        buckets, is_resolved = _locate_buckets(self._leads, runs.leads())
        yield _with_bucket_and_slice(
            runs[is_resolved].rows(),
            buckets[is_resolved],
            runs[is_resolved].lead_hashes(),
        )

        bands = yield from self._earliest(runs[~is_resolved].banded())
        buckets, is_resolved = _locate_buckets(self._cores, bands.cores())
        yield _with_bucket_and_slice(
            bands[is_resolved].rows(),
            buckets[is_resolved],
            bands[is_resolved].core_hashes(),
        )

        unresolved = bands[~is_resolved]
        for chunk in slice_by_weight(unresolved.count, _SORT_BATCH_RUNS):
            suffixes = yield from self._earliest(unresolved[chunk].suffixes()[0])
            buckets = np.searchsorted(self._keys, suffixes.placed_keys())
            yield _with_bucket_and_slice(
                suffixes.rows(), buckets, suffixes.first_suffix_hashes()
            )

    def _earliest(self, runs: Runs) -> Generator[pa.RecordBatch, None, Runs]:
        """Deduplicate map-side: return each run's first occurrence, and yield only the positions of its duplicates."""
        if not len(runs):
            return runs
        sorted_runs, equals_previous = runs.sorted()
        duplicates = _merge_adjacent_ranges(sorted_runs.repeats(equals_previous))
        distribution_keys = (
            duplicates["doc_id"].to_numpy() + duplicates["start"].to_numpy()
        )
        duplicates = duplicates.append_column(
            "anchor", pa.nulls(len(duplicates), pa.int32())
        )
        duplicates = duplicates.append_column(
            "bytes", pa.nulls(len(duplicates), pa.binary())
        )
        yield _with_bucket_and_slice(
            duplicates, distribution_keys % self.buckets, distribution_keys
        )
        return sorted_runs[~equals_previous]


def _locate_buckets(
    splitters: np.ndarray, prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first candidate bucket for each key prefix, and whether it is the only candidate."""
    first_bucket = np.searchsorted(splitters, prefixes)
    return first_bucket, first_bucket == np.searchsorted(splitters, prefixes, "right")


def _sample_splitters(
    texts: DataFrame, length: int, num_buckets: int | None
) -> _Splitters:
    """Choose splitters at evenly spaced quantiles of a size-bounded uniform sample of suffixes."""
    last_start = F.length("text").cast("long") - length
    num_suffixes = (
        texts.agg(F.sum(F.greatest(last_start + 1, F.lit(0)))).first()[0] or 0
    )
    tasks = max(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ceil(num_suffixes / TASK_BYTES),
    )
    num_buckets = min(num_buckets or BUCKETS_PER_TASK * tasks, MAX_BUCKETS)
    stride = max(1, ceil(num_suffixes / min(8 * num_buckets, MAX_SAMPLE)))
    first_start = F.pmod(F.xxhash64("doc_id"), F.lit(stride))
    starts = F.explode(
        F.when(
            first_start <= last_start,
            F.sequence(first_start, last_start, F.lit(stride).cast("long")),
        )
    )
    sampled_starts = texts.select("doc_id", "text", starts.alias("start"))
    sample = sampled_starts.withColumn(
        "text", F.substring("text", F.col("start").cast("int") + 1, F.lit(length))
    ).toArrow()
    runs, _ = Runs.of_texts(
        sample["doc_id"].to_numpy(), sample["text"].combine_chunks(), length
    )
    runs.start[:] = sample["start"].to_numpy()
    quantiles = np.unique(np.arange(1, num_buckets) * len(runs) // num_buckets)[
        : len(runs)
    ]
    return _Splitters(runs[np.argsort(runs.placed_keys())[quantiles]], tasks)


def _runs_with_shared_leads(texts: DataFrame, length: int) -> DataFrame:
    """Collect, per document, one run index for each lead that occurs more than once in the corpus."""
    leads = texts.mapInArrow(
        partial(_leads, length), "lead long, doc_id long, run int, shared boolean"
    )
    lead_counts = leads.withColumn(
        "uses", F.count("*").over(Window.partitionBy("lead"))
    )
    return (
        lead_counts.where("shared OR uses > 1")
        .groupBy("doc_id")
        .agg(F.collect_list("run").alias("runs"))
    )


def _leads(length: int, batches: Batches) -> Batches:
    """Yield one row per document and lead. A lead that repeats within a batch is already known to be shared, so one
    row is enough to match other batches. The rest are salted to prevent skew on frequent leads.
    """
    for batch in split_batches(batches, 4 << 20):
        runs, offsets = Runs.of_texts(batch["doc_id"].to_numpy(), batch["text"], length)
        hashes = runs.lead_hashes()
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        doc_ids = runs.doc_id[order]
        row_indices = parent_indices(np.diff(offsets))[order]
        is_first = change_mask(hashes)
        salted = np.where(
            is_first,
            hashes,
            hashes + (doc_ids.view(np.uint64) * GOLDEN_RATIO_64).view(np.int64),
        )
        columns = [
            salted,
            doc_ids,
            (order - offsets[row_indices]).astype(np.int32),
            ~(is_first & np.roll(is_first, -1)),
        ]
        selected = np.flatnonzero(change_mask(hashes, row_indices))
        selected = selected[np.argsort(order[selected])]
        yield pa.record_batch(
            [column[selected] for column in columns],
            ["lead", "doc_id", "run", "shared"],
        )


def _assign_buckets(splitters: _Splitters, batches: Batches) -> Batches:
    """Assign the runs with shared leads to buckets."""
    for batch in split_batches(batches, 4 << 20):
        runs, offsets = Runs.of_texts(
            batch["doc_id"].to_numpy(), batch["text"], splitters.length
        )
        doc_run_indices, list_offsets = flatten_lists(batch["runs"])
        run_indices = offsets[parent_indices(np.diff(list_offsets))] + doc_run_indices
        hashes = runs.lead_hashes()
        candidates = runs[np.isin(hashes, hashes[run_indices[run_indices < len(runs)]])]
        for start in range(0, len(candidates), _SORT_BATCH_RUNS):
            yield from splitters.deal(candidates[start : start + _SORT_BATCH_RUNS])


def _with_bucket_and_slice(
    batch: pa.RecordBatch, buckets: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    batch = batch.append_column("bucket", pa.array(buckets, pa.int32()))
    return batch.append_column("slice", pa.array(hashes & 0xFFFF, pa.int32()))


def _sort_buckets(splitters: _Splitters, batches: Batches) -> Batches:
    """Sort a task's buckets a few slices at a time and yield the ranges of duplicate suffixes."""
    for batch in coalesce_batches(batches, _SORT_BATCH_RUNS, ["bucket", "slice"]):
        yield batch.filter(batch["bytes"].is_null()).select(
            ["doc_id", "start", "count"]
        )
        buckets = np.unique(batch["bucket"])
        lower_bounds = splitters.rows.take(buckets[buckets > 0] - 1)
        candidates = (
            batch.drop_null()
            .select(lower_bounds.schema.names)
            .cast(lower_bounds.schema)
        )
        sorted_runs, equals_previous = Runs.of_rows(
            pa.concat_batches([lower_bounds, candidates]), splitters.length
        ).sorted()
        yield _merge_adjacent_ranges(sorted_runs.repeats(equals_previous))
        yield from map(
            _merge_adjacent_ranges,
            _find_repeats_across_runs(sorted_runs[~equals_previous]),
        )


def _find_repeats_across_runs(runs: Runs) -> Iterator[Runs]:
    """Yield duplicate suffixes across sorted, distinct runs, such as those at the end of a copied passage.

    Only suffixes with the same lead can be equal.
    """
    group_sizes = np.diff(group_offsets(runs.leads()))
    lead_ids = parent_indices(group_sizes)
    selected = np.flatnonzero(group_sizes[lead_ids] > 1)
    selected = selected[
        np.lexsort((runs.start[selected], runs.doc_id[selected], lead_ids[selected]))
    ]
    runs = runs[selected]
    lead_ids = lead_ids[selected]
    step = max(1, _SORT_BATCH_SUFFIXES // max(1, len(runs)))
    for min_anchor in range(0, runs.anchor.max(initial=-1) + 1, step):
        suffixes, run_indices = runs.suffixes(range(min_anchor, min_anchor + step))
        group_keys = lead_ids[run_indices] * runs.length - suffixes.anchor
        order = np.argsort(group_keys, kind="stable")
        sorted_suffixes, equals_previous = suffixes[order].sorted_within(
            np.diff(group_offsets(group_keys[order]))
        )
        yield sorted_suffixes.repeats(equals_previous)


def _merge_adjacent_ranges(runs: Runs) -> pa.RecordBatch:
    """Return the runs' position ranges, merging contiguous ranges within each document."""
    runs = runs[np.lexsort((runs.start, runs.doc_id))]
    suffix_offsets = lengths_to_offsets(runs.count)
    group_bounds = group_offsets(runs.doc_id, runs.start - suffix_offsets[:-1])
    start = runs.start[group_bounds[:-1]].astype(np.int32)
    count = np.diff(suffix_offsets[group_bounds]).astype(np.int32)
    return pa.record_batch(
        {"doc_id": runs.doc_id[group_bounds[:-1]], "start": start, "count": count}
    )


def _cut_spans(batches: Batches) -> Batches:
    """Merge and remove each document's spans. ``mended`` is set only if a span boundary splits a UTF-8 character."""
    for batch in split_batches(batches, 4 << 20):
        sizes = []
        merged_spans = []
        remaining_bytes = []
        repaired_texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"]):
            spans = _merge_spans(spans.values, len(text)) if spans.is_valid else []
            bounds = [0, *(offset for span in spans for offset in span), len(text)]
            parts = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
            splits_character = any(
                offset < len(text) and text[offset] & 0xC0 == 0x80 for offset in bounds
            )
            sizes.append(len(text))
            merged_spans.append(spans)
            remaining_bytes.append(b"".join(parts))
            repaired_texts.append(
                "".join(part.decode(errors="ignore") for part in parts)
                if splits_character
                else None
            )
        passthrough = batch.drop_columns(["text", "spans"])
        columns = map(
            pa.array,
            (sizes, merged_spans, remaining_bytes, repaired_texts),
            _CUT_RESULT_SCHEMA.types,
        )
        yield pa.record_batch(
            [*passthrough.columns, *columns],
            passthrough.schema.names + _CUT_RESULT_SCHEMA.names,
        )


def _merge_spans(spans: pa.StructArray, text_size: int) -> list[tuple[int, int]]:
    starts, ends = (
        np.sort(bounds.to_numpy()).clip(max=text_size) for bounds in spans.flatten()
    )
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    merged = zip(
        starts[np.append(0, gaps + 1)].tolist(), ends[np.append(gaps, -1)].tolist()
    )
    return [(start, end) for start, end in merged if start < end]
