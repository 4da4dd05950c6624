"""Binary storage for a tokenized corpus, with random access by token position.

The folder contains ``tokens/*.dac`` and the Parquet table ``manifest``. Each file is a sequence of segments holding
whole documents. A segment consists of an 8-byte magic number; the document count, document ids and token offsets, all
as little-endian 64-bit integers; and the tokens encoded with :mod:`direct_codes`. The manifest records each segment's
``file``, ``byte_offset``, ``n_bytes``, ``n_tokens`` and ``start``, its token offset in the corpus.

Each task attempt writes its own file. The manifest is written last and references only files from successful
attempts, so a lost executor can leave an orphaned file but cannot corrupt the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.llm import direct_codes
from musterbook.llm.arrays import (
    Batches,
    binary_array,
    group_offsets,
    columns_to_numpy,
    lengths_to_offsets,
)
from musterbook.llm.corpus import select_texts
from musterbook.llm.tokenizing import DocumentEncoder
from musterbook.operators.joins import skew_join
from musterbook.session import materialize
from musterbook.sources.files import qualify_path

MAGIC_BYTES = b"TOKDAC01"

_MANIFEST_SCHEMA = (
    "file string, byte_offset long, n_bytes long, n_tokens long, start long"
)
_TASK_BYTES = 64 << 20
_CELL_BITS = 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    segment_tokens: int = 1 << 20,
) -> None:
    """Tokenize the documents and write their token ids in ``doc_id`` order, appending ``end_id`` to each document.

    ``folder`` must be on a shared file system accessible to Arrow and must not already contain a corpus. A segment is
    flushed once it reaches ``segment_tokens`` tokens. Null or empty text produces only ``end_id``. Rows that share an
    id are all written, ordered by text, and rows with a null id are dropped. Other columns are ignored, and empty
    input produces an empty corpus.
    """
    folder = qualify_path(docs.sparkSession, folder).rstrip("/")
    write_partition = partial(
        _write_file, folder, DocumentEncoder(tokenizer_path, end_id), segment_tokens
    )
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    segments = materialize(sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    # The unpartitioned window sees only one row per task, and file names sort in partition order.
    files = segments.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    files = files.select(
        "file",
        (F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")).alias(
            "before"
        ),
    )
    manifest = (
        segments.join(files, "file")
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("before")
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""
    folder = qualify_path(spark, folder).rstrip("/")
    manifest = spark.read.parquet(f"{folder}/manifest")
    total_bytes = manifest.agg(F.sum("n_bytes")).first()[0] or 0
    partitioned = manifest.repartitionByRange(
        max(2 * spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES),
        "start",
    )
    return partitioned.mapInArrow(
        partial(_read_segments, folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``doc_id`` and ``token_id`` at each ``position``. Null and out-of-range positions are dropped."""
    folder = qualify_path(positions.sparkSession, folder).rstrip("/")
    position = F.col("position")
    start = F.col("start")
    last = F.col("start") + F.col("n_tokens") - 1
    range_bins = F.sequence(
        F.shiftright(start, _CELL_BITS), F.shiftright(last, _CELL_BITS)
    )
    segments = positions.sparkSession.read.parquet(f"{folder}/manifest").withColumn(
        "cell", F.explode(range_bins)
    )
    binned_positions = positions.select(position.cast("long")).withColumn(
        "cell", F.shiftright(position, _CELL_BITS)
    )
    matched = skew_join(binned_positions, segments, ["cell"]).where(
        position.between(start, last)
    )
    schema = "position long, doc_id long, token_id long"
    return matched.sortWithinPartitions("start").mapInArrow(
        partial(_lookup_token_batches, folder), schema
    )


class Segment:
    """A segment loaded from a manifest entry. Local files are memory-mapped; remote files use a byte-range read."""

    def __init__(self, folder: str, entry: dict):
        filesystem, path = _resolve_path(folder, entry["file"])
        with (
            pa.memory_map(path)
            if isinstance(filesystem, LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as file:
            file.seek(entry["byte_offset"])
            content = memoryview(file.read_buffer(entry["n_bytes"]))
        if len(content) != entry["n_bytes"] or bytes(content[:8]) != MAGIC_BYTES:
            raise ValueError(
                f"{path} has no whole segment at byte {entry['byte_offset']}."
            )
        num_docs = int.from_bytes(content[8:16], "little")
        self.doc_ids, self.offsets = np.split(
            np.frombuffer(content, "<i8", 2 * num_docs + 1, 16), [num_docs]
        )
        self.codes = direct_codes.DirectCodes(content[24 + 16 * num_docs :])


def _resolve_path(folder: str, file_name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(f"{folder}/tokens/{file_name}", safe="/:@"))


def _write_file(
    folder: str, encoder: DocumentEncoder, segment_tokens: int, batches: Batches
) -> Batches:
    segments = _build_segments(encoder.encode(batches), segment_tokens)
    if (first_segment := next(segments, None)) is None:
        return
    file_name = f"{TaskContext.get().partitionId():010d}-{uuid4().hex}.dac"
    filesystem, path = _resolve_path(folder, file_name)
    filesystem.create_dir(path.rpartition("/")[0])
    entries, token_offset = [], 0
    with filesystem.open_output_stream(path) as file:
        for content, num_tokens in chain([first_segment], segments):
            location = {
                "file": file_name,
                "byte_offset": file.tell(),
                "n_bytes": len(content),
            }
            entries.append({**location, "n_tokens": num_tokens, "start": token_offset})
            file.write(content)
            token_offset += num_tokens
    yield pa.RecordBatch.from_pylist(entries)


def _build_segments(
    encoded_batches: Iterable[tuple[np.ndarray, ...]], segment_tokens: int
) -> Iterator[tuple[bytes, int]]:
    buffer, num_tokens = [], 0
    for doc_ids, token_ids, offsets in encoded_batches:
        for doc_id, doc_tokens in zip(
            doc_ids.tolist(), np.split(token_ids, offsets[1:-1])
        ):
            buffer.append((doc_id, doc_tokens))
            num_tokens += len(doc_tokens)
            if num_tokens >= segment_tokens:
                yield _serialize_segment(*zip(*buffer)), num_tokens
                buffer, num_tokens = [], 0
    if buffer:
        yield _serialize_segment(*zip(*buffer)), num_tokens


def _serialize_segment(
    doc_ids: tuple[int, ...], documents: tuple[np.ndarray, ...]
) -> bytes:
    index = np.array(
        [
            len(doc_ids),
            *doc_ids,
            *lengths_to_offsets([len(token_ids) for token_ids in documents]),
        ],
        "<i8",
    )
    return (
        MAGIC_BYTES + index.tobytes() + direct_codes.encode(np.concatenate(documents))
    )


def _read_segments(folder: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        segment = Segment(folder, entry)
        token_ids = binary_array(
            segment.codes.all().view(np.uint8), 4 * segment.offsets
        )
        columns = [
            segment.doc_ids,
            entry["start"] + segment.offsets[:-1],
            np.diff(segment.offsets),
            token_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _lookup_token_batches(folder: str, batches: Batches) -> Batches:
    segment, segment_start = None, None
    for batch in batches:
        positions, segment_starts = columns_to_numpy(batch, "position", "start")
        for start, end in pairwise(group_offsets(segment_starts).tolist()):
            if segment_starts[start] != segment_start:
                segment = Segment(folder, batch[start : start + 1].to_pylist()[0])
                segment_start = segment_starts[start]
            relative_positions = positions[start:end] - segment_start
            doc_ids = segment.doc_ids[
                np.searchsorted(segment.offsets, relative_positions, "right") - 1
            ]
            columns = [
                positions[start:end],
                doc_ids,
                segment.codes.at(relative_positions).astype(np.int64),
            ]
            yield pa.record_batch(columns, ["position", "doc_id", "token_id"])
