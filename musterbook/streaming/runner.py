"""Helpers for reading tables as file streams and running streaming queries into the target."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from musterbook.sources.files import is_file
from musterbook.sources.mapping import TableMapping
from musterbook.sources.stored_table import StoredTable

_STREAM_ID_PROPERTY = "musterbook.stream_id"


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    Attributes:
        every: Processing-time interval, such as '5 minutes', for a query that runs until stopped.
            If unset, the query processes the available files and exits, which suits scheduled jobs.
        files_per_batch: Maximum number of files per micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    options: Mapping[str, str],
    trigger: Pace,
) -> DataFrame:
    """Read the files at ``path`` as a stream, regardless of their modification times."""
    rate_limit = (
        {"maxFilesPerTrigger": str(trigger.files_per_batch)}
        if trigger.files_per_batch
        else {}
    )
    reader = spark.readStream.options(**options, **rate_limit, maxFileAge="100000d")
    # The file source requires a directory or glob, so convert a single file path to a glob.
    return reader.load(
        re.sub(r"([^/]+)$", r"{\1}", path) if is_file(spark, path) else path,
        file_format,
        schema,
    )


def stream_table(mapping: TableMapping, name: str, trigger: Pace) -> DataFrame:
    """Read a mapped table as a stream of new rows, conformed to the standard schema."""
    spark = mapping.spark
    source = mapping.checked(name)
    if source.format:
        schema = source.schema or source.read(spark).schema
        stream_df = stream_files(
            spark, source.location, source.format, schema, source.read_options, trigger
        )
    else:
        stream_df = spark.readStream.options(**source.read_options).table(
            source.location
        )
    return source.standardized(stream_df, name)


def maintain_table(
    table: StoredTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Pace,
) -> None:
    """Update a table from a stream by calling ``process_batch`` with each micro-batch and its batch ID.

    ``process_batch`` must be idempotent, because batches can be replayed.

    The checkpoint is tied to the table's catalog entry, so a dropped and recreated table is rebuilt from
    the first file instead of resuming from the old offsets. Files superseded by a batch are retained
    until the next batch starts, so that in-flight reads can finish.
    """
    stream_id = table.properties().get(_STREAM_ID_PROPERTY) or reset_checkpoint(table)

    def clean_up_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.remove_own_superseded_folders()
        process_batch(batch_df, batch_id)

    run_stream(
        stream_df.writeStream.foreachBatch(clean_up_and_process_batch),
        f"{table.folder}/checkpoint-{stream_id}",
        trigger,
    )


def reset_checkpoint(table: StoredTable) -> str:
    """Assign and return a new checkpoint ID, so the table's next stream starts from the first file."""
    table.set_properties({_STREAM_ID_PROPERTY: (stream_id := uuid4().hex)})
    return stream_id


def run_stream(writer: DataStreamWriter, checkpoint_path: str, trigger: Pace) -> None:
    """Run a streaming query until it has processed all available data, or until stopped if an interval is set."""
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    query = writer.trigger(**trigger_options).start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
