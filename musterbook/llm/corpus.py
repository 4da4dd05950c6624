"""Helpers for reading document tables and preparing their columns for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and text batches reach 64 MB by default.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid collisions with an operator's own columns.

    Rows with a null ``doc_id`` are dropped, since no result could reference them.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", text)
    return (
        updated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def restore_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Select only the columns of ``original_df`` from ``df``, in their original order."""
    return df.select(
        *("`" + name.replace("`", "``") + "`" for name in original_df.columns)
    )
