"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages except the last
preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterbook.llm.corpus import read_table
from musterbook.llm.language import filter_by_language_score, train_language_model
from musterbook.llm.quality import apply_quality_rules
from musterbook.llm.queries import held_out, packed_pieces
from musterbook.llm.repeats import drop_repeated_passages
from musterbook.llm.simhash import drop_near_duplicates
from musterbook.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that are short, repetitive, heavily stripped or missing an ID."""
    return apply_quality_rules(docs, host="source")


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents, then drop documents with no letters or no clear language."""
    return filter_by_language_score(docs, train_language_model(docs.where(~held_out())))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 4), keeping one row with the lowest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that duplicate at least 100 bytes of earlier text, and drop documents left empty."""
    return drop_repeated_passages(docs, length=100)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return one row per document chunk."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("simhash_near_dedup", near_duplicates),
    ("suffix_array_dedup", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
