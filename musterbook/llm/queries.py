"""Run each operator with production settings on a folder of tables, with results per document, page or vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm.corpus import read_table
from musterbook.llm.embeddings import embedding_groups
from musterbook.llm.language import identify_languages, train_language_model
from musterbook.llm.licenses import scan_licenses
from musterbook.llm.packing import pack_documents, sequence_pieces
from musterbook.llm.pieces import encode_pieces
from musterbook.llm.quality import evaluate_quality
from musterbook.llm.repeats import remove_repeats
from musterbook.llm.simhash import simhash_groups
from musterbook.llm.token_files import read_tokens, write_tokens
from musterbook.llm.tokenizing import vocabulary_path
from musterbook.llm.urls import ALLOW, BLOCK, Rule, filter_urls, is_junk_page
from musterbook.session import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash (4-word shingles) and near-duplicate group (Hamming distance up to 4)."""
    groups_df = simhash_groups(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% marked ``held_out``."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes, returning per-document removal counts and a hash of the remaining text."""
    return remove_repeats(read_table(spark, folder, "documents"), length=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    return packed_pieces(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags, using ``source`` as the host column."""
    quality_df = evaluate_quality(read_table(spark, folder, "documents"), host="source")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    n_boilerplate_lines = (
        F.size("removed_lines").cast("long").alias("n_boilerplate_lines")
    )
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", n_boilerplate_lines
    )


def stored_tokens(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents to token files, then read them back and return each document's position and checksum."""
    output = output or new_scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, folder, "documents"),
        output,
        vocabulary_path(BYTE_VOCABULARY),
        end_id=2,
    )
    return read_tokens(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the junk rate of its path template."""
    return filter_urls(
        read_table(spark, folder, "pages"), URL_RULES, is_junk_page(F.col("html"))
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group at a cosine similarity threshold of 0.9."""
    return embedding_groups(read_table(spark, folder, "embeddings"), threshold=0.9)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    encoded_df = encode_pieces(
        read_table(spark, folder, "documents"), vocabulary_path(PIECE_VOCABULARY)
    )
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def held_out() -> Column:
    """Return a predicate selecting a deterministic 20% holdout set for evaluating language identification."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents, each terminated by EOS id 1, into 2,048-token sequences and return the chunks with checksums."""
    chunks_df = sequence_pieces(
        pack_documents(docs, vocabulary_path(BYTE_VOCABULARY), end_id=1, capacity=2048)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
