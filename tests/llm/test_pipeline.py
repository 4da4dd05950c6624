"""End-to-end tests for the pipeline stages, and empty-input tests for every query."""

from __future__ import annotations

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from musterbook.llm import queries
from musterbook.llm.tokenizing import vocabulary_path
from musterbook.session import materialize
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_table,
    make_near_duplicate,
    write_tables,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {
        seed: generate_text(seed, 80, ("en", "de")[seed % 2]) for seed in range(40)
    } | {40: generate_text(40, 20_000)}
    rows = [
        (doc_id, f"Home | About\n{text}", ("en", "de")[doc_id % 2], "site")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        rows[0],
        (None, generate_text(99, 80)),
        *enumerate(EDGE_CASE_TEXTS, -100),
        (100, " ".join(map(str, range(40)))),
        (
            101,
            clean_texts[1]
            .upper()
            .replace("SS", "ß")
            .replace("Ä", "ä")
            .replace("Ö", "ö")
            .replace("Ü", "ü"),
        ),
        (102, make_near_duplicate(clean_texts[40], 0, 1)),
        (103, f"{generate_text(103, 80)}<{clean_texts[2]}>"),
    ]
    docs = input_df = with_conflicting_columns(make_documents_df(spark, rows))

    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        doc_ids_by_stage[name] = [
            doc_id for doc_id, in collect_sorted_rows(docs, "doc_id")
        ]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")

    assert doc_ids_by_stage == {
        "quality_rules": [0, *clean_texts, 100, 101, 102, 103],
        "language_id": [0, *clean_texts, 101, 102, 103],
        "simhash_near_dedup": [*clean_texts, 103],
        "suffix_array_dedup": [*clean_texts, 103],
    }
    expected_texts = clean_texts | {103: f"{generate_text(103, 80)}<>"}
    assert collect_by_key(docs, "doc_id", "text") == expected_texts
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.BYTE_VOCABULARY))
    expected_lengths = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for doc_id, text in expected_texts.items()
    }
    assert (
        dict(collect_sorted_rows(pieces.groupBy("doc_id").sum("length")))
        == expected_lengths
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.document_languages,
        queries.repeated_passages,
        queries.packed_documents,
        queries.document_licenses,
        queries.document_quality,
        queries.stored_tokens,
        queries.url_verdicts,
        queries.near_duplicate_embeddings,
        queries.document_pieces,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    pages = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ).empty_table()
    embeddings = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ).empty_table()
    data_dir = write_tables(
        tmp_path, documents=make_documents_table({}), pages=pages, embeddings=embeddings
    )

    assert query(spark, data_dir).collect() == []
