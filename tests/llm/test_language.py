"""Tests for language identification on unseen documents."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest

from musterbook.llm.language import (
    Training,
    fit_temperature,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from musterbook.llm.queries import document_languages
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.llm.samples import (
    SYLLABLES,
    make_documents_df,
    make_documents_table,
    write_tables,
    generate_text,
    get_test_data_path,
    read_test_table,
    with_conflicting_columns,
)

LABELLED_DOCUMENTS = [
    (seed, generate_text(seed, 3 + seed % 40, lang), lang)
    for seed, lang in enumerate(list(SYLLABLES) * 60)
]


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(
            make_documents_df(
                spark, [*LABELLED_DOCUMENTS, (None, None, "xx"), (0, "a", None)]
            )
        )
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_test_table("documents").to_pylist()
    }

    rows = document_languages(spark, get_test_data_path()).collect()

    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in true_labels
    }
    is_correct, scores = zip(
        *(
            (row.lang_pred == true_labels[row.doc_id], row.score)
            for row in rows
            if row.held_out
        )
    )
    assert (
        np.mean(is_correct) >= 0.98
        and abs(np.mean(scores) - np.mean(is_correct)) < 0.03
    )


def test_held_out_labels_and_row_order_do_not_affect_predictions(
    spark, tmp_path_factory
):
    relabelled = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in reversed(LABELLED_DOCUMENTS)
    ]
    data_dirs = (
        write_tables(
            tmp_path_factory.mktemp("docs"), documents=make_documents_table(rows)
        )
        for rows in (LABELLED_DOCUMENTS, relabelled)
    )

    expected, actual = (
        collect_sorted_rows(document_languages(spark, data_dir))
        for data_dir in data_dirs
    )

    assert [row[:3] for row in expected] == [row[:3] for row in actual]
    assert [row[3] for row in expected] == pytest.approx([row[3] for row in actual])


def test_predicts_from_full_text_and_marks_text_without_letters_undetermined(
    spark, model
):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 345 -- ?!"),
        (4, f"{generate_text(1, 20)} {generate_text(2, 80_000, 'ru')}"),
    ]
    rows += [
        (5, generate_text(900, 30, "de").upper()),
        (5, generate_text(900, 30, "de").upper()),
        (None, generate_text(901, 30, "fr")),
    ]

    predictions = collect_sorted_rows(
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, rows)), model
        ),
        "doc_id",
        "lang_pred",
        "score",
    )

    assert [lang for _, lang, _ in predictions] == [
        "fr",
        "und",
        "und",
        "und",
        "ru",
        "de",
        "de",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score in predictions
    )


def test_filters_out_documents_in_unknown_languages(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            {
                1: generate_text(902, 30),
                2: "日本語のテキストです" * 5,
                3: "1 2 3",
                4: None,
            },
        )
    )

    filtered_docs = filter_by_language_score(docs, model)

    assert filtered_docs.dtypes == docs.dtypes and collect_sorted_rows(
        filtered_docs, "doc_id", "score"
    ) == [(1, "the caller's")]


def test_sharded_training_with_stronger_l1_penalty_gives_sparser_model(spark, model):
    config = Training(rows_per_language=40, shard_rows=40, l1=0.05)
    test_rows = [
        (seed, generate_text(seed, 25, lang), lang)
        for seed, lang in enumerate(list(SYLLABLES) * 10, 1000)
    ]

    sparse_model = train_language_model(
        make_documents_df(spark, LABELLED_DOCUMENTS), config
    )

    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )
    assert (
        identify_languages(make_documents_df(spark, test_rows), sparse_model)
        .where("lang != lang_pred")
        .count()
        == 0
    )


def test_duplicates_do_not_dominate_training_sample(spark):
    duplicates = [
        (doc_id, generate_text(5000, 10, "de"), "de") for doc_id in range(5000, 25_000)
    ]
    test_rows = [
        (seed, generate_text(seed, 25, lang), lang)
        for seed, lang in enumerate(list(SYLLABLES) * 10, 1000)
    ]

    model = train_language_model(
        make_documents_df(spark, [*LABELLED_DOCUMENTS, *duplicates]),
        Training(rows_per_language=40),
    )

    assert (
        identify_languages(make_documents_df(spark, test_rows), model)
        .where("lang != lang_pred")
        .count()
        == 0
    )


def test_model_without_labels_predicts_undetermined_and_keeps_text_with_letters(spark):
    docs = make_documents_df(spark, {1: generate_text(1, 30), 2: "?"})
    empty_model = train_language_model(docs)

    assert collect_by_key(
        identify_languages(docs, empty_model), "doc_id", "lang_pred"
    ) == {1: "und", 2: "und"}
    assert collect_sorted_rows(
        filter_by_language_score(docs, empty_model), "doc_id"
    ) == [(1,)]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)

    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
