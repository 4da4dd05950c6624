"""Tests for license detection against reference SQL and on deliberately modified notices."""

from __future__ import annotations

import pytest

from musterbook.llm.license_templates import NOTICES, Template
from musterbook.llm.licenses import license_spans, scan_licenses
from musterbook.llm.queries import document_licenses
from tests.comparison import assert_matches_sql, collect_by_key, collect_sorted_rows
from tests.llm.samples import (
    make_documents_df,
    make_documents_table,
    write_tables,
    generate_text,
    load_llm_sql,
    load_texts_with_edge_cases,
    with_conflicting_columns,
)
from tests.plans import get_query_plan


def test_license_name_detection_matches_reference_sql(spark, tmp_path):
    texts = load_texts_with_edge_cases("sf0.01") | {
        5000: "CC BY",
        5001: "cc-by cc_by CC\nBY cc cc by by",
        5002: "mit licenses, émit license, mit license, MİT LICENSE, gnu general public",
        5003: "the MIT License or Apache license; see GNU General Public License",
        5004: "gnu general lesser public license, general public license",
        5005: f"{generate_text(1, 60_000)} Licensed under the Apache License, Version 2.0",
        5006: "mit license " * 3000,
    }
    data_dir = write_tables(tmp_path, documents=make_documents_table(texts))

    result = document_licenses(spark, data_dir)

    assert_matches_sql(
        result.drop("labels", "score"), data_dir, load_llm_sql("license_names")
    )
    licenses_by_doc = collect_by_key(result, "doc_id", "labels", "score")
    assert [licenses_by_doc[doc_id] for doc_id in range(5002, 5006)] == [
        ("", 0),
        ("apache,gpl,mit", 1),
        ("", 0),
        ("apache,apache-2.0", 1),
    ]
    assert not any(
        keyword in get_query_plan(result)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_edited_notices_are_merged_across_alignment_diagonals_and_verified(spark):
    words = [f"w{i}" for i in range(20)]
    texts = {
        1: ["before", *words, "after"],
        2: [*words[:7], "one", "two", *words[7:14], *words[15:]],
        3: ["other", *words[1:10], "other", *words[11:]],
        4: [*words[:8], *["other"] * 5, *words[13:]],
        5: [*words[10:], *words[:10]],
        6: words[2:18],
        7: [*words, *words],
    }
    docs = make_documents_df(
        spark, {doc_id: " ".join(text) for doc_id, text in texts.items()}
    )

    spans = collect_sorted_rows(
        license_spans(docs, [Template("own", " ".join(words))]),
        "doc_id",
        "start",
        "end",
        "similarity",
    )

    assert [span[:3] for span in spans] == [
        (1, 1, 21),
        (2, 0, 21),
        (3, 0, 20),
        (6, 0, 16),
        (7, 0, 20),
        (7, 20, 40),
    ]
    assert [span[3] for span in spans] == pytest.approx([1, 0.85, 0.9, 0.8, 1, 1])


def test_allows_gaps_up_to_max_edit_distance_of_notice(spark):
    notice = next(template.text for template in NOTICES if template.label == "mit")
    texts = {
        1: notice.replace("and associated documentation files ", ""),
        2: notice.replace("a copy of", "a copy one two three four five of"),
        3: notice.replace("a copy of", "a copy one two three four five six of"),
        4: f"Permission is hereby granted: {notice}",
    }
    docs = make_documents_df(
        spark,
        {
            doc_id: f"{text} {generate_text(doc_id, 20)}"
            for doc_id, text in texts.items()
        },
    )

    spans = collect_sorted_rows(
        license_spans(docs), "doc_id", "label", "start", "end", "similarity"
    )

    assert [span[:4] for span in spans] == [
        (1, "mit", 0, 25),
        (2, "mit", 0, 34),
        (4, "mit", 4, 33),
    ]
    assert [span[4] for span in spans] == pytest.approx([25 / 29, 24 / 29, 1])


def test_duplicate_rows_do_not_double_count_matches(spark):
    rows = [
        (1, "Under CC BY-NC 4.0"),
        (1, "Under CC BY-NC 4.0"),
        (None, "MIT License"),
        (2, None),
    ]

    assert collect_sorted_rows(
        scan_licenses(with_conflicting_columns(make_documents_df(spark, rows)))
    ) == [
        *[(1, 6, 1, 1, 1, "cc-by", "cc-by,cc-by-nc", 1.0)] * 2,
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        license_spans(make_documents_df(spark, {}), [Template("none", "...")])
