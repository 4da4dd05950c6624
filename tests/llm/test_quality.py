"""Tests for quality counts against reference SQL, and for boilerplate removal on handcrafted documents."""

from __future__ import annotations

from musterbook.llm.quality import (
    QualityThresholds,
    apply_quality_rules,
    evaluate_quality,
)
from musterbook.llm.queries import document_quality
from tests.comparison import assert_matches_sql, collect_by_key, collect_sorted_rows
from tests.llm.samples import (
    make_documents_df,
    make_documents_table,
    make_near_duplicate,
    write_tables,
    generate_text,
    load_llm_sql,
    get_test_data_path,
    load_texts_with_edge_cases,
    with_conflicting_columns,
)

LIMITS = QualityThresholds(line_documents=2)
FOOTER = generate_text(100, 30)


def test_quality_counts_match_reference_sql(spark, tmp_path):
    ngram = generate_text(1, 8)
    texts = load_texts_with_edge_cases() | {
        1000: generate_text(2, 19),
        1001: generate_text(2, 20),
        1002: f"{ngram} x {generate_text(3, 41)} y {ngram} x",
        1003: f"{ngram} x {generate_text(3, 40)} y {ngram} x",
        1004: "same\nsame\nsame \n\n\n \n \nSame\nsame\r\n#*$%&|<>@",
        1005: "la " * 9,
        1006: "\n".join(generate_text(seed % 3000, 12) for seed in range(4000)),
    }
    data_dir = write_tables(tmp_path, documents=make_documents_table(texts))

    result = document_quality(spark, data_dir)

    assert_matches_sql(
        result.drop("kept", "n_boilerplate_lines"),
        data_dir,
        load_llm_sql("quality_counts"),
    )
    assert collect_sorted_rows(
        result.where("doc_id BETWEEN 1000 AND 1005 AND kept"), "doc_id"
    ) == [(1001,), (1002,)]


def test_lines_are_counted_per_host_after_normalising(spark):
    rows = [
        (1, f"{generate_text(1, 30)}\nPage 1 of 12\n{FOOTER}", None, "a"),
        (2, f"PAGE 2, of 34!\n{generate_text(2, 30)}\n\n{FOOTER}\n{FOOTER}", None, "a"),
        (3, f"  page 3 of 56\n{FOOTER}\nlittle else", None, "a"),
        (
            4,
            f"{generate_text(4, 30)}\nPage 1 of 12\nPage 2 of 12\nPage 3 of 12",
            None,
            "b",
        ),
        (5, f"{generate_text(5, 30)}\nPage 1 of 12", None, "b"),
        *(
            (doc_id, f"{generate_text(doc_id, 30)}\nPage 1 of 12", None, None)
            for doc_id in (6, 7, 8)
        ),
    ]

    actual = collect_by_key(
        evaluate_quality(make_documents_df(spark, rows), limits=LIMITS),
        "doc_id",
        "removed_lines",
        "depleted",
        "kept",
    )

    assert actual == {
        1: ([1, 2], False, True),
        2: ([0, 3, 4], False, False),
        3: ([0, 1], True, False),
        **dict.fromkeys([4, 5], ([], False, True)),
        **dict.fromkeys([6, 7, 8], ([1], False, True)),
    }


def test_boilerplate_line_must_exceed_host_fraction_threshold(spark):
    docs = make_documents_df(
        spark,
        {
            doc_id: generate_text(doc_id, 30) + "\nshared" * (doc_id < 5)
            for doc_id in range(10)
        },
    )

    def count_modified_docs(host_fraction):
        return (
            evaluate_quality(docs, limits=QualityThresholds(2, host_fraction))
            .where("removed_words > 0")
            .count()
        )

    assert (count_modified_docs(0.49), count_modified_docs(0.5)) == (5, 0)


def test_boilerplate_threshold_is_unchanged_for_skewed_host(spark):
    footers = ["\nAll rights reserved."] * 6 + ["\nRead more"] * 5 + [""] * 989
    rows = [
        (doc_id, generate_text(doc_id, 30) + footer, None, "large")
        for doc_id, footer in enumerate(footers)
    ]
    rows += [
        (doc_id, generate_text(doc_id, 30), None, f"small{doc_id % 20}")
        for doc_id in range(1000, 3000)
    ]

    modified_df = evaluate_quality(make_documents_df(spark, rows)).where(
        "removed_words > 0"
    )

    assert collect_by_key(
        modified_df, "doc_id", "removed_lines", "kept"
    ) == dict.fromkeys(range(6), ([1], True))


def test_near_duplicates_count_once_and_only_boilerplate_is_removed(spark):
    original_lines = [generate_text(seed, 20) for seed in range(2000, 2008)]

    def make_variant(seed):
        return "\n".join(
            make_near_duplicate(line, 8 * seed + i, (seed + i) % 2)
            for i, line in enumerate(original_lines)
        )

    texts = {doc_id: make_variant(doc_id) for doc_id in range(1, 500)} | {
        0: "\n".join(original_lines)
    }
    texts |= {
        doc_id: generate_text(doc_id, 30) + "\n" * 7 for doc_id in range(500, 505)
    }
    docs = make_documents_df(
        spark,
        {
            doc_id: f"{text}\nMenu" + "\nShare" * (doc_id < 504)
            for doc_id, text in texts.items()
        },
    )

    assert collect_by_key(
        evaluate_quality(docs), "doc_id", "removed_lines", "kept"
    ) == dict.fromkeys(texts, ([8], True))


def test_documents_sharing_long_footer_are_not_near_duplicates(spark):
    docs = make_documents_df(
        spark,
        {
            doc_id: f"{generate_text(doc_id, 40)}\n{generate_text(100, 80)}"
            for doc_id in range(10)
        },
    )

    assert collect_sorted_rows(apply_quality_rules(docs), "doc_id", "text") == [
        (doc_id, generate_text(doc_id, 40)) for doc_id in range(10)
    ]


def test_removes_boilerplate_and_preserves_exact_duplicates(spark):
    duplicate_rows = [
        (doc_id, generate_text(50, 30)) for doc_id in (10, 10, 11, 12, 13)
    ]
    boilerplate_rows = [
        (
            doc_id,
            f"Menu\n{generate_text(doc_id, 30)}\n\nend {generate_text(-doc_id, 3)}\nMenu",
        )
        for doc_id in (1, 2, 3)
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *boilerplate_rows,
                *duplicate_rows,
                (20, None),
                (None, generate_text(60, 30)),
            ],
        )
    )

    cleaned_df = apply_quality_rules(docs, limits=LIMITS)

    expected = [
        *((doc_id, text[5:-5]) for doc_id, text in boilerplate_rows),
        *duplicate_rows,
    ]
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars", "lines") == [
        (*row, len(row[1]), "the caller's") for row in expected
    ]


def test_boilerplate_removal_rarely_drops_typical_documents(spark):
    passing_df = document_quality(spark, get_test_data_path()).where("NOT base_failed")

    assert (
        passing_df.where("NOT kept").count()
        <= 0.005 * passing_df.count()
        < passing_df.where("n_boilerplate_lines > 0").count()
    )
