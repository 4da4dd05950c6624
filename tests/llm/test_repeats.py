"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import numpy as np
import pytest
import regex

from musterbook.llm.multikey import multikey_quicksort
from musterbook.llm.queries import repeated_passages
from musterbook.llm.repeats import drop_repeated_passages, remove_repeats
from musterbook.session import materialize
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.llm.samples import (
    make_documents_df,
    make_documents_table,
    make_near_duplicate,
    write_tables,
    generate_text,
    load_texts_with_edge_cases,
    with_conflicting_columns,
)
from tests.plans import get_query_plan, session_settings


def reference_remove_repeats(texts, length):
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = [
            match.span() for match in regex.finditer(b"x+", removal_mask)
        ], remaining
    return results


def test_digests_match_brute_force_reference(spark, tmp_path):
    passage = generate_text(1, 60)
    texts = load_texts_with_edge_cases() | {
        1000: f"a{passage[:99]}b",
        1001: f"c{passage[:99]}d",
        1002: f"e{passage[:100]}f",
        1003: f"g{passage[:100]}h",
        1004: passage[:50],
        1005: passage[50:100],
        1006: "z" * 100_000,
        1007: "ab " * 500,
        1008: generate_text(2, 60_000, "ru") + passage,
    }

    result = repeated_passages(
        spark, write_tables(tmp_path, documents=make_documents_table(texts))
    )

    sizes = {doc_id: len((text or "").encode()) for doc_id, text in texts.items()}
    actual = collect_by_key(
        result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )
    assert actual == {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in reference_remove_repeats(texts, 100).items()
    }
    assert [actual[doc_id][1] for doc_id in range(1000, 1007)] == [
        0,
        0,
        0,
        100,
        0,
        0,
        99_999,
    ]


@pytest.mark.parametrize(
    ("length", "buckets"), [(100, 1), (100, 60), (37, 25), (8, 25)]
)
def test_handles_duplicates_and_frequent_lines_at_bucket_boundaries(
    spark, length, buckets
):
    rng = Random(length)
    frequent_line = generate_text(1, 16)
    original = generate_text(2, 80, "de")
    text_factories = (
        lambda seed: original,
        lambda seed: make_near_duplicate(original, seed, 2),
        lambda seed: f"{generate_text(seed % 7, 5)} {frequent_line} {generate_text(seed % 11, 9)}",
        lambda seed: "".join(rng.choices("ab", [30, 1], k=400)),
    )
    texts = {
        doc_id: rng.choice(text_factories)(doc_id)
        for doc_id in rng.sample(range(-(2**61), 2**61), 300)
    }

    result = remove_repeats(
        make_documents_df(spark, texts, partitions=8), length, buckets
    )

    actual = {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for row in result.collect()
    }
    assert actual == reference_remove_repeats(texts, length)


def test_multikey_quicksort_is_stable_and_sorts_ranges_independently():
    keys = np.random.default_rng(0).integers(0, 3, (500, 4))
    sizes = np.array([200, 0, 1, 299])

    order, tied = multikey_quicksort(
        lambda items, depths: keys[items, depths], 4, sizes
    )

    composite_keys = [
        (range_id, *key)
        for range_id, key in zip(np.repeat(range(4), sizes), keys.tolist())
    ]
    assert order.tolist() == sorted(range(500), key=composite_keys.__getitem__)
    assert tied.tolist() == [
        False,
        *(composite_keys[a] == composite_keys[b] for a, b in zip(order, order[1:])),
    ]


def test_preserves_schema_and_utf8_character_boundaries(spark):
    passage = generate_text(3, 40)
    rows = [
        (1, f"{passage}é"),
        (1, f"{passage}é"),
        (2, f"new {passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, generate_text(4, 40))])
    )

    deduplicated_df = drop_repeated_passages(docs)

    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_chars", "cut") == [
        (1, f"{passage}é", len(passage) + 1, "the caller's"),
        (2, "new  end", 8, "the caller's"),
        (4, None, None, "the caller's"),
        (5, "", 0, "the caller's"),
    ]


def test_shuffles_text_once_and_preserves_extra_columns(spark):
    docs = make_documents_df(
        spark, {1: generate_text(1, 60), 2: f"{generate_text(1, 60)}!"}
    )
    docs = materialize(docs.selectExpr("map('a', array(1)) AS `row.copy`", "*"))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }

    with session_settings(spark, shuffle_join_conf):
        deduplicated_df = drop_repeated_passages(docs)
        shuffles = regex.findall(
            r"\(\d+\) Exchange\nInput.*", get_query_plan(deduplicated_df)
        )
        actual = {
            row.doc_id: (row["row.copy"], row.text) for row in deduplicated_df.collect()
        }

    assert sum("text#" in columns for columns in shuffles) == 1
    assert actual == {1: ({"a": [1]}, generate_text(1, 60)), 2: ({"a": [1]}, "!")}


def test_returns_one_row_per_distinct_text_with_same_id(spark):
    rows = [
        (1, generate_text(1, 200)),
        (2, generate_text(1, 200)),
        (2, "short"),
        (2, generate_text(5, 30)),
    ]

    assert [
        doc_id
        for doc_id, in collect_sorted_rows(
            remove_repeats(make_documents_df(spark, rows)), "doc_id"
        )
    ] == [1, 2, 2, 2]
