"""Tests for SQL literal quoting and word tokenization."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from musterbook.functions.sqltext import inline_table, literal, in_list, sql_over
from musterbook.functions.words import most_words, words
from tests.awkward import EDGE_CASE_STRINGS
from tests.comparison import collect_sorted_rows

# Synthetic SQL injection inputs that would alter a statement if left unescaped.
INJECTION_STRINGS = [
    "'; DROP TABLE ps_job; --",
    "\\'",
    "${spark.app.name}",
    "{rows}",
    ":name ?",
    "\\u0041",
    "100\\%",
]


def test_string_literals_round_trip_through_sql(spark):
    strings = [*EDGE_CASE_STRINGS, *INJECTION_STRINGS]

    result_df = sql_over(
        {"rows": spark.range(1)},
        lambda names: f"SELECT {literal(strings)} FROM {names['rows']}",
    )

    assert result_df.first()[0] == strings


def test_literal_rejects_unsupported_type():
    with pytest.raises(TypeError, match="dict"):
        literal({})


def test_empty_lists_produce_valid_sql(spark):
    assert inline_table(spark, [], number="INT").dtypes == [("number", "int")]
    assert collect_sorted_rows(spark.range(3).where(in_list("id", []))) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("AVG pay, by job-group", ["avg", "pay", "by", "job", "group"]),
        ("Été_2025 m²x", ["Été", "2025", "m", "x"]),
    ],
)
def test_words_splits_text_into_alphanumeric_tokens(spark, text, expected):
    assert spark.range(1).select(words(F.lit(text))).first()[0] == expected
    assert most_words(text) >= len(expected)
