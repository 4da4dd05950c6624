"""Validate medians, ranks and row numbers against pure Python reference results."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from musterbook.functions.sqltext import inline_table
from musterbook.operators.aggregation import summarize
from musterbook.operators.formulas import aggregate, row_count
from musterbook.operators.ordering import add_sort_order, top, rank_distinct_values
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.plans import LARGE_DATA_CONF, session_settings


@pytest.fixture(scope="module")
def groups():
    rng = Random(4)
    cents_by_group = {
        "one": [5],
        "two far apart": [1, 10**12],
        "all equal": [4_100_000] * 50,
        "copies up to the middle": [100] * 5 + [101] * 5,
        "copies across the middle": [1, 2, 2, 2, 2, 900],
        "both signs": [-500, -1, 0, 0, 3, 7_000],
        "one block": [rng.randrange(5_000_000, 5_000_300) for _ in range(200)],
        None: [rng.randrange(-(10**7), 10**8) for _ in range(301)],
    }
    return {
        group: [Decimal(value) / 100 for value in values]
        for group, values in cents_by_group.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    return inline_table(spark, records, name="STRING", pay="DECIMAL(18,2)")


def test_median_per_group(groups, rows):
    actual = collect_by_key(
        summarize(rows, ["name"], {"median": aggregate("median", "pay")}),
        "name",
        "median",
    )

    assert actual == {group: float(median(values)) for group, values in groups.items()}


def test_median_overall(groups, rows):
    expected = median(value for values in groups.values() for value in values)

    assert collect_sorted_rows(
        summarize(rows, [], {"median": aggregate("median", "pay")})
    ) == [(float(expected),)]


@pytest.mark.parametrize("beside", [{}, {"rows": row_count()}])
def test_median_is_null_for_groups_without_values(rows, groups, beside):
    aggregations = {
        "median": aggregate("median", "pay", where="name = 'one'"),
        **beside,
    }

    assert collect_by_key(
        summarize(rows, ["name"], aggregations), "name", "median"
    ) == {**dict.fromkeys(groups), "one": 0.05}


def test_median_of_large_integers_does_not_overflow(spark):
    df = inline_table(spark, [[2**31 - 1], [2**31 - 2]], size="INT")

    assert collect_sorted_rows(
        summarize(df, [], {"median": aggregate("median", "size")})
    ) == [(2**31 - 1.5,)]


def test_rank_distinct_values(groups, rows):
    expected = {
        (group, value, frequency, sum(other < value for other in values), len(values))
        for group, values in groups.items()
        for value, frequency in Counter(values).items()
    }

    assert (
        set(
            collect_sorted_rows(
                rank_distinct_values(rows, ["name"], "pay"),
                "name",
                "pay",
                "copies",
                "earlier",
                "overall",
            )
        )
        == expected
    )


@pytest.mark.parametrize("size", [0, 1, 5_000])
def test_rows_are_numbered_across_partitions(spark, size):
    with session_settings(spark, LARGE_DATA_CONF):
        actual = collect_by_key(
            add_sort_order(spark.range(size).repartition(5), F.desc("id")),
            "id",
            "sort_order",
        )

    assert actual == {row_id: size - row_id for row_id in range(size)}


def test_top_returns_first_n_rows_with_row_numbers(spark):
    assert collect_sorted_rows(top(spark.range(100), 3, F.desc("id"))) == [
        (1, 99),
        (2, 98),
        (3, 97),
    ]
