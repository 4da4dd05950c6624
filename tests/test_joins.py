"""Tests for joins on skewed and null keys."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from musterbook.functions.sqltext import inline_table, sql_over
from musterbook.operators.effective_dating import as_of_join
from musterbook.operators.joins import (
    is_broadcastable,
    filter_by_batch_keys,
    null_safe_join,
    skew_join,
    skew_join_sql,
)
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.plans import (
    LARGE_DATA_CONF,
    LOW_SKEW_THRESHOLD_CONF,
    max_partition_fraction,
    get_query_plan,
    session_settings,
)


@pytest.fixture
def many(spark):
    """Return a skewed DataFrame: a third of the keys are 'hot', a sixth 'warm', and the rest uniform or null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN 'warm' WHEN id % 1000 > 2 THEN string(id % 997) END"
    return spark.range(0, 600_000, numPartitions=8).selectExpr(f"{key_expr} AS key")


@pytest.fixture
def one(spark):
    keys_df = (
        spark.range(900)
        .selectExpr("string(id) AS key")
        .union(inline_table(spark, [["hot"], ["warm"]], k="STRING"))
    )
    return keys_df.selectExpr("*", "length(key) AS partner")


def count_joined_pairs(df):
    return collect_sorted_rows(df.groupBy("key", "partner").count())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_standard_join_with_balanced_partitions(
    spark, many, one, how
):
    many = many.withColumn("payload", F.rand(0))
    lookup_df = one.groupBy("key").agg(F.min("partner").alias("partner"))

    def build_query(names):
        return skew_join_sql(names["many"], names["other"], ["key"], how)

    with session_settings(spark, LARGE_DATA_CONF | LOW_SKEW_THRESHOLD_CONF):
        baseline_df = many.join(lookup_df, "key", how)
        for joined_df in skew_join(many, lookup_df, ["key"], how), sql_over(
            dict(many=many, other=lookup_df), build_query
        ):
            assert count_joined_pairs(joined_df) == count_joined_pairs(baseline_df)
            assert (
                max_partition_fraction(joined_df)
                < 0.1
                < 0.3
                < max_partition_fraction(baseline_df)
            )


def test_skew_join_sql_shuffles_only_input_columns(spark, many, one):
    joined_df = sql_over(
        dict(many=many, other=one),
        lambda names: skew_join_sql(*names.values(), ["key"]),
    )

    shuffled_columns = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]",
        re.sub(r"#\d+L?", "", get_query_plan(joined_df)),
    )

    assert set(shuffled_columns) == {", ".join(many.columns), ", ".join(one.columns)}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "partners", [[], [(None, 1), ("", 2), ("a", 3), ("a", 3), ("a", None)]]
)
def test_skew_join_sql_matches_standard_join_on_null_duplicate_and_unmatched_keys(
    spark, how, partners
):
    left_df = inline_table(spark, zip([None, "", "a", "a", "b"]), key="STRING")
    right_df = inline_table(spark, partners, key="STRING", partner="INT")

    joined_df = sql_over(
        dict(many=left_df, other=right_df),
        lambda names: skew_join_sql(*names.values(), ["key"], how),
    )

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize(
    "wanted", [[], ["hot", "7", "it's gone"], ["7", None], list(map(str, range(1_500)))]
)
def test_filter_by_batch_keys_handles_any_batch_size(spark, many, wanted):
    counts_by_key = collect_by_key(many.groupBy("key").count(), "key", "count")

    filtered_df = filter_by_batch_keys(
        many, spark.createDataFrame(list(zip(wanted)), "key STRING"), "key"
    )

    assert collect_by_key(filtered_df.groupBy("key").count(), "key", "count") == {
        key: counts_by_key[key] for key in counts_by_key.keys() & wanted
    }


def test_is_broadcastable_requires_known_small_size(spark):
    assert is_broadcastable(spark.range(1_000))
    assert not is_broadcastable(spark.range(100_000_000))
    assert not is_broadcastable(spark.createDataFrame([(1,)], "size_unknown INT"))


def test_null_safe_join_matches_null_keys(spark):
    left_df = inline_table(spark, [(None,), ("",), ("a",)], key="STRING")
    right_df = inline_table(spark, [(None, 1), ("a", 2)], key="STRING", value="INT")

    assert collect_sorted_rows(null_safe_join(left_df, right_df, ["key"], "left")) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]
    assert collect_sorted_rows(
        null_safe_join(left_df, right_df, ["key"], "left_anti")
    ) == [("",)]


def test_as_of_join_matches_same_day_version_even_with_null_value(spark):
    def jan_date(day):
        return day and date(2025, 1, day)

    versions = [("a", jan_date(10), "x"), ("a", jan_date(20), None)]
    history_df = inline_table(
        spark, versions, key="STRING", effdt="DATE", value="STRING"
    )
    dates = [("a", jan_date(day)) for day in (None, 9, 10, 19, 20)] + [
        ("b", jan_date(15))
    ]

    joined_df = as_of_join(
        inline_table(spark, dates, key="STRING", on="DATE"), history_df, ["key"], "on"
    )

    assert collect_sorted_rows(
        joined_df, "key", "on", "in_force.effdt", "in_force.value"
    ) == [
        ("a", None, None, None),
        ("a", jan_date(9), None, None),
        ("a", jan_date(10), jan_date(10), "x"),
        ("a", jan_date(19), jan_date(10), "x"),
        ("a", jan_date(20), jan_date(20), None),
        ("b", jan_date(15), None, None),
    ]
