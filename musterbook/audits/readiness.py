"""Validate a new source's table completeness and key integrity before setup."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.sqltext import inline_table
from musterbook.operators.joins import union_all
from musterbook.rules import REPORT_DATE
from musterbook.session import materialize
from musterbook.sources.inspection import inspect_tables
from musterbook.sources.mapping import StoredSource, TableMapping, discover_tables
from musterbook.sources.standard import TABLE_SCHEMAS, REQUIRED_TABLES, UNIQUE_TABLES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReadinessReport:
    """A data profile with one row per mapped table, plus any problems that would invalidate the views."""

    profile: DataFrame
    problems: Sequence[str]


def source_readiness(
    spark: SparkSession,
    source: StoredSource,
    as_of: date = REPORT_DATE,
    strict: bool = False,
) -> DataFrame:
    """Profile every mapped table: row count, duplicates, distinct IDs, rows with nulls and future-dated rows.

    Missing tables and columns, null keys and conflicting keys are logged as a single warning, or raised as a
    single ValueError if ``strict`` is set.
    """
    readiness = check_readiness(discover_tables(spark, source), as_of)
    if readiness.problems:
        message = "\n  ".join(["The source is not ready:", *readiness.problems])
        if strict:
            raise ValueError(message)
        log.warning(message)
    return readiness.profile


def check_readiness(mapping: TableMapping, as_of: date) -> ReadinessReport:
    """Profile all tables in one query and collect every problem instead of failing fast."""
    inspection = inspect_tables(mapping)
    problems = [
        f"{name} is required but not mapped."
        for name in REQUIRED_TABLES
        if name not in mapping
    ]
    problems += inspection.problems
    stats_df = materialize(_profile_tables(inspection.mapping, as_of))
    # Unless a table has conflicting keys, its distinct row count equals its distinct key count.
    distinct_rows = F.col("distinct_keys")
    for stats in sorted(stats_df.collect()):
        problems += _find_key_problems(stats)
        if stats.conflicting_keys:
            distinct_count = inspection.mapping[stats.table_name].distinct().count()
            distinct_rows = F.when(
                F.col("table_name") == stats.table_name, distinct_count
            ).otherwise(distinct_rows)
    profile_df = stats_df.select(
        "table_name",
        "required",
        "row_count",
        (F.col("row_count") - distinct_rows).alias("repeated_rows"),
        "distinct_ids",
        "rows_with_null",
        F.when(F.col("dated"), F.col("rows_dated_ahead")).alias("rows_dated_ahead"),
    )
    return ReadinessReport(profile_df, problems)


def _find_key_problems(stats: Row) -> Iterator[str]:
    if stats.null_keys:
        yield f"{stats.table_name} has {stats.null_keys} rows with a null key."
    if stats.conflicting_keys:
        yield f"{stats.table_name} has {stats.conflicting_keys} keys whose rows differ."
    elif stats.table_name in UNIQUE_TABLES and stats.row_count > stats.distinct_keys:
        yield f"{stats.table_name} repeats {stats.row_count - stats.distinct_keys} rows, and so would the roster."


def _profile_tables(mapping: TableMapping, as_of: date) -> DataFrame:
    """Return one row of counts per table, including empty tables."""
    metadata_rows = [
        (name, TABLE_SCHEMAS[name].required, "effdt" in TABLE_SCHEMAS[name].columns)
        for name in mapping
    ]
    metadata_df = inline_table(
        mapping.spark,
        metadata_rows,
        table_name="STRING",
        required="BOOLEAN",
        dated="BOOLEAN",
    )
    sum_cols = (
        "row_count",
        "rows_with_null",
        "rows_dated_ahead",
        "null_keys",
        "conflicting_keys",
    )
    empty_df = inline_table(
        mapping.spark,
        [],
        table_name="STRING",
        id="STRING",
        **dict.fromkeys(sum_cols, "BIGINT"),
    )
    key_profiles = [
        _profile_keys(df, name, as_of).select(empty_df.columns)
        for name, df in mapping.items()
    ]
    stats_df = (
        union_all([empty_df, *key_profiles])
        .groupBy("table_name")
        .agg(
            F.count("*").alias("distinct_keys"),
            F.count_distinct("id").alias("distinct_ids"),
            *(F.sum(column).alias(column) for column in sum_cols),
        )
    )
    return metadata_df.join(stats_df, "table_name", "left").fillna(0)


def _profile_keys(df: DataFrame, table_name: str, as_of: date) -> DataFrame:
    """Return counts per key, or per distinct row if the table has no key.

    Rows that share a key are compared by a 64-bit hash to avoid shuffling the value columns.
    """
    schema = TABLE_SCHEMAS[table_name]
    columns = list(schema.columns)
    value_cols = list(schema.values) if schema.key else []
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(F.lit(table_name), *value_cols, *map(F.isnull, value_cols))
    return (
        df.groupBy(*(schema.key or columns))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(_any_null(columns)).alias("rows_with_null"),
            F.count_if(
                F.col("effdt") > as_of if "effdt" in columns else F.lit(False)
            ).alias("rows_dated_ahead"),
            F.count_if(_any_null(schema.key or columns[:1])).alias("null_keys"),
            (F.min(row_hash) != F.max(row_hash)).cast("long").alias("conflicting_keys"),
        )
        .withColumns({"table_name": F.lit(table_name), "id": F.col(columns[0])})
    )


def _any_null(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{column} IS NULL" for column in columns))
