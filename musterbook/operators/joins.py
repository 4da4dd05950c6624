"""Join and union helpers for inputs of unknown size, skewed or null keys, and mismatched schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.sqltext import in_list

BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024
# Maximum number of values in an IN filter pushed down to a scan.
MAX_FILTER_VALUES = 1_000
# Number of buckets that a salted join splits each key's rows into.
NUM_SALT_BUCKETS = 64


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes. Spark treats an unknown size as very large."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is known and within the broadcast threshold."""
    return estimate_size_bytes(df) <= BROADCAST_THRESHOLD_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. Larger inputs are shuffled, and Spark splits any skewed partitions."""
    return F.broadcast(df) if is_broadcastable(df) else df


def filter_by_batch_keys(df: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter ``df``, before any shuffle, to the ``column`` values found in a materialized or cached ``batch``.

    Small key sets become an IN filter, which lets scans skip pages of sorted files. Larger sets use a semi join.
    """
    batch_keys = batch.select(column).distinct()
    collected_keys = [value for (value,) in batch_keys.take(MAX_FILTER_VALUES + 1)]
    if len(collected_keys) <= MAX_FILTER_VALUES and None not in collected_keys:
        return df.where(in_list(column, collected_keys))
    return null_safe_join(df, broadcast_if_small(batch_keys), [column], "left_semi")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` with null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {column: f"_right_{column}" for column in key}
    conditions = [
        F.col(column).eqNullSafe(F.col(other))
        for column, other in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def skew_join(
    many: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that Spark can split a hot key in ``many`` across tasks. Supports inner, left, semi and anti joins.

    Spark only splits a skewed partition if both sides come directly from the join's own shuffles, and a side
    just grouped by the join key isn't reshuffled. Adding the key's hash to the join key forces both shuffles.
    """
    many, other = (
        side.withColumn("_key_hash", F.xxhash64(*key)) for side in (many, other)
    )
    return many.join(other, [*key, "_key_hash"], how).drop("_key_hash")


def salted_join(
    many: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted :func:`skew_join`, which distributes hot keys even below Spark's skew threshold.

    Each key's rows are assigned to salt buckets by hashing ``salt_by``, and ``other`` is replicated only to
    non-empty buckets. ``many`` is read twice, so it should be materialized.
    """
    salted = many.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS))
    )
    salts_by_key = salted.groupBy(*key).agg(F.collect_set("_salt").alias("_salt"))
    replicated = other.join(salts_by_key, list(key)).withColumn(
        "_salt", F.explode("_salt")
    )
    return skew_join(salted, replicated, [*key, "_salt"], how).drop("_salt")


def skew_join_sql(
    many: str,
    other: str,
    key: Sequence[str],
    how: str = "INNER",
    extra_condition: str = "true",
) -> str:
    """Return :func:`skew_join` as SQL for a catalog view, with ``extra_condition`` added to the ON clause.

    The hash appears only in the join condition. As a column, it would add incompressible bytes to each shuffle.
    """

    def build_hash_expr(side: str) -> str:
        columns = ", ".join(f"{side}.{column}" for column in key)
        return f"xxhash64({columns})"

    key_condition = " AND ".join(f"many.{column} = other.{column}" for column in key)
    # Force a sort-merge join: the data compresses so well that Spark would broadcast millions of rows based on file size.
    return f"""
        SELECT /*+ MERGE(many) */ many.*, other.* EXCEPT ({", ".join(key)})
        FROM {many} AS many
        {how} JOIN {other} AS other
        ON {key_condition} AND {build_hash_expr("many")} = {build_hash_expr("other")} AND {extra_condition}"""


def join_per_person(
    jobs: DataFrame, person_dfs: Sequence[DataFrame], how: str
) -> DataFrame:
    """Combine DataFrames with one row per person, then join ``jobs`` to them with an inner or left :func:`skew_join`."""
    people = reduce(
        lambda left, right: left.join(
            right, "emplid", "full" if how == "left" else how
        ),
        person_dfs,
    )
    return skew_join(jobs, people, ["emplid"], how)
