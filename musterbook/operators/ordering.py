"""Exact medians, ranks and row numbers without shuffling a whole group to a single task.

Each group is split into range blocks along its sort order. One window runs over the block totals and
another within each block, so neither processes the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from musterbook.operators.joins import broadcast_if_small, null_safe_join
from musterbook.session import checkpoint, materialize

# Log-scale blocks are about 0.4% wide, so the range of an 18-digit decimal needs fewer than 20,000 blocks.
_BLOCKS_PER_LOG_UNIT = 256


class Aggregator(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right))
MAX = Aggregator(F.max, F.greatest)


def add_running_aggregate(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    block_id: Column,
    column: str,
    aggregator: Aggregator = SUM,
) -> DataFrame:
    """Add the aggregate of ``column`` over the group's preceding rows (``earlier``) and all its rows (``overall``).

    ``order`` must be unique within a group, and ``block_id`` must be non-decreasing in that order.
    """
    with_blocks = df.withColumn("_block", block_id)
    block_totals = _aggregate_across_blocks(with_blocks, key, column, aggregator).drop(
        column
    )
    return _aggregate_within_blocks(
        null_safe_join(with_blocks, block_totals, [*key, "_block"]),
        key,
        order,
        column,
        aggregator,
    )


def rank_distinct_values(df: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """Return each group's distinct non-null values with their frequency (``copies``) and ``earlier``/``overall`` row counts."""
    counts = (
        df.dropna(subset=[column])
        .groupBy(*key, column)
        .agg(F.count("*").alias("copies"))
    )
    return add_running_aggregate(counts, key, column, _block_id(column), "copies")


def is_median_row() -> Column:
    """Return a predicate for the one or two :func:`rank_distinct_values` rows that determine a group's median."""
    preceding_count = F.zeroifnull("earlier")
    return F.col("overall").between(
        2 * preceding_count, 2 * (preceding_count + F.col("copies"))
    )


def find_middle_values(
    df: DataFrame, key: Sequence[str], column: str, weight: Column
) -> DataFrame:
    """Return the one or two middle values of each group, counting each row ``weight`` times. Reads ``df`` twice.

    The first pass runs eagerly and counts rows per block to locate the blocks containing the median. The second
    processes only those blocks, so very few values are shuffled.
    """
    with_blocks = df.dropna(subset=[column]).select(
        *key, column, _block_id(column), weight.alias("copies")
    )
    median_blocks = materialize(
        _aggregate_across_blocks(with_blocks, key, "copies", SUM)
        .where(is_median_row())
        .drop("copies")
    )
    candidates = (
        null_safe_join(with_blocks, broadcast_if_small(median_blocks), [*key, "_block"])
        .groupBy(*median_blocks.columns, column)
        .agg(F.sum("copies").alias("copies"))
    )
    return (
        _aggregate_within_blocks(candidates, key, column, "copies", SUM)
        .where(is_median_row())
        .select(*key, column)
    )


def midpoint(column: str) -> Column:
    """Average a group's middle values to get its median."""
    return F.avg(column).cast("double")


def add_sort_order(df: DataFrame, *order: Column) -> DataFrame:
    """Sort all rows and add a global, 1-based ``sort_order`` column.

    Rows are range-partitioned, sorted and numbered within each partition. Only per-partition statistics are
    collected, to compute the offsets. The checkpoint keeps partition boundaries stable across both steps.
    """
    position_columns = {
        "_partition": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    indexed = checkpoint(df.orderBy(*order).withColumns(position_columns))
    partition_stats = sorted(
        indexed.groupBy("_partition").agg(F.min("_id"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        partition: start - first_id
        for (partition, first_id, _), start in zip(partition_stats, starts)
    }
    offset = F.lit(
        [offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)]
    )[F.col("_partition")]
    return indexed.select(
        (F.col("_id") + offset).cast("int").alias("sort_order"), *df.columns
    )


def top(df: DataFrame, limit: int, *order: Column) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, with a 1-based ``sort_order`` column."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(row_number.alias("sort_order"), "*")


def _block_id(column: str) -> Column:
    value = F.col(column).cast("double")
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT).alias(
        "_block"
    )


def _aggregate_across_blocks(
    df: DataFrame, key: Sequence[str], column: str, aggregator: Aggregator
) -> DataFrame:
    """Return one row per block, with aggregates for the block, preceding blocks (``earlier``) and group (``overall``)."""
    agg_expr = aggregator.aggregate(column)
    group_window = Window.partitionBy(*key)
    block_totals = df.groupBy(*key, "_block").agg(agg_expr.alias(column))
    return block_totals.withColumns(
        {
            "earlier": agg_expr.over(_preceding_rows_window(group_window, "_block")),
            "overall": agg_expr.over(group_window),
        }
    )


def _aggregate_within_blocks(
    df: DataFrame, key: Sequence[str], order: str, column: str, aggregator: Aggregator
) -> DataFrame:
    """Extend ``earlier``, which covers preceding blocks, to include the preceding rows in the current block."""
    block_running_agg = aggregator.aggregate(column).over(
        _preceding_rows_window(Window.partitionBy(*key, "_block"), order)
    )
    return df.withColumn(
        "earlier", aggregator.merge(F.col("earlier"), block_running_agg)
    ).drop("_block")


def _preceding_rows_window(window: WindowSpec, order: str) -> WindowSpec:
    return window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
