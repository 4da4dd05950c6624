"""Repartitioning that scales the partition count with the input size to keep per-task memory bounded.

Spark sizes tasks by the compressed bytes they read. That is too coarse when rows compress to a few bytes, or are
exploded after the shuffle, and each one then occupies an entry in a hash table or sort buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_UNKNOWN_BYTES = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the total size in bytes of the source tables of ``df``, or None if any table's size is unknown.

    Spark's estimate for the DataFrame itself is unusable after a join, where it multiplies the sizes of both sides.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_BYTES else None


def deal(df: DataFrame, num_partitions: int, *partition_cols: str) -> DataFrame:
    """Repartition by ``partition_cols`` into at least ``num_partitions`` partitions, and at least one per core.

    Spark won't coalesce these partitions. Aggregations and windows keyed on these columns, or a superset of them,
    need no additional shuffle.
    """
    spark = df.sparkSession
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    # Spark eliminates a shuffle identical to the previous one, and would then coalesce that shuffle's partitions.
    if num_partitions == int(spark.conf.get(SHUFFLE_PARTITIONS)):
        num_partitions += 1
    return df.repartition(num_partitions, *partition_cols)
