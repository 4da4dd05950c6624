"""Helpers for inspecting Spark query plans and execution metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Make Spark plan small test tables as if they were large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
# Make AQE split skewed join partitions at a few kilobytes instead of the default 256 MB.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def capture_stages(
    spark: SparkSession, action: Callable[[], object]
) -> list[JavaObject]:
    """Run ``action`` and return the status store entry for each stage it executes."""
    spark_context = spark._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().jobsList(None).head().stageIds().head()

    start_marker_id = run_marker_stage()
    action()
    stages = [
        spark_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in range(start_marker_id + 1, run_marker_stage())
    ]
    return [stage for stage in stages if stage.status().name() != "SKIPPED"]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its stages."""
    return sum(stage.shuffleWriteRecords() for stage in capture_stages(spark, action))


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, reading every column to prevent column pruning."""
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.xxhash64(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats.collect()]
    return max(sizes) / sum(sizes)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
