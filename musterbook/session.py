"""Spark session configuration and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from musterbook.sources.files import remove_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.metadataCacheTTLSeconds": "300",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Maps each shared checkpoint directory to this process's scratch subdirectory.
_own_folders: dict[str, str] = {}
# Checkpoints and temporary trial-run schemas created by this process, tracked for cleanup.
_scratch_checkpoints: list[str] = []
_scratch_schemas: list[str] = []


def build_session(
    app_name: str = "musterbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Master, memory and catalog come from the cluster config."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach and none owns."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="musterbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's subdirectory of the checkpoint directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    scratch_dir = _own_folders.setdefault(
        checkpoint_dir, f"{checkpoint_dir}/musterbook-{uuid4().hex}"
    )
    return f"{scratch_dir}/{prefix}-{uuid4().hex}"


def new_scratch_schema_name() -> str:
    """Return a unique schema name and register it for cleanup with this process's other scratch data."""
    _scratch_schemas.append(name := f"musterbook_{uuid4().hex[:12]}")
    return name


def remove_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch schemas, checkpoints and paths. Results that depend on them become unreadable."""
    while _scratch_schemas:
        spark.sql(f"DROP SCHEMA IF EXISTS {_scratch_schemas.pop()} CASCADE")
    while _scratch_checkpoints:
        remove_folder(spark, _scratch_checkpoints.pop())
    while _own_folders:
        remove_folder(spark, _own_folders.popitem()[1])


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read them back, so they are computed only once.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Like :func:`materialize`, but preserves partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    checkpointed_df = rows.checkpoint()
    _scratch_checkpoints.append(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across the actions in the block. Lost partitions are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
