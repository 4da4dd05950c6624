"""Fault injection helpers that simulate node loss by failing a job at a given step or dropping its intermediate data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession


@contextmanager
def stopping(owner: object, function: str, after_calls: int = 0) -> Iterator[None]:
    """Patch ``function`` to fail after ``after_calls`` calls, and assert that the block raises the injected error."""
    original = getattr(owner, function)
    call_counter = count()

    def call_or_fail(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= after_calls:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, function, call_or_fail)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all executor state: shuffle outputs and cached blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
