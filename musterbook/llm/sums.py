"""Distributed summation of fixed-shape array statistics over a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.arrays import Batches


def sum_partition_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    partition_fn: Callable[[Batches], Iterable[np.ndarray]],
) -> np.ndarray:
    """Return the element-wise sum of the arrays that ``partition_fn`` yields across all partitions.

    Partial sums are combined in a shuffle, so the driver collects only one array regardless of the number of tasks.
    """

    def compute_partial_sum(batches: Batches) -> Batches:
        partial_sum = sum(partition_fn(batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(compute_partial_sum, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    collected = sums.toArrow()
    result = np.zeros(shape)
    result.flat[collected["cell"].to_numpy()] = collected["value"].to_numpy()
    return result
