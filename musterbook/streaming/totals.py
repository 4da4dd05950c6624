"""Running totals per group, updated exactly once per micro-batch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.operators.joins import union_all
from musterbook.sources.stored_table import StoredTable
from musterbook.sources.target import Target

# Table property that records the as-of date and rules used to compute the totals.
COUNTED_FOR_PROPERTY = "musterbook.counted_for"


class RunningTotals:
    """A table of running totals, created if it doesn't exist.

    ``key`` and ``sums`` map the grouping columns and summed columns, respectively, to their data types.

    Every row stores the last applied batch ID and the table is replaced atomically, so replayed batches are
    always detected. Groups whose sums return to zero are retained so that the batch ID isn't lost.
    """

    def __init__(
        self, target: Target, name: str, key: Mapping[str, str], sums: Mapping[str, str]
    ):
        self.table = StoredTable(target, name, "Running totals of a stream")
        self.key, self.sums = key, sums
        columns = {**key, **sums, "last_batch": "INT"}
        self.table.create(
            StructType.fromDDL(
                ", ".join(f"{column} {dtype}" for column, dtype in columns.items())
            )
        )

    def add(self, changes: DataFrame, number: int) -> None:
        """Add ``changes`` to the totals, unless batch ``number`` has already been applied."""
        current_totals = self.table.read()
        if current_totals.where(F.col("last_batch") >= number).isEmpty():
            self.reset(union_all([current_totals, changes]), number)

    def reset(self, df: DataFrame, number: int) -> None:
        """Overwrite the totals with the sums of ``df`` and record ``number`` as the last applied batch ID."""
        self.table.remove_own_superseded_folders()
        sum_exprs = (
            F.sum(column).cast(dtype).alias(column)
            for column, dtype in self.sums.items()
        )
        self.table.replace(
            df.groupBy(*self.key)
            .agg(*sum_exprs)
            .withColumn("last_batch", F.lit(number))
        )
