"""Monthly time series over job history.

Jobs are never exploded to one row per month. Each job emits a +1 delta when it starts counting and a -1
when it stops. Deltas are aggregated by group and month before taking the running total. Months
are represented as integers; see :mod:`musterbook.functions.months`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.months import last_day, month_number
from musterbook.operators.effective_dating import (
    JOB_KEY,
    JOB_ORDER,
    job_window,
    filter_as_of,
    get_job_run_starts,
    get_latest_rows,
)


def fill_missing_months(
    counts: DataFrame, history: DataFrame, end_month: int
) -> DataFrame:
    """Zero-fill missing months in ``counts``, from the earliest month in ``history`` through ``end_month``."""
    earliest = history.select(month_number(F.min("effdt")).alias("earliest")).where(
        F.col("earliest") <= end_month
    )
    calendar = earliest.select(
        F.explode(F.sequence("earliest", F.lit(end_month))).alias("month")
    )
    return calendar.join(counts, "month", "left").fillna(0)


def get_job_month_ends(
    job_history: DataFrame, end_month: int, start_month: int | None = None
) -> DataFrame:
    """Return the latest row for each job and ``month`` in which it changed.

    Rows before ``start_month`` are clamped to that month, which keeps the shuffle small for a short series.
    """
    history = filter_as_of(job_history, last_day(end_month)).withColumn(
        "month", F.greatest(month_number("effdt"), F.lit(start_month))
    )
    return get_latest_rows(history, (*JOB_KEY, "month"), JOB_ORDER)


def build_job_spans(
    month_ends: DataFrame, columns: Sequence[str], end_month: int
) -> DataFrame:
    """Collapse runs of equal ``columns`` into ``[since, until)`` spans. Expects one row per job and ``month``."""
    until = F.lead("month", default=end_month + 1).over(job_window("month"))
    return (
        get_job_run_starts(month_ends, columns, "month")
        .withColumn("until", until)
        .withColumnRenamed("month", "since")
    )


def accumulate_months(
    deltas: DataFrame,
    key: Sequence[str],
    cumulative_columns: Sequence[str],
    end_month: int,
    flow_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``month``, from the group's first delta through ``end_month``.

    ``cumulative_columns`` become running totals, while ``flow_columns`` are summed within each month.
    The window sees one row per month, so its size is bounded by the number of months even without a partition key.
    """
    window = Window.partitionBy(*key).orderBy("changed")
    is_change_month = F.col("month") == F.col("changed")
    return (
        deltas.where(F.col("month") <= end_month)
        .groupBy(*key, F.col("month").alias("changed"))
        .agg(
            *(
                F.sum(column).alias(column)
                for column in (*cumulative_columns, *flow_columns)
            )
        )
        .withColumns(
            {column: F.sum(column).over(window) for column in cumulative_columns}
        )
        .withColumn(
            "next_change", F.lead("changed", default=end_month + 1).over(window)
        )
        .withColumn("month", F.explode(F.sequence("changed", F.col("next_change") - 1)))
        .withColumns(
            {
                column: F.when(is_change_month, F.col(column)).otherwise(0)
                for column in flow_columns
            }
        )
        .select(*key, "month", *cumulative_columns, *flow_columns)
    )


def count_people_per_month(
    spans: DataFrame, key: Sequence[str], kinds: Sequence[str], end_month: int
) -> DataFrame:
    """Count distinct people per group and ``month``, with one column per span kind.

    ``spans`` has ``emplid``, the key columns, ``kind``, and the months ``since`` (inclusive) and ``until`` (exclusive).
    Overlap with a person's earlier spans is trimmed, so concurrent jobs count once.
    The ``<kind>_spans`` columns count the spans themselves. Identical spans are pre-aggregated, so each
    person's window is bounded by the date range rather than by their number of jobs.
    """
    preceding_spans = (
        Window.partitionBy("emplid", "kind", *key)
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = (
        spans.where("since < until")
        .groupBy("emplid", "kind", *key, "since", "until")
        .count()
        .withColumn(
            "uncovered",
            F.least(F.greatest("since", F.max("until").over(preceding_spans)), "until"),
        )
        .selectExpr(
            "*",
            "stack(3, since, 0, 1, uncovered, 1, 0, until, -1, -1) AS (month, people, spans)",
        )
    )
    delta_columns = {}
    for kind in kinds:
        delta_columns[kind] = F.when(F.col("kind") == kind, F.col("people")).otherwise(
            0
        )
        delta_columns[f"{kind}_spans"] = F.when(
            F.col("kind") == kind, F.col("spans") * F.col("count")
        ).otherwise(0)
    return accumulate_months(
        deltas.withColumns(delta_columns), key, list(delta_columns), end_month
    )
