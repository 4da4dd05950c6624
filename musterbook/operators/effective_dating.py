"""Queries on effective-dated tables, where a row is valid from its ``effdt`` until the next row for its key.

History is first deduplicated with :func:`get_latest_rows`, so downstream windows see at most one row
per key and day, regardless of duplicates or same-day corrections.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from musterbook.functions.sqltext import day
from musterbook.operators.sizing import deal

# Key columns that identify a job, and sort columns that order its history.
JOB_KEY = ("emplid", "empl_rcd")
JOB_ORDER = ("effdt", "effseq")


def job_window(order: str = "effdt") -> WindowSpec:
    """Return a window partitioned by job. Rows must already be unique per job and ``order`` value."""
    return Window.partitionBy(*JOB_KEY).orderBy(order)


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key, ranked by ``order`` descending.

    Spark also applies the ``row_number = 1`` filter before the shuffle, so each task emits one row
    per key and hot keys don't cause skew.
    """
    latest_first = Window.partitionBy(*key).orderBy(*map(F.desc, order))
    return (
        df.withColumn("_recency", F.row_number().over(latest_first))
        .where("_recency = 1")
        .drop("_recency")
    )


def filter_as_of(df: DataFrame, as_of: date, column: str = "effdt") -> DataFrame:
    """Return the rows dated on or before ``as_of``."""
    return df.where(F.col(column) <= as_of)


def in_force(
    history: DataFrame,
    key: Sequence[str],
    as_of: date,
    order: Sequence[str] = ("effdt",),
) -> DataFrame:
    """Return each key's effective row as of a date. ``order`` is the date column followed by its tie-breakers."""
    return get_latest_rows(filter_as_of(history, as_of, order[0]), key, order)


def get_jobs_as_of(job_history: DataFrame, as_of: date) -> DataFrame:
    """Return each job's effective row as of a date."""
    return in_force(job_history, JOB_KEY, as_of, JOB_ORDER)


def get_jobs_as_of_sql(job_table: str, as_of: date | None) -> str:
    """Return :func:`get_jobs_as_of` as SQL for a catalog view. If ``as_of`` is None, it uses the date at query time."""
    return f"""
        SELECT * EXCEPT (recency)
        FROM (
            SELECT *, row_number() OVER (PARTITION BY emplid, empl_rcd ORDER BY effdt DESC, effseq DESC) AS recency
            FROM {job_table}
            WHERE effdt <= {day(as_of)}
        )
        WHERE recency = 1"""


def get_end_of_day_jobs(job_history: DataFrame) -> DataFrame:
    """Return the row with the highest ``effseq`` for each job and effective date."""
    return get_latest_rows(job_history, (*JOB_KEY, "effdt"), ("effseq",))


def get_job_run_starts(
    df: DataFrame, columns: Sequence[str], order: str = "effdt"
) -> DataFrame:
    """Return the first row of each run of equal ``columns`` (null-safe). Expects one row per job and ``order`` value."""
    state = F.struct(*columns)
    unchanged = state.eqNullSafe(F.lag(state).over(job_window(order)))
    return (
        df.select(*JOB_KEY, order, *columns, unchanged.alias("_unchanged"))
        .where("NOT _unchanged")
        .drop("_unchanged")
    )


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    event_date: str,
    min_partitions: int | None = None,
) -> DataFrame:
    """Attach the history row effective on each event's date, if any, as the struct ``in_force``.

    Both sides are unioned into one timeline and the history is forward-filled, so an event never matches
    multiple rows. ``history`` must have one row per key and day. Aggregate the events to the same
    grain to bound the rows per key by the number of days. The timeline is sorted in at least
    ``min_partitions`` partitions; if None, Spark chooses the number.
    """
    changes = history.select(
        *key, F.col("effdt").alias("_day"), F.struct("*").alias("_change")
    )
    timeline = changes.unionByName(
        events.withColumn("_day", F.col(event_date)), allowMissingColumns=True
    )
    if min_partitions is not None:
        timeline = deal(timeline, min_partitions, *key)
    is_event = F.col("_change").isNull()
    fill_window = (
        Window.partitionBy(*key)
        .orderBy(F.asc_nulls_first("_day"), is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = timeline.withColumn(
        "in_force", F.last("_change", ignorenulls=True).over(fill_window)
    )
    return forward_filled.where(is_event).select(*events.columns, "in_force")
