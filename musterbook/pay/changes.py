"""Detect pay increases and decreases in the job history, regardless of the recorded action."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from musterbook.functions.figures import percent
from musterbook.operators.effective_dating import JOB_KEY
from musterbook.sources.mapping import Source, open_tables

# Same-day rows are compared in buckets of this many sequence numbers to limit skew.
EFFSEQ_BUCKET_SIZE = 4096


def pay_change_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every change in a job's annual rate, with the percentage change and days since the previous change.

    Rows with a null rate are skipped. Multiple changes on the same day are all included.
    """
    jobs_with_rate = open_tables(spark, source)["ps_job"].dropna(subset=["annual_rt"])
    rate_history = jobs_with_rate.select(
        *JOB_KEY, "effdt", F.struct("effseq", "action", "annual_rt").alias("new")
    )
    old_rate = F.col("old")
    new_rate = F.col("new.annual_rt")
    return _find_changes_by_bucket(rate_history).select(
        *JOB_KEY,
        "effdt",
        "new.effseq",
        "new.action",
        old_rate.alias("old_annual_rt"),
        new_rate.alias("new_annual_rt"),
        percent(new_rate - old_rate, old_rate).alias("change_pct"),
        "days_since_last",
    )


def _find_changes_by_bucket(rate_history: DataFrame) -> DataFrame:
    """Find rate changes without putting all of a job's rows in one window partition.

    Rows are first compared within bounded ``effseq`` buckets per day. Only a bucket's first row and first
    change depend on earlier history, so the per-job window processes one small row per bucket.
    """
    buckets = rate_history.groupBy(
        *JOB_KEY, "effdt", F.floor(F.col("new.effseq") / EFFSEQ_BUCKET_SIZE)
    ).agg(F.sort_array(F.collect_set("new")).alias("rates"))
    adjacent_pairs = F.transform(
        "rates", lambda row, i: _change_struct(row, F.get("rates", i - 1)["annual_rt"])
    )
    changes = F.filter(
        adjacent_pairs, lambda pair: pair["new"]["annual_rt"] != pair["old"]
    )
    first_candidates = (
        buckets.select(
            *JOB_KEY,
            "effdt",
            F.element_at("rates", 1).alias("new"),
            F.element_at("rates", -1)["annual_rt"].alias("closing_rate"),
            F.get(changes, 0).alias("first_within"),
        )
        .withColumn(
            "at_opening",
            _change_struct(
                F.col("new"), F.lag("closing_rate").over(_job_history_window())
            ),
        )
        .select(*JOB_KEY, "effdt", F.inline(F.array("at_opening", "first_within")))
    )
    later_changes = buckets.where(F.size("rates") > 2).select(
        *JOB_KEY, "effdt", F.inline(F.slice(changes, 2, F.size("rates")))
    )
    return _filter_rate_changes(first_candidates).unionByName(
        later_changes.withColumn("days_since_last", F.lit(0))
    )


def _filter_rate_changes(candidates: DataFrame) -> DataFrame:
    """Keep rows where ``new.annual_rt`` differs from the ``old`` rate, and add ``days_since_last``."""
    days_since_last = F.datediff("effdt", F.lag("effdt").over(_job_history_window()))
    return candidates.where("new.annual_rt <> old").withColumn(
        "days_since_last", days_since_last
    )


def _change_struct(new_row: Column, old_rate: Column) -> Column:
    return F.struct(new_row.alias("new"), old_rate.alias("old"))


def _job_history_window() -> WindowSpec:
    return Window.partitionBy(*JOB_KEY).orderBy("effdt", "new.effseq")
