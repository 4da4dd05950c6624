"""Turnover rates: terminated employees relative to active headcount.

A termination occurs when a job's end-of-day status is 'T' and wasn't on the previous day. This excludes
terminations reversed on the same day, later corrections to an already terminated job, and
retirements.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.codes import ACTIVE, TERMINATED
from musterbook.functions.derived import service_line
from musterbook.functions.figures import null_as_false, percent
from musterbook.functions.months import (
    last_closed_month,
    last_day,
    month_number,
    month_start,
)
from musterbook.operators.effective_dating import (
    job_window,
    filter_as_of,
    get_end_of_day_jobs,
    get_job_run_starts,
)
from musterbook.operators.monthly import count_people_per_month, fill_missing_months
from musterbook.operators.ordering import top
from musterbook.plans.parts import DEPARTMENT, Part
from musterbook.rules import DEFAULT_RULES, REPORT_DATE, Rules
from musterbook.sources.mapping import (
    Source,
    open_site_tables,
    open_tables,
    resolve_tables,
)
from musterbook.sources.stored_table import StoredTable
from musterbook.sources.target import TargetLike, open_target

ACTION_REASON = Part(
    "ps_actn_reason_tbl", ("action", "action_reason"), {"reason": "descr"}
)


def get_terminations(jobs: DataFrame, as_of: date) -> DataFrame:
    """Return the job rows that record a termination on or before ``as_of``."""
    return (
        get_end_of_day_jobs(filter_as_of(jobs, as_of))
        .withColumn("ends", _is_termination())
        .where("ends")
        .drop("ends")
    )


def compute_monthly_counts(
    jobs: DataFrame, group_by: Sequence[str], end_month: int
) -> DataFrame:
    """Count the people ``active`` at month end and ``leaving`` during the month, by group and month number."""
    effective_month = month_number("effdt")
    next_change_month = F.lead(effective_month, default=end_month + 1).over(
        job_window()
    )
    spans = (
        get_job_run_starts(
            get_end_of_day_jobs(filter_as_of(jobs, last_day(end_month))),
            ["empl_status", *group_by],
        )
        .withColumn(
            "kind",
            F.when(null_as_false(ACTIVE), "active").when(_is_termination(), "leaving"),
        )
        .withColumns(
            {
                "since": effective_month,
                "until": F.when(null_as_false(ACTIVE), next_change_month).otherwise(
                    effective_month + 1
                ),
            }
        )
        .dropna(subset=["kind"])
    )
    return count_people_per_month(spans, group_by, ["active", "leaving"], end_month)


def turnover_monthly(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    target: TargetLike = None,
) -> DataFrame:
    """Write monthly turnover by department, as terminations divided by the mean of opening and closing headcount."""
    target = open_target(spark, target)
    opening_headcount = F.lag("active", default=0).over(
        Window.partitionBy("deptid").orderBy("month")
    )
    headcount_sum = F.col("opening_headcount") + F.col("closing_headcount")
    turnover = (
        compute_monthly_counts(
            resolve_tables(target, source)["ps_job"],
            ["deptid"],
            last_closed_month(as_of),
        )
        .withColumn("opening_headcount", opening_headcount)
        .select(
            month_start(F.col("month")).alias("month"),
            "deptid",
            "opening_headcount",
            F.col("active").alias("closing_headcount"),
            F.col("leaving").alias("terminations"),
        )
        .where(headcount_sum + F.col("terminations") > 0)
        .withColumn("turnover_pct", percent("terminations", headcount_sum / 2))
        .withColumn("annualized_pct", 12 * F.col("turnover_pct"))
    )
    comment = "Terminations against mean active headcount, per department and month"
    return StoredTable(target, "turnover_monthly", comment).replace(turnover)


def turnover_trend(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute company-wide annualized and trailing twelve-month turnover for every month of history."""
    jobs = open_tables(spark, source)["ps_job"]
    end_month = last_closed_month(as_of)
    # Unpartitioned windows are safe here because there is only one row per month.
    month_window = Window.orderBy("month")
    trailing_window = month_window.rowsBetween(-11, Window.currentRow)
    trailing_pct = percent(
        F.sum("leaving").over(trailing_window),
        F.avg("avg_headcount").over(trailing_window),
    )
    return (
        fill_missing_months(
            compute_monthly_counts(jobs, [], end_month), jobs, end_month
        )
        .withColumn(
            "avg_headcount",
            (F.col("active") + F.lag("active", default=0).over(month_window)) / 2,
        )
        .withColumn(
            "trailing_12m_pct",
            F.when(F.count("*").over(trailing_window) == 12, trailing_pct),
        )
        .select(
            month_start(F.col("month")).alias("month"),
            F.col("active").alias("closing_headcount"),
            "avg_headcount",
            F.col("leaving").alias("terminations"),
            percent(12 * F.col("leaving"), "avg_headcount").alias("annualized_pct"),
            "trailing_12m_pct",
        )
    )


def top_turnover_departments(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    count: int = 10,
    min_headcount: int = 5,
) -> DataFrame:
    """Return the departments with the highest turnover over the last twelve months.

    Those with a mean headcount below ``min_headcount`` are excluded, as one termination would distort their rate.
    """
    tables = open_tables(spark, source)
    end_month = last_closed_month(as_of)
    month_offset = month_number("effdt") - (end_month - 11)
    # Encode the twelve month ends as a bitmask, so a person's jobs can be combined with bitwise OR.
    remaining_months_mask = (
        2**12 - F.pow(2, F.greatest(month_offset, F.lit(0)))
    ).cast("int")
    effective_months_mask = remaining_months_mask - F.lead(
        remaining_months_mask, default=0
    ).over(job_window())
    departments = (
        get_end_of_day_jobs(filter_as_of(tables["ps_job"], last_day(end_month)))
        .withColumn(
            "month_ends",
            F.when(null_as_false(ACTIVE), effective_months_mask).otherwise(0),
        )
        .withColumn("leaves", _is_termination() & (month_offset >= 0))
        .where("deptid IS NOT NULL AND (month_ends > 0 OR leaves)")
        .groupBy("deptid", "emplid")
        .agg(
            F.bit_count(F.bit_or("month_ends")).alias("months"),
            F.bool_or("leaves").alias("leaves"),
        )
        .groupBy("deptid")
        .agg(
            F.count_if("leaves").alias("terminations"), F.sum("months").alias("months")
        )
        .where(F.col("months") >= 12 * min_headcount)
        .join(DEPARTMENT.in_force(tables, as_of), "deptid", "left")
        .select(
            "deptid",
            "dept_name",
            "terminations",
            (F.col("months") / 12).alias("avg_headcount"),
            percent(12 * F.col("terminations"), "months").alias("turnover_pct"),
        )
    )
    return top(departments, count, F.desc("turnover_pct"), F.asc("deptid"))


def termination_reasons(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count terminations by year, service line and reason, with each reason's share of its year and service line.

    ``reason`` is the description from the optional action reason lookup table, falling back to the code.
    """
    tables = open_site_tables(spark, source)
    group_columns = {
        "termination_year": F.year("effdt"),
        "service_line": F.expr(service_line(rules)),
    }
    counts = (
        get_terminations(tables["ps_job"], as_of)
        .withColumns(group_columns)
        .groupBy(*group_columns, *ACTION_REASON.key)
        .agg(
            F.count("*").alias("terminations"),
            F.count_distinct("emplid").alias("people"),
        )
    )
    reason = F.col("action_reason")
    if ACTION_REASON.table in tables:
        counts = counts.join(
            ACTION_REASON.in_force(tables, as_of), list(ACTION_REASON.key), "left"
        )
        reason = F.coalesce("reason", reason)
    share = percent(
        "terminations", F.sum("terminations").over(Window.partitionBy(*group_columns))
    )
    return counts.select(
        *group_columns,
        *ACTION_REASON.key,
        reason.alias("reason"),
        "terminations",
        "people",
        share.alias("share_pct"),
    )


def _is_termination() -> Column:
    """Return whether a row changes its job's status to terminated. Assumes at most one row per job per day."""
    return null_as_false(TERMINATED) & ~F.lag(
        null_as_false(TERMINATED), default=False
    ).over(job_window())
