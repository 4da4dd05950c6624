"""Job history as validity intervals with start and end dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.figures import null_as_false
from musterbook.operators.effective_dating import (
    JOB_KEY,
    job_window,
    filter_as_of,
    get_end_of_day_jobs,
    get_job_run_starts,
)
from musterbook.operators.joins import broadcast_if_small, union_all
from musterbook.plans.parts import DEPARTMENT
from musterbook.rules import REPORT_DATE
from musterbook.sources.mapping import Source, open_tables


def job_intervals(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build one SCD Type 2 interval per job and effective date, ending at the next change (exclusive).

    Each interval holds the end-of-day values; ``is_current`` flags the one that contains ``as_of``.
    """
    values = F.struct(
        "effseq", "empl_status", "action", "deptid", "jobcode", "annual_rt"
    )
    return (
        open_tables(spark, source)["ps_job"]
        .groupBy(*JOB_KEY, F.col("effdt").alias("valid_from"))
        .agg(
            F.max_by(values, "effseq").alias("closing"),
            F.count_distinct("effseq").alias("rows_that_day"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(job_window("valid_from")))
        .withColumn(
            "is_current",
            (F.col("valid_from") <= as_of) & ~null_as_false(F.col("valid_to") <= as_of),
        )
        .select(
            *JOB_KEY,
            "valid_from",
            "valid_to",
            "closing.*",
            "rows_that_day",
            "is_current",
        )
    )


def assignment_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return each job's department assignment periods, split whenever the department is renamed or closed.

    Job history is first collapsed into assignments. Each is then range-joined to only the overlapping
    name periods of its department, of which the setup table has just a few.
    """
    tables = open_tables(spark, source)
    assignments = get_job_run_starts(
        get_end_of_day_jobs(tables["ps_job"]), ["deptid"]
    ).withColumn("moved_on", F.lead("effdt").over(job_window()))
    name_periods = broadcast_if_small(
        _build_department_name_periods(tables[DEPARTMENT.table])
    )
    overlaps = (F.col("deptid") == F.col("named_deptid")) & ~null_as_false(
        "named_until <= effdt OR moved_on <= named_from"
    )
    return assignments.join(name_periods, overlaps, "left").select(
        *JOB_KEY,
        F.greatest("effdt", "named_from").alias("valid_from"),
        F.least("moved_on", "named_until").alias("valid_to"),
        "deptid",
        "dept_name",
    )


def status_spells(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each job's contiguous status periods up to ``as_of``, with their duration and the next status."""
    job_df = filter_as_of(open_tables(spark, source)["ps_job"], as_of)
    end_date = F.date_sub(F.lead("effdt").over(job_window()), 1)
    return get_job_run_starts(get_end_of_day_jobs(job_df), ["empl_status"]).select(
        *JOB_KEY,
        F.row_number().over(job_window()).alias("spell_number"),
        "empl_status",
        F.col("effdt").alias("start_dt"),
        end_date.alias("end_dt"),
        (F.datediff(F.coalesce(end_date, F.lit(as_of)), "effdt") + 1).alias("days"),
        F.lead("empl_status").over(job_window()).alias("next_status"),
    )


def _build_department_name_periods(departments: DataFrame) -> DataFrame:
    """Build gapless name periods per department, merging adjacent periods with the same (possibly null) name.

    A null ``named_from`` or ``named_until`` means the period is unbounded on that side.
    """
    versions = departments.select(
        F.col("deptid").alias("named_deptid"),
        F.col("effdt").alias("named_from"),
        F.when(null_as_false(DEPARTMENT.usable), F.col("descr")).alias("dept_name"),
    )
    initial_periods = versions.select("named_deptid")
    dept_window = Window.partitionBy("named_deptid").orderBy(
        F.asc_nulls_first("named_from")
    )
    same_name = F.col("dept_name").eqNullSafe(F.lag("dept_name").over(dept_window))
    return (
        union_all([versions, initial_periods])
        .distinct()
        .withColumn("starts_period", F.col("named_from").isNull() | ~same_name)
        .where("starts_period")
        .select(
            *versions.columns,
            F.lead("named_from").over(dept_window).alias("named_until"),
        )
    )
