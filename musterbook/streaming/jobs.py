"""Tables maintained incrementally from the stream of job rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.codes import ACTIVE, ON_LEAVE
from musterbook.functions.figures import AMOUNT_TYPE
from musterbook.metrics.definitions import WORKFORCE
from musterbook.operators.aggregation import summarize
from musterbook.operators.effective_dating import JOB_KEY, JOB_ORDER
from musterbook.operators.formulas import aggregate, sum_amounts
from musterbook.rules import REPORT_DATE
from musterbook.sources.mapping import StoredSource, resolve_tables
from musterbook.sources.stored_table import StoredTable
from musterbook.sources.target import TargetLike, open_target
from musterbook.streaming.live_jobs import CurrentJobsTable
from musterbook.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    maintain_table,
    stream_table,
)
from musterbook.streaming.totals import COUNTED_FOR_PROPERTY, RunningTotals


def stream_job_extracts(
    spark: SparkSession,
    source: StoredSource,
    target: TargetLike = None,
    pace: Pace = AVAILABLE_NOW,
    late_days: int = 30,
) -> DataFrame:
    """Ingest and deduplicate job rows, and return a report on data entry timeliness.

    Rows are written to the ``job_rows`` table. For each entry date, the report counts rows entered more than
    ``late_days`` after their effective date, and rows entered before it.
    """
    target = open_target(spark, target)
    table = StoredTable(
        target, "job_rows", "Every job row delivered, once", "effective_year", "emplid"
    )
    stream_df = stream_table(resolve_tables(target, source), "ps_job", pace).withColumn(
        "effective_year", F.year("effdt")
    )
    table.create(stream_df.schema)
    table.recover()
    maintain_table(
        table,
        stream_df,
        lambda batch_df, _: table.insert_new(batch_df, (*JOB_KEY, *JOB_ORDER)),
        pace,
    )
    entry_date = F.col("lastupddttm").cast("date")
    delay_days = F.datediff(entry_date, "effdt")
    return (
        table.read()
        .groupBy(entry_date.alias("entry_date"))
        .agg(
            F.count("*").alias("job_rows"),
            F.count_if(delay_days > late_days).alias("late_rows"),
            F.count_if(delay_days < 0).alias("ahead_rows"),
        )
    )


def stream_current_jobs(
    spark: SparkSession,
    source: StoredSource,
    as_of: date = REPORT_DATE,
    target: TargetLike = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each job's effective row in ``current_jobs``. A late-arriving row never overwrites a newer one."""
    target = open_target(spark, target)
    columns = ("empl_status", "deptid", "jobcode", "supervisor_id", "annual_rt")
    jobs = CurrentJobsTable(target, "current_jobs_store", columns, as_of)
    target.publish_view(
        "current_jobs",
        jobs.in_force_sql(),
        "Each job's row in force, kept current from the stream",
    )
    stream_df = stream_table(resolve_tables(target, source), "ps_job", pace).select(
        *jobs.columns
    )
    maintain_table(jobs.table, stream_df, jobs.load_or_upsert, pace)
    return target.read("current_jobs")


def stream_department_headcount(
    spark: SparkSession,
    source: StoredSource,
    as_of: date = REPORT_DATE,
    target: TargetLike = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain headcount, on-leave count and payroll per department in ``department_headcount``.

    Each batch retracts its employees' previous contributions from the totals and adds their new ones.
    All of an employee's jobs are processed together, so distinct counts stay exact. Totals are fully recomputed
    only when ``as_of`` advances.
    """
    target = open_target(spark, target)
    jobs = CurrentJobsTable(
        target,
        "department_headcount_jobs",
        ("empl_status", "deptid", "annual_rt"),
        as_of,
    )
    measure_types = {
        "headcount": "BIGINT",
        "on_leave_count": "BIGINT",
        "paid_jobs": "BIGINT",
        "pay": AMOUNT_TYPE,
    }
    totals = RunningTotals(
        target, "department_headcount_totals", {"deptid": "STRING"}, measure_types
    )
    headcount_sql = f"""
        SELECT deptid, headcount, on_leave_count, if(paid_jobs > 0, pay, NULL) AS total_salary_cost
        FROM {totals.table.qualified}
        WHERE headcount + on_leave_count > 0"""
    target.publish_view(
        "department_headcount",
        headcount_sql,
        "Live headcount and payroll per department",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        jobs.upsert(batch_df, batch_id)
        before_df, after_df = jobs.around(batch_id)
        retractions_df = _aggregate_by_department(before_df).withColumns(
            {column: -F.col(column) for column in measure_types}
        )
        totals.add(
            _aggregate_by_department(after_df).unionByName(retractions_df), batch_id
        )

    if totals.table.properties().get(COUNTED_FOR_PROPERTY, str(as_of)) != str(as_of):
        totals.reset(
            _aggregate_by_department(jobs.in_force()), max(jobs.batches(), default=-1)
        )
    totals.table.set_properties({COUNTED_FOR_PROPERTY: str(as_of)})
    stream_df = stream_table(resolve_tables(target, source), "ps_job", pace).select(
        *jobs.columns
    )
    maintain_table(jobs.table, stream_df, process_batch, pace)
    return target.read("department_headcount")


def _aggregate_by_department(jobs_df: DataFrame) -> DataFrame:
    measures = {
        **WORKFORCE.figures(["headcount", "on_leave_count"]),
        "paid_jobs": aggregate("count", "annual_rt", ACTIVE),
        "pay": sum_amounts("annual_rt", ACTIVE),
    }
    return summarize(jobs_df.where(f"{ACTIVE} OR {ON_LEAVE}"), ["deptid"], measures)
