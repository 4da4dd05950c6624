"""Reported and payable hours, from the optional time tables.

An account shared by agency staff can heavily skew these tables. Entries are therefore pre-aggregated per job and day
before joining to the job history, so the number of calendar days bounds a task's input for any one job. Duplicate
entries are counted once.

An entry can take two bytes on disk but hundreds in memory, so the partition count is based on the row count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date
from math import ceil
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.derived import FULL_TIME_WEEKLY_HOURS
from musterbook.functions.figures import AMOUNT_TYPE, exact_sum, null_as_false, percent
from musterbook.functions.sqltext import in_list
from musterbook.operators.effective_dating import (
    JOB_KEY,
    JOB_ORDER,
    as_of_join,
    filter_as_of,
    get_end_of_day_jobs,
    get_job_run_starts,
    get_latest_rows,
)
from musterbook.operators.joins import union_all
from musterbook.operators.sizing import deal
from musterbook.rules import REPORT_DATE
from musterbook.sources.mapping import Source, Tables, open_site_tables
from musterbook.sources.standard import TABLE_SCHEMAS

# Time reporting codes for hours worked, and the statuses of entries that payroll has approved or paid.
REGULAR, OVERTIME = "REG", "OVT"
PAYABLE_STATUSES = ("AP", "PD")

REPORTED_TIME = "tl_rptd_time"
PAYABLE_TIME = "tl_payable_time"
ENTRIES_PER_TASK = 600_000
# Salting of skewed (job, day) keys: consecutive sequence numbers that share a salt, and the maximum number of salts.
_RUN_ENTRIES, _DAY_PARTS = 1024, 64
# The ``_part`` value of an unsalted day. Salt values start at 1.
_WHOLE_DAY_PART = 0
# Number of (job, day) hash buckets used to count entries and detect skew, regardless of the number of days.
_DAY_BUCKETS = 4096


def time_and_labor_hours(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    overtime_codes: Sequence[str] = (OVERTIME,),
    approved_statuses: Sequence[str] = PAYABLE_STATUSES,
) -> DataFrame:
    """Return reported and payable hours up to ``as_of`` per department and time reporting code.

    Hours are attributed to the job's department on the day they were worked. Payable hours are those that
    payroll has approved or paid; the rest are ``held_hours``. ``overtime_pct`` is overtime as a percentage of the
    department's total payable hours.
    """
    tables = open_site_tables(spark, source)
    group_keys = [*JOB_KEY, "dur", "trc"]
    hours = F.col("tl_quantity")
    is_approved = null_as_false(F.col("payable_status").isin(*approved_statuses))
    entries, num_partitions, min_date = _repartition_time_entries(
        tables, REPORTED_TIME, PAYABLE_TIME
    )
    is_reported = F.col("_table") == REPORTED_TIME
    conditions = {
        "reported_hours": is_reported,
        "payable_hours": ~is_reported & is_approved,
        "held_hours": ~is_reported & ~is_approved,
    }
    agg_exprs = [exact_sum(F.zeroifnull(name)).alias(name) for name in conditions]
    daily_hours = (
        filter_as_of(entries, as_of, "dur")
        .withColumns(
            {name: F.when(condition, hours) for name, condition in conditions.items()}
        )
        .groupBy(*group_keys, "_part")
        .agg(*agg_exprs)
        .drop("_part")
    )
    totals = (
        _join_effective_job(
            daily_hours, tables, "deptid", tasks=num_partitions, since=min_date
        )
        .groupBy("deptid", "trc")
        .agg(F.count_distinct("emplid").alias("employees"), *agg_exprs)
    )
    dept_window = Window.partitionBy("deptid")
    overtime_hours = F.sum(
        F.when(F.col("trc").isin(*overtime_codes), F.col("payable_hours")).otherwise(0)
    )
    overtime_pct = percent(
        overtime_hours.over(dept_window), F.sum("payable_hours").over(dept_window)
    )
    return totals.withColumn("overtime_pct", overtime_pct)


def timesheet_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return mismatches between reported and processed hours per job, day and time code, for payroll to review.

    ``finding`` is 'not_processed', 'not_reported' or 'hours_differ'. Payable entries of any status count as
    processed. Each row includes the department and supervisor effective on that day, if any.
    """
    tables = open_site_tables(spark, source)
    group_keys = [*JOB_KEY, "dur", "trc"]
    table_by_column = {"reported_hours": REPORTED_TIME, "processed_hours": PAYABLE_TIME}
    reported, processed = map(F.col, table_by_column)
    hours = F.zeroifnull("tl_quantity")
    finding = (
        F.when(processed.isNull(), "not_processed")
        .when(reported.isNull(), "not_reported")
        .when(reported != processed, "hours_differ")
    )
    difference = (F.zeroifnull(processed) - F.zeroifnull(reported)).cast(AMOUNT_TYPE)
    entries, num_partitions, min_date = _repartition_time_entries(
        tables, *table_by_column.values()
    )
    subtotals = entries.groupBy(*group_keys, "_part").agg(
        *(
            F.sum(F.when(F.col("_table") == table, hours)).alias(column)
            for column, table in table_by_column.items()
        )
    )
    # Most days match and are filtered out early. Keep matching salted subtotals, as the day's total may still differ.
    is_reconciled = null_as_false(
        (F.col("_part") == _WHOLE_DAY_PART) & (reported == processed)
    )
    findings = (
        deal(subtotals.where(~is_reconciled).drop("_part"), num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(*(exact_sum(column).alias(column) for column in table_by_column))
        .select(
            *group_keys,
            finding.alias("finding"),
            *table_by_column,
            difference.alias("difference"),
        )
        .dropna(subset=["finding"])
    )
    return _join_effective_job(
        findings,
        tables,
        "deptid",
        "supervisor_id",
        tasks=num_partitions,
        since=min_date,
    )


def weekly_overtime_audit(
    spark: SparkSession, source: Source, weekly_hours: int = FULL_TIME_WEEKLY_HOURS
) -> DataFrame:
    """Return employee-weeks where reported overtime differs from overtime due, or is recorded on an exempt job.

    Overtime is due for hours worked beyond ``weekly_hours`` from Monday to Sunday across all of an employee's jobs,
    excluding jobs that were exempt on the day worked. A negative ``shortfall`` means overtime was over-reported.
    """
    tables = open_site_tables(spark, source)
    hours = F.col("tl_quantity")
    is_exempt = null_as_false("flsa_status = 'E'")

    def sum_if(value: Column | str, condition: Column) -> Column:
        return exact_sum(F.when(condition, F.zeroifnull(value)).otherwise(0))

    entries, num_partitions, min_date = _repartition_time_entries(tables, REPORTED_TIME)
    daily_hours = (
        entries.where(F.col("trc").isin(REGULAR, OVERTIME))
        .groupBy(*JOB_KEY, "dur", "_part")
        .agg(
            F.sum(hours).alias("worked"),
            sum_if(hours, F.col("trc") == OVERTIME).alias("overtime"),
        )
        .drop("_part")
    )
    job_weeks = (
        _join_effective_job(
            daily_hours, tables, "flsa_status", tasks=num_partitions, since=min_date
        )
        .groupBy(*JOB_KEY, F.date_sub("dur", F.weekday("dur")).alias("week_start"))
        .agg(
            sum_if("worked", ~is_exempt).alias("worked"),
            sum_if("overtime", ~is_exempt).alias("overtime"),
            sum_if("overtime", is_exempt).alias("exempt_overtime"),
        )
    )
    worked_hours = exact_sum("worked")
    overtime_reported = exact_sum("overtime")
    overtime_due = F.greatest(worked_hours - weekly_hours, F.lit(0))
    return (
        deal(job_weeks, num_partitions, "emplid", "week_start")
        .groupBy("emplid", "week_start")
        .agg(
            F.count("empl_rcd").alias("jobs"),
            worked_hours.alias("worked_hours"),
            overtime_due.cast(AMOUNT_TYPE).alias("overtime_due"),
            overtime_reported.alias("overtime_reported"),
            (overtime_due - overtime_reported).cast(AMOUNT_TYPE).alias("shortfall"),
            exact_sum("exempt_overtime").alias("exempt_overtime"),
        )
        .where("shortfall <> 0 OR exempt_overtime <> 0")
    )


def _repartition_time_entries(
    tables: Tables, *table_names: str
) -> tuple[DataFrame, int, Column]:
    """Union, repartition and deduplicate time tables, and return the entries, partition count and earliest date.

    Each entry is tagged with its source ``_table``. The result can be grouped by job, day and ``_part`` (the salt)
    without another shuffle. Unsalted days use ``_WHOLE_DAY_PART``. A skewed day from a shared account makes its hash
    bucket unusually large, so all days in such a bucket are salted to spread them across partitions.
    """
    entries = union_all(
        [
            tables[name].select(
                *TABLE_SCHEMAS[name].columns, F.lit(name).alias("_table")
            )
            for name in table_names
        ]
    )
    bucket_expr = f"pmod(xxhash64(emplid, empl_rcd, dur), {_DAY_BUCKETS})"
    bucket_stats = (
        entries.groupBy(F.expr(bucket_expr))
        .agg(F.count("*"), F.unix_date(F.min("dur").cast("date")))
        .collect()
    )
    min_epoch_day = min(
        (day for _, _, day in bucket_stats if day is not None), default=0
    )
    bucket_sizes = Counter({bucket_id: size for bucket_id, size, _ in bucket_stats})
    num_partitions = ceil(bucket_sizes.total() / ENTRIES_PER_TASK)
    median_size = median(bucket_sizes[bucket_id] for bucket_id in range(_DAY_BUCKETS))
    skewed_buckets = sorted(
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > median_size + _RUN_ENTRIES
    )
    salt = 1 + F.pmod(F.floor(F.col("seq_nbr") / _RUN_ENTRIES), F.lit(_DAY_PARTS))
    salted = entries.withColumn(
        "_part",
        F.when(F.expr(in_list(bucket_expr, skewed_buckets)), salt).otherwise(
            _WHOLE_DAY_PART
        ),
    )
    # Spark removes a constant from grouping keys but not from partitioning keys, which would cause a second shuffle.
    partition_cols = [*JOB_KEY, "dur", "_part"] if skewed_buckets else [*JOB_KEY, "dur"]
    return (
        deal(salted, num_partitions, *partition_cols).distinct(),
        num_partitions,
        F.date_from_unix_date(F.lit(min_epoch_day)),
    )


def _join_effective_job(
    daily_hours: DataFrame, tables: Tables, *columns: str, tasks: int, since: Column
) -> DataFrame:
    """Add ``columns`` from the job row effective on ``dur``, or nulls if there is no such row.

    Every ``dur`` must be on or after ``since``, because job rows superseded by that date are excluded.
    """
    job_history = tables["ps_job"]
    effdt = F.col("effdt")
    initial_rows = get_latest_rows(
        job_history.where(effdt <= since), JOB_KEY, JOB_ORDER
    )
    changes = get_end_of_day_jobs(job_history.where((effdt > since) | effdt.isNull()))
    joined = as_of_join(
        daily_hours,
        get_job_run_starts(initial_rows.unionByName(changes), columns),
        JOB_KEY,
        "dur",
        tasks,
    )
    return joined.select(
        *daily_hours.columns, *(f"in_force.{column}" for column in columns)
    )
