"""Reconcile month-end headcount with the previous month and with the originally reported figures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.codes import ACTIVE
from musterbook.functions.figures import null_as_false
from musterbook.functions.months import last_closed_month, month_number, month_start
from musterbook.operators.effective_dating import JOB_KEY, JOB_ORDER, job_window
from musterbook.operators.monthly import (
    accumulate_months,
    get_job_month_ends,
    build_job_spans,
    count_people_per_month,
    fill_missing_months,
)
from musterbook.rules import REPORT_DATE
from musterbook.sources.mapping import Source, open_tables

# Headcount flows between month ends, mapped to the sign of their contribution to the closing count.
FLOW_SIGNS = {"joined": 1, "moved_in": 1, "moved_out": -1, "departed": -1}


def headcount_bridge(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Break down each department's month-over-month change in active jobs into joiners, transfers and leavers."""
    end_month = last_closed_month(as_of)
    # Null for inactive jobs. The struct distinguishes them from active jobs with a null department.
    active_dept = F.when(null_as_false(ACTIVE), F.struct("deptid"))
    old_dept, new_dept = F.col("old"), F.col("new")
    inflow = _flow_struct(
        new_dept, F.when(old_dept.isNull(), "joined").otherwise("moved_in")
    )
    outflow = _flow_struct(
        old_dept, F.when(new_dept.isNull(), "departed").otherwise("moved_out")
    )
    net_change = sum(sign * F.col(flow) for flow, sign in FLOW_SIGNS.items())
    changes = (
        get_job_month_ends(open_tables(spark, source)["ps_job"], end_month)
        .withColumns(
            {"old": F.lag(active_dept).over(job_window("month")), "new": active_dept}
        )
        .where(~old_dept.eqNullSafe(new_dept))
        .select("month", F.inline(F.array(inflow, outflow)))
        .where("place IS NOT NULL")
        .select(
            "month",
            "place.deptid",
            *((F.col("flow") == flow).cast("int").alias(flow) for flow in FLOW_SIGNS),
        )
        .withColumn("closing", net_change)
    )
    return (
        accumulate_months(changes, ["deptid"], ["closing"], end_month, list(FLOW_SIGNS))
        .withColumn("opening", F.col("closing") - net_change)
        .where("opening + closing > 0")
        .select(
            month_start(F.col("month")).alias("month"),
            "deptid",
            "opening",
            *FLOW_SIGNS,
            "closing",
        )
    )


def headcount_restatement(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare each month's headcount as known at month end with its final headcount, including late-arriving rows.

    ``missed`` counts people who were active but not reported as active, and ``overcounted`` counts the reverse.
    """
    jobs = open_tables(spark, source)["ps_job"]
    end_month = last_closed_month(as_of)
    final = F.col("final")
    reported = F.col("reported")
    either = F.col("either")
    conditions = {"final": final, "reported": reported, "either": final | reported}
    spans = (
        build_job_spans(
            _get_final_and_reported_status(jobs, end_month),
            ["final", "reported"],
            end_month,
        )
        .withColumn(
            "kind",
            F.explode(
                F.array(
                    *(F.when(condition, kind) for kind, condition in conditions.items())
                )
            ),
        )
        .dropna(subset=["kind"])
    )
    return fill_missing_months(
        count_people_per_month(spans, [], list(conditions), end_month), jobs, end_month
    ).select(
        month_start(F.col("month")).alias("month"),
        reported.alias("reported_headcount"),
        final.alias("final_headcount"),
        (either - reported).alias("missed"),
        (either - final).alias("overcounted"),
    )


def _flow_struct(department: Column, flow_type: Column) -> Column:
    return F.struct(department.alias("place"), flow_type.alias("flow"))


def _get_final_and_reported_status(jobs: DataFrame, end_month: int) -> DataFrame:
    """Return the final and as-reported month-end active flags for each job and ``month`` with an update.

    A row affects the final status from its effective month, and the reported status once it has also been entered.
    """
    effective_month = month_number("effdt")
    known_month = F.greatest(effective_month, month_number("lastupddttm"))
    version = F.struct(*JOB_ORDER, null_as_false(ACTIVE).alias("active"))
    cumulative_window = job_window("month")
    return (
        jobs.withColumn(
            "month", F.explode(F.array_distinct(F.array(effective_month, known_month)))
        )
        .where(F.col("month") <= end_month)
        .groupBy(*JOB_KEY, "month")
        .agg(
            F.max(version).alias("newest"),
            F.max(F.when(F.col("month") == known_month, version)).alias("newest_known"),
        )
        .select(
            *JOB_KEY,
            "month",
            F.max("newest").over(cumulative_window)["active"].alias("final"),
            F.max("newest_known").over(cumulative_window)["active"].alias("reported"),
        )
    )
