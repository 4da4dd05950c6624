"""Completion of required courses by course, by department and by person.

An account shared by agency staff can make up a large part of the training table. To avoid join skew, these jobs
pre-aggregate by person before any join, either directly or through the metric view.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.codes import ATTENDED, CLINICAL, PRIMARY_JOB, REQUIRED, label
from musterbook.functions.figures import null_as_false, percent
from musterbook.metrics.definitions import REQUIRED_TRAINING, WORKFORCE, measure
from musterbook.operators.aggregation import TOTAL, summarize, summarize_levels
from musterbook.operators.effective_dating import as_of_join, get_end_of_day_jobs
from musterbook.operators.formulas import (
    aggregate,
    count_people,
    ratio,
    row_count,
    sum_counts,
)
from musterbook.operators.ordering import top
from musterbook.plans.roster import get_active_staff
from musterbook.rules import DEFAULT_RULES, REPORT_DATE, Rules
from musterbook.sources.mapping import Source, open_tables


def count_required_per_person(training: DataFrame, *group_by: str) -> DataFrame:
    """Count ``assigned`` and ``completed`` required enrollments by person and any ``group_by`` columns."""
    count_exprs = (
        F.count("*").alias("assigned"),
        F.count_if(null_as_false(ATTENDED)).alias("completed"),
    )
    return training.where(REQUIRED).groupBy("emplid", *group_by).agg(*count_exprs)


def compute_measures_per_person(
    training: DataFrame, measures: Iterable[str], **group_by: str
) -> DataFrame:
    """Compute training metric view measures by person and any ``group_by`` expressions, without joining the roster."""
    labels = {
        "completion_status": F.expr(label("attendance")),
        "requirement_type": F.expr(label("training_reason")),
    }
    enrollments = training.withColumns(labels).where(REQUIRED_TRAINING.filter)
    return summarize(
        enrollments,
        {"emplid": "emplid", **group_by},
        REQUIRED_TRAINING.figures(measures),
    )


def required_training_status(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count required enrollments, distinct employees and distinct courses by clinical flag and completion status.

    A null status or a raw code indicates that a learning system's codes haven't been mapped.
    """
    view = REQUIRED_TRAINING.extended(
        measure("employees", count_people()),
        measure("courses", aggregate("distinct", "course_title")),
    )
    training = view.on(open_tables(spark, source), as_of, rules)
    return training.query(
        ["total_assigned", "employees", "courses"],
        by=["clinical_flag", "completion_status"],
    )


def lowest_completion_courses(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
    count: int = 10,
    min_assigned: int = 20,
) -> DataFrame:
    """Return the required courses with the lowest completion rates among clinical staff.

    Courses with fewer than ``min_assigned`` enrollments are excluded, as their rates aren't reliable.
    """
    clinical_training = REQUIRED_TRAINING.on(
        open_tables(spark, source), as_of, rules
    ).where(CLINICAL)
    courses = clinical_training.query(
        ["total_assigned", "completed", "compliance_rate"], by=["course_title"]
    )
    sort_order = (
        F.asc("compliance_rate"),
        F.desc("total_assigned"),
        F.asc_nulls_last("course_title"),
    )
    return top(
        courses.where(F.col("total_assigned") >= min_assigned), count, *sort_order
    )


def clinical_overdue_training(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count active clinical staff with an incomplete required enrollment, by department and overall.

    Enrollments have no due date, so any with a known status other than completed is treated as overdue.
    """
    tables = open_tables(spark, source)
    overdue_counts = compute_measures_per_person(
        tables["ps_training"], ["not_completed"]
    )
    staff = (
        get_active_staff(tables, as_of, rules)
        .where(CLINICAL)
        .join(overdue_counts, "emplid", "left")
    )
    overdue_staff_count = row_count("not_completed > 0")
    measures = {
        "clinical_staff": row_count(),
        "staff_overdue": overdue_staff_count,
        "overdue_rows": sum_counts("not_completed"),
        "overdue_pct": ratio(overdue_staff_count, row_count(), 100),
    }
    return summarize_levels(
        staff,
        WORKFORCE.groups(["department"]),
        {"department": ["department"], TOTAL: []},
        measures,
    )


def training_by_department_at_the_time(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Compute yearly completion of required courses by the learner's department as of the course start date.

    ``matched`` is false for enrollments that have no start date or predate the learner's first job row.
    """
    tables = open_tables(spark, source)
    department_history = get_end_of_day_jobs(
        tables["ps_job"].where(PRIMARY_JOB)
    ).select("emplid", "effdt", "deptid")
    enrollment_counts = count_required_per_person(
        tables["ps_training"], "course_start_dt"
    )
    return (
        as_of_join(enrollment_counts, department_history, ["emplid"], "course_start_dt")
        .withColumns(
            {
                "start_year": F.year("course_start_dt"),
                "matched": F.col("in_force").isNotNull(),
            }
        )
        .groupBy("start_year", "matched", "in_force.deptid")
        .agg(
            F.sum("assigned").alias("total_assigned"),
            F.sum("completed").alias("completed"),
            F.count_distinct("emplid").alias("employees"),
        )
        .withColumn("compliance_rate", percent("completed", "total_assigned"))
    )
