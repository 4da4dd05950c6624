"""Reports that combine job, benefits, leave and training data.

Each source is aggregated to one row per person before it is joined to the roster. This prevents join
fan-out from inflating measures and reduces a shared account to a single row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.benefits.enrollment import cost_per_person, get_active_elections
from musterbook.benefits.leave import get_leave_balances
from musterbook.functions.codes import ACTIVE, ENROLLED, PRIMARY_JOB
from musterbook.functions.figures import exact_sum
from musterbook.metrics.definitions import WORKFORCE
from musterbook.operators.aggregation import summarize
from musterbook.operators.formulas import sum_amounts, count_people, ratio, sum_counts
from musterbook.operators.joins import join_per_person
from musterbook.plans.roster import build_roster
from musterbook.rules import DEFAULT_RULES, REPORT_DATE, Rules
from musterbook.sources.mapping import Source, open_tables
from musterbook.training.compliance import (
    compute_measures_per_person,
    count_required_per_person,
)


def department_scorecard(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per department with the key measures from all four metric views.

    Benefits and training records, regardless of date, are attributed to the employee's primary job department.
    """
    tables = open_tables(spark, source)
    person_dfs = [
        cost_per_person(tables["ps_health_benefit"].where(ENROLLED), rules),
        compute_measures_per_person(
            tables["ps_training"], ["total_assigned", "completed"]
        ),
    ]
    jobs = join_per_person(build_roster(tables, as_of, rules), person_dfs, "left")
    measures = {
        **WORKFORCE.figures(["headcount", "terminated_count"]),
        "total_salary_cost": sum_amounts("annual_rt", ACTIVE),
        "enrolled_count": count_people(f"{PRIMARY_JOB} AND elections > 0"),
        "total_annual_ee_cost": sum_amounts("annual_ee_cost", PRIMARY_JOB),
        "total_assigned": sum_counts("total_assigned", PRIMARY_JOB),
        "compliance_rate": ratio(
            sum_counts("completed", PRIMARY_JOB),
            sum_counts("total_assigned", PRIMARY_JOB),
            100,
        ),
    }
    return summarize(jobs, WORKFORCE.groups(["department"]), measures)


def employee_profile(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per employee with their primary job, current benefits, leave hours and required training."""
    tables = open_tables(spark, source)
    leave_balances = get_leave_balances(tables["ps_leave_accrual"], as_of)
    return (
        build_roster(tables, as_of, rules)
        .where(PRIMARY_JOB)
        .join(
            cost_per_person(
                get_active_elections(tables["ps_health_benefit"], as_of), rules
            ),
            "emplid",
            "left",
        )
        .join(
            leave_balances.groupBy("emplid").agg(
                exact_sum("balance").alias("leave_hours")
            ),
            "emplid",
            "left",
        )
        .join(count_required_per_person(tables["ps_training"]), "emplid", "left")
        .select(
            *(
                "emplid",
                "full_name",
                "empl_status",
                "dept_name",
                "job_title",
                "annual_rt",
            ),
            F.zeroifnull("elections").alias("enrolled_plans"),
            "annual_ee_cost",
            "leave_hours",
            F.zeroifnull("assigned").alias("required_assigned"),
            F.zeroifnull("completed").alias("required_completed"),
        )
    )
