"""The four standard metric views: workforce, compensation, required training and benefits."""

from __future__ import annotations

from musterbook.functions.codes import ACTIVE, CLINICAL, ENROLLED, ON_LEAVE, TERMINATED
from musterbook.metrics.model import Dimension, Measure, MetricView
from musterbook.metrics.vocabulary import ISO_DATE, DOLLARS, NUMBER, PERCENTAGE, wording
from musterbook.operators.formulas import (
    Formula,
    aggregate,
    sum_amounts,
    mean,
    count_people,
    ratio,
    row_count,
)
from musterbook.plans.views import BENEFITS_VIEW, ROSTER_VIEW, TRAINING_VIEW

COMPLETED = "completion_status = 'Completed'"

# Dimension expressions are shared by all metric views. Unlisted dimensions map to the column of the same name.
_DIMENSION_EXPRESSIONS = {
    "department": "dept_name",
    "department_id": "deptid",
    "employment_type": "full_part_time_desc",
    "flsa_status": "flsa_desc",
    "employee_status": "empl_status_desc",
    "gender": "gender_desc",
    "ethnicity": "ethnicity_desc",
    "hire_year": "year(hire_dt)",
    "hire_month": "trunc(hire_dt, 'month')",
    "pay_grade": "grade",
}


def dimension(name: str, view: str | None = None) -> Dimension:
    """Build a dimension with its standard expression and its default or ``view``-specific display metadata."""
    display_format = ISO_DATE if name == "hire_month" else None
    return Dimension(
        name,
        _DIMENSION_EXPRESSIONS.get(name, name),
        wording(name, format=display_format, view=view),
    )


def measure(
    name: str, formula: Formula, comment: str | None = None, format: str | None = None
) -> Measure:
    """Build a measure with its default display metadata."""
    return Measure(name, formula, wording(name, comment, format))


def _dimensions(*names: str, view: str | None = None) -> tuple[Dimension, ...]:
    return tuple(dimension(name, view) for name in names)


def _share_of_headcount(condition: str) -> Formula:
    return ratio(count_people(f"{ACTIVE} AND {condition}"), count_people(ACTIVE), 100)


WORKFORCE = MetricView(
    name="mv_headcount_workforce",
    comment="How many people work here, who they are and how long they have stayed",
    source=ROSTER_VIEW,
    filter="empl_status IN ('A', 'T', 'L')",
    dimensions=_dimensions(
        "service_line",
        "department",
        "department_id",
        "job_title",
        "job_family",
        "clinical_flag",
        "location_name",
        "city",
        "state",
        "employment_type",
        "flsa_status",
        "employee_status",
        "tenure_band",
        "age_band",
        "gender",
        "ethnicity",
        "hire_year",
        "hire_month",
    ),
    measures=(
        measure("headcount", count_people(ACTIVE), "People with an active job"),
        measure(
            "total_employees",
            count_people(),
            "People who are active, terminated or on unpaid leave",
        ),
        measure(
            "terminated_count",
            count_people(TERMINATED),
            "People with a terminated job, whenever it ended",
        ),
        measure(
            "on_leave_count", count_people(ON_LEAVE), "People on a leave of absence"
        ),
        measure(
            "avg_tenure_years",
            mean("tenure_years", ACTIVE),
            "Mean tenure of active jobs",
            NUMBER,
        ),
        measure("avg_age", mean("age", ACTIVE), "Mean age over active jobs", NUMBER),
        measure(
            "clinical_headcount",
            count_people(f"{ACTIVE} AND {CLINICAL}"),
            "People with an active clinical job",
        ),
        measure(
            "clinical_pct",
            _share_of_headcount(CLINICAL),
            "Clinical part of the headcount",
            PERCENTAGE,
        ),
        measure(
            "full_time_pct",
            _share_of_headcount("full_part_time = 'F'"),
            "Part of the headcount with a full-time job",
            PERCENTAGE,
        ),
    ),
)

COMPENSATION = MetricView(
    name="mv_compensation",
    comment="What active jobs pay and cost; each job with a yearly rate is one value",
    source=ROSTER_VIEW,
    filter=f"{ACTIVE} AND annual_rt IS NOT NULL",
    dimensions=_dimensions(
        "service_line",
        "department",
        "job_title",
        "job_family",
        "clinical_flag",
        "pay_grade",
        "flsa_status",
        "gender",
        "ethnicity",
        "state",
        "tenure_band",
        "employment_type",
        view="mv_compensation",
    ),
    measures=(
        measure("avg_annual_salary", mean("annual_rt"), "Mean yearly rate", DOLLARS),
        measure(
            "median_annual_salary",
            aggregate("median", "annual_rt"),
            "Exact median yearly rate",
            DOLLARS,
        ),
        measure(
            "min_salary", aggregate("min", "annual_rt"), "Least yearly rate", DOLLARS
        ),
        measure(
            "max_salary", aggregate("max", "annual_rt"), "Greatest yearly rate", DOLLARS
        ),
        measure(
            "total_salary_cost",
            sum_amounts("annual_rt"),
            "Sum of the yearly rates",
            DOLLARS,
        ),
        measure(
            "avg_hourly_rate",
            mean("hourly_rt"),
            "Mean rate of the jobs paid by the hour",
            DOLLARS,
        ),
        measure("employee_count", count_people(), "Active people with a yearly rate"),
    ),
)

REQUIRED_TRAINING = MetricView(
    name="mv_training_compliance",
    comment="How much of the required training gets completed",
    source=TRAINING_VIEW,
    filter="requirement_type = 'Required'",
    dimensions=_dimensions(
        "course_title",
        "completion_status",
        "service_line",
        "department",
        "clinical_flag",
        "job_title",
        view="mv_training_compliance",
    ),
    measures=(
        measure("total_assigned", row_count(), "Enrollments in required courses"),
        measure("completed", row_count(COMPLETED), "Enrollments that were completed"),
        measure(
            "not_completed",
            row_count(f"NOT {COMPLETED}"),
            "Enrollments with any other known status",
        ),
        measure(
            "compliance_rate",
            ratio(row_count(COMPLETED), row_count(), 100),
            "Completed part of the enrollments",
            PERCENTAGE,
        ),
        measure(
            "employees_compliant",
            count_people(COMPLETED),
            "People who completed at least one enrollment",
        ),
    ),
)

BENEFITS = MetricView(
    name="mv_benefits",
    comment="Who is enrolled in which benefits, and what they pay for them",
    source=BENEFITS_VIEW,
    filter=ENROLLED,
    dimensions=_dimensions(
        "benefit_category",
        "benefit_plan",
        "coverage_level",
        "service_line",
        "department",
        view="mv_benefits",
    ),
    measures=(
        measure(
            "enrolled_count", count_people(), "People with an enrollment of any date"
        ),
        measure(
            "avg_ee_deduction",
            mean("deduction_per_period"),
            "Mean deduction per pay period",
            DOLLARS,
        ),
        measure(
            "avg_annual_ee_cost",
            mean("annual_ee_cost"),
            "Mean yearly cost of an enrollment",
            DOLLARS,
        ),
        measure(
            "total_annual_ee_cost",
            sum_amounts("annual_ee_cost"),
            "Yearly cost of all enrollments",
            DOLLARS,
        ),
    ),
)

METRIC_VIEWS = (WORKFORCE, COMPENSATION, REQUIRED_TRAINING, BENEFITS)
