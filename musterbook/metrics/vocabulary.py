"""Display names, synonyms and formats for dimensions and measures."""

from __future__ import annotations

from musterbook.metrics.model import DisplayMetadata

NUMBER = "number"
PERCENTAGE = "percentage:0-100"
DOLLARS = "currency:USD"
ISO_DATE = "date:yyyy-MM-dd"

# Display name and natural-language query synonyms for each dimension and measure.
NAMES = {
    "service_line": ("Service Line", ["business line", "division", "segment"]),
    "department": ("Department", ["dept", "team", "org", "unit"]),
    "department_id": ("Department ID", []),
    "job_title": ("Job Title", ["role", "position", "title", "job"]),
    "job_family": ("Job Family", ["job group", "role family", "job category"]),
    "clinical_flag": ("Clinical vs Non-Clinical", ["clinical", "patient facing"]),
    "location_name": ("Branch", ["branch", "office", "site", "location"]),
    "city": ("City", []),
    "state": ("State", ["state code", "US state"]),
    "employment_type": (
        "Employment Type",
        ["FT PT", "full time part time", "work schedule"],
    ),
    "flsa_status": ("FLSA Status", ["exempt status", "overtime eligible"]),
    "employee_status": ("Employee Status", ["status", "active status"]),
    "tenure_band": ("Tenure Band", ["tenure", "years of service band", "seniority"]),
    "age_band": ("Age Band", ["age group", "age range"]),
    "gender": ("Gender", ["sex"]),
    "ethnicity": ("Ethnicity", ["race", "ethnic group", "EEO race", "demographic"]),
    "hire_year": ("Hire Year", ["year hired", "cohort year"]),
    "hire_month": ("Hire Month", []),
    "pay_grade": ("Pay Grade", ["grade", "salary grade", "comp level", "pay band"]),
    "course_title": ("Course", ["training", "class", "course name"]),
    "completion_status": ("Completion Status", []),
    "benefit_category": ("Benefit Type", ["benefit", "plan type", "insurance type"]),
    "benefit_plan": ("Benefit Plan", ["plan", "plan code"]),
    "coverage_level": ("Coverage Level", ["coverage tier", "EE ES FAM"]),
    "headcount": (
        "Active Headcount",
        [
            "employees",
            "head count",
            "number of employees",
            "total employees",
            "how many people",
        ],
    ),
    "total_employees": (
        "Total Employees All Statuses",
        ["all employees", "total records"],
    ),
    "terminated_count": (
        "Terminated Employees",
        ["terms", "terminations", "exits", "separations", "attrition count"],
    ),
    "on_leave_count": ("Employees on Leave", ["LOA", "leave of absence", "on leave"]),
    "avg_tenure_years": (
        "Average Tenure Years",
        ["avg tenure", "average years of service"],
    ),
    "avg_age": ("Average Age", ["mean age", "workforce age"]),
    "clinical_headcount": (
        "Clinical Headcount",
        ["clinical employees", "patient facing staff"],
    ),
    "clinical_pct": ("Clinical Workforce Pct", ["percent clinical", "clinical ratio"]),
    "full_time_pct": ("Full-Time Pct", ["FT percentage", "full time ratio"]),
    "avg_annual_salary": (
        "Average Annual Salary",
        [
            "avg salary",
            "mean salary",
            "average pay",
            "avg comp",
            "average compensation",
        ],
    ),
    "median_annual_salary": ("Median Annual Salary", ["median salary", "median pay"]),
    "min_salary": ("Minimum Salary", ["lowest salary", "min pay"]),
    "max_salary": ("Maximum Salary", ["highest salary", "max pay", "top salary"]),
    "total_salary_cost": (
        "Total Annual Salary Cost",
        ["total payroll", "salary expense", "labor cost", "people cost"],
    ),
    "avg_hourly_rate": ("Average Hourly Rate", ["avg hourly", "mean hourly rate"]),
    "employee_count": ("Employee Count", ["headcount", "number of employees"]),
    "total_assigned": ("Total Assigned", []),
    "completed": ("Completed", ["completions", "done"]),
    "not_completed": ("Not Yet Completed", ["overdue", "incomplete", "outstanding"]),
    "compliance_rate": ("Compliance Rate", ["completion rate", "training compliance"]),
    "employees_compliant": ("Employees Compliant", []),
    "enrolled_count": (
        "Enrolled Employees",
        ["enrollments", "enrolled", "participants"],
    ),
    "avg_ee_deduction": ("Avg Employee Deduction Per Period", []),
    "avg_annual_ee_cost": ("Avg Annual Employee Cost", []),
    "total_annual_ee_cost": (
        "Total Annual Employee Benefit Cost",
        ["total benefits cost", "benefits expense"],
    ),
}

# Workforce view dimensions shared with other metric views, with per-view synonym overrides.
VIEW_SYNONYMS = {
    "mv_compensation": {
        "service_line": ["business line", "division"],
        "department": ["dept", "team"],
        "job_title": ["role", "position"],
        "job_family": ["job group", "role family"],
        "clinical_flag": [],
        "flsa_status": ["exempt", "nonexempt"],
        "gender": [],
        "ethnicity": ["race", "EEO race"],
        "state": [],
        "tenure_band": [],
        "employment_type": [],
    },
    "mv_training_compliance": {
        "service_line": [],
        "department": ["dept", "team"],
        "clinical_flag": [],
        "job_title": [],
    },
    "mv_benefits": {"service_line": [], "department": []},
}


def wording(
    name: str,
    comment: str | None = None,
    format: str | None = None,
    view: str | None = None,
) -> DisplayMetadata:
    """Return display metadata for a field in a metric ``view``. Unlisted fields default to their title-cased name."""
    display_name, synonyms = NAMES.get(name, (name.replace("_", " ").title(), []))
    synonyms = VIEW_SYNONYMS.get(view, {}).get(name, synonyms)
    return DisplayMetadata(
        display_name=display_name,
        synonyms=tuple(synonyms),
        format=format,
        comment=comment,
    )
