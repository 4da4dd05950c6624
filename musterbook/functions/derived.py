"""Row-level derived columns: age, tenure, bands, organization rules, costs and balances.

Each is a Spark SQL expression, so that the catalog views and the DataFrame jobs share one definition.
"""

from __future__ import annotations

from datetime import date

from musterbook.functions.figures import AMOUNT_TYPE
from musterbook.functions.sqltext import day, case_when, literal, in_list
from musterbook.rules import Rules

DAYS_PER_YEAR = "365.25D"
FULL_TIME_WEEKLY_HOURS = 40
WEEKS_PER_YEAR = 52

# Reporting bands as ({label: exclusive upper bound}, label of the unbounded top band).
AGE_BANDS = ({"Under 25": 25, "25-34": 35, "35-44": 45, "45-54": 55}, "55+")
TENURE_BANDS = (
    {"Under 1 Year": 365, "1-2 Years": 730, "2-5 Years": 1825, "5-10 Years": 3650},
    "10+ Years",
)

# Sign of each hours column in the leave balance.
LEAVE_HOUR_SIGNS = {
    "hrs_carried_over": "+",
    "hrs_earned_ytd": "+",
    "hrs_taken_ytd": "-",
    "hrs_adjusted_ytd": "+",
}


def age(as_of: date | None) -> str:
    """Return the age in whole years, based on ``birthdate``."""
    return f"int(floor(datediff({day(as_of)}, birthdate) / {DAYS_PER_YEAR}))"


def tenure_days(as_of: date | None) -> str:
    """Return the days from ``hire_dt`` to ``termination_dt``, or to ``as_of`` if there is no termination date."""
    return f"datediff(coalesce(termination_dt, {day(as_of)}), hire_dt)"


def days_to_years(days: str) -> str:
    """Convert days to years, to the nearest tenth. Integer tenths cast to decimal much faster than a double."""
    return f"CAST(int(rint(10 * {days} / {DAYS_PER_YEAR})) * 0.1 AS DECIMAL(6,1))"


def band(
    value: str, bands: tuple[dict[str, int], str], null_label: str | None = None
) -> str:
    """Return the band label for a value. Nulls get ``null_label`` if given, otherwise the top band's label."""
    upper_bounds, top_label = bands
    null_cases = [] if null_label is None else [(f"{value} IS NULL", null_label)]
    return case_when(
        null_cases
        + [(f"{value} < {bound}", name) for name, bound in upper_bounds.items()],
        literal(top_label),
    )


def service_line(rules: Rules) -> str:
    """Map ``deptid`` to its service line."""
    cases = (
        (f"deptid >= {literal(min_deptid)} AND deptid <= {literal(max_deptid)}", name)
        for min_deptid, max_deptid, name in rules.service_lines
    )
    return case_when(cases, literal(rules.other_service_line))


def clinical_flag(rules: Rules) -> str:
    """Classify ``job_family`` as Clinical or Non-Clinical. Unknown families are Non-Clinical."""
    return f"if({in_list('job_family', rules.clinical_families)}, 'Clinical', 'Non-Clinical')"


def annual_cost(rules: Rules, deduction: str = "ded_cur") -> str:
    """Annualize a per-pay-period deduction."""
    return f"CAST({rules.pay_periods} * {deduction} AS {AMOUNT_TYPE})"


def hourly_rate() -> str:
    """Return a job's hourly rate, falling back to its annual rate divided by full-time hours per year."""
    return f"coalesce(double(hourly_rt), double(annual_rt) / {FULL_TIME_WEEKLY_HOURS * WEEKS_PER_YEAR})"


def leave_balance() -> str:
    """Return the leave balance in hours, treating nulls as zero."""
    terms = " ".join(
        f"{sign} coalesce({column}, 0)" for column, sign in LEAVE_HOUR_SIGNS.items()
    )
    return f"CAST({terms} AS DECIMAL(18,2))"
