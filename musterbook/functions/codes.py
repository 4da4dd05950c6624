"""HR system codes and their report labels, as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from musterbook.functions.sqltext import case_when, literal, in_list


@dataclass(frozen=True)
class CodeList:
    """Code-to-label mapping for one column. Without a fallback, unmapped codes pass through unchanged."""

    table: str
    labels: Mapping[str, str]
    fallback: str | None = None
    by_first_character: bool = False


# Source table and code-to-label mapping for each coded column.
CODE_LISTS = {
    "empl_status": CodeList(
        "ps_job",
        {
            "A": "Active",
            "T": "Terminated",
            "L": "Leave of Absence",
            "R": "Retired",
            "S": "Suspended",
            "P": "Leave with Pay",
            "W": "Short Work Break",
            "D": "Deceased",
        },
    ),
    "full_part_time": CodeList(
        "ps_job", {"F": "Full-Time", "P": "Part-Time"}, fallback="Per Diem"
    ),
    "empl_type": CodeList("ps_job", {"S": "Salaried", "H": "Hourly"}),
    "flsa_status": CodeList("ps_job", {"E": "Exempt", "N": "Non-Exempt"}),
    "sex": CodeList(
        "ps_pers_data_effdt", {"M": "Male", "F": "Female", "U": "Unknown", "O": "Other"}
    ),
    "mar_status": CodeList(
        "ps_pers_data_effdt",
        {"S": "Single", "M": "Married", "D": "Divorced", "W": "Widowed"},
    ),
    "ethnic_grp_cd": CodeList(
        "ps_divers_ethnic",
        {
            "1": "White",
            "2": "Black/African American",
            "3": "Hispanic/Latino",
            "4": "Asian",
            "5": "American Indian/Alaska Native",
            "6": "Native Hawaiian/Pacific Islander",
            "7": "Two or More Races",
        },
        fallback="Not Specified",
    ),
    "plan_type": CodeList(
        "ps_health_benefit",
        {
            "1": "Medical",
            "2": "Dental",
            "3": "Vision",
            "6": "Life Insurance",
            "7": "Disability",
        },
        fallback="Other",
        by_first_character=True,
    ),
    "coverage_elect": CodeList(
        "ps_health_benefit", {"E": "Enrolled", "T": "Terminated", "W": "Waived"}
    ),
    "covrg_cd": CodeList(
        "ps_health_benefit",
        {"1": "Employee Only", "2": "EE + Spouse", "3": "EE + Children", "4": "Family"},
    ),
    "attendance": CodeList(
        "ps_training",
        {
            "C": "Completed",
            "E": "Enrolled",
            "W": "Waitlisted",
            "N": "No Show",
            "X": "Cancelled",
        },
    ),
    "training_reason": CodeList(
        "ps_training", {"REQ": "Required", "OPT": "Optional", "CER": "Certification"}
    ),
}

# Job row predicates shared across reports.
ACTIVE = "empl_status = 'A'"
TERMINATED = "empl_status = 'T'"
ON_LEAVE = "empl_status = 'L'"
EMPLOYED = "empl_status IN ('A', 'L', 'P', 'S', 'W')"
SEPARATED = "empl_status IN ('T', 'R', 'D')"
PRIMARY_JOB = "empl_rcd = 0"
CLINICAL = "clinical_flag = 'Clinical'"

# Predicates for benefit elections and training records.
ENROLLED = "coverage_elect = 'E'"
REQUIRED = "training_reason = 'REQ'"
ATTENDED = "attendance = 'C'"


def label(coded: str, column: str | None = None) -> str:
    """Return a CASE expression mapping the codes of ``coded`` to labels, reading from ``column`` if given."""
    code_list, column = CODE_LISTS[coded], column or coded
    cases = (
        (f"{_lookup_key_expr(code_list, column)} = {literal(code)}", text)
        for code, text in code_list.labels.items()
    )
    return case_when(
        cases, column if code_list.fallback is None else literal(code_list.fallback)
    )


def is_listed(coded: str, column: str | None = None) -> str:
    """Return a predicate that checks whether the code has a mapped label. It never evaluates to null."""
    code_list = CODE_LISTS[coded]
    return f"({in_list(_lookup_key_expr(code_list, column or coded), code_list.labels)}) IS TRUE"


def _lookup_key_expr(code_list: CodeList, column: str) -> str:
    return f"left({column}, 1)" if code_list.by_first_character else column
