"""Tests for the roster and its three downstream views, using handwritten rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pytest

from musterbook.plans.published import roster_extract
from musterbook.plans.roster import build_roster
from musterbook.plans.views import (
    BENEFITS_VIEW,
    LEAVE_VIEW,
    TRAINING_VIEW,
    build_view_source,
)
from musterbook.rules import (
    DEFAULT_RULES,
    LITERAL_RULES,
    REPORT_DATE,
    Rules,
    ServiceLine,
)
from musterbook.sources.mapping import MissingTablesError
from tests.comparison import collect_by_key, collect_sorted_rows


def days_ago(days: int) -> date:
    return REPORT_DATE - timedelta(days=days)


def view(spark, hr, name, rules=DEFAULT_RULES):
    tables = hr.frames(spark)
    return build_view_source(
        name, build_roster(tables, REPORT_DATE, rules), tables, rules
    )(None)


def test_current_job_row_is_selected_by_latest_effdt_then_effseq(spark, hr):
    hr.hire("1", grade="hired")
    hr.job("1", "2025-06-01", effseq=9, grade="earlier day")
    hr.job("1", "2025-12-31", effseq=0, grade="corrected")
    hr.job("1", "2025-12-31", effseq=1, grade="in force")
    hr.job("1", "2025-12-31", effseq=1, grade="in force")
    hr.job("1", "2026-01-01", grade="ahead")
    tables = hr.frames(spark)

    assert collect_sorted_rows(build_roster(tables, REPORT_DATE), "grade") == [
        ("in force",)
    ]
    assert collect_sorted_rows(build_roster(tables, date(2025, 12, 30)), "grade") == [
        ("earlier day",)
    ]
    assert collect_sorted_rows(build_roster(tables, date(2019, 12, 31)), "grade") == []


def test_roster_uses_current_date_when_as_of_is_none(spark, hr):
    hr.hire("1")
    hr.job("1", date.today() - timedelta(days=2), grade="in force")
    hr.job("1", date.today() + timedelta(days=2), grade="ahead")

    assert collect_sorted_rows(build_roster(hr.frames(spark), None), "grade") == [
        ("in force",)
    ]


def test_nulls_in_current_row_are_not_forward_filled(spark, hr):
    hr.hire("1", first_name="Old", sex="F")
    hr.add("ps_names", emplid="1", effdt="2024-01-01", last_name="New")
    hr.add(
        "ps_names",
        emplid="1",
        effdt="2025-01-01",
        name_type="PRF",
        first_name="Preferred",
    )
    hr.add("ps_pers_data_effdt", emplid="1", effdt="2024-01-01")

    assert collect_sorted_rows(
        build_roster(hr.frames(spark), REPORT_DATE), "first_name", "last_name", "gender"
    ) == [(None, "New", None)]


def test_roster_drops_jobs_unmatched_in_any_required_table(spark, hr):
    required_tables = ("ps_person", "ps_names", "ps_pers_data_effdt", "ps_employment")
    for emplid in ("complete", *required_tables):
        hr.hire(emplid)
    for table in required_tables:
        hr.rows[table] = [row for row in hr.rows[table] if row["emplid"] != table]

    assert collect_sorted_rows(
        build_roster(hr.frames(spark), REPORT_DATE), "emplid"
    ) == [("complete",)]


def test_unmatched_lookup_keeps_job_without_falling_back_to_older_row(spark, hr):
    for code, status in {
        "active": "A",
        "closed": "I",
        "odd": "X",
        "null": None,
    }.items():
        hr.hire(code, deptid=code, jobcode=code, location=code)
        for table, join_key in {
            "ps_dept_tbl": "deptid",
            "ps_jobcode_tbl": "jobcode",
            "ps_location_tbl": "location",
        }.items():
            hr.add(table, **{join_key: code}, effdt="1900-01-01", descr="old")
            hr.add(
                table,
                **{join_key: code},
                effdt="2025-01-01",
                descr="new",
                eff_status=status,
            )
            hr.add(table, **{join_key: code}, effdt="2026-01-01", descr="ahead")
    hr.hire("unknown", deptid="?", jobcode="?", location="?")

    assert collect_by_key(
        build_roster(hr.frames(spark), REPORT_DATE),
        "emplid",
        "dept_name",
        "job_title",
        "location_name",
    ) == {
        "active": ("new", "new", "new"),
        "closed": (None, None, None),
        "odd": (None, None, "new"),
        "null": (None, None, None),
        "unknown": (None, None, None),
    }


def test_unmapped_codes_pass_through_unless_column_has_default_label(spark, hr):
    hr.hire("listed", sex="O", empl_status="W", full_part_time="P", flsa_status="N")
    hr.hire("unlisted", sex="f", empl_status="A ", full_part_time="p", flsa_status="X")
    hr.hire("null", empl_status=None)
    label_columns = (
        "gender_desc",
        "empl_status_desc",
        "full_part_time_desc",
        "flsa_desc",
    )

    assert collect_by_key(
        build_roster(hr.frames(spark), REPORT_DATE), "emplid", *label_columns
    ) == {
        "listed": ("Other", "Short Work Break", "Part-Time", "Non-Exempt"),
        "unlisted": ("f", "A ", "Per Diem", "X"),
        "null": (None, None, "Per Diem", None),
    }


def test_tenure_bands_use_day_thresholds(spark, hr):
    expected = {
        -20: ("-0.1", "Under 1 Year"),
        364: ("1.0", "Under 1 Year"),
        365: ("1.0", "1-2 Years"),
        729: ("2.0", "1-2 Years"),
        730: ("2.0", "2-5 Years"),
        1824: ("5.0", "2-5 Years"),
        1825: ("5.0", "5-10 Years"),
        3649: ("10.0", "5-10 Years"),
        3650: ("10.0", "10+ Years"),
    }
    for days in expected:
        hr.hire(str(days), hire_dt=days_ago(days))
    hr.hire("left", hire_dt=days_ago(5000), termination_dt=days_ago(4900))

    actual = collect_by_key(
        build_roster(hr.frames(spark), REPORT_DATE),
        "emplid",
        "tenure_years",
        "tenure_band",
    )

    assert actual.pop("left") == (Decimal("0.3"), "Under 1 Year")
    assert actual == {
        str(days): (Decimal(years), band) for days, (years, band) in expected.items()
    }


def test_age_uses_average_year_length(spark, hr):
    expected = {-1: (-1, "Under 25"), 9131: (24, "Under 25"), 9132: (25, "25-34")}
    expected |= {20088: (54, "45-54"), 20089: (55, "55+")}
    for days in expected:
        hr.hire(str(days), birthdate=days_ago(days))

    actual = collect_by_key(
        build_roster(hr.frames(spark), REPORT_DATE), "emplid", "age", "age_band"
    )

    assert actual == {str(days): age for days, age in expected.items()}


@pytest.mark.parametrize(
    ("undated", "bands"),
    [(None, ("55+", "10+ Years")), ("Unknown", ("Unknown", "Unknown"))],
)
def test_null_dates_use_configured_band_or_default_to_highest(
    spark, hr, undated, bands
):
    hr.hire("1")

    roster = build_roster(hr.frames(spark), REPORT_DATE, Rules(undated_band=undated))

    assert collect_sorted_rows(roster, "age_band", "tenure_band") == [bands]


def test_service_line_uses_first_matching_lexicographic_range(spark, hr):
    for deptid in ("100", "15", "199", "1995", "250", None):
        hr.hire(str(deptid), deptid=deptid)
    special_char_name = "St. Anne's {East} \\ ${x}"
    rules = Rules(
        service_lines=(
            ServiceLine("100", "199", special_char_name),
            ServiceLine("150", "299", "Second"),
        )
    )

    assert collect_by_key(
        build_roster(hr.frames(spark), REPORT_DATE, rules), "deptid", "service_line"
    ) == {
        **dict.fromkeys(("100", "15", "199"), special_char_name),
        **dict.fromkeys(("1995", "250"), "Second"),
        None: "Corporate",
    }


def test_multiple_ethnic_groups_or_emails_do_not_duplicate_jobs(spark, hr):
    hr.hire("several")
    hr.hire("none")
    for code, primary in {"1": "N", "4": "Y", "7": "Y"}.items():
        hr.add(
            "ps_divers_ethnic",
            emplid="several",
            ethnic_grp_cd=code,
            primary_indicator=primary,
        )
    for address, address_type in {
        "a@example.org": "HOME",
        "c@example.org": "BUSN",
        "b@example.org": "BUSN",
    }.items():
        hr.add(
            "ps_email_addresses",
            emplid="several",
            e_addr_type=address_type,
            email_addr=address,
        )

    assert collect_sorted_rows(
        roster_extract(spark, hr.frames(spark), ["ethnicity_desc", "email_addr"])
    ) == [
        ("none", 0, "Not Specified", None),
        ("several", 0, "Asian", "b@example.org"),
    ]


def test_joins_fan_out_across_versions_without_effective_dating(spark, hr):
    hr.hire("1", grade="first", last_name="Old")
    hr.job("1", "2030-01-01", grade="ahead")
    hr.job("1", "2030-01-01", effseq=1, grade="correction")
    hr.add("ps_names", emplid="1", effdt="2024-01-01", last_name="New")

    roster = build_roster(hr.frames(spark), REPORT_DATE, LITERAL_RULES)

    assert collect_sorted_rows(roster, "grade", "last_name") == list(
        product(["ahead", "first"], ["New", "Old"])
    )


def test_error_lists_all_missing_tables(spark, hr):
    del hr.rows["ps_names"], hr.rows["ps_dept_tbl"]

    with pytest.raises(MissingTablesError, match="ps_names, ps_dept_tbl"):
        build_roster(hr.frames(spark), REPORT_DATE)


def test_training_records_join_to_primary_job_only(spark, hr):
    hr.hire("both", deptid="110")
    hr.hire("both", empl_rcd=1, deptid="210")
    hr.hire("concurrent only", empl_rcd=1)
    for emplid in ("both", "both", "concurrent only", "unknown"):
        hr.add("ps_training", emplid=emplid, attendance="N", training_reason="CER")

    records = collect_sorted_rows(
        view(spark, hr, TRAINING_VIEW),
        "emplid",
        "service_line",
        "completion_status",
        "requirement_type",
    )

    assert records == [("both", "Home Health", "No Show", "Certification")] * 2


def test_benefit_rules_control_pay_periods_and_waiver_filter(spark, hr):
    hr.hire("1")
    hr.add(
        "ps_health_benefit",
        emplid="1",
        plan_type="1X",
        coverage_elect="E",
        ded_cur="10.50",
    )
    hr.add("ps_health_benefit", emplid="1", plan_type="40", coverage_elect="W")
    columns = ("benefit_category", "enrollment_status", "annual_ee_cost")
    monthly_rules = replace(DEFAULT_RULES, pay_periods=12, enrolled_only=False)

    assert collect_sorted_rows(view(spark, hr, BENEFITS_VIEW), *columns) == [
        ("Medical", "Enrolled", 273)
    ]
    assert collect_sorted_rows(
        view(spark, hr, BENEFITS_VIEW, monthly_rules), *columns
    ) == [
        ("Medical", "Enrolled", 126),
        ("Other", "Waived", None),
    ]


def test_leave_balances_include_only_active_employees_and_treat_null_hours_as_zero(
    spark, hr
):
    hr.hire("active")
    hr.hire("on leave", empl_status="L")
    for emplid in ("active", "on leave"):
        hr.add(
            "ps_leave_accrual",
            emplid=emplid,
            benefit_plan="PTO",
            hrs_earned_ytd=10,
            hrs_taken_ytd="12.5",
        )
        hr.add("ps_leave_accrual", emplid=emplid, benefit_plan="SICK")

    balances = collect_sorted_rows(
        view(spark, hr, LEAVE_VIEW), "emplid", "leave_type", "available_balance"
    )

    assert balances == [("active", "PTO", Decimal("-2.5")), ("active", "SICK", 0)]
