"""Tests for reports using hand-calculated scenarios, custom as-of dates and optional tables."""

from __future__ import annotations

from datetime import date

import pytest

from musterbook.history.timelines import assignment_timeline, status_spells
from musterbook.pay.changes import EFFSEQ_BUCKET_SIZE, pay_change_history
from musterbook.pay.components import pay_components
from musterbook.pay.hours import time_and_labor_hours
from musterbook.sources.mapping import MissingTablesError
from musterbook.turnover.headcount import headcount_bridge, headcount_restatement
from musterbook.turnover.rates import termination_reasons, turnover_trend
from tests.comparison import collect_sorted_rows


def test_turnover_ignores_same_day_reversals_and_repeated_terminations(spark, hr):
    for emplid in ("undone", "corrected"):
        hr.job(emplid, "2025-01-10")
        hr.job(emplid, "2025-02-10", empl_status="T")
    hr.job("undone", "2025-02-10", effseq=1)
    hr.job("corrected", "2025-03-10", empl_status="T")

    trend = turnover_trend(spark, hr.frames(spark), as_of=date(2025, 4, 29))

    assert collect_sorted_rows(trend, "month", "closing_headcount", "terminations") == [
        (date(2025, 1, 1), 2, 0),
        (date(2025, 2, 1), 1, 1),
        (date(2025, 3, 1), 1, 0),
    ]


def test_headcount_counts_employee_with_overlapping_jobs_once(spark, hr):
    for empl_rcd, (start, end) in enumerate(
        [("2025-01-01", "2025-05-01"), ("2025-02-01", "2025-03-01")]
    ):
        hr.job("1", start, empl_rcd=empl_rcd)
        hr.job("1", end, empl_rcd=empl_rcd, empl_status="R")

    trend = turnover_trend(spark, hr.frames(spark), as_of=date(2025, 5, 31))

    assert [
        headcount
        for _, headcount in collect_sorted_rows(trend, "month", "closing_headcount")
    ] == [1, 1, 1, 1, 0]


def test_headcount_bridge_counts_move_from_null_department_as_transfer(spark, hr):
    hr.job("1", "2025-11-05")
    hr.job("1", "2025-12-05", deptid="110")

    assert collect_sorted_rows(headcount_bridge(spark, hr.frames(spark))) == [
        (date(2025, 11, 1), None, 0, 1, 0, 0, 0, 1),
        (date(2025, 12, 1), None, 1, 0, 0, 1, 0, 0),
        (date(2025, 12, 1), "110", 0, 0, 1, 0, 0, 1),
    ]


def test_late_arriving_rows_restate_headcount_for_prior_months(spark, hr):
    hr.job("late hire", "2025-10-01", lastupddttm="2025-11-01 00:00:00")
    hr.job("late leaver", "2025-10-01", lastupddttm="2025-10-31 23:59:59")
    hr.job(
        "late leaver", "2025-11-15", empl_status="T", lastupddttm="2025-12-02 09:00:00"
    )

    assert collect_sorted_rows(headcount_restatement(spark, hr.frames(spark))) == [
        (date(2025, 10, 1), 1, 2, 1, 0),
        (date(2025, 11, 1), 2, 1, 0, 1),
        (date(2025, 12, 1), 1, 1, 0, 0),
    ]


def test_assignment_splits_on_department_rename_or_closure_but_not_pay_change(
    spark, hr
):
    hr.job("1", "2020-01-01", deptid="110")
    hr.job("1", "2021-06-01", deptid="110", annual_rt=1)
    hr.add("ps_dept_tbl", deptid="110", effdt="2021-01-01", descr="Old")
    hr.add("ps_dept_tbl", deptid="110", effdt="2022-01-01", descr="Old", manager_id="2")
    hr.add("ps_dept_tbl", deptid="110", effdt="2023-01-01", descr="New")
    hr.add("ps_dept_tbl", deptid="110", effdt="2024-01-01", descr="New", eff_status="I")

    assert collect_sorted_rows(
        assignment_timeline(spark, hr.frames(spark)),
        "valid_from",
        "valid_to",
        "dept_name",
    ) == [
        (date(2020, 1, 1), date(2021, 1, 1), None),
        (date(2021, 1, 1), date(2023, 1, 1), "Old"),
        (date(2023, 1, 1), date(2024, 1, 1), "New"),
        (date(2024, 1, 1), None, None),
    ]


def test_status_spells_are_truncated_at_as_of_date(spark, hr):
    for effdt, status in {
        "2024-01-01": "A",
        "2024-01-11": "L",
        "2024-01-21": "L",
        "2024-03-01": "A",
    }.items():
        hr.job("1", effdt, empl_status=status)

    spells = status_spells(spark, hr.frames(spark), as_of=date(2024, 1, 31))

    assert collect_sorted_rows(
        spells, "empl_status", "end_dt", "days", "next_status"
    ) == [
        ("A", date(2024, 1, 10), 10, "L"),
        ("L", None, 21, None),
    ]


def test_same_day_pay_changes_are_detected_across_effseq_buckets(spark, hr):
    hr.job("1", "2025-01-01", annual_rt=100)
    hr.job("1", "2025-01-03", annual_rt=0)
    rates = {
        -1: 0,
        0: 110,
        1: None,
        2: 120,
        EFFSEQ_BUCKET_SIZE - 1: 130,
        EFFSEQ_BUCKET_SIZE: 130,
        EFFSEQ_BUCKET_SIZE + 1: 65,
        9 * EFFSEQ_BUCKET_SIZE: 130,
    }
    for effseq, rate in rates.items():
        hr.job("1", "2025-01-10", effseq=effseq, annual_rt=rate)

    changes = pay_change_history(spark, hr.frames(spark)).where("effdt = '2025-01-10'")

    assert collect_sorted_rows(
        changes, "effseq", "old_annual_rt", "days_since_last"
    ) == [
        (0, 0, 7),
        (2, 110, 0),
        (EFFSEQ_BUCKET_SIZE - 1, 120, 0),
        (EFFSEQ_BUCKET_SIZE + 1, 130, 0),
        (9 * EFFSEQ_BUCKET_SIZE, 65, 0),
    ]


def test_termination_reasons_use_lookup_description_or_fall_back_to_code(spark, hr):
    for emplid, reason in enumerate(["RES", "RES", "RES", "???"]):
        hr.job(
            str(emplid),
            "2025-03-01",
            empl_status="T",
            action="TER",
            action_reason=reason,
        )
    hr.add("ps_actn_reason_tbl", action="TER", action_reason="RES", descr="Resignation")
    hr.add(
        "ps_actn_reason_tbl", action="LOA", action_reason="RES", descr="Reserve duty"
    )

    reasons = termination_reasons(spark, hr.frames(spark))

    assert collect_sorted_rows(reasons, "reason", "share_pct") == [
        ("???", 25),
        ("Resignation", 75),
    ]


def test_pay_components_are_annualized_for_current_job_row(spark, hr):
    hr.job("1", "2020-01-01", deptid="110", std_hours=40)
    hr.job("1", "2025-01-01", deptid="110", std_hours=20)
    hr.add(
        "ps_compensation",
        emplid="1",
        comp_ratecd="BASE",
        comp_frequency="A",
        comprate=1,
    )
    for code, frequency, rate in [
        ("BASE", "H", 30),
        ("TRAVEL", "B", 300),
        ("TRAVEL", "B", 300),
        ("BONUS", "?", 5),
    ]:
        component = {"comp_ratecd": code, "comp_frequency": frequency, "comprate": rate}
        hr.add("ps_compensation", emplid="1", effdt="2025-01-01", **component)

    assert collect_sorted_rows(pay_components(spark, hr.frames(spark))) == [
        ("department", "110", None, None, 3, 1, 31_200, 7_800, 39_000, 20),
        ("job", "110", "1", 0, 3, 1, 31_200, 7_800, 39_000, 20),
    ]


def test_active_job_without_pay_components_is_included(spark, hr):
    hr.job("1", "2025-01-01", deptid="110")

    assert collect_sorted_rows(
        pay_components(spark, hr.frames(spark)),
        "level",
        "components",
        "unpriced",
        "total_pay",
    ) == [
        ("department", 0, 0, None),
        ("job", 0, 0, None),
    ]


def test_hours_are_attributed_to_department_as_of_work_date(spark, hr):
    hr.job("1", "2025-01-01", deptid="110")
    hr.job("1", "2025-02-01", deptid="210")
    time_entries = [
        ("01-31", "REG", 6, "PD"),
        ("01-31", "OVT", 2, "AP"),
        ("02-01", "OVT", 3, "NA"),
    ]
    for day, code, hours, status in time_entries:
        entry = {"emplid": "1", "dur": f"2025-{day}", "trc": code, "tl_quantity": hours}
        hr.add("tl_rptd_time", **entry)
        hr.add("tl_payable_time", **entry, payable_status=status)

    assert collect_sorted_rows(time_and_labor_hours(spark, hr.frames(spark))) == [
        ("110", "OVT", 1, 2, 2, 0, 25),
        ("110", "REG", 1, 6, 6, 0, 25),
        ("210", "OVT", 1, 3, 0, 3, None),
    ]


def test_report_raises_when_optional_table_dependency_is_missing(spark, hr):
    del hr.rows["ps_compensation"]

    with pytest.raises(MissingTablesError, match="ps_compensation"):
        pay_components(spark, hr.frames(spark))
