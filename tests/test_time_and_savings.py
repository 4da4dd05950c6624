"""Tests for timesheets, labor cost and savings plans, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from musterbook.benefits.savings import (
    savings_contributions,
    savings_plan_participation,
)
from musterbook.pay.hours import (
    _repartition_time_entries,
    timesheet_reconciliation,
    weekly_overtime_audit,
)
from musterbook.pay.labor_cost import labor_cost_metrics
from tests.comparison import collect_sorted_rows
from tests.plans import max_partition_fraction, get_query_plan, count_shuffled_rows


def add_time_entries(hr, table, entries, **common_fields):
    for seq_nbr, (day, code, hours) in enumerate(entries):
        hr.add(
            table,
            emplid="1",
            dur=day,
            seq_nbr=seq_nbr,
            trc=code,
            tl_quantity=hours,
            **common_fields,
        )


def test_reconciliation_lists_only_mismatches_with_supervisor_as_of_work_date(
    spark, hr
):
    hr.job("1", "2025-01-02", supervisor_id="earlier")
    hr.job("1", "2025-01-03", supervisor_id="later")
    reported = [
        ("2025-01-01", "VAC", None),
        ("2025-01-02", None, 4),
        ("2025-01-02", None, 4),
        ("2025-01-03", "REG", 8),
    ]
    add_time_entries(hr, "tl_rptd_time", reported)
    add_time_entries(hr, "tl_rptd_time", reported)
    add_time_entries(
        hr,
        "tl_payable_time",
        [("2025-01-03", "REG", 7), ("2025-01-02", None, 8), ("2025-01-02", "OVT", 1)],
    )

    assert collect_sorted_rows(
        timesheet_reconciliation(spark, hr.frames(spark)).drop(
            "emplid", "empl_rcd", "deptid"
        )
    ) == [
        (date(2025, 1, 1), "VAC", "not_processed", 0, None, 0, None),
        (date(2025, 1, 2), "OVT", "not_reported", None, 1, 1, "earlier"),
        (date(2025, 1, 3), "REG", "hours_differ", 8, 7, -1, "later"),
    ]


@pytest.mark.parametrize(
    "step", [0, 1_000], ids=["numbered within the day", "numbered throughout"]
)
def test_days_with_matching_hours_are_not_reshuffled(spark, hr, tmp_path, step):
    num_employee_days = 20_000
    for i in range(num_employee_days):
        entry = dict(emplid=i, dur="2025-01-02", trc="REG")
        hr.add("tl_rptd_time", seq_nbr=i * step, tl_quantity=8, **entry)
        hr.add(
            "tl_payable_time", seq_nbr=i * step * 2, tl_quantity=8 if i else 7, **entry
        )
    folder, mismatches = hr.write(tmp_path), []

    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: mismatches.extend(
            collect_sorted_rows(timesheet_reconciliation(spark, folder), "emplid")
        ),
    )

    assert mismatches == [("0",)]
    assert shuffled_rows < 2.5 * num_employee_days


def test_skewed_day_is_split_and_totals_include_matching_partitions(spark, hr):
    entry = dict(emplid="agency", dur="2025-01-02", trc="REG", tl_quantity=1)
    for seq_nbr in [None, *range(8_000)]:
        hr.add("tl_rptd_time", seq_nbr=seq_nbr, **entry)
        hr.add("tl_payable_time", seq_nbr=seq_nbr, **entry)
    hr.add("tl_payable_time", seq_nbr=-1, **entry)
    tables = hr.frames(spark)

    assert (
        max_partition_fraction(
            _repartition_time_entries(tables, "tl_rptd_time", "tl_payable_time")[0]
        )
        < 0.9
    )
    assert collect_sorted_rows(
        timesheet_reconciliation(spark, tables), "reported_hours", "processed_hours"
    ) == [(8_001, 8_002)]


def test_reconciliation_handles_null_job_keys_and_dates(spark, hr):
    for code, reported, processed in [
        ("REG", 8, 8),
        ("VAC", None, 0),
        (None, 1, 2),
    ] * 2:
        entry = dict(empl_rcd=None, seq_nbr=None, trc=code)
        hr.add("tl_rptd_time", tl_quantity=reported, **entry)
        hr.add("tl_payable_time", tl_quantity=processed, **entry)

    result_df = timesheet_reconciliation(spark, hr.frames(spark))

    assert collect_sorted_rows(result_df) == [
        (None, None, None, None, "hours_differ", 1, 2, 1, None, None)
    ]


@pytest.mark.parametrize("job", [timesheet_reconciliation, weekly_overtime_audit])
def test_time_entries_are_shuffled_once_when_not_skewed(spark, hr, job):
    add_time_entries(hr, "tl_rptd_time", [("2025-01-02", "REG", 8)])

    assert "ENSURE_REQUIREMENTS" not in get_query_plan(job(spark, hr.frames(spark)))


def test_job_rows_superseded_before_first_time_entry_are_not_shuffled(
    spark, hr, tmp_path
):
    for i in range(2_000):
        hr.job("1", date(2010, 1, 1) + timedelta(i), supervisor_id=i)
    add_time_entries(hr, "tl_rptd_time", [("2025-01-02", "REG", 8)])
    result_df = timesheet_reconciliation(spark, hr.write(tmp_path))

    assert count_shuffled_rows(spark, result_df.collect) < 20
    assert collect_sorted_rows(result_df, "supervisor_id") == [("1999",)]


def test_as_of_join_uses_latest_prior_correction_and_matches_null_dates(spark, hr):
    hr.job("1", None, effseq=9, supervisor_id="undated")
    hr.job("1", "2020-01-01", effseq=5, supervisor_id="superseded")
    for effseq, supervisor in [
        (None, "unnumbered"),
        (0, "mistaken"),
        (1, "corrected"),
        (1, "corrected"),
    ]:
        hr.job("1", "2021-01-01", effseq=effseq, supervisor_id=supervisor)
    hr.job("1", "2025-01-03", supervisor_id="later")
    add_time_entries(hr, "tl_rptd_time", [(None, "REG", 8), ("2025-01-03", "REG", 8)])
    add_time_entries(hr, "tl_payable_time", [("2025-01-02", "REG", 8)])

    assert collect_sorted_rows(
        timesheet_reconciliation(spark, hr.frames(spark)), "dur", "supervisor_id"
    ) == [
        (None, "undated"),
        (date(2025, 1, 2), "corrected"),
        (date(2025, 1, 3), "later"),
    ]


def test_overtime_aggregates_across_jobs_and_year_boundary_excluding_exempt_days(
    spark, hr
):
    hr.job("1", "2020-01-01", flsa_status="N")
    hr.job("1", "2026-01-04", flsa_status="E")
    add_time_entries(
        hr,
        "tl_rptd_time",
        [("2025-12-28", "REG", 40), ("2025-12-28", "OVT", 2)],
        empl_rcd=2,
    )
    add_time_entries(
        hr,
        "tl_rptd_time",
        [("2025-12-29", "REG", 30), ("2025-12-30", "VAC", 8), ("2026-01-04", "OVT", 3)],
    )
    add_time_entries(
        hr,
        "tl_rptd_time",
        [("2026-01-04", "REG", 15), ("2026-01-04", "OVT", 1)],
        empl_rcd=1,
    )

    assert collect_sorted_rows(weekly_overtime_audit(spark, hr.frames(spark))) == [
        ("1", date(2025, 12, 29), 2, 46, 6, 1, 5, 3)
    ]


def test_mapped_savings_table_takes_precedence_over_benefit_table(spark, hr):
    for emplid, pay in {"both": 50_000, "unpaid": None, "ended": 0}.items():
        hr.hire(emplid, annual_rt=pay)
        hr.add(
            "ps_savings_plan",
            emplid=emplid,
            plan_type="40",
            coverage_elect="E",
            pct_gross="2.5",
        )
    hr.add(
        "ps_savings_plan",
        emplid="both",
        plan_type="41",
        coverage_elect="E",
        flat_ded_amt=125,
    )
    hr.add(
        "ps_savings_plan",
        emplid="ended",
        plan_type="40",
        coverage_elect="T",
        effdt="2025-12-31",
    )
    hr.add(
        "ps_health_benefit",
        emplid="ended",
        plan_type="40",
        coverage_elect="E",
        ded_cur=9,
    )

    assert collect_sorted_rows(
        savings_contributions(spark, hr.frames(spark)).drop("service_line")
    ) == [
        ("both", 50_000, True, 4_500, 9),
        ("ended", 0, False, None, None),
        ("unpaid", None, True, None, None),
    ]
    assert collect_sorted_rows(
        savings_plan_participation(spark, hr.frames(spark)),
        "participants",
        "total_contribution",
    ) == [(2, 4_500)]


def test_jobs_log_and_skip_when_optional_table_is_unmapped(spark, hr, tmp_path, caplog):
    del hr.rows["tl_payable_time"]
    folder = hr.write(tmp_path)

    assert (
        labor_cost_metrics(spark, folder) is None
        and savings_contributions(spark, folder) is None
    )
    assert (
        "tl_payable_time is not mapped" in caplog.text
        and "ps_savings_plan is not mapped" in caplog.text
    )
