"""Tests that streams match batch results regardless of batching, row order, duplicates or restarts."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from musterbook.registry import JOBS
from musterbook.rules import Rules
from musterbook.sources import stored_table
from musterbook.streaming.jobs import (
    stream_current_jobs,
    stream_department_headcount,
    stream_job_extracts,
)
from musterbook.streaming.runner import Pace
from musterbook.streaming.totals import RunningTotals
from musterbook.streaming.training import (
    stream_onboarding_training,
    stream_training_compliance,
)
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.plans import count_shuffled_rows, session_settings
from tests.stops import stopping
from tests.tables import HrTables, write_rows

# Tables each job reads as streams. Its other inputs are static and fully populated before it starts.
STREAMED_TABLES_BY_JOB = {
    "stream_job_extracts": ["ps_job"],
    "stream_current_jobs": ["ps_job"],
    "stream_department_headcount": ["ps_job"],
    "stream_training_compliance": ["ps_training"],
    "stream_onboarding_training": ["ps_job", "ps_training"],
}


def remove_last_commit(target):
    """Delete the latest checkpoint commit to simulate a failure between a batch's writes and its commit."""
    [commits_dir] = Path(target.folder.removeprefix("file:")).glob(
        "*/checkpoint-*/commits"
    )
    last_batch_id = max(
        int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
    )
    for commit_file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        commit_file.unlink(missing_ok=True)


def test_future_dated_rows_take_effect_when_as_of_date_advances(
    spark, hr, tmp_path, target
):
    hr.job("1", "2025-01-01", deptid="110")
    hr.job("1", "2026-02-01", deptid="210")
    hr.job("1", "2026-03-01", deptid="310")
    folder = hr.write(tmp_path)

    for as_of, deptid in {date(2025, 12, 31): "110", date(2026, 2, 1): "210"}.items():
        assert collect_sorted_rows(
            stream_current_jobs(spark, folder, as_of, target), "deptid"
        ) == [(deptid,)]
        assert collect_by_key(
            stream_department_headcount(spark, folder, as_of, target),
            "deptid",
            "headcount",
        ) == {deptid: 1}
    with pytest.raises(ValueError, match="can't go back"):
        stream_current_jobs(spark, folder, date(2026, 1, 31), target)


def test_headcount_recovers_from_failure_between_job_and_totals_writes(
    spark, hr, tmp_path, target
):
    hr.job("1", "2025-01-01", deptid="110")
    stream_department_headcount(spark, hr.write(tmp_path), target=target)
    termination_batch = HrTables()
    termination_batch.job("1", "2025-02-01", deptid="110", empl_status="T")
    with stopping(RunningTotals, "add"):
        stream_department_headcount(
            spark, termination_batch.write(tmp_path, "later"), target=target
        )

    assert (
        collect_sorted_rows(
            stream_department_headcount(spark, str(tmp_path), target=target)
        )
        == []
    )
    remove_last_commit(target)
    stream_department_headcount(spark, str(tmp_path), target=target)
    assert collect_sorted_rows(
        target.read("department_headcount_totals"), "headcount"
    ) == [(0,)]


def test_batch_replay_does_not_duplicate_rows_in_unregistered_partition(
    spark, hr, tmp_path, target
):
    hr.job("1", "2025-01-01")
    stream_job_extracts(spark, hr.write(tmp_path), target)
    remove_last_commit(target)
    spark.sql(
        f"ALTER TABLE {target.qualified('job_rows')} DROP PARTITION (effective_year = 2025)"
    )

    assert collect_sorted_rows(
        stream_job_extracts(spark, str(tmp_path), target), "job_rows"
    ) == [(1,)]


def test_training_joins_late_arriving_hire_across_year_boundary(
    spark, hr, tmp_path, target
):
    start_dates = {
        "before": "2024-12-19",
        "first": "2024-12-20",
        "last": "2025-01-19",
        "late": "2025-01-20",
    }
    for course, start_date in start_dates.items():
        hr.add(
            "ps_training",
            emplid="1",
            course=course,
            course_start_dt=start_date,
            training_reason="REQ",
            attendance="C",
        )
    assert (
        collect_sorted_rows(
            stream_onboarding_training(spark, hr.write(tmp_path), target)
        )
        == []
    )
    hire_batch = HrTables()
    hire_batch.job("1", "2024-12-20", action="HIR")

    matched_df = stream_onboarding_training(
        spark, hire_batch.write(tmp_path, "later"), target
    )

    assert collect_sorted_rows(matched_df) == [
        ("1", date(2024, 12, 20), 2, date(2024, 12, 20), 0)
    ]


def test_new_batch_does_not_rewrite_existing_files(spark, hr, tmp_path, target):
    hr.job("1", "2025-01-01")
    hr.job("2", "2025-01-01")
    files_before = set(
        stream_current_jobs(spark, hr.write(tmp_path), target=target).inputFiles()
    )
    update_batch = HrTables()
    update_batch.job("1", "2025-02-01", empl_status="L")

    current_df = stream_current_jobs(
        spark, update_batch.write(tmp_path, "later"), target=target
    )

    assert collect_by_key(current_df, "emplid", "empl_status") == {"1": "L", "2": "A"}
    assert files_before < set(current_df.inputFiles())


def test_training_counts_are_recomputed_when_as_of_date_or_rules_change(
    spark, hr, tmp_path, target
):
    for emplid, effdt in {"old": "2020-01-01", "new": "2026-02-01"}.items():
        hr.hire(emplid, effdt=effdt)
        hr.add("ps_training", emplid=emplid, training_reason="REQ")
    folder = hr.write(tmp_path)
    later_date = date(2026, 3, 1)

    def get_assigned_counts(**settings):
        counts = stream_training_compliance(spark, folder, target=target, **settings)
        return collect_sorted_rows(counts, "service_line", "total_assigned")

    assert get_assigned_counts() == [("Corporate", 1)]
    assert get_assigned_counts(as_of=later_date) == [("Corporate", 2)]
    assert get_assigned_counts(
        as_of=later_date, rules=Rules(other_service_line="Other")
    ) == [("Other", 2)]


def test_appended_files_are_compacted_and_later_rows_are_written_exactly_once(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(stored_table, "SPARE_FILES", 2)
    for part in range(4):
        batch = HrTables()
        for emplid in range(part + 1):
            batch.job(str(emplid), "2025-01-01")
        batch.write(tmp_path, f"part-{part}")

    stream_job_extracts(spark, str(tmp_path), target, Pace(files_per_batch=1))

    assert collect_sorted_rows(target.read("job_rows"), "emplid") == list(zip("0123"))
    assert len(target.read("job_rows").inputFiles()) == 2


@pytest.mark.parametrize("name", STREAMED_TABLES_BY_JOB)
def test_small_batch_shuffles_only_rows_for_affected_employees(
    spark, tmp_path, target, name
):
    def write_batch(num_employees, batch_date):
        template = HrTables()
        template.hire("", effdt=batch_date, action="HIR")
        template.add(
            "ps_training",
            emplid="",
            course="K1",
            course_start_dt=batch_date,
            training_reason="REQ",
            attendance="C",
        )
        for table, rows in template.rows.items():
            if (
                table in STREAMED_TABLES_BY_JOB[name]
                or not (tmp_path / f"{table}.parquet").exists()
            ):
                write_rows(
                    tmp_path,
                    table,
                    (
                        row | {"emplid": str(n)}
                        for row in rows
                        for n in range(num_employees)
                    ),
                    batch_date,
                )

    def run_job():
        JOBS[name](spark, str(tmp_path), target=target)

    write_batch(20_000, "2025-01-01")
    run_job()
    write_batch(10, "2025-01-02")
    run_job()
    write_batch(10, "2025-01-03")

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        assert count_shuffled_rows(spark, run_job) < 1_000
        if name == "stream_current_jobs":
            assert (
                count_shuffled_rows(spark, target.read("current_jobs").collect) < 1_000
            )
