"""Tests for ingestion and table maintenance: extracts, change feeds, the monthly snapshot and failure recovery."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from musterbook.functions.sqltext import inline_table
from musterbook.sources.change_feed import merge_feed, merge_source_updates
from musterbook.sources.extracts import load_extracts, load_training_extracts
from musterbook.sources.files import CSV_WRITE_OPTIONS
from musterbook.sources.mapping import discover_tables
from musterbook.sources.standard import TABLE_SCHEMAS
from musterbook.sources.stored_table import StoredTable
from musterbook.turnover.rates import turnover_monthly
from musterbook.turnover.snapshot import (
    SNAPSHOT_TABLE,
    headcount_snapshot_monthly,
    update_headcount_snapshot,
)
from tests.comparison import assert_same_rows, collect_by_key, collect_sorted_rows
from tests.plans import capture_stages
from tests.stops import stopping
from tests.tables import HrTables


def test_extracts_load_unchanged_exactly_once(spark, folders, tmp_path, target):
    training_df = discover_tables(spark, folders["awkward"])["ps_training"]
    training_df.repartition(3).write.options(**CSV_WRITE_OPTIONS).csv(
        f"{tmp_path}/first"
    )

    load_extracts(spark, str(tmp_path), "ps_training", target, files_per_batch=2)
    totals_df = load_training_extracts(spark, str(tmp_path), target)

    assert_same_rows(
        collect_sorted_rows(target.read("ps_training"), *training_df.columns),
        training_df.collect(),
    )
    assert (
        sum(collect_by_key(totals_df, "start_year", "loaded_rows").values())
        == training_df.count()
    )


def test_malformed_rows_are_quarantined_with_raw_values_and_reason(
    spark, tmp_path, target
):
    # The last three lines are intentionally malformed.
    (tmp_path / "people.csv").write_text(
        "emplid,birthdate\n1,1990-01-31\n2,\n3,00/00/0000\n4,1990-01-01,extra\n5\n"
    )

    result = load_extracts(spark, str(tmp_path), "ps_person", target)

    assert collect_sorted_rows(result.rows, "emplid", "birthdate") == [
        ("1", date(1990, 1, 31)),
        ("2", None),
    ]
    assert collect_sorted_rows(result.quarantined, "emplid", "birthdate", "reason") == [
        ("3", "00/00/0000", "birthdate is not a DATE"),
        ("4", "1990-01-01", "wrong number of fields"),
        ("5", None, "wrong number of fields"),
    ]
    assert result.quarantined.first().source_file.endswith("people.csv")


def test_invalid_dates_and_decimals_exceeding_scale_are_quarantined(
    spark, tmp_path, target
):
    # All lines except the first two are intentionally malformed.
    values = ["2024-03-05,1.50", " 2024-03-05 ,-2.500"]
    values += ["2024,1", "2024-03-05 junk,1", "2024-02-30,1", "2024-03-05,1.005"]
    lines = (f"{emplid},PTO,{text},,," for emplid, text in enumerate(values))
    (tmp_path / "leave.csv").write_text(
        "\n".join([",".join(TABLE_SCHEMAS["ps_leave_accrual"].columns), *lines])
    )

    result = load_extracts(spark, str(tmp_path), "ps_leave_accrual", target)

    assert collect_by_key(result.rows, "emplid", "hrs_carried_over") == {
        "0": 1.5,
        "1": -2.5,
    }
    assert collect_by_key(result.quarantined, "emplid", "reason") == {
        **dict.fromkeys("234", "accrual_proc_dt is not a DATE"),
        "5": "hrs_carried_over is not a DECIMAL(10,2)",
    }


def test_loads_extracts_with_crlf_and_custom_delimiter(spark, tmp_path, target):
    (tmp_path / "groups.csv").write_bytes(
        b"emplid;ethnic_grp_cd;primary_indicator\r\n1;4;Y\r\n2;5;\r\n"
    )

    result = load_extracts(
        spark, str(tmp_path), "ps_divers_ethnic", target, options={"sep": ";"}
    )

    assert collect_by_key(result.rows, "emplid", "primary_indicator") == {
        "1": "Y",
        "2": None,
    }


def test_replaying_uncommitted_batch_adds_no_duplicates(spark, tmp_path, target):
    assert load_extracts(spark, str(tmp_path), "ps_person", target).rows.count() == 0
    (tmp_path / "first.csv").write_text("emplid,birthdate\n1,\n")
    load_extracts(spark, str(tmp_path), "ps_person", target)
    for commit_file in Path(target.folder.removeprefix("file:")).glob(
        "ps_person_deliveries/checkpoint/commits/*"
    ):
        commit_file.unlink()
    (tmp_path / "second.csv").write_text("emplid,birthdate\n2,\n")

    assert collect_sorted_rows(
        load_extracts(spark, str(tmp_path), "ps_person", target).rows, "emplid"
    ) == [("1",), ("2",)]


@pytest.fixture
def feed(spark, hr, target):
    """Seed the target job table and return a change feed to merge into it."""
    for emplid, effdt in {
        "kept": "2021-01-01",
        "raised": "2022-01-01",
        "deleted": "2023-01-01",
    }.items():
        hr.job(emplid, effdt, deptid="110", annual_rt=100)
    merge_feed(hr.frames(spark)["ps_job"], "ps_job", target)
    changes = HrTables()
    changes.job("raised", "2022-01-01", deptid="110", annual_rt=150)
    changes.job("deleted", "2023-01-01", deptid="110", annual_rt=999)
    changes.job("deleted", "2023-01-01", action="delete")
    changes.job("new", "2024-01-01", annual_rt=70)
    changes.job("new", "2024-01-01", annual_rt=70)
    return changes.frames(spark)["ps_job"].selectExpr(
        "*", "action = 'delete' AS deleted"
    )


EXPECTED_AFTER_MERGE = {"kept": 100, "raised": 150, "new": 70}


def test_merge_updates_view_and_preserves_unaffected_partitions(feed, target):
    files_before = set(target.read("ps_job").inputFiles())

    report_df = merge_source_updates(feed, target)

    assert collect_sorted_rows(report_df) == [
        ("after", None, 1, 70),
        ("after", "110", 2, 250),
        ("before", "110", 3, 300),
    ]
    assert files_before & set(target.read("ps_job").inputFiles()) == {
        path for path in files_before if "=2021" in path
    }


@pytest.mark.parametrize("order", [1, -1])
def test_merge_applies_latest_upsert_in_any_input_order_and_rejects_ties(
    spark, hr, target, order
):
    for pay, updated_at in [(300, "2025-01-01 08:00:00"), (200, "2025-01-01 09:00:00")][
        ::order
    ]:
        hr.job("1", "2025-01-01", annual_rt=pay, lastupddttm=updated_at)
    merge_feed(hr.frames(spark)["ps_job"], "ps_job", target)
    hr.job("1", "2025-01-01", annual_rt=100, lastupddttm="2025-01-01 09:00:00")

    with pytest.raises(ValueError, match="can't be ordered"):
        merge_feed(hr.frames(spark)["ps_job"], "ps_job", target)
    assert collect_sorted_rows(target.read("ps_job"), "annual_rt") == [(200,)]

    merge_feed(
        hr.frames(spark)["ps_job"].selectExpr("*", "-annual_rt AS position"),
        "ps_job",
        target,
        "position",
    )
    assert collect_sorted_rows(target.read("ps_job"), "annual_rt") == [(100,)]


def test_initial_batch_is_read_deduplicated_and_written_in_three_stages(
    spark, hr, target
):
    hr.job("1", "2025-01-01")

    assert (
        len(
            capture_stages(
                spark, lambda: merge_feed(hr.frames(spark)["ps_job"], "ps_job", target)
            )
        )
        == 3
    )


def test_incremental_batch_is_persisted_once(feed, target, monkeypatch):
    persisted_dfs = []
    original_persist = type(feed).persist
    monkeypatch.setattr(
        type(feed), "persist", lambda df: persisted_dfs.append(original_persist(df))
    )

    merge_feed(feed, "ps_job", target)

    assert len(persisted_dfs) == 1


def test_rejected_initial_batch_reports_key_and_leaves_target_empty(spark, hr, target):
    hr.job("sound", "2024-01-01")
    for pay in (100, None):
        hr.job("tied", "2025-01-01", empl_rcd=None, annual_rt=pay)

    with pytest.raises(ValueError, match="can't be ordered.*tied.*empl_rcd"):
        merge_feed(hr.frames(spark)["ps_job"], "ps_job", target)

    assert not target.exists("ps_job")
    assert not list(Path(target.folder.removeprefix("file:")).iterdir())


def test_feed_error_is_not_reported_as_ordering_conflict(feed, target):
    with pytest.raises(SparkRuntimeException, match="unreadable"):
        merge_feed(
            feed.where("assert_true(emplid <> 'new', 'unreadable') IS NULL"),
            "ps_job",
            target,
        )


def test_merge_never_matches_null_keys_and_accepts_tied_deletes_and_empty_batches(
    spark, hr, target
):
    for emplid in (None, None, "1"):
        hr.job(emplid, "2025-01-01", annual_rt=100)
    merge_feed(hr.frames(spark)["ps_job"], "ps_job", target)
    for pay in (200, 300):
        hr.job("1", "2025-01-01", action="delete", annual_rt=pay)
    batch_df = hr.frames(spark)["ps_job"].selectExpr(
        "*", "action = 'delete' AS deleted"
    )

    merge_feed(batch_df.where("false"), "ps_job", target)
    assert collect_sorted_rows(target.read("ps_job"), "emplid") == [(None,), ("1",)]

    merge_feed(batch_df, "ps_job", target)
    assert collect_sorted_rows(target.read("ps_job"), "emplid") == [(None,), (None,)]


def test_merge_is_idempotent(feed, target):
    merge_feed(feed, "ps_job", target)
    merge_feed(feed, "ps_job", target)

    assert (
        collect_by_key(target.read("ps_job"), "emplid", "annual_rt")
        == EXPECTED_AFTER_MERGE
    )


@pytest.mark.parametrize("steps", [0, 1, 2])
def test_interrupted_merge_leaves_table_readable_and_completes_on_rerun(
    feed, target, steps
):
    with stopping(StoredTable, "_alter", after_calls=steps):
        merge_feed(feed, "ps_job", target)
    assert collect_by_key(target.read("ps_job"), "emplid", "annual_rt").keys() >= {
        "kept",
        "raised",
    }

    merge_feed(feed, "ps_job", target)

    assert (
        collect_by_key(target.read("ps_job"), "emplid", "annual_rt")
        == EXPECTED_AFTER_MERGE
    )


def test_cleanup_removes_only_folders_written_by_same_instance(spark, target):
    StoredTable(target, "numbers", "Of an earlier run").replace(spark.range(1))
    table = StoredTable(target, "numbers", "Of this run")
    table.replace(spark.range(2))
    [previous_run_folder] = table.superseded_folders()
    table.replace(spark.range(3))

    table.remove_own_superseded_folders()

    assert table.superseded_folders() == [previous_run_folder]
    assert table.read().count() == 3


def test_table_rejects_schema_mismatch(spark, target):
    table = StoredTable(target, "numbers", "Numbers")
    table.replace(spark.range(1))

    with pytest.raises(ValueError, match="other columns"):
        table.replace(inline_table(spark, [["1"]], id="STRING"))


@pytest.fixture
def staff(hr):
    hr.hire("1", effdt="2025-08-15", deptid="110")
    hr.hire("2", effdt="2025-10-31", deptid="110")
    return hr


def read_monthly_headcounts(target):
    return {
        month.month: count
        for month, count in collect_by_key(
            target.read(SNAPSHOT_TABLE), "month", "headcount"
        ).items()
    }


def test_snapshot_rerun_overwrites_only_target_month(spark, staff, target):
    headcount_snapshot_monthly(spark, staff.frames(spark), date(2025, 11, 30), target)
    for emplid in ("1", "2"):
        staff.job(emplid, "2025-10-31", effseq=1, empl_status="T")

    update_headcount_snapshot(staff.frames(spark), target, date(2025, 11, 10))

    assert read_monthly_headcounts(target) == {8: 1, 9: 1, 11: 2}


def test_snapshot_backfills_missed_and_interrupted_months(spark, staff, target):
    tables = staff.frames(spark)
    update_headcount_snapshot(tables, target, date(2025, 8, 31))
    with stopping(StoredTable, "set_properties"):
        update_headcount_snapshot(tables, target, date(2025, 9, 30))

    update_headcount_snapshot(tables, target, date(2025, 12, 30))

    assert read_monthly_headcounts(target) == {8: 1, 9: 1, 10: 2, 11: 2}


def test_rerun_overwrites_turnover_table(spark, staff, target):
    turnover_monthly(spark, staff.frames(spark), target=target)
    staff.job("1", "2025-09-10", deptid="110", empl_status="T")

    turnover_monthly(spark, staff.frames(spark), date(2025, 9, 30), target)

    assert collect_sorted_rows(target.read("turnover_monthly")) == [
        (date(2025, 8, 1), "110", 0, 1, 0, 0, 0),
        (date(2025, 9, 1), "110", 1, 0, 1, 200, 2400),
    ]
