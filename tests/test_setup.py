"""Tests for the setup stages: their outputs in the target schema and their behavior on reruns."""

from __future__ import annotations

import logging

import pytest

from musterbook.metrics.breakdowns import benefits_metrics, extend_metric_view
from musterbook.plans.published import employee_roster, leave_balances
from musterbook.plans.views import ROSTER_VIEW
from musterbook.sources.target import open_target
from tests.comparison import collect_sorted_rows
from tests.tables import HrTables


@pytest.fixture
def source(hr, tmp_path):
    hr.hire("1", annual_rt=100)
    hr.add("ps_training", emplid="1", training_reason="REQ", attendance="C")
    return hr.write(tmp_path / "source")


def list_views(target):
    names = (
        view.viewName
        for view in target.spark.sql(f"SHOW VIEWS IN {target.schema}").collect()
    )
    return sorted(
        name
        for name in names
        if name.startswith(("vw_", "mv_")) and not name.endswith("_definition")
    )


def test_jobs_log_and_skip_when_optional_table_is_unmapped(spark, hr, tmp_path, caplog):
    del hr.rows["ps_leave_accrual"], hr.rows["ps_health_benefit"]
    folder = hr.write(tmp_path)

    assert leave_balances(spark, folder) is None
    assert benefits_metrics(spark, folder) is None
    assert (
        "Skipping vw_leave_balances" in caplog.text
        and "Skipping mv_benefits" in caplog.text
    )


def test_views_read_source_files_directly_and_include_new_rows(
    spark, source, target, tmp_path
):
    assert employee_roster(spark, source, target=target).count() == 1
    new_batch = HrTables()
    new_batch.hire("2")

    new_batch.write(tmp_path / "source", part="later")

    roster = open_target(spark.newSession(), target.schema).read(ROSTER_VIEW)
    assert collect_sorted_rows(roster, "emplid") == [("1",), ("2",)]
    assert all("/source/" in path for path in roster.inputFiles())
