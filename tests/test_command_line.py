"""Tests for the CLI and settings file loading."""

from __future__ import annotations

import os
import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import pytest

from musterbook.cli import execute
from musterbook.registry import JOBS
from musterbook.rules import ServiceLine
from musterbook.settings import TODAY, load_settings
from tests.comparison import collect_by_key, collect_sorted_rows

REPO_ROOT = Path(__file__).parent.parent

SETTINGS = """
as_of = 2021-06-30

[rules]
service_lines = [["1", "2", "Field"]]

[metric_views.mv_headcount_workforce.measures]
hours = { function = "sum", value = "std_hours" }
hours_per_head = { of = "hours", per = "headcount" }
"""


@pytest.fixture
def source(spark, hr, tmp_path):
    hr.hire("1", deptid="110", std_hours=40, annual_rt=100, grade="G1")
    hr.hire("2", deptid="110", std_hours=20, annual_rt=300, grade="G2")
    hr.hire(
        "3", deptid="310", std_hours=40, annual_rt=200, grade="G3", effdt="2022-01-01"
    )
    return hr.write(tmp_path / "source")


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_cli(*arguments):
        output_path = f"{tmp_path_factory.mktemp('output')}/rows"
        execute([*map(str, arguments), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_cli


def test_every_job_is_listed_and_documented(capsys):
    execute(["list"])
    listing = capsys.readouterr().out
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")

    assert [
        name for name in JOBS if f" {name} " not in listing or f"`{name}`" not in readme
    ] == []


def test_list_shows_job_parameters(capsys):
    execute(["list", "top_turnover_departments"])

    assert "min_headcount: int" in capsys.readouterr().out


def test_ask_supports_where_having_and_top_n(source, result_of):
    query_args = [
        "ask",
        "mv_compensation",
        "--source",
        source,
        "--measures",
        "max_salary",
        "--by",
        "pay_grade",
    ]
    filters = ["--where", "pay_grade <> 'G3'", "--having", "max_salary > 100"]

    assert collect_sorted_rows(result_of(*query_args, *filters)) == [("G2", 300)]
    assert collect_sorted_rows(
        result_of(*query_args, "--lowest", "max_salary", "--top", 2)
    ) == [("G1", 100), ("G3", 200)]


@pytest.mark.parametrize("job", ["employee_roster", "records_as_of"])
def test_as_of_accepts_today_for_views_and_reports(spark, hr, tmp_path, result_of, job):
    hr.hire("here", effdt=date.today() - timedelta(days=2))
    hr.hire("coming", effdt=date.today() + timedelta(days=2))

    assert collect_sorted_rows(
        result_of("run", job, "--source", hr.write(tmp_path), "--as-of", TODAY),
        "emplid",
    ) == [("here",)]


def test_load_and_merge_ingest_extracts_and_change_feeds(
    source, target, tmp_path, result_of
):
    (tmp_path / "landing").mkdir()
    # The second birthdate is intentionally malformed.
    (tmp_path / "landing" / "people.csv").write_text(
        "emplid,birthdate\n1,1990-01-01\n2,never\n"
    )

    quarantine_df = result_of(
        "load", "ps_person", tmp_path / "landing", "--target", target.schema
    )
    execute(["merge", "ps_job", f"{source}/ps_job.parquet", "--target", target.schema])

    assert collect_sorted_rows(quarantine_df, "emplid") == [("2",)]
    assert (target.read("ps_person").count(), target.read("ps_job").count()) == (1, 3)


def test_tag_uses_metric_view_vocabulary(spark, tmp_path, result_of):
    # The question is synthetic test data.
    (tmp_path / "log.jsonl").write_text('{"asked": "Median pay per branch?"}\n')

    tags_df = result_of("tag", tmp_path / "log.jsonl", "--text", "asked")

    assert collect_by_key(tags_df, "field", "mentions") == {
        "median_annual_salary": 1,
        "location_name": 1,
    }


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "job_intervals"], "Name a --source"),
        (
            ["run", "job_intervals", "--set", "colour=red"],
            "no parameter colour, only as_of",
        ),
        (["run", "job_intervals", "--as-of", "yesterday"], "yesterday"),
        (
            ["run", "job_intervals", "--source", "/no/such/folder"],
            "nothing at /no/such/folder",
        ),
        (["run", "job_intervals", "--source", "no_such_schema"], "SCHEMA_NOT_FOUND"),
        (["ask", "mv_nothing"], "The metric views are mv_headcount_workforce"),
        (["load", "ps_job", "/nowhere"], "Name a --target"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, arguments, message):
    with pytest.raises(SystemExit, match=message):
        execute(arguments)


def test_loads_example_settings():
    settings = load_settings(str(REPO_ROOT / "examples" / "settings.toml"))

    assert settings.rules.service_lines[1] == ServiceLine("200", "299", "Hospice")
    assert settings.tables["ps_dept_tbl"].adapter.where == "setid = 'SHARE'"
    assert [view.name for view in settings.metric_views][-2:] == [
        "mv_benefits",
        "mv_leave",
    ]


def test_rejects_unknown_setting(tmp_path):
    (tmp_path / "settings.toml").write_text("[rules]\npay_period = 12\n")

    with pytest.raises(ValueError, match="pay_period"):
        load_settings(str(tmp_path / "settings.toml"))


def test_reads_database_password_from_environment(tmp_path, monkeypatch):
    path = tmp_path / "settings.toml"
    # The JDBC URL and password are dummy values.
    path.write_text(
        '[database]\nurl = "jdbc:none"\nschema = "hr"\nfrom_environment = { password = "MADE_UP" }\n'
    )
    with pytest.raises(ValueError, match="MADE_UP"):
        load_settings(str(path))

    monkeypatch.setenv("MADE_UP", "made-up")

    assert load_settings(str(path)).database.options == {"password": "made-up"}
