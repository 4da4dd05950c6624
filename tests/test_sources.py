"""Tests for discovering, reading and adapting source tables."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from musterbook.audits.readiness import check_readiness, source_readiness
from musterbook.plans.published import employee_roster, training_compliance
from musterbook.rules import REPORT_DATE
from musterbook.sources.adapters import Adapter
from musterbook.sources.mapping import (
    MissingColumnsError,
    SourceTable,
    TableMapping,
    discover_tables,
)
from musterbook.sources.target import open_target
from musterbook.streaming.jobs import stream_job_extracts
from musterbook.workforce.composition import headcount_by_department
from tests.comparison import collect_by_key


def get_source_table_names(mapping):
    return {name: table.name for name, table in mapping.sources.items()}


def test_discovery_uses_first_case_insensitive_match_unless_overridden(spark, tmp_path):
    files = (
        "Person_Name.csv",
        "ps_name.orc",
        "DEPARTMENT.json",
        "dept_tbl.parquet",
        "ps_job.orc",
        "mine.jsonl.gz",
    )
    for file in files:
        (tmp_path / file).touch()

    mapping = discover_tables(
        spark, str(tmp_path), overrides={"ps_job": f"{tmp_path}/mine.jsonl.gz"}
    )

    assert get_source_table_names(mapping) == {
        "ps_job": "mine",
        "ps_names": "person_name",
        "ps_dept_tbl": "dept_tbl",
    }
    assert [table.format for table in mapping.sources.values()] == [
        "json",
        "csv",
        "parquet",
    ]


def test_relative_path_is_resolved_to_absolute(spark, tmp_path):
    mapping = discover_tables(
        spark, str(tmp_path), overrides={"ps_job": "extracts/jobs.parquet"}
    )

    assert re.fullmatch(
        "file:/.*/extracts/jobs.parquet", mapping.sources["ps_job"].location
    )


def test_override_for_unknown_standard_table_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown standard tables: ps_jobs"):
        discover_tables(spark, str(tmp_path), overrides={"ps_jobs": "hr.jobs"})


@pytest.mark.parametrize("partition", ["company", "extract_day"])
def test_views_and_streams_read_partitioned_source(spark, hr, tmp_path, partition):
    hr.hire("1", company="EAST")
    hr.hire("2", company="WEST")
    job_df = hr.frames(spark)["ps_job"].withColumn(
        "extract_day", F.lit(date(2026, 1, 15))
    )
    del hr.rows["ps_job"]
    job_df.write.partitionBy(partition).parquet(f"{hr.write(tmp_path)}/ps_job")
    target = open_target(spark)

    stream_job_extracts(spark, str(tmp_path), target)

    assert collect_by_key(
        employee_roster(spark, str(tmp_path)), "emplid", "company"
    ) == {"1": "EAST", "2": "WEST"}
    assert collect_by_key(target.read("job_rows"), "emplid", "company") == {
        "1": "EAST",
        "2": "WEST",
    }


def test_table_mapping_round_trips_through_save_and_load(spark, folders, target):
    custom_source = SourceTable(
        f"{folders['awkward']}/ps_job.parquet",
        adapter=Adapter({"grade": "'{x}'"}, "effseq = 0"),
    )
    mapping = discover_tables(spark, folders["awkward"], {"ps_job": custom_source})

    mapping.save(target)

    assert (
        TableMapping.load(open_target(spark.newSession(), target.schema)).sources
        == mapping.sources
    )


@pytest.mark.parametrize(
    "job", [headcount_by_department, employee_roster, stream_job_extracts]
)
def test_missing_source_column_raises_instead_of_reading_as_null(
    spark, hr, tmp_path, job
):
    hr.hire("1")
    missing_column_df = hr.frames(spark)["ps_job"].drop("empl_status")
    del hr.rows["ps_job"]
    missing_column_df.write.parquet(f"{hr.write(tmp_path)}/ps_job")

    with pytest.raises(
        MissingColumnsError, match="ps_job lacks the columns empl_status"
    ):
        job(spark, str(tmp_path))


def test_readiness_reports_all_problems_with_exact_row_counts(spark, hr, tmp_path):
    hr.hire("1", deptid="110")
    hr.job("1", "2020-01-01", deptid="110")
    hr.job("1", "2020-01-01", jobcode="110")
    hr.add("ps_person", emplid="1")
    hr.add("ps_training", course="K1")
    del hr.rows["ps_names"], hr.rows["ps_dept_tbl"]
    (tmp_path / "ps_dept_tbl.csv").write_text(
        "deptid,effdt,eff_status\n110,2030-01-01,A\n"
    )
    folder = hr.write(tmp_path)

    readiness = check_readiness(discover_tables(spark, folder), REPORT_DATE)

    assert readiness.problems == [
        "ps_names is required but not mapped.",
        "ps_dept_tbl lacks the columns descr.",
        "ps_job has 1 keys whose rows differ.",
        "ps_person repeats 1 rows, and so would the roster.",
        "ps_training has 1 rows with a null key.",
    ]
    counts = collect_by_key(
        readiness.profile,
        "table_name",
        "row_count",
        "repeated_rows",
        "rows_dated_ahead",
    )
    assert [counts[name] for name in ("ps_job", "ps_person", "ps_dept_tbl")] == [
        (3, 1, 0),
        (2, 1, None),
        (1, 0, 1),
    ]
    with pytest.raises(ValueError, match="(?s)ps_names.*ps_training"):
        source_readiness(spark, folder, strict=True)
