"""Tests for querying, extending and cataloging metric views, and for question tagging."""

from __future__ import annotations

from dataclasses import replace

import pytest

from musterbook.functions.sqltext import inline_table
from musterbook.metrics.breakdowns import extend_metric_view, headcount_metrics
from musterbook.metrics.catalog import semantic_catalog, synonym_collisions
from musterbook.metrics.definitions import (
    BENEFITS,
    COMPENSATION,
    METRIC_VIEWS,
    WORKFORCE,
    dimension,
    measure,
)
from musterbook.metrics.model import Dimension
from musterbook.metrics.questions import tag_questions
from musterbook.operators.formulas import aggregate, row_count
from musterbook.plain_sql import load_sql
from musterbook.rules import REPORT_DATE
from musterbook.sources.standard import REQUIRED_TABLES
from tests.comparison import (
    assert_same_rows,
    collect_by_key,
    collect_sorted_rows,
    run_sql,
)


def test_standard_views_have_41_dimensions_and_25_measures():
    assert [(len(view.dimensions), len(view.measures)) for view in METRIC_VIEWS] == [
        (18, 9),
        (12, 7),
        (6, 5),
        (5, 4),
    ]


def test_filter_prefers_dimension_over_source_column_with_same_name(spark, hr):
    hr.hire("1", sex="F", annual_rt=10)
    hr.hire("1", empl_rcd=1, annual_rt=20)
    hr.hire("2", sex="F", annual_rt=40, empl_status="T")
    hr.hire("3", sex="M", annual_rt=80)

    filtered_view = COMPENSATION.on(hr.frames(spark), REPORT_DATE).where(
        "gender = 'Female'"
    )

    assert collect_sorted_rows(
        filtered_view.query(["employee_count", "total_salary_cost"], by=["gender"])
    ) == [("Female", 1, 30)]


@pytest.mark.parametrize("function", ["median", "max", "stddev_pop"])
def test_measures_include_duplicate_records(spark, hr, function):
    hr.hire("1")
    for plan_type, deduction in [("10", 0), ("10", 0), ("10", 0), ("10", 0), ("20", 5)]:
        hr.add(
            "ps_health_benefit",
            emplid="1",
            plan_type=plan_type,
            coverage_elect="E",
            ded_cur=deduction,
        )
    view = BENEFITS.extended(
        measure("own", aggregate(function, "deduction_per_period"))
    )

    [(custom_value, mean)] = collect_sorted_rows(
        view.on(hr.frames(spark), REPORT_DATE).query(["own", "avg_ee_deduction"])
    )

    assert (custom_value, mean) == (
        {"median": 0, "max": 5, "stddev_pop": pytest.approx(2)}[function],
        1,
    )


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        (
            lambda: WORKFORCE.extended(Dimension("Headcount", "1")),
            "distinct identifiers: headcount",
        ),
        (
            lambda: WORKFORCE.extended(Dimension("two words", "1")),
            "distinct identifiers: two words",
        ),
        (lambda: WORKFORCE.figures(["department"]), "no measure department"),
        (lambda: WORKFORCE.groups(["headcount"]), "no dimension headcount"),
        (lambda: WORKFORCE.without("nothing"), "no field nothing"),
    ],
)
def test_duplicate_and_unknown_fields_are_rejected(mistake, message):
    with pytest.raises(ValueError, match=message):
        mistake()


def test_catalog_lists_every_field_with_statistics(spark, folders, target):
    folder = folders["awkward"]
    semantic_catalog(spark, folder, target=target)
    catalog_df = target.read("semantic_catalog")
    _, expected_measures = run_sql(
        folder, load_sql("musterbook.plans", "company_measures")
    )
    columns, benefits = run_sql(
        folder, load_sql("musterbook.plans", "benefits_summary")
    )
    levels = [row[columns.index(("coverage_level", "string"))] for row in benefits]

    assert collect_by_key(catalog_df.groupBy("kind").count(), "kind", "count") == {
        "dimension": 41,
        "measure": 25,
    }
    assert_same_rows(
        collect_sorted_rows(
            catalog_df.where("kind = 'measure'"),
            "metric_view",
            "field",
            "company_value",
        ),
        expected_measures,
    )
    assert collect_sorted_rows(
        catalog_df.where("field = 'coverage_level'"),
        "synonyms",
        "distinct_values",
        "unknown_rows",
    ) == [("coverage tier, EE ES FAM", len(set(levels) - {None}), levels.count(None))]


def test_synonym_collisions_report_value_of_each_matching_field(spark, hr):
    hr.hire("paid", annual_rt=1)
    hr.hire("unpaid")
    hr.hire("gone", empl_status="T")
    tables = {
        name: df for name, df in hr.frames(spark).items() if name in REQUIRED_TABLES
    }

    assert collect_sorted_rows(
        synonym_collisions(spark, tables), "term", "field", "company_value"
    ) == [
        ("headcount", "employee_count", 1),
        ("headcount", "headcount", 2),
        ("number of employees", "employee_count", 1),
        ("number of employees", "headcount", 2),
        ("total employees", "headcount", 2),
        ("total employees", "total_employees", 3),
    ]


def test_tag_questions_matches_whole_words_and_returns_all_matching_fields(spark):
    # These questions are synthetic test data.
    questions = [
        (1, "NUMBER of employees, by job-group?"),
        (1, "job job"),
        (2, "jobs, déjob, number of"),
        (2, None),
    ]

    tags_df = tag_questions(
        inline_table(spark, questions, conv_id="BIGINT", text="STRING")
    )

    assert collect_sorted_rows(tags_df) == [
        (1, "employees", "headcount", 1, False),
        (1, "job", "job_title", 3, False),
        (1, "job group", "job_family", 1, False),
        (1, "number of employees", "employee_count", 1, True),
        (1, "number of employees", "headcount", 1, True),
    ]


def test_tag_questions_matches_term_at_end_of_long_text(spark):
    # The question is synthetic test data.
    questions_df = spark.sql(
        "SELECT 1 AS conv_id, concat(repeat('per head ', 100000), 'head count') AS text"
    )

    tags_df = tag_questions(
        questions_df, [("head count", "headcount"), ("head", "head"), ("?", "no words")]
    )

    assert collect_by_key(tags_df, "term", "mentions") == {
        "head": 100_001,
        "head count": 1,
    }
