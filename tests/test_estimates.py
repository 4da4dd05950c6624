"""Validate sketches, regression and predictions against exact results and holdout years."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from math import exp, isfinite, log
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from musterbook.pay.gap import adjusted_pay_gap
from musterbook.pay.salaries import approx_salary_percentiles
from musterbook.plain_sql import with_shared_ctes
from musterbook.sources.mapping import discover_tables
from musterbook.training.reach import (
    SKETCH_TABLE,
    approx_people_trained,
    estimate_people_trained,
)
from musterbook.turnover.attrition import CUTOFF_DATE, attrition_risk
from musterbook.turnover.forecast import turnover_forecast
from tests.comparison import (
    assert_same_rows,
    collect_by_key,
    collect_sorted_rows,
    run_sql,
)


def select(folder, query):
    return run_sql(folder, with_shared_ctes(query))[1]


def with_altered_post_cutoff_rows(spark, folder):
    """Return the tables with post-cutoff jobs altered, post-cutoff job codes dropped and all job rows duplicated."""
    tables = discover_tables(spark, folder)
    job_df = tables["ps_job"]
    is_after_cutoff = F.col("effdt") > CUTOFF_DATE
    post_cutoff_df = job_df.where(is_after_cutoff).withColumns(
        {"empl_status": F.lit("T"), "jobcode": F.lit("J1")}
    )
    altered_df = job_df.where(~is_after_cutoff).unionByName(post_cutoff_df)
    job_codes_df = tables["ps_jobcode_tbl"].where(~is_after_cutoff)
    return {
        **tables,
        "ps_job": altered_df.union(altered_df).repartition(5),
        "ps_jobcode_tbl": job_codes_df,
    }


@pytest.mark.parametrize("tables", ["sf0.1", "awkward", "empty"])
def test_percentile_rank_error_is_within_one_percent(spark, folders, tables):
    salaries = defaultdict(list, {("total", None): []})
    for family, pay in select(
        folders[tables], "SELECT job_family, annual_rt::DOUBLE FROM paid_job"
    ):
        salaries["job_family", family].append(pay)
        salaries["total", None].append(pay)

    actual = {
        row[:2]: row[2:]
        for row in approx_salary_percentiles(spark, folders[tables]).collect()
    }

    assert actual.keys() == salaries.keys()
    for group, (job_count, *estimates) in actual.items():
        values = np.array(salaries[group])
        assert job_count == len(values)
        assert estimates == (sorted(estimates) if job_count else [None] * 5)
        for quantile, estimate in zip(
            (0.1, 0.25, 0.5, 0.75, 0.9), estimates if job_count else []
        ):
            assert (values < estimate).sum() <= (quantile + 0.01) * job_count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * job_count - 1


@pytest.mark.parametrize("tables", ["sf0.1", "awkward", "empty"])
def test_approx_people_trained_is_within_five_percent_of_exact_count(
    spark, folders, tables
):
    query = """
        SELECT ['course_year', 'course', 'year', 'total'][grouping(course, start_year) + 1], course, start_year,
            count(*), count(DISTINCT emplid)
        FROM (SELECT *, year(course_start_dt) AS start_year FROM ps_training WHERE attendance = 'C')
        GROUP BY CUBE (course, start_year)"""
    exact = {row[:3]: row[3:] for row in select(folders[tables], query)}

    actual = {
        row[:3]: row[3:]
        for row in approx_people_trained(spark, folders[tables]).collect()
    }

    assert actual == {
        group: (completions, pytest.approx(people, rel=0.05))
        for group, (completions, people) in exact.items()
    }


def test_stored_sketches_merge_without_source_records(spark, hr, target):
    for emplid, course in (("1", "A"), ("1", "B"), ("2", "B"), ("3", "C")):
        hr.add("ps_training", emplid=emplid, course=course, attendance="C")
    approx_people_trained(spark, hr.frames(spark), target)

    estimates_df = estimate_people_trained(
        target.read(SKETCH_TABLE).where("course IN ('A', 'B')")
    )

    assert collect_sorted_rows(
        estimates_df.where("level = 'total'"), "completions", "people"
    ) == [(3, 2)]


def least_squares_gap(jobs, min_jobs):
    """Compute the expected pay gap columns for one job family from (grade, female, tenure, log pay) rows."""
    grades = list({grade for grade, *_ in jobs})
    design = np.array(
        [
            [female, days / 1000, *(job_grade == grade for grade in grades)]
            for job_grade, female, days, _ in jobs
        ]
    )
    log_pay = np.array([job[-1] for job in jobs])
    is_female = design[:, 0] == 1
    raw_ratio = (
        exp(log_pay[is_female].mean() - log_pay[~is_female].mean())
        if 0 < is_female.sum() < len(jobs)
        else None
    )
    is_estimable = len(jobs) >= min_jobs and np.linalg.matrix_rank(
        design
    ) > np.linalg.matrix_rank(design[:, 1:])
    adjusted_ratio = (
        exp(np.linalg.lstsq(design, log_pay)[0][0]) if is_estimable else None
    )
    return len(jobs), int(is_female.sum()), raw_ratio, adjusted_ratio


@pytest.mark.parametrize(
    ("tables", "min_jobs"),
    [("sf0.1", 30), ("sf0.001", 2), ("awkward", 2), ("empty", 30)],
)
def test_pay_gap_matches_least_squares_fit(spark, folders, tables, min_jobs):
    query = """
        SELECT job_family, grade, gender = 'F', tenure_days, annual_rt, std_hours FROM paid_job
        WHERE gender IN ('F', 'M') AND annual_rt > 0 AND std_hours > 0 AND tenure_days IS NOT NULL"""
    jobs_by_family = defaultdict(list)
    for family, *features, pay, hours in select(folders[tables], query):
        jobs_by_family[family].append((*features, log(pay * 40 / hours)))

    gaps_df = adjusted_pay_gap(spark, folders[tables], min_jobs=min_jobs)

    expected = [
        (family, *least_squares_gap(jobs, min_jobs))
        for family, jobs in jobs_by_family.items()
    ]
    assert_same_rows(gaps_df.collect(), expected)


def test_pay_gap_is_null_when_gender_is_collinear_with_grade_or_tenure(spark, hr):
    for i in range(30):
        sex, pay = ("F", 90) if i % 3 else ("M", 100)
        common = {"sex": sex, "annual_rt": pay, "std_hours": 40}
        hr.hire(
            f"a{i}",
            jobcode="by grade",
            grade=sex,
            hire_dt=date(2020, 1, i + 1),
            **common,
        )
        hr.hire(
            f"b{i}",
            jobcode="by tenure",
            hire_dt="2011-03-07" if sex == "F" else "2020-01-01",
            **common,
        )
        hr.hire(f"c{i}", jobcode="one cohort", hire_dt="2020-01-01", **common)
    for family in ("by grade", "by tenure", "one cohort"):
        hr.add("ps_jobcode_tbl", jobcode=family, job_family=family)

    gaps = collect_by_key(
        adjusted_pay_gap(spark, hr.frames(spark)), "job_family", "adjusted_ratio"
    )

    assert gaps == {
        "by grade": None,
        "by tenure": None,
        "one cohort": pytest.approx(0.9),
    }


def test_attrition_risk_auc_and_calibration_on_holdout_year(spark, folders, target):
    predictions = attrition_risk(spark, folders["sf0.1"], target=target).collect()
    leaver_scores, stayer_scores = (
        np.sort([row.risk for row in predictions if row.left_next_year == label])
        for label in (True, False)
    )
    concordant_counts = (
        np.searchsorted(stayer_scores, leaver_scores, "left")
        + np.searchsorted(stayer_scores, leaver_scores, "right")
    ) / 2
    auc = concordant_counts.mean() / len(stayer_scores)

    assert auc >= 0.6
    assert fmean(row.risk for row in predictions) == pytest.approx(
        len(leaver_scores) / len(predictions), abs=0.04
    )
    assert target.read("attrition_quality").first().roc_area == pytest.approx(
        auc, abs=0.001
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_attrition_risk_scores_and_labels_all_active_employees(spark, folders, tables):
    query = """
        SELECT emplid, bool_or((empl_status = 'T' AND year(effdt) = 2025) IS TRUE) FROM ps_job
        WHERE empl_rcd = 0 AND emplid IN (
            SELECT emplid FROM active_at_month_end WHERE month_end = '2024-12-31' AND empl_rcd = 0
        )
        GROUP BY emplid"""

    predictions_df = attrition_risk(spark, folders[tables])

    assert collect_by_key(predictions_df, "emplid", "left_next_year") == dict(
        select(folders[tables], query)
    )
    assert all(0 < risk < 1 for (risk,) in collect_sorted_rows(predictions_df, "risk"))


def test_attrition_risk_ignores_post_cutoff_rows_and_duplicates(spark, folders):
    baseline_df = attrition_risk(spark, folders["sf0.01"])
    altered_df = attrition_risk(
        spark, with_altered_post_cutoff_rows(spark, folders["sf0.01"])
    )

    assert collect_by_key(altered_df, "emplid", "risk") == collect_by_key(
        baseline_df, "emplid", "risk"
    )


def test_forecast_error_is_within_25_percent_on_holdout_year(spark, folders):
    forecasts = turnover_forecast(spark, folders["sf0.1"]).collect()

    assert sum(abs(row.forecast - row.actual) for row in forecasts) <= 0.25 * sum(
        row.actual for row in forecasts
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_forecast_covers_every_service_line_and_month_with_actuals(
    spark, folders, tables
):
    query = """
        SELECT service_line, month, count(DISTINCT emplid) FROM termination WHERE year(month) = 2025 GROUP BY ALL"""

    forecasts = turnover_forecast(spark, folders[tables]).collect()

    assert (
        len({(row.service_line, row.month) for row in forecasts})
        == len(forecasts)
        == 48
    )
    assert {row[:3] for row in forecasts if row.actual} == set(
        select(folders[tables], query)
    )
    assert all(isfinite(row.forecast) and row.forecast >= 0 for row in forecasts)


def test_forecast_ignores_post_cutoff_rows_and_duplicates(spark, folders):
    baseline_df = turnover_forecast(spark, folders["sf0.01"])
    altered_df = turnover_forecast(
        spark, with_altered_post_cutoff_rows(spark, folders["sf0.01"])
    )

    assert collect_sorted_rows(altered_df.drop("actual")) == collect_sorted_rows(
        baseline_df.drop("actual")
    )
