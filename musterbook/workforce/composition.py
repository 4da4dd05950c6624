"""Headcounts and percentage shares from the workforce metric view.

Headcount is non-additive: an employee with two jobs may count in two groups, so denominators are never sums of
headcounts. Groups and totals are aggregated in one pass, then combined with a window over the small result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import compress, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions import derived
from musterbook.functions.codes import ACTIVE
from musterbook.functions.figures import percent
from musterbook.metrics.definitions import WORKFORCE, measure
from musterbook.metrics.model import Dimension, Metrics, MetricView
from musterbook.operators.aggregation import at_level
from musterbook.operators.formulas import count_people, row_count
from musterbook.plans.roster import build_roster
from musterbook.rules import DEFAULT_RULES, REPORT_DATE, SERVICE_LINES, Rules
from musterbook.sources.mapping import Source, open_tables

CUBE_DIMENSIONS = ("service_line", "clinical_flag", "employment_type", "gender")

# An organization without a pharmacy, which uses one code for each clinical family.
NARROW_RULES = Rules(
    clinical_families=("NRS", "THERAPY", "AIDE"), service_lines=SERVICE_LINES[:2]
)


def headcount_by_department(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each department's active, terminated and on-leave counts and its share of total active headcount."""
    measures = ["headcount", "terminated_count", "on_leave_count"]
    aggregates = WORKFORCE.on(open_tables(spark, source), as_of).at_levels(
        measures, own=["department"], company=[]
    )
    return _with_shares(
        aggregates, share_pct=percent("headcount", at_level("company", "headcount"))
    )


def headcount_by_geography(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Roll up active and clinical headcount by location, city and state, with a company total."""
    return _build_active_metrics(spark, source, as_of, rules).at_levels(
        ["headcount", "clinical_headcount"],
        location=["state", "city", "location_name"],
        city=["state", "city"],
        state=["state"],
        total=[],
    )


def headcount_cube(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
    dimensions: Sequence[str] = CUBE_DIMENSIONS,
) -> DataFrame:
    """Build a cube of headcounts and mean age over ``dimensions`` for ad hoc slicing in dashboards.

    ``grouped_by`` has a 1 for each dimension in the row's grouping set and a 0 for the others.
    """
    grouping_sets = {
        "".join(map(str, mask)): list(compress(dimensions, mask))
        for mask in product((1, 0), repeat=len(dimensions))
    }
    workforce = WORKFORCE.on(open_tables(spark, source), as_of, rules)
    cube = workforce.at_levels(
        ["headcount", "terminated_count", "on_leave_count", "avg_age"], **grouping_sets
    )
    return cube.withColumnRenamed("level", "grouped_by")


def age_tenure_distribution(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return active headcount by age band and tenure band.

    Employees with a null birth or hire date fall into the top bands, so ``missing_dates`` counts them per group.
    """
    view = WORKFORCE.extended(
        measure("missing_dates", count_people("birthdate IS NULL OR hire_dt IS NULL"))
    )
    aggregates = _build_active_metrics(spark, source, as_of, rules, view).at_levels(
        ["headcount", "missing_dates"],
        own=["age_band", "tenure_band"],
        age=["age_band"],
    )
    return _with_shares(
        aggregates,
        pct_of_age_band=percent("headcount", at_level("age", "headcount", "age_band")),
    )


def ethnicity_by_department(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each ethnic group's share of each department alongside its company-wide share."""
    aggregates = _build_active_metrics(spark, source, as_of).at_levels(
        ["headcount"],
        own=["department", "ethnicity"],
        department=["department"],
        group=["ethnicity"],
        company=[],
    )
    return _with_shares(
        aggregates,
        department_pct=percent(
            "headcount", at_level("department", "headcount", "department")
        ),
        company_pct=percent(
            at_level("group", "headcount", "ethnicity"),
            at_level("company", "headcount"),
        ),
    )


def gender_split_clinical(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the gender distribution of active clinical and non-clinical staff."""
    aggregates = _build_active_metrics(spark, source, as_of, rules).at_levels(
        ["headcount"], own=["clinical_flag", "gender"], flag=["clinical_flag"]
    )
    return _with_shares(
        aggregates,
        share_pct=percent("headcount", at_level("flag", "headcount", "clinical_flag")),
    )


def custom_org_rules(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = NARROW_RULES,
    usual: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare active jobs by service line and clinical flag under new ``rules`` and the baseline, ``usual``.

    Use this to preview reclassifications before rebuilding the views with the new rules.
    """
    view = WORKFORCE.extended(
        Dimension("usual_service_line", derived.service_line(usual)),
        Dimension("usual_clinical_flag", derived.clinical_flag(usual)),
        measure("jobs", row_count()),
    )
    dimensions = [
        "service_line",
        "clinical_flag",
        "usual_service_line",
        "usual_clinical_flag",
    ]
    return _build_active_metrics(spark, source, as_of, rules, view).query(
        ["jobs", "headcount"], by=dimensions
    )


def _build_active_metrics(
    spark: SparkSession,
    source: Source,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    view: MetricView = WORKFORCE,
) -> Metrics:
    return view.over(
        build_roster(open_tables(spark, source), as_of, rules).where(ACTIVE)
    )


def _with_shares(aggregates: DataFrame, **shares: Column) -> DataFrame:
    """Add share columns computed against other aggregation levels, then keep only the 'own' level."""
    return aggregates.withColumns(shares).where(F.col("level") == "own").drop("level")
