"""Query the published metric views with plain SQL, as a dashboard or SQL client would."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.metrics.definitions import (
    BENEFITS,
    COMPENSATION,
    REQUIRED_TRAINING,
    WORKFORCE,
)
from musterbook.metrics.store import publish_metric_views
from musterbook.operators.joins import union_all
from musterbook.plans.standing import AS_PUBLISHED, ViewDate, ViewRules, open_setup
from musterbook.plans.views import publish_views
from musterbook.sources.mapping import StoredSource
from musterbook.sources.target import TargetLike

log = logging.getLogger(__name__)


class Question(NamedTuple):
    metric_view: str
    measures: Sequence[str]
    by: Sequence[str]
    where: str = "true"


QUESTIONS = (
    Question(
        WORKFORCE.name,
        ["headcount", "clinical_pct"],
        ["department", "gender"],
        "employment_type = 'Full-Time'",
    ),
    Question(
        COMPENSATION.name,
        ["median_annual_salary", "employee_count"],
        ["pay_grade", "ethnicity"],
        "flsa_status = 'Non-Exempt'",
    ),
    Question(
        REQUIRED_TRAINING.name,
        ["compliance_rate", "employees_compliant"],
        ["department", "course_title"],
        "service_line = 'Hospice'",
    ),
    Question(
        BENEFITS.name,
        ["enrolled_count", "total_annual_ee_cost"],
        ["department", "benefit_category"],
        "coverage_level = 'Family'",
    ),
)


def metric_views_from_sql(
    spark: SparkSession,
    source: StoredSource,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
    questions: Sequence[Question] = QUESTIONS,
) -> DataFrame | None:
    """Publish the metric views, then log and run the filtered SQL query for each of ``questions``.

    Returns one row per query, group and measure, with the group's values in ``dimension_1`` and so on. Queries
    against a view that can't be published in the target are skipped with a warning.
    """
    setup = open_setup(spark, source, target, as_of, rules)
    publish_views(setup)
    views = {view.name: view for view in publish_metric_views(setup.target)}
    results = []
    for view_name, measures, by, where in questions:
        if view_name not in views:
            log.warning("Skipping a question to %s, which isn't published.", view_name)
            continue
        query = views[view_name].sql(setup.target.schema, measures, by, where)
        log.info("%s", query)
        group_columns = {
            f"dimension_{index}": F.col(dimension).cast("string")
            for index, dimension in enumerate(by, 1)
        }
        measure_columns = {
            measure: F.col(measure).cast("double") for measure in measures
        }
        result_df = spark.sql(query).withColumns(
            {"metric_view": F.lit(view_name), **group_columns, **measure_columns}
        )
        results.append(
            result_df.unpivot(
                ["metric_view", *group_columns],
                list(measure_columns),
                "measure",
                "value",
            )
        )
    return union_all(results) if results else None
