"""Jobs that publish a metric view and query its measures in total and by each dimension.

A job that needs an optional table logs a message and returns None if that table isn't mapped. A target keeps its
saved mapping. It also keeps its date, rules and added fields unless ``as_of``, ``rules`` or ``metric_views``
override them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from musterbook.functions.codes import ACTIVE
from musterbook.functions.derived import FULL_TIME_WEEKLY_HOURS
from musterbook.functions.figures import safe_divide
from musterbook.metrics.definitions import (
    BENEFITS,
    COMPENSATION,
    REQUIRED_TRAINING,
    WORKFORCE,
    dimension,
    measure,
)
from musterbook.metrics.model import MetricView
from musterbook.metrics.store import (
    alter_metric_view,
    as_published,
    publish_metric_views,
)
from musterbook.metrics.vocabulary import NUMBER
from musterbook.operators.formulas import sum_amounts, ratio
from musterbook.plans.standing import (
    AS_PUBLISHED,
    Setup,
    ViewDate,
    ViewRules,
    open_setup,
)
from musterbook.plans.views import publish_views
from musterbook.sources.mapping import StoredSource
from musterbook.sources.target import TargetLike, open_target

FTE = measure(
    "fte",
    ratio(sum_amounts("std_hours", ACTIVE), FULL_TIME_WEEKLY_HOURS),
    "Active hours in full-time jobs",
    NUMBER,
)


def headcount_metrics(
    spark: SparkSession,
    source: StoredSource,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
    metric_views: Sequence[MetricView] = (),
) -> DataFrame:
    """Return the nine headcount, tenure and composition measures by each of eighteen dimensions."""
    return _publish_and_break_down(
        WORKFORCE, metric_views, open_setup(spark, source, target, as_of, rules)
    )


def compensation_metrics(
    spark: SparkSession,
    source: StoredSource,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
    metric_views: Sequence[MetricView] = (),
) -> DataFrame:
    """Return the seven salary measures, including the exact median, by each of twelve dimensions."""
    return _publish_and_break_down(
        COMPENSATION, metric_views, open_setup(spark, source, target, as_of, rules)
    )


def training_metrics(
    spark: SparkSession,
    source: StoredSource,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
    metric_views: Sequence[MetricView] = (),
) -> DataFrame | None:
    """Return the five compliance measures for required courses by each of six dimensions."""
    return _publish_and_break_down(
        REQUIRED_TRAINING, metric_views, open_setup(spark, source, target, as_of, rules)
    )


def benefits_metrics(
    spark: SparkSession,
    source: StoredSource,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
    metric_views: Sequence[MetricView] = (),
) -> DataFrame | None:
    """Return the four enrollment and cost measures by each of five dimensions."""
    return _publish_and_break_down(
        BENEFITS, metric_views, open_setup(spark, source, target, as_of, rules)
    )


def extend_metric_view(
    spark: SparkSession,
    source: StoredSource,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
) -> DataFrame:
    """Add business unit, regular/temporary status and full-time equivalents to the published workforce view.

    Returns the new measure and two existing ones, grouped by the new dimensions. The view is first published from
    ``source`` if it doesn't exist in the target. Fields added by an earlier run are left unchanged.
    """
    target = open_target(spark, target)
    if not target.exists(WORKFORCE.name):
        _publish(WORKFORCE, open_setup(spark, source, target, as_of, rules))

    def add_missing_fields(view: MetricView) -> MetricView:
        new_fields = (dimension("business_unit"), dimension("reg_temp"), FTE)
        existing = {(field.name, field.expression) for field in view.fields}
        return view.extended(
            *(
                field
                for field in new_fields
                if (field.name, field.expression) not in existing
            )
        )

    workforce = alter_metric_view(target, WORKFORCE.name, add_missing_fields)
    staffing = workforce.query(
        ["headcount", "total_employees", "fte"], by=["business_unit", "reg_temp"]
    )
    return staffing.withColumn("fte_per_head", safe_divide("fte", "headcount"))


def _publish_and_break_down(
    default_view: MetricView, overrides: Sequence[MetricView], setup: Setup
) -> DataFrame | None:
    view = {view.name: view for view in overrides}.get(
        default_view.name
    ) or as_published(setup.target, default_view)
    return (
        view.published_in(setup.target).by_each_dimension()
        if _publish(view, setup)
        else None
    )


def _publish(view: MetricView, setup: Setup) -> bool:
    publish_views(setup, [view.source])
    return view in publish_metric_views(setup.target, [view])
