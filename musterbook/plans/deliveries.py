"""Switch a target to a new delivery of the source tables, handling schema drift between deliveries."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.codes import ACTIVE
from musterbook.operators.aggregation import summarize
from musterbook.operators.formulas import count_people, row_count
from musterbook.operators.joins import union_all
from musterbook.plans.standing import AS_PUBLISHED, ViewDate, ViewRules, open_setup
from musterbook.plans.views import RECORD_VIEWS, ROSTER_VIEW, publish_views
from musterbook.session import materialize
from musterbook.sources.inspection import checked_mapping
from musterbook.sources.mapping import (
    MissingColumnsError,
    StoredSource,
    discover_tables,
    require_tables,
)
from musterbook.sources.target import Target, TargetLike, open_target

log = logging.getLogger(__name__)


def accept_delivery(
    spark: SparkSession,
    source: StoredSource,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
) -> DataFrame:
    """Point the target's mapping and views at a delivery, and return job count and headcount per service line.

    Changes in column case, order and type are allowed, and new columns are ignored. If required tables are missing
    columns, a single :class:`MissingColumnsError` listing all of them is raised and the target is left unchanged.
    """
    discovered_tables = discover_tables(spark, source)
    require_tables(discovered_tables)
    setup = open_setup(spark, checked_mapping(discovered_tables), target, as_of, rules)
    publish_views(setup, filter(setup.target.exists, RECORD_VIEWS))
    setup.tables.save(setup.target)
    return _summarize_service_lines(setup.target)


def offer_deliveries(
    spark: SparkSession, deliveries: Sequence[StoredSource], target: TargetLike = None
) -> DataFrame:
    """Process a backlog of deliveries, numbered from 1, and summarize the published roster after each.

    A delivery with missing columns is skipped and reported with its ``missing_columns``. If there is no published
    roster to fall back on, the error is re-raised.
    """
    target, reports = open_target(spark, target), []
    for delivery_num, delivery in enumerate(deliveries, 1):
        try:
            summary, missing_cols = (
                accept_delivery(spark, delivery, target=target),
                None,
            )
        except MissingColumnsError as exc:
            if not target.exists(ROSTER_VIEW):
                raise
            log.warning("Delivery %d is refused. %s", delivery_num, exc)
            summary, missing_cols = _summarize_service_lines(target), ",".join(
                exc.columns
            )
        status_cols = F.lit(not missing_cols).alias("accepted"), F.lit(
            missing_cols
        ).cast("string").alias("missing_columns")
        report = summary.select(
            F.lit(delivery_num).alias("delivery"),
            "service_line",
            *status_cols,
            "jobs",
            "headcount",
        )
        reports.append(materialize(report))
    return union_all(reports)


def _summarize_service_lines(target: Target) -> DataFrame:
    return summarize(
        target.read(ROSTER_VIEW),
        ["service_line"],
        {"jobs": row_count(), "headcount": count_people(ACTIVE)},
    )
