"""Jobs that return the rows of a single view, in most cases after publishing it.

A job that depends on an optional table logs a message and returns None if the table isn't mapped. A target
keeps its saved mapping, and also its as-of date and rules unless they are overridden.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators.effective_dating import JOB_KEY
from musterbook.plans.roster import build_roster
from musterbook.plans.standing import (
    AS_PUBLISHED,
    Setup,
    ViewDate,
    ViewRules,
    open_setup,
)
from musterbook.plans.views import (
    BENEFITS_VIEW,
    LEAVE_VIEW,
    ROSTER_VIEW,
    TRAINING_VIEW,
    publish_views,
)
from musterbook.rules import DEFAULT_RULES, LITERAL_RULES, REPORT_DATE, Rules
from musterbook.sources.mapping import Source, StoredSource, open_tables
from musterbook.sources.target import TargetLike


def employee_roster(
    spark: SparkSession,
    source: StoredSource,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
) -> DataFrame:
    """Publish and return the denormalized roster as of a date, with one labelled row per job in any status."""
    return _publish_and_read_view(
        ROSTER_VIEW, open_setup(spark, source, target, as_of, rules)
    )


def employee_roster_literal(
    spark: SparkSession, source: Source, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return the roster without effective dating, for reconciliation with reports that were built that way.

    Every job row with effseq 0 is joined to every version of its name, personal data and lookups, so each person
    fans out to many rows. ``as_of`` only affects age and tenure.
    """
    return build_roster(open_tables(spark, source), as_of, LITERAL_RULES)


def roster_extract(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str],
    as_of: date | None = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the job key and selected roster columns, such as names and email addresses for a directory.

    Nothing is published, and tables needed only by unselected columns aren't scanned.
    """
    return build_roster(open_tables(spark, source), as_of, rules).select(
        *JOB_KEY, *columns
    )


def benefits_summary(
    spark: SparkSession,
    source: StoredSource,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
) -> DataFrame | None:
    """Publish and return all benefit enrollments with labels and annual cost, joined to the employee's primary job."""
    return _publish_and_read_view(
        BENEFITS_VIEW, open_setup(spark, source, target, as_of, rules)
    )


def leave_balances(
    spark: SparkSession,
    source: StoredSource,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
) -> DataFrame | None:
    """Publish and return all leave accrual runs for active employees, with the available balance in hours."""
    return _publish_and_read_view(
        LEAVE_VIEW, open_setup(spark, source, target, as_of, rules)
    )


def training_compliance(
    spark: SparkSession,
    source: StoredSource,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
) -> DataFrame | None:
    """Publish and return all course enrollments with labels, joined to the employee's primary job."""
    return _publish_and_read_view(
        TRAINING_VIEW, open_setup(spark, source, target, as_of, rules)
    )


def _publish_and_read_view(view_name: str, setup: Setup) -> DataFrame | None:
    return (
        setup.target.read(view_name)
        if view_name in publish_views(setup, [view_name])
        else None
    )
