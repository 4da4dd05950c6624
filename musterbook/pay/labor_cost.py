"""Labor cost of payable hours: a view of priced time entries and a metric view built on it."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from musterbook.functions import derived
from musterbook.functions.sqltext import in_list
from musterbook.metrics.definitions import dimension, measure
from musterbook.metrics.model import Dimension, MetricView
from musterbook.metrics.store import as_published, publish_metric_view
from musterbook.metrics.vocabulary import ISO_DATE, DOLLARS, NUMBER, PERCENTAGE, wording
from musterbook.operators.effective_dating import JOB_KEY
from musterbook.operators.formulas import sum_amounts, count_people, ratio, sum_counts
from musterbook.operators.joins import skew_join_sql
from musterbook.pay.hours import OVERTIME, PAYABLE_STATUSES, REGULAR
from musterbook.plans.parts import DEPARTMENT, JOB_CODE
from musterbook.plans.standing import AS_PUBLISHED, ViewRules, open_setup
from musterbook.rules import Rules
from musterbook.sources.mapping import (
    StoredSource,
    Tables,
    discover_tables,
    open_site_tables,
)
from musterbook.sources.target import TargetLike

log = logging.getLogger(__name__)

LABOR_VIEW = "vw_labor_cost"
TIME_TABLE = "tl_payable_time"

_IS_OVERTIME = in_list("trc", [OVERTIME])
_PAID_HOURS = sum_amounts("hours", empty=0)

LABOR_COST = MetricView(
    name="mv_labor_cost",
    comment="How many hours are paid, what they cost and how many of them are worked",
    source=LABOR_VIEW,
    dimensions=(
        Dimension("month", "trunc(dur, 'month')", wording("month", format=ISO_DATE)),
        *map(dimension, ("service_line", "department", "job_family", "clinical_flag")),
    ),
    measures=(
        measure("employees", count_people(), "People with payable time"),
        measure("paid_hours", _PAID_HOURS, "Payable hours, less corrections", NUMBER),
        measure(
            "unpriced_hours",
            sum_amounts("hours", "rate IS NULL", empty=0),
            "Those without a pay rate",
            NUMBER,
        ),
        measure(
            "labor_cost",
            sum_counts("cost"),
            "Hours at the rate of their day, with the overtime premium",
            DOLLARS,
        ),
        measure(
            "overtime_cost",
            sum_counts("cost", _IS_OVERTIME),
            "The cost of overtime hours",
            DOLLARS,
        ),
        measure(
            "productive_pct",
            ratio(
                sum_amounts("hours", in_list("trc", [REGULAR, OVERTIME]), empty=0),
                _PAID_HOURS,
                100,
            ),
            "Worked part of the paid hours",
            PERCENTAGE,
        ),
    ),
)


def labor_cost_metrics(
    spark: SparkSession,
    source: StoredSource,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
    overtime_factor: float = 1.5,
) -> DataFrame | None:
    """Publish the labor cost views and return their six measures in total and by each of five dimensions.

    Each payable entry takes its rate and dimensions from the job row effective on the day worked; unmatched entries
    are kept. If the target's mapping lacks the time table, it is looked up in ``source``, leaving the mapping and all
    other views unchanged. If it is missing there too, log a warning and return None.
    """
    setup = open_setup(spark, source, target, rules=rules)
    target, time_tables = setup.target, (
        setup.tables if TIME_TABLE in setup.tables else open_site_tables(spark, source)
    )
    if TIME_TABLE not in time_tables:
        log.warning("Skipping %s: %s is not mapped.", LABOR_COST.name, TIME_TABLE)
        return None
    tables = discover_tables(
        spark, setup.tables, {TIME_TABLE: time_tables.sources[TIME_TABLE]}
    )
    required_tables = (TIME_TABLE, "ps_job", DEPARTMENT.table, JOB_CODE.table)
    relations = {name: tables.relation(name, target) for name in required_tables}
    entries_sql = _priced_entries_sql(tables, relations, setup.rules, overtime_factor)
    target.publish_view(
        LABOR_VIEW,
        entries_sql,
        "Each payable time entry with its job, pay rate and cost on that day",
    )
    metric_view = as_published(target, LABOR_COST)
    publish_metric_view(target, metric_view)
    return metric_view.published_in(target).by_each_dimension()


def _priced_entries_sql(
    tables: Tables, relations: Mapping[str, str], rules: Rules, overtime_factor: float
) -> str:
    """Build SQL that prices each entry via a skew join to its job's effective periods (one per effective date)."""
    entry_cols = "emplid, empl_rcd, dur, seq_nbr, trc"
    entries_sql = f"""(
        SELECT DISTINCT {entry_cols}, tl_quantity AS hours FROM {relations[TIME_TABLE]}
        WHERE {in_list("payable_status", PAYABLE_STATUSES)}
    )"""
    periods_sql = f"""(
        SELECT emplid, empl_rcd, deptid, jobcode, effdt AS since,
            lead(effdt) OVER (PARTITION BY emplid, empl_rcd ORDER BY effdt) AS until, {derived.hourly_rate()} AS rate
        FROM (
            SELECT *, row_number() OVER (PARTITION BY emplid, empl_rcd, effdt ORDER BY effseq DESC) AS recency
            FROM {relations["ps_job"]}
        )
        WHERE recency = 1
    )"""
    lookup_joins = "".join(
        f"\nLEFT JOIN ({part.periods_sql(tables, relations)}) AS {part.table} "
        f"ON placed.{part.on} = {part.table}.{part.on} AND {_period_covers_date_sql(part.table)}"
        for part in (DEPARTMENT, JOB_CODE)
    )
    return f"""
        SELECT *, {derived.service_line(rules)} AS service_line, {derived.clinical_flag(rules)} AS clinical_flag,
            hours * rate * if({_IS_OVERTIME}, {overtime_factor}, 1) AS cost
        FROM (
            SELECT {entry_cols}, hours, rate, placed.deptid, dept_name, job_family
            FROM ({skew_join_sql(entries_sql, periods_sql, JOB_KEY, "LEFT", _period_covers_date_sql("other"))}) AS placed {lookup_joins}
        )"""


def _period_covers_date_sql(period_alias: str) -> str:
    return f"dur >= {period_alias}.since AND (dur < {period_alias}.until OR {period_alias}.until IS NULL)"
