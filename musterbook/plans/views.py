"""The roster view, plus the benefits, leave and training views enriched with each employee's job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions import derived
from musterbook.functions.codes import ACTIVE, ENROLLED, PRIMARY_JOB, label
from musterbook.functions.sqltext import sql_over
from musterbook.operators.aggregation import WEIGHT_COLUMN
from musterbook.operators.joins import skew_join, skew_join_sql
from musterbook.plans.parts import columns, select_list
from musterbook.plans.roster import roster_sql, get_roster_tables
from musterbook.plans.standing import Setup
from musterbook.rules import DEFAULT_RULES, Rules
from musterbook.sources.mapping import Tables, require_tables
from musterbook.sources.standard import TABLE_SCHEMAS
from musterbook.sources.target import Target

log = logging.getLogger(__name__)

ROSTER_VIEW = "vw_employee_roster"
BENEFITS_VIEW = "vw_benefits_summary"
LEAVE_VIEW = "vw_leave_balances"
TRAINING_VIEW = "vw_training_compliance"

_ROSTER_COMMENT = "Each job as it stands on the reporting date, in any status, with its holder, labels, age and tenure"
_EMPLOYEE = (
    "emplid",
    "first_name",
    "last_name",
    "dept_name",
    "job_title",
    "service_line",
)

# Returns a view's rows. Given the required columns, it may return pre-aggregated rows weighted by row count.
RowSource = Callable[[Collection[str] | None], DataFrame]


@dataclass(frozen=True)
class RecordViewSpec:
    """Definition of a view that joins an optional table's records to each person's primary job.

    Records belong to a person rather than a job, so concurrent jobs must not duplicate them.

    Attributes:
        job_columns: the columns selected from the roster.
        fields: the SQL expression for each additional column.
        records: the filter predicate on the table's rows.
        jobs: the filter predicate on the primary job.
    """

    comment: str
    table: str
    job_columns: tuple[str, ...]
    fields: Callable[[Rules], Mapping[str, str]]
    records: Callable[[Rules], str] = lambda rules: "true"
    jobs: str = "true"

    @property
    def records_view(self) -> str:
        """Name of the view of labelled records only, which metrics pre-aggregate before joining to the roster."""
        return f"records_{self.table}"

    def records_sql(self, table: str, rules: Rules) -> str:
        return f"SELECT emplid, {select_list(self.fields(rules))} FROM {table} WHERE {self.records(rules)}"

    def sql(self, table: str, roster_relation: str, rules: Rules) -> str:
        """Return the view's SQL, given SQL relations for its table and the roster. Each is scanned once.

        A shared account can own a large fraction of the table's rows. Spark detects this skew at query time
        and splits the account's records across several tasks.
        """
        job_columns_sql = ", ".join(self.job_columns)
        joined_sql = skew_join_sql(
            many=f"(SELECT {', '.join(TABLE_SCHEMAS[self.table].columns)} FROM {table} WHERE {self.records(rules)})",
            other=f"(SELECT {job_columns_sql} FROM ({roster_projection_sql(roster_relation, rules)}) WHERE has_records AND {self.jobs})",
            key=["emplid"],
        )
        return f"SELECT {job_columns_sql}, {select_list(self.fields(rules))}\nFROM ({joined_sql})"

    def rows(
        self,
        records_df: DataFrame,
        roster_df: DataFrame,
        required_columns: Collection[str] | None,
    ) -> DataFrame:
        """Join the labelled ``records_df`` to the roster, pre-aggregating if ``required_columns`` is given.

        Aggregating before the join reduces a skewed key, such as a shared account, to one row per value combination.
        """
        jobs_df = (
            roster_df.where(PRIMARY_JOB)
            if "empl_rcd" in roster_df.columns
            else roster_df
        )
        jobs_df = jobs_df.where(self.jobs).select(
            *(column for column in self.job_columns if column in roster_df.columns)
        )
        if required_columns is None:
            return skew_join(records_df.hint("merge"), jobs_df, ["emplid"])
        group_columns = (
            column
            for column in records_df.columns
            if column in required_columns or column == "emplid"
        )
        return (
            records_df.groupBy(*group_columns)
            .agg(F.count("*").alias(WEIGHT_COLUMN))
            .hint("merge")
            .join(jobs_df, "emplid")
        )


def _benefit_fields(rules: Rules) -> dict[str, str]:
    return {
        **columns("plan_type", benefit_category=label("plan_type")),
        **columns(
            "benefit_plan", "coverage_elect", enrollment_status=label("coverage_elect")
        ),
        **columns("covrg_cd", coverage_level=label("covrg_cd")),
        **columns(
            deduction_per_period="ded_cur", annual_ee_cost=derived.annual_cost(rules)
        ),
        **columns("coverage_begin_dt"),
    }


def _leave_fields(rules: Rules) -> dict[str, str]:
    return {
        **columns(leave_type="benefit_plan", as_of_date="accrual_proc_dt"),
        **columns(*derived.LEAVE_HOUR_SIGNS, available_balance=derived.leave_balance()),
    }


def _training_fields(rules: Rules) -> dict[str, str]:
    return {
        **columns(
            "course",
            "course_title",
            "attendance",
            completion_status=label("attendance"),
        ),
        **columns("training_reason", requirement_type=label("training_reason")),
        **columns("course_start_dt", "course_end_dt", "course_grade", "training_type"),
    }


RECORD_VIEWS = {
    BENEFITS_VIEW: RecordViewSpec(
        comment="Benefit elections with their category, coverage level and yearly cost to the employee",
        table="ps_health_benefit",
        job_columns=_EMPLOYEE,
        fields=_benefit_fields,
        records=lambda rules: ENROLLED if rules.enrolled_only else "true",
    ),
    LEAVE_VIEW: RecordViewSpec(
        comment="Every accrual run of active employees' leave accounts, with the hours left",
        table="ps_leave_accrual",
        job_columns=(*_EMPLOYEE, "tenure_years"),
        fields=_leave_fields,
        jobs=ACTIVE,
    ),
    TRAINING_VIEW: RecordViewSpec(
        comment="Course enrollments, with whether each was required and how it ended",
        table="ps_training",
        job_columns=(*_EMPLOYEE, "clinical_flag"),
        fields=_training_fields,
    ),
}


def list_available_views(tables: Tables) -> list[str]:
    """Return the names of the views whose optional tables are all in ``tables``."""
    return [
        ROSTER_VIEW,
        *(name for name, view in RECORD_VIEWS.items() if view.table in tables),
    ]


def roster_projection_sql(roster_relation: str, rules: Rules) -> str:
    """Return SQL for the roster projection shared by the record views. If it is cached, they all reuse the cache."""
    has_records = PRIMARY_JOB if rules.effective_dated else "true"
    job_columns = dict.fromkeys(
        column for view in RECORD_VIEWS.values() for column in view.job_columns
    )
    return f"SELECT {', '.join(job_columns)}, empl_status, {has_records} AS has_records FROM {roster_relation}"


def build_view_source(
    name: str, roster_df: DataFrame, tables: Tables, rules: Rules = DEFAULT_RULES
) -> RowSource:
    """Build a row source for the named view from ``roster_df``, without publishing anything."""
    if name == ROSTER_VIEW:
        return lambda required_columns: roster_df
    view = RECORD_VIEWS[name]
    require_tables(tables, [view.table])
    records_df = sql_over(
        {view.table: tables[view.table]},
        lambda relations: view.records_sql(relations[view.table], rules),
    )
    return partial(view.rows, records_df, roster_df)


def get_published_source(
    target: Target, name: str, roster_df: DataFrame | None = None
) -> RowSource:
    """Return a row source for a view in the target. Pass ``roster_df`` to reuse an already loaded roster view."""
    view = RECORD_VIEWS.get(name)
    if view and target.exists(view.records_view):
        return partial(
            view.rows,
            target.read(view.records_view),
            roster_df or target.read(ROSTER_VIEW),
        )
    view_df = roster_df if roster_df and name == ROSTER_VIEW else target.read(name)
    return lambda required_columns: view_df


def publish_views(
    setup: Setup, names: Iterable[str] = tuple(RECORD_VIEWS)
) -> list[str]:
    """Create or replace the roster view and the dependent views in ``names``. Return the published view names.

    A view whose optional table is unmapped is skipped with a warning, and dropped if an earlier run created it.
    """
    target = setup.target
    mapping = setup.tables
    rules = setup.rules
    relations = {
        table: mapping.relation(table, target) for table in get_roster_tables(mapping)
    }
    target.publish_view(
        ROSTER_VIEW, roster_sql(mapping, relations, setup.as_of, rules), _ROSTER_COMMENT
    )
    setup.save_settings()
    published = [ROSTER_VIEW]
    for name in (name for name in names if name != ROSTER_VIEW):
        view = RECORD_VIEWS[name]
        if view.table in mapping:
            table = mapping.relation(view.table, target)
            target.publish_view(
                view.records_view,
                view.records_sql(table, rules),
                f"{name} without the roster",
            )
            target.publish_view(
                name,
                view.sql(table, target.qualified(ROSTER_VIEW), rules),
                view.comment,
            )
            published.append(name)
        else:
            log.warning("Skipping %s: %s is not mapped.", name, view.table)
            target.withdraw_view(name)
            target.withdraw_view(view.records_view)
    return published
