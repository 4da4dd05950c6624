"""The employee roster: one labelled row per job, joined to its person, employment and lookup data.

The roster is defined in SQL because only SQL can be stored in a catalog. The same query runs against DataFrames
when a job needs the roster without publishing it.

Each table is deduplicated to one row per key before the join, so duplicates and history rows never cause
fan-out and only the remaining rows are shuffled. The person tables are then co-partitioned by
``emplid``, and later joins and distinct employee counts reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from musterbook.functions import derived
from musterbook.functions.codes import ACTIVE, PRIMARY_JOB, label
from musterbook.functions.sqltext import sql_over
from musterbook.operators.effective_dating import JOB_KEY, get_jobs_as_of_sql
from musterbook.operators.joins import skew_join_sql
from musterbook.plans import parts
from musterbook.plans.parts import LOOKUPS, OPTIONAL_PARTS, Part, columns, select_list
from musterbook.rules import DEFAULT_RULES, Rules
from musterbook.sources.mapping import Tables, require_tables
from musterbook.sources.standard import OPTIONAL_COLUMNS, TABLE_SCHEMAS, REQUIRED_TABLES

_JOB_COLUMNS = ", ".join(
    column
    for column in TABLE_SCHEMAS["ps_job"].columns
    if column not in OPTIONAL_COLUMNS
)


def build_roster(
    tables: Tables, as_of: date | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the roster as of a date directly from the source tables."""
    source_dfs = {name: tables[name] for name in get_roster_tables(tables)}
    return sql_over(
        source_dfs, lambda relations: roster_sql(source_dfs, relations, as_of, rules)
    )


def get_active_staff(
    tables: Tables, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one roster row for each person whose primary job is active."""
    return build_roster(tables, as_of, rules).where(PRIMARY_JOB).where(ACTIVE)


def get_roster_tables(tables: Tables) -> list[str]:
    """Return the names of the standard tables the roster reads. Raises if a required table is unmapped."""
    require_tables(tables)
    return [*REQUIRED_TABLES, *(part.table for part in _get_optional_parts(tables))]


def roster_sql(
    tables: Tables, relations: Mapping[str, str], as_of: date | None, rules: Rules
) -> str:
    """Return SQL for the roster as of ``as_of``, or as of the query date if it is None.

    ``relations`` maps each of ``tables`` to its SQL relation.
    """
    fields = _fields(rules)
    if parts.ETHNICITY.table not in tables:
        fields.update(ethnic_grp_cd="string(NULL)", ethnicity_desc="'Not Available'")
    if parts.BUSINESS_EMAIL.table not in tables:
        fields.update(email_addr="string(NULL)")
    if rules.effective_dated:
        joined_sql = _effective_rows_sql(tables, relations, as_of)
    else:
        joined_sql = _all_history_rows_sql(tables, relations)
        del fields["empl_rcd"]
    age_tenure_sql = (
        f"{derived.age(as_of)} AS age, {derived.tenure_days(as_of)} AS tenure_days"
    )
    return f"SELECT {select_list(fields)}\nFROM (SELECT *, {age_tenure_sql} FROM {joined_sql})"


def _get_optional_parts(tables: Tables) -> list[Part]:
    return [part for part in OPTIONAL_PARTS if part.table in tables]


def _effective_rows_sql(
    tables: Tables, relations: Mapping[str, str], as_of: date | None
) -> str:
    def build_subquery(part: Part) -> str:
        return f"({part.in_force_sql(tables, relations, as_of)})"

    job_rows_sql = f"(SELECT {_JOB_COLUMNS} FROM ({get_jobs_as_of_sql(relations['ps_job'], as_of)}))"
    jobs_sql = f"(SELECT * FROM {job_rows_sql} {_joins('INNER', [parts.EMPLOYMENT], build_subquery)})"
    # Recompute the join key to force a separate shuffle on the person side. Spark can then split a skewed key (the
    # jobs of a shared account) across several tasks, and otherwise keeps the roster partitioned by emplid.
    people_sql = f"SELECT concat(emplid, '') AS emplid, * EXCEPT (emplid) FROM {build_subquery(parts.PERSON)}"
    joined_sql = f"{jobs_sql} JOIN ({people_sql} {_person_joins_sql(tables, build_subquery)}) USING (emplid)"
    return f"{joined_sql} {_joins('LEFT', LOOKUPS, build_subquery)}"


def _all_history_rows_sql(tables: Tables, relations: Mapping[str, str]) -> str:
    """Return SQL that joins the history rows without deduplicating them.

    Key skew here depends on a person's number of history rows, not just their number of jobs.
    """

    def build_subquery(part: Part) -> str:
        return f"({part.every_row_sql(tables, relations)})"

    job_rows_sql = (
        f"(SELECT {_JOB_COLUMNS} FROM {relations['ps_job']} WHERE effseq = 0)"
    )
    employment_sql = f"{build_subquery(parts.EMPLOYMENT)} {_joins('INNER', [parts.PERSON], build_subquery)}"
    employees_sql = (
        f"(SELECT * FROM {employment_sql} {_person_joins_sql(tables, build_subquery)})"
    )
    return f"({skew_join_sql(job_rows_sql, employees_sql, JOB_KEY)}) {_joins('LEFT', LOOKUPS, build_subquery)}"


def _person_joins_sql(tables: Tables, build_subquery: Callable[[Part], str]) -> str:
    required_joins = _joins(
        "INNER", [parts.PRIMARY_NAME, parts.PERSONAL_DATA], build_subquery
    )
    return required_joins + _joins("LEFT", _get_optional_parts(tables), build_subquery)


def _joins(
    join_type: str, join_parts: Iterable[Part], build_subquery: Callable[[Part], str]
) -> str:
    return "".join(
        f"\n{join_type} JOIN {build_subquery(part)} USING ({part.on})"
        for part in join_parts
    )


def _fields(rules: Rules) -> dict[str, str]:
    def with_label(code_column: str, label_column: str | None = None) -> dict[str, str]:
        return {
            code_column: code_column,
            label_column or f"{code_column}_desc": label(code_column),
        }

    return {
        **columns(
            *JOB_KEY,
            *parts.PRIMARY_NAME.columns,
            gender="sex",
            gender_desc=label("sex"),
        ),
        **with_label("mar_status"),
        **columns(
            "birthdate",
            "age",
            age_band=derived.band("age", derived.AGE_BANDS, rules.undated_band),
        ),
        **with_label("ethnic_grp_cd", "ethnicity_desc"),
        **columns(*parts.EMPLOYMENT.columns),
        "tenure_years": derived.days_to_years("tenure_days"),
        "tenure_band": derived.band(
            "tenure_days", derived.TENURE_BANDS, rules.undated_band
        ),
        **with_label("empl_status"),
        **with_label("full_part_time"),
        **columns("reg_temp"),
        **with_label("empl_type"),
        **columns("deptid", "dept_name", "jobcode", "job_title", "job_family"),
        **columns("location", "location_name", "city", "state", "country"),
        **with_label("flsa_status", "flsa_desc"),
        **columns(
            "comp_frequency",
            "comprate",
            "annual_rt",
            "hourly_rt",
            "std_hours",
            "grade",
            "sal_admin_plan",
        ),
        **columns("supervisor_id", "company", "business_unit", "position_nbr"),
        **columns(
            last_action="action",
            last_action_reason="action_reason",
            email_addr="email_addr",
        ),
        "clinical_flag": derived.clinical_flag(rules),
        "service_line": derived.service_line(rules),
    }
