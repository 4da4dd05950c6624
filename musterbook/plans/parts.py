"""Define the columns each table contributes to the roster and how to select one row per person, job or code."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from musterbook.functions.sqltext import day, sql_over
from musterbook.operators.effective_dating import JOB_KEY
from musterbook.operators.joins import is_broadcastable
from musterbook.sources.mapping import Tables
from musterbook.sources.standard import TABLE_SCHEMAS, UNIQUE_TABLES


@dataclass(frozen=True)
class Part:
    """Specification for joining one source table to the roster.

    Attributes:
        key: join key columns.
        columns: mapping from roster column to source column.
        among: SQL predicate that filters the candidate rows.
        usable: SQL predicate the effective row must satisfy for its values to be returned.
    """

    table: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    among: str = "true"
    usable: str = "true"

    @property
    def on(self) -> str:
        """The join key as a comma-separated SQL column list."""
        return ", ".join(self.key)

    def in_force(self, tables: Tables, as_of: date) -> DataFrame:
        """Return this part as a standalone DataFrame with one row per key, effective on ``as_of``."""
        return sql_over(
            {self.table: tables[self.table]},
            lambda relations: self.in_force_sql(tables, relations, as_of),
        )

    def in_force_sql(
        self, tables: Tables, relations: Mapping[str, str], as_of: date | None
    ) -> str:
        """Build SQL for each key's effective row or, if the table isn't effective-dated, each column's minimum.

        Grouping by the key tells Spark that a left join to the result preserves the row count, so it can
        eliminate both the join and the scan when a query uses none of the part's columns.
        """
        if self.table in UNIQUE_TABLES:
            return self.every_row_sql(tables, relations)
        if "effdt" in TABLE_SCHEMAS[self.table].columns:
            predicate = f"{self.among} AND effdt <= {day(as_of)}"
            agg_exprs = {
                name: f"max_by(if({self.usable}, {expr}, NULL), effdt)"
                for name, expr in self.columns.items()
            }
        else:
            predicate = self.among
            agg_exprs = {name: f"min({expr})" for name, expr in self.columns.items()}
        return f"{self._select(tables, agg_exprs)} FROM {relations[self.table]} WHERE {predicate} GROUP BY {self.on}"

    def periods_sql(self, tables: Tables, relations: Mapping[str, str]) -> str:
        """Build SQL for each version of a key, effective from ``since`` (inclusive) to ``until`` (exclusive)."""
        value_exprs = {
            name: f"if({self.usable}, {expr}, NULL)"
            for name, expr in self.columns.items()
        }
        period_exprs = {
            "since": "effdt",
            "until": f"lead(effdt) OVER (PARTITION BY {self.on} ORDER BY effdt)",
        }
        return f"{self._select(tables, value_exprs | period_exprs)} FROM {relations[self.table]} WHERE {self.among}"

    def every_row_sql(self, tables: Tables, relations: Mapping[str, str]) -> str:
        """Build SQL for all usable rows, regardless of effective date."""
        return f"{self._select(tables, self.columns)} FROM {relations[self.table]} WHERE {self.among} AND {self.usable}"

    def _select(self, tables: Tables, exprs: Mapping[str, str]) -> str:
        """Build the SELECT clause. Lookup tables don't grow with headcount, so they are broadcast if small enough."""
        hint = (
            "/*+ BROADCAST */"
            if "emplid" not in self.key and is_broadcastable(tables[self.table])
            else ""
        )
        return f"SELECT {hint} {self.on}, {select_list(exprs)}"


def columns(*passthrough: str, **aliased: str) -> dict[str, str]:
    """Map output names to expressions, with pass-through columns first and aliased expressions after."""
    return {**{column: column for column in passthrough}, **aliased}


def select_list(exprs: Mapping[str, str]) -> str:
    """Render a name-to-expression mapping as a SQL select list."""
    return ", ".join(
        name if expr == name else f"{expr} AS {name}" for name, expr in exprs.items()
    )


# Required parts: a job appears on the roster only if it has a matching row in each of these.
EMPLOYMENT = Part(
    "ps_employment",
    JOB_KEY,
    columns("hire_dt", "rehire_dt", "termination_dt", "cmpny_seniority_dt"),
)
PERSON = Part("ps_person", ("emplid",), columns("birthdate"))
PRIMARY_NAME = Part(
    "ps_names",
    ("emplid",),
    columns("first_name", "last_name", full_name="name"),
    among="name_type = 'PRI'",
)
PERSONAL_DATA = Part("ps_pers_data_effdt", ("emplid",), columns("sex", "mar_status"))

# Optional parts: if no row matches or the table isn't mapped, the job is kept and these columns are null.
ETHNICITY = Part(
    "ps_divers_ethnic",
    ("emplid",),
    columns("ethnic_grp_cd"),
    among="primary_indicator = 'Y'",
)
BUSINESS_EMAIL = Part(
    "ps_email_addresses",
    ("emplid",),
    columns("email_addr"),
    among="e_addr_type = 'BUSN'",
)
OPTIONAL_PARTS = (ETHNICITY, BUSINESS_EMAIL)

# Lookups: if the code is unknown or its effective row isn't usable, the job is kept and the lookup returns null.
DEPARTMENT = Part(
    "ps_dept_tbl", ("deptid",), columns(dept_name="descr"), usable="eff_status = 'A'"
)
JOB_CODE = Part(
    "ps_jobcode_tbl",
    ("jobcode",),
    columns("job_family", job_title="descr"),
    usable="eff_status = 'A'",
)
LOCATION = Part(
    "ps_location_tbl",
    ("location",),
    columns("city", "state", "country", location_name="descr"),
    usable="eff_status <> 'I'",
)
LOOKUPS = (DEPARTMENT, JOB_CODE, LOCATION)
