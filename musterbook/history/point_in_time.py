"""Point-in-time snapshots of jobs, employees and positions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.codes import ACTIVE, EMPLOYED, PRIMARY_JOB
from musterbook.functions.figures import exact_sum, null_as_false, percent
from musterbook.functions.months import add_years
from musterbook.operators.effective_dating import (
    JOB_KEY,
    JOB_ORDER,
    filter_as_of,
    get_jobs_as_of,
)
from musterbook.operators.joins import join_per_person
from musterbook.plans.parts import LOCATION, PERSONAL_DATA, PRIMARY_NAME
from musterbook.plans.roster import build_roster
from musterbook.rules import REPORT_DATE
from musterbook.sources.mapping import Source, open_tables

AUDIT_DATE = date(2023, 6, 30)
TRACKED_FIELDS = (
    "full_name",
    "empl_status",
    "deptid",
    "dept_name",
    "jobcode",
    "annual_rt",
    "supervisor_id",
)


def records_as_of(
    spark: SparkSession, source: Source, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Return the job row, name and personal data in effect on ``as_of`` for every job.

    Unlike the roster, this keeps jobs with no matching name or personal data, because audits need them.
    """
    tables = open_tables(spark, source)
    job_df = tables["ps_job"]
    person_dfs = [
        part.in_force(tables, as_of) for part in (PRIMARY_NAME, PERSONAL_DATA)
    ]
    return join_per_person(get_jobs_as_of(job_df, as_of), person_dfs, "left").select(
        *JOB_KEY,
        *JOB_ORDER,
        "empl_status",
        "deptid",
        "jobcode",
        "annual_rt",
        "full_name",
        "sex",
        "mar_status",
    )


def concurrent_jobs(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return employees with multiple active jobs, with their lowest-numbered job and total hours and pay."""
    return (
        get_jobs_as_of(open_tables(spark, source)["ps_job"], as_of)
        .where(ACTIVE)
        .groupBy("emplid")
        .agg(
            F.count("*").alias("active_jobs"),
            F.min("empl_rcd").alias("main_empl_rcd"),
            F.min_by("deptid", "empl_rcd").alias("main_deptid"),
            F.bool_or(null_as_false(PRIMARY_JOB)).alias("primary_active"),
            F.count_distinct("deptid").alias("departments"),
            exact_sum("std_hours").alias("total_std_hours"),
            exact_sum("annual_rt").alias("total_annual_rt"),
        )
        .where("active_jobs > 1")
    )


def roster_changes(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    since: date | None = None,
    fields: Sequence[str] = TRACKED_FIELDS,
) -> DataFrame:
    """Return roster jobs added or changed in any of ``fields`` after ``since`` (default: a year before ``as_of``)."""
    tables = open_tables(spark, source)
    tracked_values = F.struct(*dict.fromkeys([*fields, "empl_status", "annual_rt"]))
    old_roster = build_roster(tables, since or add_years(as_of, -1)).select(
        *JOB_KEY, tracked_values.alias("old")
    )
    new_roster = build_roster(tables, as_of).select(
        *JOB_KEY, tracked_values.alias("new")
    )
    old, new = F.col("old"), F.col("new")
    changed_fields = F.concat_ws(
        ",", *(F.when(~old[field].eqNullSafe(new[field]), field) for field in fields)
    )
    return (
        new_roster.join(old_roster, list(JOB_KEY), "left")
        .where(old.isNull() | (changed_fields != ""))
        .select(
            *JOB_KEY,
            F.when(old.isNull(), "added").otherwise("changed").alias("change_type"),
            F.when(old.isNotNull(), changed_fields).alias("changed_fields"),
            old["empl_status"].alias("old_status"),
            new["empl_status"].alias("new_status"),
            old["annual_rt"].alias("old_annual_rt"),
            new["annual_rt"].alias("new_annual_rt"),
        )
    )


def vacated_positions_by_state(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count open positions by state, inferred as previously filled positions with no current incumbent.

    The source has no vacancy table. Each position's location comes from its latest job row.
    """
    tables = open_tables(spark, source)
    recency_window = Window.partitionBy("position_nbr").orderBy(
        *map(F.desc, JOB_ORDER), *JOB_KEY
    )
    positions = (
        filter_as_of(tables["ps_job"], as_of)
        .dropna(subset=["position_nbr"])
        .select(
            "position_nbr",
            "location",
            F.row_number().over(recency_window).alias("recency"),
        )
        .where("recency = 1")
    )
    employed = get_jobs_as_of(tables["ps_job"], as_of).where(EMPLOYED)
    filled_positions = employed.groupBy("position_nbr").agg(
        F.count("*").alias("holders")
    )
    return (
        positions.join(filled_positions, "position_nbr", "left")
        .join(LOCATION.in_force(tables, as_of), "location", "left")
        .groupBy("state")
        .agg(
            F.count("*").alias("positions"),
            F.count_if(F.col("holders").isNull()).alias("open_positions"),
        )
        .withColumn("open_pct", percent("open_positions", "positions"))
    )
