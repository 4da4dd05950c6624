"""Audits for jobs that are dropped, duplicated or incorrectly dated in the roster."""

from __future__ import annotations

from datetime import date
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.codes import ACTIVE, SEPARATED
from musterbook.functions.figures import null_as_false
from musterbook.operators.effective_dating import (
    JOB_KEY,
    JOB_ORDER,
    filter_as_of,
    get_jobs_as_of,
)
from musterbook.operators.joins import broadcast_if_small, join_per_person
from musterbook.plans.parts import (
    EMPLOYMENT,
    ETHNICITY,
    LOOKUPS,
    PERSON,
    PERSONAL_DATA,
    PRIMARY_NAME,
    Part,
)
from musterbook.rules import REPORT_DATE
from musterbook.sources.mapping import Source, Tables, open_tables


def roster_dropouts(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find jobs in effect that are missing from the roster, with a flag for each missing required record."""
    tables = open_tables(spark, source)
    parts_by_flag = {
        "no_person": PERSON,
        "no_primary_name": PRIMARY_NAME,
        "no_personal_data": PERSONAL_DATA,
        "no_employment": EMPLOYMENT,
    }
    *person_dfs, employment_df = (
        part.in_force(tables, as_of).select(*part.key, F.lit(False).alias(flag))
        for flag, part in parts_by_flag.items()
    )
    jobs_df = get_jobs_as_of(tables["ps_job"], as_of).join(
        employment_df, list(JOB_KEY), "left"
    )
    flagged_df = join_per_person(jobs_df, person_dfs, "left").fillna(
        True, list(parts_by_flag)
    )
    return flagged_df.where(F.greatest(*parts_by_flag)).select(
        *JOB_KEY, "empl_status", "deptid", *parts_by_flag
    )


def roster_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find people duplicated in the roster without effective dating, with the row counts that cause the fan-out.

    The fan-out is computed by multiplying per-table match counts, without materializing the joined rows.
    """
    tables = open_tables(spark, source)
    job_rows_df = tables["ps_job"].where("effseq = 0")
    for part in LOOKUPS:
        job_rows_df = job_rows_df.join(
            broadcast_if_small(count_join_matches(part, tables, part.table)),
            list(part.key),
            "left",
        )
    people_df = (
        job_rows_df.groupBy(*JOB_KEY)
        .agg(
            F.count("*").alias("job_rows"),
            F.sum(prod(outer_join_row_count(part.table) for part in LOOKUPS)).alias(
                "combinations"
            ),
        )
        .join(
            count_join_matches(EMPLOYMENT, tables, "employments"), list(JOB_KEY), "left"
        )
        .withColumn("combinations", F.col("combinations") * F.col("employments"))
        .groupBy("emplid")
        .agg(
            F.sum("job_rows").alias("job_rows"),
            F.sum("combinations").alias("combinations"),
        )
        .join(count_join_matches(PERSON, tables, "persons"), "emplid")
        .join(count_join_matches(PRIMARY_NAME, tables, "primary_names"), "emplid")
        .join(count_join_matches(PERSONAL_DATA, tables, "personal_rows"), "emplid")
    )
    if ETHNICITY.table in tables:
        people_df = people_df.join(
            count_join_matches(ETHNICITY, tables, "ethnicities"), "emplid", "left"
        )
    else:
        people_df = people_df.withColumn("ethnicities", F.lit(None).cast("long"))
    fanout_cols = ("combinations", "persons", "primary_names", "personal_rows")
    roster_rows = prod(map(F.col, fanout_cols)) * outer_join_row_count("ethnicities")
    return people_df.where(roster_rows > 1).select(
        "emplid",
        roster_rows.alias("roster_rows"),
        "job_rows",
        "primary_names",
        "personal_rows",
        F.zeroifnull("ethnicities").alias("primary_ethnicities"),
    )


def employment_status_conflicts(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return one row per conflict between a job's hire or termination date and its history.

    Tenure is derived from those dates, so every conflict distorts it.
    """
    tables = open_tables(spark, source)
    hire_date = F.col("hire_dt")
    termination_date = F.col("termination_dt")
    conflicts = F.array(
        F.when(
            null_as_false(ACTIVE) & (termination_date <= as_of), "active_but_terminated"
        ),
        F.when(
            null_as_false(SEPARATED) & termination_date.isNull(), "left_without_date"
        ),
        F.when(termination_date < hire_date, "ends_before_hire"),
        F.when(hire_date.isNull(), "no_hire_date"),
        F.when(F.col("first_effdt") < hire_date, "history_before_hire"),
    )
    return (
        filter_as_of(tables["ps_job"], as_of)
        .groupBy(*JOB_KEY)
        .agg(
            F.max_by("empl_status", F.struct(*JOB_ORDER)).alias("empl_status"),
            F.min("effdt").alias("first_effdt"),
        )
        .join(EMPLOYMENT.in_force(tables, as_of), list(JOB_KEY))
        .select(
            *JOB_KEY,
            F.explode(conflicts).alias("conflict"),
            "empl_status",
            hire_date,
            termination_date,
        )
        .dropna(subset=["conflict"])
    )


def count_join_matches(part: Part, tables: Tables, count_col: str) -> DataFrame:
    """Count a table's matching rows per join key, across all effective dates."""
    return (
        tables[part.table]
        .where(part.among)
        .where(part.usable)
        .groupBy(*part.key)
        .agg(F.count("*").alias(count_col))
    )


def outer_join_row_count(count_col: str) -> Column:
    """Return the match count, defaulting to 1 because an outer join keeps each unmatched row once."""
    return F.coalesce(count_col, F.lit(1))
