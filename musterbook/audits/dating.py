"""Impact analysis of effective dating, for teams migrating from reports that don't use it."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.audits.roster import count_join_matches, outer_join_row_count
from musterbook.functions.derived import age, clinical_flag, days_to_years, tenure_days
from musterbook.functions.figures import percent
from musterbook.metrics.definitions import COMPENSATION, WORKFORCE
from musterbook.metrics.model import company_totals, prune_roster_columns
from musterbook.operators.aggregation import WEIGHT_COLUMN
from musterbook.operators.effective_dating import JOB_KEY
from musterbook.operators.joins import broadcast_if_small, skew_join
from musterbook.plans.parts import (
    EMPLOYMENT,
    JOB_CODE,
    LOOKUPS,
    OPTIONAL_PARTS,
    PERSON,
    PERSONAL_DATA,
    PRIMARY_NAME,
)
from musterbook.plans.roster import build_roster
from musterbook.rules import LITERAL_RULES, REPORT_DATE
from musterbook.session import run_concurrently, materialize
from musterbook.sources.mapping import Source, Tables, open_tables


def effective_dating_impact(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare the company-wide measures of the roster's metric views with and without effective dating.

    Without effective dating, headcount includes everyone who was ever active and payroll includes every past salary.
    Each roster is computed once, and the undated roster's join fan-out is counted rather than materialized.
    """
    tables = open_tables(spark, source)
    views = [replace(view, dimensions=()) for view in (WORKFORCE, COMPENSATION)]
    rosters = {
        "dated_value": build_roster(tables, as_of),
        "literal_value": _build_weighted_undated_roster(tables, as_of),
    }

    def compute_totals(value_col: str) -> DataFrame:
        jobs_df = materialize(
            prune_roster_columns(rosters[value_col], views, WEIGHT_COLUMN).where(
                WORKFORCE.filter
            )
        )
        return company_totals([view.over(jobs_df) for view in views]).withColumnRenamed(
            "value", value_col
        )

    dated_df, undated_df = run_concurrently(spark, compute_totals, rosters)
    overstated_pct = percent(
        F.col("literal_value") - F.col("dated_value"), "dated_value"
    )
    return dated_df.join(undated_df, ["metric_view", "measure"]).withColumn(
        "overstated_pct", overstated_pct
    )


def _build_weighted_undated_roster(tables: Tables, as_of: date) -> DataFrame:
    """Build the undated roster's measure inputs, with each distinct row weighted by its number of occurrences."""
    # The clinical flag can differ between versions of a job code, so include it in the grouping key.
    clinical_expr = F.expr(clinical_flag(LITERAL_RULES))
    job_codes_df = tables[JOB_CODE.table].where(JOB_CODE.usable)
    code_counts_df = job_codes_df.groupBy(
        *JOB_CODE.key, clinical_expr.alias("clinical_flag")
    ).agg(F.count("*").alias(JOB_CODE.table))
    job_rows_df = tables["ps_job"].where("effseq = 0")
    for part in LOOKUPS:
        version_counts_df = (
            code_counts_df
            if part is JOB_CODE
            else count_join_matches(part, tables, part.table)
        )
        job_rows_df = job_rows_df.join(
            broadcast_if_small(version_counts_df), list(part.key), "left"
        )
    jobs_df = job_rows_df.groupBy(
        *JOB_KEY,
        "empl_status",
        "full_part_time",
        "annual_rt",
        "hourly_rt",
        "clinical_flag",
    ).agg(
        F.sum(prod(outer_join_row_count(part.table) for part in LOOKUPS)).alias(
            "combinations"
        )
    )

    person_parts = [
        PRIMARY_NAME,
        PERSONAL_DATA,
        *(part for part in OPTIONAL_PARTS if part.table in tables),
    ]
    people_df = tables[PERSON.table].select("emplid", "birthdate")
    for part in person_parts:
        people_df = people_df.join(
            count_join_matches(part, tables, part.table),
            "emplid",
            "left" if part in OPTIONAL_PARTS else "inner",
        )
    joined_df = skew_join(
        skew_join(jobs_df, tables[EMPLOYMENT.table], JOB_KEY), people_df, ["emplid"]
    )
    weight = F.col("combinations") * prod(
        outer_join_row_count(part.table) for part in person_parts
    )
    derived_cols = {
        "age": F.expr(age(as_of)),
        "tenure_years": F.expr(days_to_years(tenure_days(as_of))),
    }
    return joined_df.withColumns({**derived_cols, WEIGHT_COLUMN: weight})
