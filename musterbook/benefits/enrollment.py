"""Reports on benefit enrollment, its cost, and coverage that continues after termination."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.codes import ENROLLED, SEPARATED
from musterbook.functions.derived import annual_cost
from musterbook.functions.figures import exact_sum, null_as_false, percent
from musterbook.functions.months import add_years
from musterbook.metrics.definitions import BENEFITS, WORKFORCE
from musterbook.operators.aggregation import TOTAL, summarize_levels
from musterbook.operators.effective_dating import in_force, get_jobs_as_of
from musterbook.operators.formulas import ratio, row_count
from musterbook.plans.roster import get_active_staff
from musterbook.rules import DEFAULT_RULES, REPORT_DATE, Rules
from musterbook.sources.mapping import Source, open_tables

ELECTION_KEY = ("emplid", "plan_type")
MEDICAL = "startswith(plan_type, '1')"


def get_active_elections(benefits_df: DataFrame, as_of: date) -> DataFrame:
    """Return the election in effect on ``as_of`` for each person and plan type, keeping only enrollments."""
    return in_force(benefits_df, ELECTION_KEY, as_of).where(ENROLLED)


def cost_per_person(elections_df: DataFrame, rules: Rules) -> DataFrame:
    """Return each person's number of ``elections`` and total ``annual_ee_cost``."""
    total_cost = exact_sum(F.expr(annual_cost(rules)))
    return elections_df.groupBy("emplid").agg(
        F.count("*").alias("elections"), total_cost.alias("annual_ee_cost")
    )


def medical_enrollment_rate(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Calculate the percentage of active employees enrolled in a medical plan, per department and overall.

    ``ever_enrolled`` also counts ended and future enrollments, matching the benefits metric view.
    """
    tables = open_tables(spark, source)
    enrollment_df = (
        tables["ps_health_benefit"]
        .where(MEDICAL)
        .groupBy(*ELECTION_KEY)
        .agg(
            F.bool_or(null_as_false(ENROLLED)).alias("ever"),
            _value_as_of(null_as_false(ENROLLED), as_of).alias("now"),
        )
        .groupBy("emplid")
        .agg(F.bool_or("ever").alias("ever"), F.bool_or("now").alias("now"))
    )
    staff_df = get_active_staff(tables, as_of).join(enrollment_df, "emplid", "left")
    measures = {
        "headcount": row_count(),
        "ever_enrolled": row_count("ever"),
        "enrolled": row_count("now"),
        "enrollment_pct": ratio(row_count("now"), row_count(), 100),
    }
    return summarize_levels(
        staff_df,
        WORKFORCE.groups(["department"]),
        {"department": ["department"], TOTAL: []},
        measures,
    )


def coverage_level_split(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Break down each benefit category's enrollments by coverage level: single, spouse, children and family."""
    group_cols = ["benefit_category", "coverage_level"]
    coverage_df = BENEFITS.on(open_tables(spark, source), as_of).query(
        ["enrolled_count", "avg_ee_deduction"], by=group_cols
    )
    share_pct = percent(
        "enrolled_count",
        F.sum("enrolled_count").over(Window.partitionBy("benefit_category")),
    )
    return coverage_df.select(
        *group_cols, "enrolled_count", share_pct.alias("share_pct"), "avg_ee_deduction"
    )


def benefit_election_changes(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
    since: date | None = None,
) -> DataFrame:
    """Classify enrollments as joined, dropped, switched or kept since an earlier date (default: one year prior)."""
    cost = F.expr(annual_cost(rules)).alias("cost")
    enrollment = F.when(
        null_as_false(ENROLLED), F.struct("benefit_plan", "covrg_cd", cost)
    )
    old, new = F.col("old"), F.col("new")
    is_unchanged = old["benefit_plan"].eqNullSafe(new["benefit_plan"]) & old[
        "covrg_cd"
    ].eqNullSafe(new["covrg_cd"])
    change_type = (
        F.when(old.isNull(), "joined")
        .when(new.isNull(), "dropped")
        .when(is_unchanged, "kept")
        .otherwise("switched")
    )
    return (
        open_tables(spark, source)["ps_health_benefit"]
        .groupBy(*ELECTION_KEY)
        .agg(
            _value_as_of(enrollment, since or add_years(as_of, -1)).alias("old"),
            _value_as_of(enrollment, as_of).alias("new"),
        )
        .where(old.isNotNull() | new.isNotNull())
        .select(
            *ELECTION_KEY,
            change_type.alias("change_type"),
            old["benefit_plan"].alias("old_plan"),
            new["benefit_plan"].alias("new_plan"),
            old["cost"].alias("old_annual_cost"),
            new["cost"].alias("new_annual_cost"),
        )
    )


def coverage_after_termination(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find active enrollments for people who have no job or have separated from all their jobs."""
    tables = open_tables(spark, source)
    job_status_df = (
        get_jobs_as_of(tables["ps_job"], as_of)
        .groupBy("emplid")
        .agg(
            F.bool_and(null_as_false(SEPARATED)).alias("gone"),
            F.max("effdt").alias("last_job_effdt"),
        )
    )
    reason = F.when(F.col("gone").isNull(), "no job").when(F.col("gone"), "left")
    return (
        get_active_elections(tables["ps_health_benefit"], as_of)
        .join(job_status_df, "emplid", "left")
        .where(reason.isNotNull())
        .select(
            *ELECTION_KEY,
            reason.alias("reason"),
            "benefit_plan",
            "effdt",
            F.expr(annual_cost(rules)).alias("annual_ee_cost"),
            "last_job_effdt",
            F.datediff(F.lit(as_of), "last_job_effdt").alias("days_since"),
        )
    )


def _value_as_of(value: Column, as_of: date) -> Column:
    """Return ``value`` from the row in effect on ``as_of``, for single-pass aggregations that also need other rows."""
    return F.max_by(value, F.when(F.col("effdt") <= as_of, F.col("effdt")))
