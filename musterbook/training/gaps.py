"""Outstanding mandatory courses for clinical staff."""

from __future__ import annotations

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.codes import ATTENDED, CLINICAL, REQUIRED
from musterbook.functions.figures import null_as_false
from musterbook.functions.months import add_years
from musterbook.operators.joins import broadcast_if_small
from musterbook.plans.roster import get_active_staff
from musterbook.rules import DEFAULT_RULES, REPORT_DATE, Rules
from musterbook.session import materialize
from musterbook.sources.mapping import Source, open_tables

COURSES_PER_CHECKLIST = 256


def find_mandatory_courses(training: DataFrame) -> DataFrame:
    """Return the courses for which more than half of the enrollments are marked as required."""
    is_mandatory = 2 * F.count_if(null_as_false(REQUIRED)) > F.count("*")
    courses = (
        training.dropna(subset=["course"])
        .groupBy("course")
        .agg(is_mandatory.alias("mandatory"))
    )
    return courses.where("mandatory").select("course")


def required_training_gaps(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the mandatory courses that each active clinical employee hasn't completed in the last twelve months.

    Courses are hashed into buckets (checklists) to limit row size; there is usually only one. Completions are
    collected into one row per person and bucket, which is exploded into gaps only after the last shuffle.
    """
    tables = open_tables(spark, source)
    courses = materialize(find_mandatory_courses(tables["ps_training"]))
    num_checklists = max(1, ceil(courses.count() / COURSES_PER_CHECKLIST))
    courses = courses.withColumn("checklist", F.pmod(F.hash("course"), num_checklists))
    checklists = courses.groupBy("checklist").agg(
        F.collect_list("course").alias("courses")
    )
    completion_date = F.coalesce("course_end_dt", "course_start_dt")
    completions = (
        tables["ps_training"]
        .where(ATTENDED)
        .where(completion_date <= as_of)
        .join(broadcast_if_small(courses), "course")
        .groupBy("emplid", "checklist", "course")
        .agg(F.max(completion_date).alias("finished"))
        .groupBy("emplid", "checklist")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("course", "finished"))).alias(
                "finished"
            )
        )
    )
    last_completed = F.try_element_at("finished", F.col("course"))
    return (
        get_active_staff(tables, as_of, rules)
        .where(CLINICAL)
        .select(
            "emplid",
            F.explode(F.sequence(F.lit(0), F.lit(num_checklists - 1))).alias(
                "checklist"
            ),
        )
        .join(completions, ["emplid", "checklist"], "left")
        .join(broadcast_if_small(checklists), "checklist")
        .select("emplid", "finished", F.explode("courses").alias("course"))
        .where(~null_as_false(last_completed > add_years(as_of, -1)))
        .select(
            "emplid",
            "course",
            F.when(last_completed.isNull(), "never")
            .otherwise("lapsed")
            .alias("gap_type"),
            last_completed.alias("last_completed_dt"),
        )
    )
