"""Streaming jobs that incrementally update tables from training records."""

from __future__ import annotations

from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.codes import ATTENDED, PRIMARY_JOB, REQUIRED
from musterbook.operators.joins import filter_by_batch_keys, union_all
from musterbook.plans.roster import build_roster
from musterbook.plans.standing import AS_PUBLISHED, ViewRules, open_setup
from musterbook.rules import REPORT_DATE
from musterbook.session import cached
from musterbook.sources.mapping import StoredSource, resolve_tables
from musterbook.sources.stored_table import StoredTable
from musterbook.sources.target import TargetLike, open_target
from musterbook.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    maintain_table,
    reset_checkpoint,
    stream_table,
)
from musterbook.streaming.totals import COUNTED_FOR_PROPERTY, RunningTotals
from musterbook.training.compliance import compute_measures_per_person


def stream_training_compliance(
    spark: SparkSession,
    source: StoredSource,
    as_of: date = REPORT_DATE,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update ``training_compliance_monthly`` by month, service line and clinical flag.

    Learner attributes come from a roster snapshot as of ``as_of``, stored on the first run. Changing the date or rules
    rebuilds the snapshot and reprocesses all files. Each batch is pre-aggregated by person and month before it is
    joined to the matching snapshot rows, so a shared account can't skew the join.
    """
    setup = open_setup(spark, source, target, as_of, rules)
    tables, target = setup.tables, setup.target
    learners = StoredTable(
        target,
        "training_compliance_learners",
        "Each learner's primary job",
        order="emplid",
    )
    key_columns = {"month": "DATE", "service_line": "STRING", "clinical_flag": "STRING"}
    count_columns = dict.fromkeys(
        ("total_assigned", "completed", "not_completed"), "BIGINT"
    )
    totals = RunningTotals(
        target, "training_compliance_totals", key_columns, count_columns
    )
    config_fingerprint = (
        f"{as_of} {sha256(repr(setup.rules).encode()).hexdigest()[:16]}"
    )
    if totals.table.properties().get(COUNTED_FOR_PROPERTY) != config_fingerprint:
        # Clear the fingerprint first and set it last, so an interrupted reset is retried on the next run.
        totals.table.set_properties({COUNTED_FOR_PROPERTY: ""})
        primary_jobs = build_roster(tables, as_of, setup.rules).where(PRIMARY_JOB)
        learners.replace(primary_jobs.select("emplid", "service_line", "clinical_flag"))
        totals.table.replace(totals.table.read().where("false"))
        reset_checkpoint(totals.table)
        totals.table.set_properties({COUNTED_FOR_PROPERTY: config_fingerprint})
    view_sql = f"""
        SELECT * EXCEPT (last_batch), 100 * completed / total_assigned AS compliance_rate
        FROM {totals.table.qualified}"""
    target.publish_view(
        "training_compliance_monthly",
        view_sql,
        "Live compliance with required training",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            compute_measures_per_person(
                batch_df, count_columns, month="trunc(course_start_dt, 'month')"
            )
        ) as batch_counts:
            totals.add(
                filter_by_batch_keys(learners.read(), batch_counts, "emplid").join(
                    batch_counts, "emplid"
                ),
                batch_id,
            )

    required_columns = ("emplid", "course_start_dt", "attendance", "training_reason")
    maintain_table(
        totals.table,
        stream_table(tables, "ps_training", pace).select(*required_columns),
        process_batch,
        pace,
    )
    return target.read("training_compliance_monthly")


def stream_onboarding_training(
    spark: SparkSession,
    source: StoredSource,
    target: TargetLike = None,
    pace: Pace = AVAILABLE_NOW,
    within_days: int = 30,
) -> DataFrame:
    """Join hires to their completed required courses that started within ``within_days`` of the hire date.

    Hires and completions can arrive in either order and are stored in ``onboarding_events``. Each batch is joined to
    itself and to the same people's stored events from nearby years. New matches go to ``onboarding_completions``.
    """
    target = open_target(spark, target)
    tables = resolve_tables(target, source)
    events = StoredTable(
        target,
        "onboarding_events",
        "Hires and completed required courses",
        "year",
        "emplid",
    )
    matches = StoredTable(
        target,
        "onboarding_completions",
        "New hires' completed courses",
        "hire_year",
        "emplid",
    )
    hires = (
        stream_table(tables, "ps_job", pace).where(PRIMARY_JOB).where("action = 'HIR'")
    )
    completions = (
        stream_table(tables, "ps_training", pace).where(REQUIRED).where(ATTENDED)
    )
    hires = hires.selectExpr("emplid", "effdt AS day", "true AS is_hire")
    completions = completions.selectExpr(
        "emplid", "course_start_dt AS day", "false AS is_hire", "course"
    )
    event_stream = (
        union_all([hires, completions])
        .dropna(subset=["day"])
        .withColumn("year", F.year("day"))
    )
    max_year_offset = within_days // 365 + 1

    def process_batch(batch_df: DataFrame, _: int) -> None:
        events.remove_own_superseded_folders()
        with cached(batch_df.distinct()) as new_events:
            years = events.partitions_of(new_events)
            stored_events = events.read(
                {
                    year + offset
                    for year in years
                    for offset in range(-max_year_offset, max_year_offset + 1)
                }
            )
            with cached(
                filter_by_batch_keys(stored_events, new_events, "emplid")
            ) as related_events:
                new_hire_matches = _join_hires_to_completions(
                    new_events, related_events.unionByName(new_events), within_days
                )
                batch_matches = _join_hires_to_completions(
                    related_events, new_events, within_days
                ).unionByName(new_hire_matches)
                matches.insert_new(batch_matches, batch_matches.columns)
            events.insert_new(new_events, new_events.columns)

    events.create(event_stream.schema)
    matches.create(
        _join_hires_to_completions(events.read(), events.read(), within_days).schema
    )
    events.recover()
    matches.recover()
    maintain_table(matches, event_stream, process_batch, pace)
    return (
        matches.read()
        .groupBy("emplid", "hire_dt")
        .agg(
            F.count_distinct("course").alias("courses"),
            F.min("course_start_dt").alias("first_start_dt"),
        )
        .withColumn("days_to_first", F.datediff("first_start_dt", "hire_dt"))
    )


def _join_hires_to_completions(
    left_events: DataFrame, right_events: DataFrame, within_days: int
) -> DataFrame:
    """Join hires in ``left_events`` to completions in ``right_events`` that started up to ``within_days`` later.

    This is a binned range join, keyed on the person and a date bin as wide as that period. Each hire is compared
    only with records close in time, and a shared account's rows are spread across bins to limit skew.
    """

    def to_date_bin(day: Column | str) -> Column:
        return F.floor(F.unix_date(day) / (within_days + 1))

    hire_bins = F.explode(
        F.sequence(to_date_bin("day"), to_date_bin(F.date_add("day", within_days)))
    )
    hires = left_events.where("is_hire").select(
        "emplid",
        F.col("day").alias("hire_dt"),
        F.col("year").alias("hire_year"),
        hire_bins.alias("block"),
    )
    completions = right_events.where("NOT is_hire").select(
        "emplid",
        "course",
        F.col("day").alias("course_start_dt"),
        to_date_bin("day").alias("block"),
    )
    in_onboarding_period = F.datediff("course_start_dt", "hire_dt").between(
        0, within_days
    )
    return (
        hires.join(completions, ["emplid", "block"])
        .where(in_onboarding_period)
        .drop("block")
    )
