"""Build and incrementally update the snapshot table of month-end headcount by department."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.codes import ACTIVE
from musterbook.functions.months import (
    first_day,
    last_closed_month,
    month_number,
    month_of,
    month_start,
)
from musterbook.operators.effective_dating import JOB_KEY
from musterbook.operators.joins import join_per_person
from musterbook.operators.monthly import (
    get_job_month_ends,
    build_job_spans,
    count_people_per_month,
)
from musterbook.plans.parts import EMPLOYMENT, PERSON, PERSONAL_DATA, PRIMARY_NAME
from musterbook.rules import REPORT_DATE
from musterbook.sources.mapping import Source, Tables, resolve_tables
from musterbook.sources.stored_table import StoredTable
from musterbook.sources.target import Target, TargetLike, open_target

SNAPSHOT_TABLE = "headcount_snapshot_monthly"
_COMPLETE_THROUGH_PROPERTY = "musterbook.complete_through"


def headcount_snapshot_monthly(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    target: TargetLike = None,
    runs: Sequence[date] | None = None,
) -> DataFrame:
    """Update the monthly headcount snapshot and return its contents.

    ``runs`` lists the run dates to process and defaults to just ``as_of``. The first run backfills all
    earlier months. Rerun a month to pick up its late-arriving records.
    """
    target = open_target(spark, target)
    tables = resolve_tables(target, source)
    for run_date in runs or [as_of]:
        update_headcount_snapshot(tables, target, run_date)
    return target.read(SNAPSHOT_TABLE).select(
        "month", "deptid", "headcount", "active_jobs"
    )


def update_headcount_snapshot(tables: Tables, target: Target, as_of: date) -> None:
    """Run one incremental load: write the last month closed by ``as_of`` and any missing earlier months.

    The first run backfills all history, and a rerun overwrites only its own month's partition. The high-water
    mark in the table properties is updated last, so an interrupted run leaves no gap.
    """
    table = StoredTable(
        target,
        SNAPSHOT_TABLE,
        "Active people and jobs per department at each month end",
        "month",
    )
    end_month = last_closed_month(as_of)
    if watermark := table.properties().get(_COMPLETE_THROUGH_PROPERTY):
        watermark_month = month_of(date.fromisoformat(watermark))
        start_month = min(watermark_month + 1, end_month)
        partitions = [first_day(month) for month in range(start_month, end_month + 1)]
    else:
        watermark_month, start_month, partitions = end_month, None, table.partitions()
    num_tasks = len(partitions) or target.spark.sparkContext.defaultParallelism
    table.replace_partitions(
        compute_roster_headcounts(tables, end_month, start_month).repartition(
            num_tasks, "month"
        ),
        partitions,
    )
    table.set_properties(
        {
            _COMPLETE_THROUGH_PROPERTY: first_day(
                max(watermark_month, end_month)
            ).isoformat()
        }
    )


def compute_roster_headcounts(
    tables: Tables, end_month: int, start_month: int | None = None
) -> DataFrame:
    """Count the roster's active employees and jobs by department and month end, from ``start_month`` if given."""
    active_spans = (
        build_job_spans(
            get_job_month_ends(tables["ps_job"], end_month, start_month),
            ["deptid", "empl_status"],
            end_month,
        )
        .where(ACTIVE)
        .join(tables[EMPLOYMENT.table].select(*JOB_KEY), list(JOB_KEY))
    )
    # A job is on the roster only once the employee has both a primary name and personal data.
    required_parts = {"named": PRIMARY_NAME, "described": PERSONAL_DATA}
    person_dfs = [tables[PERSON.table].select("emplid")]
    for name, part in required_parts.items():
        part_df = tables[part.table].where(part.among)
        person_dfs.append(
            part_df.groupBy("emplid").agg(month_number(F.min("effdt")).alias(name))
        )
    spans = join_per_person(active_spans, person_dfs, "inner").withColumns(
        {"since": F.greatest("since", *required_parts), "kind": F.lit("active")}
    )
    return (
        count_people_per_month(spans, ["deptid"], ["active"], end_month)
        .where("active > 0")
        .select(
            month_start(F.col("month")).alias("month"),
            "deptid",
            F.col("active").alias("headcount"),
            F.col("active_spans").alias("active_jobs"),
        )
    )
