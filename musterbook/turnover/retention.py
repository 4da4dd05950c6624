"""Employee retention by hire-year cohort."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.codes import EMPLOYED, PRIMARY_JOB
from musterbook.functions.figures import percent
from musterbook.operators.effective_dating import (
    job_window,
    filter_as_of,
    get_end_of_day_jobs,
)
from musterbook.plans.parts import EMPLOYMENT
from musterbook.rules import REPORT_DATE
from musterbook.sources.mapping import Source, open_tables


def hire_cohort_retention(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the percentage of each hire-year cohort employed 365 days after hire, 730 days after, and so on.

    Employees on leave count as employed, and rehires count as retained again. Each employment period is mapped
    to the range of anniversaries it covers, and identical ranges are pre-aggregated before being exploded.
    """
    tables = open_tables(spark, source)
    exclusive_end = F.lit(as_of + timedelta(days=1))
    hires = (
        EMPLOYMENT.in_force(tables, as_of)
        .where(PRIMARY_JOB)
        .select("emplid", "hire_dt")
        .dropna()
    )
    employment_periods = (
        get_end_of_day_jobs(filter_as_of(tables["ps_job"].where(PRIMARY_JOB), as_of))
        .withColumn(
            "until", F.coalesce(F.lead("effdt").over(job_window()), exclusive_end)
        )
        .where(EMPLOYED)
        .join(hires, "emplid")
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("eligible", "retained")]
    return (
        _find_anniversary_ranges(
            hires, F.col("hire_dt"), exclusive_end, eligible=1, retained=0
        )
        .unionByName(
            _find_anniversary_ranges(
                employment_periods,
                F.col("effdt"),
                F.col("until"),
                eligible=0,
                retained=1,
            )
        )
        .groupBy("hire_year", "first_anniversary", "last_anniversary")
        .agg(*agg_exprs)
        .withColumn(
            "years_after",
            F.explode(F.sequence("first_anniversary", "last_anniversary")),
        )
        .groupBy("hire_year", "years_after")
        .agg(*agg_exprs)
        .withColumn("retention_pct", percent("retained", "eligible"))
    )


def _find_anniversary_ranges(
    periods: DataFrame, start: Column, end: Column, **counts: int
) -> DataFrame:
    """Return the first and last hire anniversary in ``[start, end)``, dropping periods that contain none."""

    def next_anniversary(day: Column) -> Column:
        return F.ceil(F.datediff(day, "hire_dt") / 365).cast("int")

    return periods.select(
        F.year("hire_dt").alias("hire_year"),
        F.greatest(next_anniversary(start), F.lit(1)).alias("first_anniversary"),
        (next_anniversary(end) - 1).alias("last_anniversary"),
        *(F.lit(count).alias(name) for name, count in counts.items()),
    ).where("first_anniversary <= last_anniversary")
