"""Base pay versus allowances and differentials, from the optional pay components table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.codes import ACTIVE
from musterbook.functions.derived import WEEKS_PER_YEAR
from musterbook.operators.aggregation import summarize_levels
from musterbook.operators.effective_dating import (
    JOB_KEY,
    JOB_ORDER,
    filter_as_of,
    get_jobs_as_of,
)
from musterbook.operators.formulas import aggregate, sum_amounts, ratio, row_count
from musterbook.rules import REPORT_DATE
from musterbook.sources.mapping import Source, open_site_tables

# Pay periods per year by frequency code: annual, monthly, biweekly.
PAY_PERIODS_PER_YEAR = {"A": 1, "M": 12, "B": WEEKS_PER_YEAR // 2}


def pay_components(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    base_codes: Sequence[str] = ("BASE",),
) -> DataFrame:
    """Return annualized base and additional pay per active job and per department.

    A job's components are those recorded with its effective job row. A component with a missing rate, frequency or
    hours can't be annualized and is counted in ``unpriced`` instead. Jobs with no components are kept, with 0.
    """
    tables = open_site_tables(spark, source)
    join_keys = [*JOB_KEY, *JOB_ORDER]
    jobs = (
        get_jobs_as_of(tables["ps_job"], as_of)
        .where(ACTIVE)
        .select(*join_keys, "deptid", "std_hours")
    )
    components = (
        filter_as_of(tables["ps_compensation"], as_of)
        .select(*join_keys, "comp_ratecd", "comp_frequency", "comprate")
        .distinct()
        .join(jobs.hint("merge"), join_keys, "right")
        .withColumn("yearly", F.col("comprate") * _pay_periods_per_year())
        .withColumn(
            "base", F.col("yearly") * F.col("comp_ratecd").isin(*base_codes).cast("int")
        )
    )
    measures = {
        "components": row_count("comp_ratecd IS NOT NULL"),
        "unpriced": row_count("comp_ratecd IS NOT NULL AND yearly IS NULL"),
        "base_pay": sum_amounts("base"),
        "additional_pay": sum_amounts("yearly - base"),
        "total_pay": sum_amounts("yearly"),
        "additional_pct": ratio(
            aggregate("sum", "yearly - base"), aggregate("sum", "yearly"), 100
        ),
    }
    return summarize_levels(
        components,
        ["deptid", *JOB_KEY],
        {"job": ["deptid", *JOB_KEY], "department": ["deptid"]},
        measures,
    )


def _pay_periods_per_year() -> Column:
    frequency = F.col("comp_frequency")
    periods = F.when(frequency == "H", WEEKS_PER_YEAR * F.col("std_hours"))
    for code, count in PAY_PERIODS_PER_YEAR.items():
        periods = periods.when(frequency == code, count)
    return periods
