"""Accrued, unused leave balances and their payout liability."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.derived import hourly_rate, leave_balance
from musterbook.functions.figures import exact_sum
from musterbook.operators.effective_dating import in_force
from musterbook.plans.roster import get_active_staff
from musterbook.rules import REPORT_DATE
from musterbook.sources.mapping import Source, open_tables


def get_leave_balances(accruals_df: DataFrame, as_of: date) -> DataFrame:
    """Return the ``balance`` per person and ``leave_type`` from the latest accrual run on or before ``as_of``."""
    latest_df = in_force(
        accruals_df, ("emplid", "benefit_plan"), as_of, ("accrual_proc_dt",)
    )
    return latest_df.select(
        "emplid",
        F.col("benefit_plan").alias("leave_type"),
        F.expr(leave_balance()).alias("balance"),
    )


def leave_liability(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarize active employees' unused leave by department and leave type, in hours and dollars.

    Hours are valued at the primary job's hourly rate or the hourly equivalent of its annual rate. Negative balances
    reduce the hours but not the liability.
    """
    tables = open_tables(spark, source)
    rate = F.expr(hourly_rate())
    balance = F.col("balance")
    return (
        get_leave_balances(tables["ps_leave_accrual"], as_of)
        .join(get_active_staff(tables, as_of), "emplid")
        .groupBy(F.col("dept_name").alias("department"), "leave_type")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(balance < 0).alias("overdrawn"),
            F.count_if(rate.isNull()).alias("unpriced"),
            exact_sum(balance).alias("available_hours"),
            F.zeroifnull(F.sum(F.when(balance > 0, balance * rate))).alias("liability"),
        )
    )
