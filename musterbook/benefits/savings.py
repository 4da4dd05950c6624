"""Savings plan participation and contribution reports.

Some sources store savings elections with the other benefits. Others have a dedicated savings table, where each
election is a flat amount per pay period or a percentage of pay.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.benefits.enrollment import get_active_elections
from musterbook.functions.figures import exact_sum, percent, safe_divide
from musterbook.plans.roster import get_active_staff
from musterbook.rules import DEFAULT_RULES, REPORT_DATE, Rules
from musterbook.sources.mapping import Source, Tables, open_tables

log = logging.getLogger(__name__)

SAVINGS_TABLE = "ps_savings_plan"
SAVINGS = "startswith(plan_type, '4')"


def savings_plan_participation(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize active employees' savings plan participation and contributions by service line and employment type.

    Reads elections from the savings table if it is mapped, otherwise from the savings plans in the benefit table.
    """
    participant_count = F.count_if("participating")
    total_contribution = exact_sum("annual_contribution")
    return (
        _join_staff_savings(open_tables(spark, source), as_of, rules)
        .groupBy("service_line", F.col("full_part_time_desc").alias("employment_type"))
        .agg(
            F.count("*").alias("headcount"),
            participant_count.alias("participants"),
            percent(participant_count, F.count("*")).alias("participation_pct"),
            total_contribution.alias("total_contribution"),
            safe_divide(total_contribution, participant_count).alias(
                "avg_contribution"
            ),
        )
    )


def savings_contributions(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame | None:
    """Return each active employee's annual savings contribution, in dollars and as a percentage of primary job pay.

    Requires the savings table. Logs a warning and returns None if it isn't mapped.
    """
    tables = open_tables(spark, source)
    if SAVINGS_TABLE not in tables:
        log.warning(
            "Skipping the savings contributions: %s is not mapped.", SAVINGS_TABLE
        )
        return None
    return _join_staff_savings(tables, as_of, rules).select(
        *("emplid", "service_line", "annual_rt", "participating"),
        F.col("annual_contribution").cast("double"),
        percent("annual_contribution", "annual_rt").alias("contribution_pct"),
    )


def _join_staff_savings(tables: Tables, as_of: date, rules: Rules) -> DataFrame:
    """Aggregate savings elections per person, join them to active staff, then convert percentages to dollars."""
    if SAVINGS_TABLE in tables:
        elections_df = tables[SAVINGS_TABLE]
    else:
        flat_deduction_cols = {
            "flat_ded_amt": F.col("ded_cur"),
            "pct_gross": F.lit(None).cast("decimal"),
        }
        elections_df = (
            tables["ps_health_benefit"].where(SAVINGS).withColumns(flat_deduction_cols)
        )
    participants_df = (
        get_active_elections(elections_df, as_of)
        .groupBy("emplid")
        .agg(
            F.count("*").alias("elections"),
            exact_sum(rules.pay_periods * F.col("flat_ded_amt")).alias("flat"),
            F.sum(F.when(F.isnull("flat_ded_amt"), F.col("pct_gross"))).alias(
                "percentage"
            ),
        )
    )
    flat_amount = F.col("flat")
    pct_amount = (F.col("percentage") * F.col("annual_rt")).cast(
        "decimal(34,6)"
    ) * F.expr("0.01")
    savings_cols = {
        "participating": F.isnotnull("elections"),
        "annual_contribution": F.coalesce(
            flat_amount + pct_amount, flat_amount, pct_amount
        ),
    }
    return (
        get_active_staff(tables, as_of, rules)
        .join(participants_df, "emplid", "left")
        .withColumns(savings_cols)
    )
