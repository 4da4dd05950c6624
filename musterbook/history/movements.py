"""Counts of personnel actions and department transfers over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.codes import ACTIVE
from musterbook.functions.derived import service_line
from musterbook.functions.figures import null_as_false
from musterbook.operators.effective_dating import (
    JOB_KEY,
    JOB_ORDER,
    job_window,
    filter_as_of,
    get_end_of_day_jobs,
)
from musterbook.rules import DEFAULT_RULES, REPORT_DATE, Rules
from musterbook.sources.mapping import Source, open_tables

# Maps each monthly report column to the action code it counts.
ACTIONS = {
    "hires": "HIR",
    "promotions": "PRO",
    "terminations": "TER",
    "pay_changes": "PAY",
    "transfers": "XFR",
    "leaves": "LOA",
}


def actions_monthly(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count hires, promotions, terminations and other actions by month and service line, after deduplication."""
    action = F.col("action")
    return (
        open_tables(spark, source)["ps_job"]
        .select(*JOB_KEY, *JOB_ORDER, "action", "deptid")
        .distinct()
        .groupBy(
            F.trunc("effdt", "month").alias("month"),
            F.expr(service_line(rules)).alias("service_line"),
        )
        .agg(
            *(F.count_if(action == code).alias(name) for name, code in ACTIONS.items()),
            F.count_if(~null_as_false(action.isin(*ACTIONS.values()))).alias(
                "other_actions"
            ),
            F.count("*").alias("total_actions"),
            F.count_distinct("emplid").alias("people"),
        )
    )


def transfer_flows(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count yearly transfers of active jobs between departments, both gross and net of reverse transfers.

    Transfers are detected from a change in ``deptid``, regardless of the recorded action code.
    """
    active_deptid = F.when(null_as_false(ACTIVE), F.col("deptid"))
    dept_columns = ("from_deptid", "to_deptid")
    flows = (
        get_end_of_day_jobs(filter_as_of(open_tables(spark, source)["ps_job"], as_of))
        .withColumns(
            {
                "from_deptid": F.lag(active_deptid).over(job_window()),
                "to_deptid": active_deptid,
            }
        )
        .where("from_deptid <> to_deptid")
        .groupBy(F.year("effdt").alias("move_year"), *dept_columns)
        .agg(F.count("*").alias("moves"), F.count_distinct("emplid").alias("people"))
    )
    dept_pair_window = Window.partitionBy(
        "move_year", F.least(*dept_columns), F.greatest(*dept_columns)
    )
    reverse_moves = F.sum("moves").over(dept_pair_window) - F.col("moves")
    return flows.withColumn("net_moves", F.col("moves") - reverse_moves)
