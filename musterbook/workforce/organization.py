"""Reporting hierarchy derived from the supervisor on each employee's primary job.

Former employees stay in the hierarchy, since others may still be recorded as reporting to them. An
employee with an unknown or self-referencing supervisor ID is treated as having no manager.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.codes import ACTIVE, PRIMARY_JOB
from musterbook.functions.figures import AMOUNT_TYPE, null_as_false
from musterbook.operators.effective_dating import get_jobs_as_of
from musterbook.operators.hierarchy import resolve_hierarchy
from musterbook.operators.joins import salted_join
from musterbook.rules import REPORT_DATE
from musterbook.session import materialize
from musterbook.sources.mapping import Source, open_tables


def reporting_chains(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each employee's manager, top-level manager and depth, flagging chains in or leading into a cycle."""
    employees = _materialize_people(spark, source, as_of)
    managers = resolve_hierarchy(employees).managers
    reports_in_cycle = managers.where("in_loop").select(
        F.col("supervisor_id").alias("emplid"), F.col("emplid").alias("report_in_loop")
    )
    manager_lookup = (
        managers.select("emplid", "endless", "top", "depth")
        .join(reports_in_cycle, "emplid", "left")
        .withColumnRenamed("emplid", "boss_id")
        .withColumn("supervisor_id", F.col("boss_id"))
    )
    has_root = ~null_as_false("endless")
    status = (
        F.when(has_root, "ok")
        .when(F.col("emplid") == F.col("report_in_loop"), "in_loop")
        .otherwise("under_loop")
    )
    return salted_join(
        employees, manager_lookup, ["supervisor_id"], "emplid", "left"
    ).select(
        "emplid",
        "boss_id",
        status.alias("chain_status"),
        F.when(has_root, F.coalesce("top", "emplid")).alias("top_emplid"),
        F.when(has_root, F.zeroifnull(F.col("depth") + 1)).cast("int").alias("depth"),
    )


def manager_org_rollup(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each manager's span of control and the size, payroll and depth of their reporting subtree."""
    active_pay = F.when(null_as_false(ACTIVE), F.col("annual_rt"))
    measures = {
        "active": null_as_false(ACTIVE).cast("long"),
        "paid": active_pay.isNotNull().cast("long"),
        "pay": F.zeroifnull(active_pay),
    }
    hierarchy = resolve_hierarchy(
        _materialize_people(spark, source, as_of, **measures), list(measures)
    )
    return hierarchy.organizations().select(
        "emplid",
        "direct_reports",
        F.col("reports").alias("total_reports"),
        F.col("active").alias("headcount"),
        F.when(F.col("paid") > 0, F.col("pay"))
        .cast(AMOUNT_TYPE)
        .alias("total_salary_cost"),
        F.col("levels").cast("int").alias("levels_below"),
    )


def _materialize_people(
    spark: SparkSession, source: Source, as_of: date, **measures: Column
) -> DataFrame:
    primary_jobs = get_jobs_as_of(
        open_tables(spark, source)["ps_job"].where(PRIMARY_JOB), as_of
    )
    supervisor = F.nullif("supervisor_id", "emplid").alias("supervisor_id")
    return materialize(
        primary_jobs.select(
            "emplid", supervisor, *(expr.alias(name) for name, expr in measures.items())
        )
    )
