"""Queries on the compensation metric view. The grain is one row per active job with an annual rate."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.figures import percent
from musterbook.functions.sqltext import literal, in_list
from musterbook.metrics.definitions import COMPENSATION, measure
from musterbook.metrics.model import Dimension
from musterbook.operators.aggregation import TOTAL, at_level
from musterbook.operators.effective_dating import JOB_KEY
from musterbook.operators.formulas import Aggregate, Formula, row_count
from musterbook.operators.joins import broadcast_if_small, skew_join
from musterbook.operators.ordering import is_median_row, midpoint, rank_distinct_values
from musterbook.rules import DEFAULT_RULES, NURSING_FAMILIES, REPORT_DATE, Rules
from musterbook.session import materialize
from musterbook.sources.mapping import Source, open_tables


def payroll_cost_rollup(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Roll up annual payroll by department, service line and company, with each row's percentage of its parent."""
    rollup = COMPENSATION.on(open_tables(spark, source), as_of, rules).at_levels(
        ["total_salary_cost", "employee_count"],
        department=["service_line", "department"],
        service_line=["service_line"],
        total=[],
    )
    line_cost = at_level("service_line", "total_salary_cost", "service_line")
    company_cost = at_level(TOTAL, "total_salary_cost")
    parent_cost = F.when(F.col("level") == "department", line_cost).when(
        F.col("level") == "service_line", company_cost
    )
    return rollup.withColumn("pct_of_parent", percent("total_salary_cost", parent_cost))


def nurse_median_salary(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    families: Sequence[str] = NURSING_FAMILIES,
) -> DataFrame:
    """Return the exact median, minimum and maximum nurse salary per state and overall."""
    nurses = COMPENSATION.on(open_tables(spark, source), as_of).where(
        in_list("job_family", families)
    )
    measures = ["median_annual_salary", "min_salary", "max_salary", "employee_count"]
    return nurses.at_levels(measures, state=["state"], total=[])


def exempt_pay_comparison(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return mean pay by FLSA status, and as a percentage of mean exempt pay for the same employment type."""
    group_stats = COMPENSATION.on(open_tables(spark, source), as_of).query(
        ["employee_count", "avg_annual_salary", "avg_hourly_rate"],
        by=["employment_type", "flsa_status"],
    )
    salary_if_exempt = F.when(
        F.col("flsa_status") == "Exempt", F.col("avg_annual_salary")
    )
    exempt_salary = F.max(salary_if_exempt).over(Window.partitionBy("employment_type"))
    return group_stats.withColumn(
        "pct_of_exempt", percent("avg_annual_salary", exempt_salary)
    )


def pay_equity_by_job_family(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return mean and exact median pay by gender for each job family, with female-to-male ratios."""
    gender_dim = Dimension(
        "side",
        "CASE gender WHEN 'F' THEN 'female' WHEN 'M' THEN 'male' ELSE 'other' END",
    )
    measures = {
        "count": "employee_count",
        "avg": "avg_annual_salary",
        "median": "median_annual_salary",
    }
    return (
        COMPENSATION.extended(gender_dim)
        .on(open_tables(spark, source), as_of)
        .query(measures.values(), by=["job_family", "side"])
        .groupBy("job_family")
        .pivot("side", ["female", "male", "other"])
        .agg(*(F.max(name).alias(alias) for alias, name in measures.items()))
        .select(
            "job_family",
            *(
                F.zeroifnull(column).alias(column)
                for column in ("female_count", "male_count", "other_count")
            ),
            *("female_avg", "male_avg", "female_median", "male_median"),
            percent("female_avg", "male_avg").alias("avg_ratio_pct"),
            percent("female_median", "male_median").alias("median_ratio_pct"),
        )
    )


def pay_position_in_grade(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each job's pay rank and percentage of the median within its family, grade and employment type.

    Ranks are computed over distinct rates, in blocks, and then joined back. This avoids skew from a very
    large peer group, or from one standard rate shared by most of the group.
    """
    # Wrapping the peer group in a struct makes it a null-safe join key.
    peer_group = F.struct(
        "job_family", "grade", F.col("full_part_time_desc").alias("employment_type")
    )
    compensation = COMPENSATION.on(open_tables(spark, source), as_of).rows
    jobs = materialize(
        compensation.select(*JOB_KEY, peer_group.alias("peer_group"), "annual_rt")
    )
    ranked_rates = materialize(rank_distinct_values(jobs, ["peer_group"], "annual_rt"))
    medians = (
        ranked_rates.where(is_median_row())
        .groupBy("peer_group")
        .agg(midpoint("annual_rt").alias("peer_median"))
    )
    higher_paid_count = F.col("overall") - F.col("earlier") - F.col("copies")
    return (
        skew_join(jobs, ranked_rates, ["peer_group", "annual_rt"])
        .join(broadcast_if_small(materialize(medians)), "peer_group")
        .select(
            *JOB_KEY,
            "peer_group.*",
            "annual_rt",
            F.col("overall").alias("peers"),
            "peer_median",
            percent("annual_rt", "peer_median").alias("pct_of_median"),
            (higher_paid_count + 1).alias("pay_rank"),
        )
    )


def approx_salary_percentiles(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate salary percentiles per job family and overall in a single pass, using bounded-size sketches.

    Each estimate is an actual salary whose relative rank error within the group is at most ``rank_error``.
    """
    fractions = literal([percentile / 100 for percentile in percentiles])
    sketch = Aggregate(
        "percentile_approx",
        "double(annual_rt)",
        arguments=f"{fractions}, {int(1 / rank_error)}",
    )
    estimates = (
        measure(f"p{p}", Formula(f"{{0}}[{i}]", (sketch,)))
        for i, p in enumerate(percentiles)
    )
    measures = [measure("jobs", row_count()), *estimates]
    compensation = COMPENSATION.extended(*measures).on(
        open_tables(spark, source), as_of
    )
    return compensation.at_levels(
        [m.name for m in measures], job_family=["job_family"], total=[]
    )
