"""Gender pay gap adjusted for grade, tenure and hours."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.derived import FULL_TIME_WEEKLY_HOURS, tenure_days
from musterbook.functions.figures import safe_divide
from musterbook.metrics.definitions import COMPENSATION
from musterbook.rules import REPORT_DATE
from musterbook.sources.mapping import Source, open_tables

# Gender is treated as collinear with grade and tenure if less than this fraction of its variance is unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


def adjusted_pay_gap(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE, min_jobs: int = 30
) -> DataFrame:
    """Return the female-to-male FTE pay ratio per job family, both raw and adjusted for grade and tenure.

    The adjusted ratio comes from an OLS regression of log pay on a female indicator, tenure days and grade
    fixed effects. Within-grade covariances absorb the fixed effects (Frisch-Waugh theorem), leaving two
    equations per family, so the fit takes two aggregations regardless of family size. The adjusted ratio is
    null for families with fewer than ``min_jobs`` jobs, or where gender is collinear with grade and tenure.
    """
    compensation = COMPENSATION.on(open_tables(spark, source), as_of).rows
    jobs = compensation.where(
        "gender IN ('F', 'M') AND annual_rt > 0 AND std_hours > 0 AND hire_dt IS NOT NULL"
    ).select(
        "job_family",
        "grade",
        (F.col("gender") == "F").cast("int").alias("female"),
        F.expr(tenure_days(as_of)).alias("tenure"),
        F.ln(FULL_TIME_WEEKLY_HOURS * safe_divide("annual_rt", "std_hours")).alias(
            "pay"
        ),
    )
    raw_gap = safe_divide("women_pay", "female_jobs") - safe_divide(
        "men_pay", F.col("jobs") - F.col("female_jobs")
    )
    # If tenure is constant within every grade, the fixed effects already absorb it.
    tenure_slope = F.zeroifnull(safe_divide("female_tenure", "tenure_tenure"))
    residual_sum_sq = F.col("female_female") - tenure_slope * F.col("female_tenure")
    adjusted_gap = safe_divide(
        F.col("female_pay") - tenure_slope * F.col("tenure_pay"), residual_sum_sq
    )
    is_estimable = (F.col("jobs") >= min_jobs) & (
        residual_sum_sq > _COLLINEARITY_TOLERANCE * F.col("female_female")
    )
    return _aggregate_family_stats(jobs).select(
        "job_family",
        "jobs",
        "female_jobs",
        F.exp(raw_gap).alias("raw_ratio"),
        F.when(is_estimable, F.exp(adjusted_gap)).alias("adjusted_ratio"),
    )


def _aggregate_family_stats(jobs: DataFrame) -> DataFrame:
    """Aggregate counts and sums per family. ``<x>_<y>`` is the sum of cross-products of deviations from grade means."""
    pairs = [
        ("female", "female"),
        ("female", "tenure"),
        ("tenure", "tenure"),
        ("female", "pay"),
        ("tenure", "pay"),
    ]
    agg_exprs = {
        "jobs": F.count("*"),
        "female_jobs": F.sum("female"),
        "women_pay": F.sum(F.col("female") * F.col("pay")),
        "men_pay": F.sum((1 - F.col("female")) * F.col("pay")),
        **{f"{x}_{y}": F.count("*") * F.covar_pop(x, y) for x, y in pairs},
    }
    grade_stats = jobs.groupBy("job_family", "grade").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return grade_stats.groupBy("job_family").agg(
        *(F.sum(name).alias(name) for name in agg_exprs)
    )
