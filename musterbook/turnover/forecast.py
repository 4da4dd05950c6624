"""Monthly termination forecast, with a cutoff one year back so it can be backtested against actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from musterbook.functions.derived import service_line
from musterbook.functions.months import (
    last_closed_month,
    last_day,
    month_number,
    month_start,
)
from musterbook.rules import DEFAULT_RULES, REPORT_DATE, Rules
from musterbook.session import materialize
from musterbook.sources.mapping import Source, open_tables
from musterbook.turnover.rates import get_terminations

# Shrinkage prior: a calendar month with this many expected terminations keeps half its observed seasonal effect.
_SEASONAL_PRIOR_WEIGHT = 1_000


def turnover_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
    half_life_months: float = 12,
) -> DataFrame:
    """Forecast each service line's terminations for the twelve months up to ``as_of``, using only earlier data.

    Each service line gets a weighted least-squares trend over all months since the company's first termination, with
    weights that decay exponentially with a half-life of ``half_life_months``. The trend is multiplied by a seasonal
    factor that is shared across service lines and shrunk towards 1 when terminations are sparse. Set ``as_of`` a year
    ahead to forecast the coming year.
    """
    if half_life_months <= 0:
        raise ValueError("The half-life must be positive.")
    end_month = last_closed_month(as_of)
    cutoff_month = end_month - 12
    month_offset = F.col("ahead")
    counts = materialize(
        get_terminations(open_tables(spark, source)["ps_job"], last_day(end_month))
        .groupBy(
            F.expr(service_line(rules)).alias("service_line"),
            (month_number("effdt") - cutoff_month).alias("ahead"),
        )
        .agg(F.count_distinct("emplid").alias("actual"))
    )
    first_month = counts.select(F.least(F.min(month_offset), F.lit(0)).alias("first"))
    months = first_month.select(
        F.explode(F.sequence("first", F.lit(12))).alias("ahead")
    )
    return (
        months.withColumn("service_line", F.explode(F.lit(rules.service_line_names)))
        .join(counts, ["service_line", "ahead"], "left")
        .fillna(0)
        .withColumn(
            "weight",
            F.when(
                month_offset <= 0, F.pow(2, month_offset / half_life_months)
            ).otherwise(0),
        )
        .withColumn("trend", _trend())
        .withColumn("forecast", F.col("trend") * _seasonal_factor())
        .where(month_offset > 0)
        .select(
            "service_line",
            month_start(cutoff_month + month_offset).alias("month"),
            "actual",
            "forecast",
        )
    )


def _trend() -> Column:
    service_line_window = _all_months_window(F.col("service_line"))
    month = F.col("ahead")
    actual = F.col("actual")

    def mean(value: Column) -> Column:
        return _weighted_sum(value, service_line_window) / _weighted_sum(
            F.lit(1), service_line_window
        )

    covariance = mean(month * actual) - mean(month) * mean(actual)
    variance = mean(month**2) - mean(month) ** 2
    slope = F.zeroifnull(F.try_divide(covariance, variance))
    return F.greatest(mean(actual) + slope * (month - mean(month)), F.lit(0))


def _seasonal_factor() -> Column:
    calendar_month_window = _all_months_window(F.pmod("ahead", 12))
    observed, expected = (
        _weighted_sum(F.col(name), calendar_month_window)
        for name in ("actual", "trend")
    )
    return (observed + _SEASONAL_PRIOR_WEIGHT) / (expected + _SEASONAL_PRIOR_WEIGHT)


def _weighted_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(F.col("weight") * value).over(window)


def _all_months_window(partition_key: Column) -> WindowSpec:
    """Return a window over the whole partition, ordered so that floating-point sums are deterministic."""
    window = Window.partitionBy(partition_key).orderBy("service_line", "ahead")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
