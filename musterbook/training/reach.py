"""Approximate distinct learner counts per course, using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.codes import ATTENDED
from musterbook.operators.aggregation import TOTAL, summarize_levels
from musterbook.operators.formulas import Aggregate, Formula, sum_counts
from musterbook.sources.mapping import Source, open_tables
from musterbook.sources.stored_table import StoredTable
from musterbook.sources.target import TargetLike, open_target

SKETCH_TABLE = "people_trained_sketches"

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_LG_CONFIG_K = 14


def approx_people_trained(
    spark: SparkSession, source: Source, target: TargetLike = None
) -> DataFrame:
    """Store a HyperLogLog sketch of the people who completed each course in each year, and return the estimates."""
    # hll_sketch_agg ignores empty strings, so hash the ID first.
    learner_sketch = F.hll_sketch_agg(F.xxhash64("emplid"), _SKETCH_LG_CONFIG_K)
    sketches = (
        open_tables(spark, source)["ps_training"]
        .where(ATTENDED)
        .groupBy("course", F.year("course_start_dt").alias("start_year"))
        .agg(F.count("*").alias("completions"), learner_sketch.alias("learners"))
    )
    comment = "Completions and a sketch of the people behind them, per course and year"
    return estimate_people_trained(
        StoredTable(open_target(spark, target), SKETCH_TABLE, comment).replace(sketches)
    )


def estimate_people_trained(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into completions and estimated learners by course and year, by course, by year and overall."""
    levels = {
        "course_year": ["course", "start_year"],
        "course": ["course"],
        "year": ["start_year"],
        TOTAL: [],
    }
    estimate = Formula(
        "coalesce(hll_sketch_estimate({0}), 0)",
        (Aggregate("hll_union_agg", "learners"),),
    )
    measures = {"completions": sum_counts("completions"), "people": estimate}
    return summarize_levels(sketches, ["course", "start_year"], levels, measures)
