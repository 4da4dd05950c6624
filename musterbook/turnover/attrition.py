"""Predict each active employee's probability of leaving within a year.

A logistic regression is trained on the employees active at previous year ends, labelled by whether they were
terminated in the following twelve months. All features are categorical, so examples are aggregated by feature
combination and the counts are used as sample weights. This makes the cost of fitting independent of workforce
size. Gender and ethnicity are deliberately excluded from the features.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.codes import ACTIVE, PRIMARY_JOB, TERMINATED
from musterbook.functions.derived import FULL_TIME_WEEKLY_HOURS
from musterbook.functions.figures import null_as_false, safe_divide
from musterbook.functions.months import add_years
from musterbook.functions.sqltext import inline_table
from musterbook.operators.effective_dating import JOB_ORDER, filter_as_of
from musterbook.operators.joins import broadcast_if_small, union_all
from musterbook.plans.parts import JOB_CODE, PERSON
from musterbook.rules import REPORT_DATE
from musterbook.session import cached, materialize
from musterbook.sources.mapping import Source, Tables, resolve_tables
from musterbook.sources.stored_table import StoredTable
from musterbook.sources.target import TargetLike, open_target

log = logging.getLogger(__name__)

# A year before the report date, so that the outcome of the predicted year is known.
CUTOFF_DATE = add_years(REPORT_DATE, -1)


@dataclass(frozen=True)
class RiskModel:
    """Logistic attrition model: an intercept and a log-odds weight for each feature value, such as 'temporary=true'."""

    intercept: float
    weights: Mapping[str, float]

    def risk(self) -> Column:
        """Return the attrition probability for a row's ``traits``. Unseen feature values have zero weight."""
        weight_map = F.map_from_arrays(
            F.lit(list(self.weights)), F.lit(list(self.weights.values()))
        )
        weights = F.transform(
            "traits",
            lambda feature: F.zeroifnull(F.try_element_at(weight_map, feature)),
        )
        log_odds = F.aggregate(
            weights, F.lit(self.intercept), lambda acc, weight: acc + weight
        )
        return 1 / (1 + F.exp(-log_odds))


def attrition_risk(
    spark: SparkSession,
    source: Source,
    as_of: date = CUTOFF_DATE,
    target: TargetLike = None,
    training_years: int = 4,
) -> DataFrame:
    """Score each active employee's attrition risk for the year after ``as_of``, training on data up to that date.

    ``left_next_year`` is the observed outcome for that year. It is excluded from training, so the evaluation
    metrics that are logged and written to ``attrition_quality`` come from a holdout year.

    ``training_years`` limits the training set to employees active on the same date in that many previous years.
    Features such as length of service still use the full history, and all active employees are scored.
    """
    target = open_target(spark, target)
    examples = materialize(
        build_year_end_examples(resolve_tables(target, source), as_of, training_years)
    )
    model = fit_model(examples.where(F.col("seen_on") < as_of))
    predictions = examples.where(F.col("seen_on") == as_of).select(
        "emplid", "left_next_year", model.risk().alias("risk")
    )
    metrics_table = StoredTable(
        target, "attrition_quality", "Attrition risks against what happened"
    )
    log.info(
        "Attrition risk in the year after %s: %s",
        as_of,
        metrics_table.replace(evaluate_risk_scores(predictions)).first().asDict(),
    )
    return predictions


def build_year_end_examples(tables: Tables, as_of: date, years: int) -> DataFrame:
    """Build features and attrition labels for the employees active on ``as_of`` and on that date in previous years."""
    snapshot_dates = [add_years(as_of, -offset) for offset in range(years, -1, -1)]
    job_families = union_all(
        [
            JOB_CODE.in_force(tables, day).withColumn("seen_on", F.lit(day))
            for day in snapshot_dates
        ]
    )
    features = (
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in _build_features().items()
    )
    return (
        _build_history_periods(tables["ps_job"].where(PRIMARY_JOB), snapshot_dates)
        .where(ACTIVE)
        .join(PERSON.in_force(tables, as_of), "emplid", "left")
        .select("*", F.posexplode(F.lit(snapshot_dates)).alias("position", "seen_on"))
        .where("position >= period AND position < next_period")
        .join(broadcast_if_small(job_families), ["jobcode", "seen_on"], "left")
        .select(
            "emplid",
            "seen_on",
            F.array(*features).alias("traits"),
            null_as_false("next_period = position + 1 AND terminated_next").alias(
                "left_next_year"
            ),
        )
    )


def fit_model(examples: DataFrame) -> RiskModel:
    """Fit a logistic regression on the distinct feature and label combinations, weighted by count.

    The feature buckets and the setup table's job families bound the number of combinations, so they fit in
    one sorted partition, which makes training deterministic. One synthetic example per class keeps the
    fit well defined when the history contains only one class.
    """
    synthetic_rows = [(["made up"], 0, 1), (["made up"], 1, 1)]
    prior = inline_table(
        examples.sparkSession,
        synthetic_rows,
        traits="ARRAY<STRING>",
        label="DOUBLE",
        count="BIGINT",
    )
    counts = examples.groupBy(
        "traits", F.col("left_next_year").cast("double").alias("label")
    ).count()
    with cached(
        counts.unionByName(prior).repartition(1).sortWithinPartitions("traits", "label")
    ) as train_df:
        vocabulary = sorted(
            feature
            for (feature,) in train_df.select(F.explode("traits")).distinct().collect()
        )
        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="traits", outputCol="features"
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=0.001,
            standardization=False,
            tol=1e-5,
            maxIter=50,
        )
        model = estimator.fit(encoder.transform(train_df))
    return RiskModel(
        model.intercept, dict(zip(vocabulary, model.coefficients.toArray().tolist()))
    )


def evaluate_risk_scores(predictions: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics: people scored, mean risk, observed attrition rate and ROC AUC.

    AUC uses scores truncated to four decimal places, so its unpartitioned window has at most 10,001 rows.
    """
    has_left = F.col("left_next_year")
    leavers = F.col("leavers")
    stayers = F.col("stayers")
    num_people = F.sum(leavers + stayers)
    num_pairs = F.sum(leavers).cast("double") * F.sum(stayers)
    return (
        predictions.groupBy(F.floor(F.col("risk") * 10_000).alias("step"))
        .agg(
            F.count_if(has_left).alias("leavers"),
            F.count_if(~has_left).alias("stayers"),
            F.sum("risk").alias("risk"),
        )
        .withColumn(
            "stayers_below", F.sum(stayers).over(Window.orderBy("step")) - stayers / 2
        )
        .select(
            num_people.alias("people"),
            safe_divide(F.sum("risk"), num_people).alias("mean_risk"),
            safe_divide(F.sum(leavers), num_people).alias("share_left"),
            safe_divide(F.sum(leavers * F.col("stayers_below")), num_pairs).alias(
                "roc_area"
            ),
        )
    )


def _build_history_periods(
    primary_jobs: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Aggregate job history in a single pass into one row per person and period with a change.

    Period i ends on ``snapshot_dates[i]``.
    """
    job_state = F.struct(
        "empl_status",
        "jobcode",
        "full_part_time",
        "empl_type",
        "reg_temp",
        "annual_rt",
        "std_hours",
    )
    person_window = Window.partitionBy("emplid").orderBy("period")
    return (
        filter_as_of(primary_jobs, add_years(snapshot_dates[-1], 1))
        .groupBy("emplid", _bucketize(F.col("effdt"), *snapshot_dates).alias("period"))
        .agg(
            F.max_by(job_state, F.struct(*JOB_ORDER)).alias("closing"),
            F.min("effdt").alias("first_row"),
            F.max(F.when(F.col("action").isin("HIR", "REH"), F.col("effdt"))).alias(
                "hired"
            ),
            F.bool_or(null_as_false(TERMINATED)).alias("terminated"),
        )
        .select(
            "emplid",
            "period",
            "closing.*",
            F.coalesce(
                F.max("hired").over(person_window),
                F.min("first_row").over(person_window),
            ).alias("started"),
            F.lead("period", default=len(snapshot_dates))
            .over(person_window)
            .alias("next_period"),
            F.lead("terminated").over(person_window).alias("terminated_next"),
        )
    )


def _build_features() -> dict[str, Column]:
    return {
        "service": _bucketize(
            F.datediff("seen_on", "started"), 182, 365, 730, 1095, 1825, 3650
        ),
        "age": _bucketize(F.datediff("seen_on", "birthdate") / 365.25, 25, 35, 45, 55),
        "pay": _bucketize(
            FULL_TIME_WEEKLY_HOURS * safe_divide("annual_rt", "std_hours"),
            35e3,
            45e3,
            60e3,
            80e3,
            100e3,
        ),
        "full_time": null_as_false("full_part_time = 'F'"),
        "hourly": null_as_false("empl_type = 'H'"),
        "temporary": null_as_false("reg_temp = 'T'"),
        "family": F.col("job_family"),
    }


def _bucketize(value: Column, *boundaries: float | date) -> Column:
    """Return the bucket index (the number of boundaries that ``value`` exceeds), or null if ``value`` is null."""
    return sum((value > boundary).cast("int") for boundary in boundaries)
