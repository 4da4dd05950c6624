"""Grouped metrics that combine distinct counts, sums and exact medians.

By default, Spark expands every row once per filtered distinct count, and ``median`` buffers all of a
group's values in a single task. This module instead aggregates in two stages, first by group and person
and then by group, and computes medians with :func:`~musterbook.operators.ordering.find_middle_values`.
Detail rows are never shuffled on the group key alone. When each row belongs to several groups, large
inputs are first repartitioned by person, with the partition count sized for the expanded rows.

Results are lazy unless they include a median, which requires several passes that run eagerly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.sqltext import inline_table
from musterbook.operators.formulas import Aggregate, NamedFormulas
from musterbook.operators.joins import union_all
from musterbook.operators.ordering import find_middle_values, midpoint
from musterbook.operators.sizing import SHUFFLE_PARTITIONS, estimate_input_bytes, deal
from musterbook.session import cached, materialize

TOTAL = "total"

# Optional frequency weight: the number of identical rows that each row represents.
WEIGHT_COLUMN = "_copies"

# Target input bytes per task for distinct counts. Input size is counted once per additional group a row expands to.
TASK_BYTES = 48 * 1024 * 1024

# Grouping columns: either column names or a mapping of alias to SQL expression.
Groups = Mapping[str, str] | Sequence[str]
# Expands each row into one row per group it belongs to, adding the group key.
RowExpander = Callable[[DataFrame], DataFrame]


def _sum_counts(counts: str) -> Column:
    return F.zeroifnull(F.sum(counts))


# Aggregates that support pre-aggregation by person, as (partial, final) function pairs.
_TWO_STAGE_AGGREGATES = {
    "distinct": (F.count, lambda subtotal: F.count_if(F.col(subtotal) > 0)),
    "count": (F.count, _sum_counts),
    "sum": (F.sum, F.sum),
    "min": (F.min, F.min),
    "max": (F.max, F.max),
}


def supports_weights(metrics: NamedFormulas) -> bool:
    """Return whether the metrics can be computed from rows weighted by :data:`WEIGHT_COLUMN`."""
    functions = {
        agg.function for formula in metrics.values() for agg in formula.aggregates
    }
    return functions <= {*_TWO_STAGE_AGGREGATES, "median"}


def summarize(df: DataFrame, by: Groups, metrics: NamedFormulas) -> DataFrame:
    """Aggregate to one row per group, or to exactly one row if ``by`` is empty."""
    return _Aggregator(metrics, key=list(by)).of(df, by, lambda inputs: inputs)


def summarize_levels(
    df: DataFrame,
    by: Groups,
    levels: Mapping[str, Sequence[str]],
    metrics: NamedFormulas,
    deduplicated: bool = False,
) -> DataFrame:
    """Compute metrics at several named ``levels`` in one pass, each grouped by a subset of ``by``.

    Unlike GROUPING SETS, this preserves partitioning by person, so distinct people are counted without
    shuffling the expanded rows. A level with no grouping columns returns a row even when ``df`` is empty.
    Input that is already ``deduplicated`` (e.g. one row per job) is not pre-aggregated before repartitioning by person.
    """

    def expand_levels(inputs: DataFrame) -> DataFrame:
        levels_by_column = {
            column: [level for level, columns in levels.items() if column in columns]
            for column in by
        }
        masked_columns = {
            column: F.when(F.col("level").isin(names), F.col(column))
            for column, names in levels_by_column.items()
        }
        return inputs.withColumn("level", F.explode(F.lit(list(levels)))).withColumns(
            masked_columns
        )

    totals = [level for level, columns in levels.items() if not columns]
    return _Aggregator(metrics, ["level", *by], totals, deduplicated).of(
        df, by, expand_levels, len(levels)
    )


def summarize_by_dimension(
    df: DataFrame, by: Groups, metrics: NamedFormulas, deduplicated: bool = False
) -> DataFrame:
    """Compute metrics overall and per column of ``by`` in one pass, keyed by ``dimension`` and ``dimension_value``.

    See :func:`summarize_levels` for ``deduplicated``.
    """
    key = ["dimension", "dimension_value"]

    def unpivot_dimensions(inputs: DataFrame) -> DataFrame:
        values = {TOTAL: F.lit(None), **{name: F.col(name) for name in by}}
        stack_args = [
            arg
            for name, value in values.items()
            for arg in (F.lit(name), value.cast("string"))
        ]
        return inputs.select("*", F.stack(F.lit(len(values)), *stack_args).alias(*key))

    return _Aggregator(metrics, key, [TOTAL], deduplicated).of(
        df, by, unpivot_dimensions, len(by) + 1
    )


def at_level(level: str, metric: str, *partition_by: str) -> Column:
    """Look up ``metric`` at a coarser ``level`` of a :func:`summarize_levels` result, matching on ``partition_by``.

    This is a window over aggregated rows, intended for dimensions bounded by a reference table or code list.
    """
    return F.max(F.when(F.col("level") == level, F.col(metric))).over(
        Window.partitionBy(*partition_by)
    )


class _Aggregator:
    """Computes ``metrics`` per ``key``. ``totals`` lists values of the first key column that always produce a row."""

    def __init__(
        self,
        metrics: NamedFormulas,
        key: Sequence[str],
        totals: Sequence[str] = (),
        deduplicated: bool = False,
    ):
        if not metrics:
            raise ValueError("Ask for at least one figure.")
        self.figures = metrics
        self.key = key
        self.totals = totals
        self.thinned = deduplicated
        aggregates = dict.fromkeys(
            agg for formula in metrics.values() for agg in formula.aggregates
        )
        self.columns = {
            agg: f"_aggregate{index}" for index, agg in enumerate(aggregates)
        }
        self.medians = [
            column for agg, column in self.columns.items() if agg.function == "median"
        ]
        self.others = {
            column: agg
            for agg, column in self.columns.items()
            if agg.function != "median"
        }
        self.counted = _common_distinct_expr(list(self.others.values()))

    def of(
        self, df: DataFrame, by: Groups, expand: RowExpander, fan_out: int = 1
    ) -> DataFrame:
        """Aggregate ``df``, using ``expand`` to assign each row to ``fan_out`` groups."""
        weighted = WEIGHT_COLUMN in df.columns
        if weighted and not supports_weights(self.figures):
            raise ValueError(
                "Only counts, sums, extremes and medians can be taken of subtotals."
            )
        values = {
            column: _weighted_value_expr(agg) if weighted else agg.value
            for agg, column in self.columns.items()
        }
        inputs = df.selectExpr(
            *(
                [f"{expr} AS {name}" for name, expr in by.items()]
                if isinstance(by, Mapping)
                else by
            ),
            *(
                f"if({agg.where}, {values[column]}, NULL) AS {column}"
                for agg, column in self.columns.items()
            ),
            *([f"{self.counted} AS _counted"] if self.counted else []),
            *([WEIGHT_COLUMN] if weighted else []),
        )
        if not self.medians:
            return self._reduce(inputs, by, expand, fan_out)
        with cached(inputs):
            return materialize(self._reduce(inputs, by, expand, fan_out))

    def _reduce(
        self, df: DataFrame, by: Groups, expand: RowExpander, fan_out: int
    ) -> DataFrame:
        """Union and aggregate the partial results. Each populates only its own columns; aggregates ignore the nulls."""
        inputs, weighted = expand(df), WEIGHT_COLUMN in df.columns
        weight = F.col(WEIGHT_COLUMN) if weighted else F.lit(1)
        partial_dfs = [
            find_middle_values(inputs, self.key, column, weight)
            for column in self.medians
        ]
        weighted_counts = [
            column
            for column, agg in self.others.items()
            if weighted and agg.function == "count"
        ]
        final_aggs = {column: midpoint(column) for column in self.medians}
        if self.counted:
            stages = {
                column: _TWO_STAGE_AGGREGATES[agg.function]
                for column, agg in self.others.items()
            }
            stages |= dict.fromkeys(weighted_counts, (F.sum, _sum_counts))
            partial_aggs = [
                partial_fn(column).alias(column)
                for column, (partial_fn, _) in stages.items()
            ]
            if num_partitions := _estimate_partitions(df, fan_out):
                if not (weighted or self.thinned):
                    # Pre-aggregate so that a hot key, such as a shared account, doesn't overload one partition.
                    df = df.groupBy(*by, "_counted").agg(*partial_aggs)
                    partial_aggs = [
                        _merge_subtotals(df, column, agg)
                        for column, agg in self.others.items()
                    ]
                inputs = expand(deal(df, num_partitions, "_counted"))
            partial_dfs.append(inputs.groupBy(*self.key, "_counted").agg(*partial_aggs))
            final_aggs |= {
                column: final_fn(column) for column, (_, final_fn) in stages.items()
            }
        else:
            partial_dfs.append(inputs.select(*self.key, *self.others))
            final_aggs |= {
                column: F.expr(agg.call(column)) for column, agg in self.others.items()
            }
            final_aggs |= {column: _sum_counts(column) for column in weighted_counts}
        if self.totals:
            partial_dfs.append(
                inline_table(
                    inputs.sparkSession, zip(self.totals), **{self.key[0]: "STRING"}
                )
            )
        aggregated = (
            union_all(partial_dfs)
            .groupBy(*self.key)
            .agg(*(value.alias(column) for column, value in final_aggs.items()))
        )
        metric_exprs = {
            name: formula.text.format(
                *(self.columns[agg] for agg in formula.aggregates)
            )
            for name, formula in self.figures.items()
        }
        return aggregated.selectExpr(
            *self.key, *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
        )


def _merge_subtotals(subtotals: DataFrame, column: str, agg: Aggregate) -> Column:
    """Return an expression that merges partial aggregates, preserving their data type."""
    merge = {"min": F.min, "max": F.max}.get(agg.function, F.sum)
    return merge(column).cast(subtotals.schema[column].dataType).alias(column)


def _estimate_partitions(df: DataFrame, fan_out: int) -> int | None:
    """Estimate the partition count for ``df`` expanded ``fan_out`` times, or None if Spark's default is enough."""
    if fan_out == 1:
        return None
    spark = df.sparkSession
    size = estimate_input_bytes(df)
    num_partitions = (
        int(spark.conf.get(SHUFFLE_PARTITIONS))
        if size is None
        else ceil(size * (fan_out - 1) / TASK_BYTES)
    )
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def _weighted_value_expr(agg: Aggregate) -> str:
    """Return the SQL expression for a row's weighted contribution to an aggregate."""
    value = f"({agg.value})"
    return {
        "count": f"nvl2({value}, {WEIGHT_COLUMN}, NULL)",
        "sum": f"{value} * {WEIGHT_COLUMN}",
    }.get(agg.function, value)


def _common_distinct_expr(aggregates: Sequence[Aggregate]) -> str | None:
    """Return the expression shared by all distinct counts (usually ``emplid``), if every aggregate is two-stage."""
    distinct_exprs = {agg.value for agg in aggregates if agg.function == "distinct"}
    all_two_stage = all(agg.function in _TWO_STAGE_AGGREGATES for agg in aggregates)
    return distinct_exprs.pop() if len(distinct_exprs) == 1 and all_two_stage else None
