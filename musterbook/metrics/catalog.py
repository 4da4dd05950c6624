"""Data dictionary for the metric views, with current statistics for each field."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.sqltext import inline_table
from musterbook.metrics.model import (
    Dimension,
    Measure,
    MetricView,
    Metrics,
    company_totals,
    prune_roster_columns,
)
from musterbook.metrics.questions import get_field_terms
from musterbook.metrics.store import metric_views_of
from musterbook.operators.aggregation import TOTAL
from musterbook.operators.formulas import row_count
from musterbook.operators.joins import union_all
from musterbook.plans.roster import build_roster
from musterbook.plans.standing import (
    AS_PUBLISHED,
    Setup,
    ViewDate,
    ViewRules,
    open_setup,
)
from musterbook.plans.views import list_available_views, build_view_source
from musterbook.session import cached, run_concurrently, materialize
from musterbook.sources.mapping import Source
from musterbook.sources.stored_table import StoredTable
from musterbook.sources.target import TargetLike

_ENTRY_COLUMNS = (
    "metric_view",
    "field",
    "kind",
    "definition",
    "display_name",
    "synonyms",
    "format",
    "comment",
)
_CONTENT_TYPES = {
    "company_value": "DOUBLE",
    "distinct_values": "BIGINT",
    "unknown_rows": "BIGINT",
}


def semantic_catalog(
    spark: SparkSession,
    source: Source,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
    metric_views: Sequence[MetricView] = (),
) -> DataFrame:
    """Publish a table of all dimensions and measures with their display metadata, definition and current statistics.

    Measures report their ``company_value``. Dimensions report their cardinality (``distinct_values``) and null count
    (``unknown_rows``), which indicate how useful a breakdown will be. ``metric_views`` defaults to the target's
    views, including any fields and views that were added to it.
    """
    setup = open_setup(spark, source, target, as_of, rules)
    views = _get_queryable_views(metric_views, setup)
    entries = [
        _build_catalog_entry(view, field) for view in views for field in view.fields
    ]
    fields_df = inline_table(spark, entries, **dict.fromkeys(_ENTRY_COLUMNS, "STRING"))
    table = StoredTable(
        setup.target, "semantic_catalog", "Every field of the metric views"
    )
    with cached(_build_roster_for_views(views, setup)) as roster:
        return table.replace(
            _with_field_stats(fields_df, _opened(views, roster, setup))
        )


def synonym_collisions(
    spark: SparkSession,
    source: Source,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
    target: TargetLike = None,
    metric_views: Sequence[MetricView] = (),
) -> DataFrame:
    """Return the terms that map to multiple fields, with current statistics for each candidate field.

    Differing values show where the ambiguity affects a query's result. A dimension shared by several views counts
    as one field, not a collision. Views are selected as in :func:`semantic_catalog`.
    """
    setup = open_setup(spark, source, target, as_of, rules)
    views = _get_queryable_views(metric_views, setup)
    term_usages = [
        (term, view, field)
        for view in views
        for field in view.fields
        for term in get_field_terms(field)
    ]
    fields_by_term = defaultdict(set)
    for term, _, field in term_usages:
        fields_by_term[term].add(field.name)
    collisions = [
        (term, view, field)
        for term, view, field in term_usages
        if len(fields_by_term[term]) > 1
    ]
    entries = [
        (term, view.name, field.name, field.kind, len(fields_by_term[term]))
        for term, view, field in collisions
    ]
    fields_df = inline_table(
        spark,
        entries,
        term="STRING",
        metric_view="STRING",
        field="STRING",
        kind="STRING",
        meanings="INT",
    )
    affected_views = [
        _select_fields(
            view, {field.name for _, owner, field in collisions if owner is view}
        )
        for view in views
    ]
    with cached(_build_roster_for_views(affected_views, setup)) as roster:
        return _with_field_stats(fields_df, _opened(affected_views, roster, setup))


def _build_catalog_entry(
    view: MetricView, field: Dimension | Measure
) -> tuple[str | None, ...]:
    metadata = field.wording
    display_values = (
        metadata.display_name,
        ", ".join(metadata.synonyms),
        metadata.format,
        metadata.comment,
    )
    return view.name, field.name, field.kind, field.expression, *display_values


def _select_fields(view: MetricView, names: Collection[str]) -> MetricView:
    return view.without(
        *(field.name for field in view.fields if field.name not in names)
    )


def _get_queryable_views(
    requested_views: Sequence[MetricView], setup: Setup
) -> list[MetricView]:
    views = requested_views or metric_views_of(setup.target)
    return [
        view
        for view in views
        if view.source in list_available_views(setup.tables)
        or setup.target.exists(view.source)
    ]


def _build_roster_for_views(views: Sequence[MetricView], setup: Setup) -> DataFrame:
    return prune_roster_columns(
        build_roster(setup.tables, setup.as_of, setup.rules), views
    )


def _opened(
    views: Sequence[MetricView], roster: DataFrame, setup: Setup
) -> list[Metrics]:
    def bind_source(view: MetricView) -> Metrics:
        if view.source in list_available_views(setup.tables):
            return Metrics(
                view, build_view_source(view.source, roster, setup.tables, setup.rules)
            )
        return view.published_in(setup.target)

    return [bind_source(view) for view in views if view.fields]


def _with_field_stats(
    fields_df: DataFrame, bound_views: Sequence[Metrics]
) -> DataFrame:
    """Left join field statistics to ``fields_df`` on ``metric_view`` and ``field``."""
    spark = fields_df.sparkSession
    stats_dfs = run_concurrently(
        spark, lambda metrics: materialize(_compute_field_stats(metrics)), bound_views
    )
    empty_df = inline_table(
        spark, [], metric_view="STRING", field="STRING", **_CONTENT_TYPES
    )
    joined_df = fields_df.join(
        union_all([empty_df, *stats_dfs]), ["metric_view", "field"], "left"
    )
    return joined_df.select(*fields_df.columns, *_CONTENT_TYPES)


def _compute_field_stats(metrics: Metrics) -> DataFrame:
    stats_dfs = []
    if metrics.view.measures:
        stats_dfs.append(
            company_totals([metrics]).toDF("metric_view", "field", "company_value")
        )
    if metrics.view.dimensions:
        stats_dfs.append(
            replace(
                metrics,
                view=replace(metrics.view, measures=(Measure("rows", row_count()),)),
            )
            .by_each_dimension()
            .where(F.col("dimension") != TOTAL)
            .groupBy(
                F.lit(metrics.view.name).alias("metric_view"),
                F.col("dimension").alias("field"),
            )
            .agg(
                F.count("dimension_value").alias("distinct_values"),
                F.sum(
                    F.when(F.col("dimension_value").isNull(), F.col("rows")).otherwise(
                        0
                    )
                ).alias("unknown_rows"),
            )
        )
    return union_all(stats_dfs)
