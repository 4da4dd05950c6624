"""Data model and query API for metric views."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from itertools import chain
from typing import ClassVar, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.sqltext import extract_identifiers, rename_identifiers
from musterbook.operators.aggregation import (
    supports_weights,
    summarize,
    summarize_by_dimension,
    summarize_levels,
)
from musterbook.operators.effective_dating import JOB_KEY
from musterbook.operators.formulas import NamedFormulas, Formula
from musterbook.operators.joins import union_all
from musterbook.plans.parts import columns, select_list
from musterbook.plans.roster import build_roster
from musterbook.plans.views import (
    ROSTER_VIEW,
    RowSource,
    get_published_source,
    build_view_source,
)
from musterbook.rules import DEFAULT_RULES, Rules
from musterbook.sources.mapping import Tables
from musterbook.sources.target import Target


@dataclass(frozen=True, kw_only=True)
class DisplayMetadata:
    """A field's display name, synonyms, value format and comment."""

    display_name: str | None = None
    synonyms: tuple[str, ...] = ()
    format: str | None = None
    comment: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "synonyms", tuple(self.synonyms))


@dataclass(frozen=True)
class Dimension:
    """A SQL expression over the source columns, used for grouping or filtering."""

    kind: ClassVar[str] = "dimension"

    name: str
    expression: str
    wording: DisplayMetadata = DisplayMetadata()


@dataclass(frozen=True)
class Measure:
    """An aggregate that is recomputed from the source rows for each grouping."""

    kind: ClassVar[str] = "measure"

    name: str
    formula: Formula
    wording: DisplayMetadata = DisplayMetadata()

    @property
    def expression(self) -> str:
        """The measure as a SQL aggregate."""
        return self.formula.sql


Field = TypeVar("Field", Dimension, Measure)


@dataclass(frozen=True)
class MetricView:
    """Dimensions and measures defined over the rows of the ``source`` view that match ``filter``."""

    name: str
    comment: str
    source: str
    filter: str = "true"
    dimensions: tuple[Dimension, ...] = ()
    measures: tuple[Measure, ...] = ()

    def __post_init__(self) -> None:
        name_counts = Counter(field.name.lower() for field in self.fields)
        invalid_names = [
            name
            for name, count in name_counts.items()
            if count > 1 or not name.isidentifier()
        ]
        if invalid_names:
            raise ValueError(
                f"Field names of {self.name} must be distinct identifiers: {', '.join(invalid_names)}."
            )

    @property
    def fields(self) -> tuple[Dimension | Measure, ...]:
        return self.dimensions + self.measures

    def groups(self, names: Iterable[str] | None = None) -> dict[str, str]:
        """Return the expressions of the named dimensions (all by default), keyed by name."""
        return {
            field.name: field.expression
            for field in self._pick(self.dimensions, names, Dimension.kind)
        }

    def figures(self, names: Iterable[str] | None = None) -> dict[str, Formula]:
        """Return the formulas of the named measures (all by default), keyed by name."""
        return {
            field.name: field.formula
            for field in self._pick(self.measures, names, Measure.kind)
        }

    def extended(self, *fields: Dimension | Measure) -> MetricView:
        """Return a copy of this view with the given fields added."""
        return replace(
            self,
            dimensions=self.dimensions
            + tuple(field for field in fields if isinstance(field, Dimension)),
            measures=self.measures
            + tuple(field for field in fields if isinstance(field, Measure)),
        )

    def without(self, *names: str) -> MetricView:
        """Return a copy of this view without the named fields. Chain with :meth:`extended` to redefine a field."""
        dropped = self._pick(self.fields, names, "field")
        return replace(
            self,
            dimensions=tuple(
                field for field in self.dimensions if field not in dropped
            ),
            measures=tuple(field for field in self.measures if field not in dropped),
        )

    def over(self, source_df: DataFrame) -> Metrics:
        """Bind the view to a DataFrame that has the source view's columns."""
        return Metrics(self, lambda required_columns: source_df)

    def on(
        self, tables: Tables, as_of: date | None, rules: Rules = DEFAULT_RULES
    ) -> Metrics:
        """Bind the view directly to the HR tables, without publishing anything."""
        return Metrics(
            self,
            build_view_source(
                self.source, build_roster(tables, as_of, rules), tables, rules
            ),
        )

    def published_in(self, target: Target, roster: DataFrame | None = None) -> Metrics:
        """Bind the view to its published source in ``target``. Pass that target's ``roster`` to reuse it."""
        return Metrics(self, get_published_source(target, self.source, roster))

    def rows_sql(self, schema: str, source_columns: Iterable[str]) -> str:
        """Build the published view's SELECT: each dimension aliased to its name, plus the measures' input columns."""
        referenced = extract_identifiers(*(field.expression for field in self.measures))
        aliases = self._shadowed()
        inputs = {
            aliases.get(column.lower(), column): column
            for column in source_columns
            if column.lower() in referenced
        }
        projection = select_list(self.groups() | inputs) or "1 AS one"
        return f"SELECT {projection} FROM {schema}.{self.source} WHERE {self.filter}"

    def sql(
        self,
        schema: str,
        measures: Iterable[str] | None = None,
        by: Iterable[str] | None = (),
        where: str = "true",
    ) -> str:
        """Build a plain GROUP BY query against the view published in ``schema``, for use by SQL clients.

        ``where`` is a predicate on the dimensions and is applied before aggregation.
        """
        return self.sql_over(f"{schema}.{self.name}", measures, by, where)

    def sql_over(
        self,
        relation: str,
        measures: Iterable[str] | None,
        by: Iterable[str] | None,
        where: str,
    ) -> str:
        """Build the same query as :meth:`sql` against any SQL relation that yields the rows of :meth:`rows_sql`."""
        group_columns = list(self.groups(by))
        aggregates = {
            name: rename_identifiers(formula.sql, self._shadowed())
            for name, formula in self.figures(measures).items()
        }
        group_by_clause = (
            f" GROUP BY {', '.join(group_columns)}" if group_columns else ""
        )
        return f"SELECT {select_list(columns(*group_columns, **aggregates))} FROM {relation} WHERE {where}{group_by_clause}"

    def _shadowed(self) -> dict[str, str]:
        """Return the published aliases of source columns shadowed by a dimension name, such as the raw gender code."""
        shadowed_names = (
            name.lower()
            for name, expression in self.groups().items()
            if expression != name
        )
        return {name: f"source_{name}" for name in shadowed_names}

    def _pick(
        self, fields: Sequence[Field], names: Iterable[str] | None, kind: str
    ) -> list[Field]:
        by_name = {field.name: field for field in fields}
        names = list(by_name if names is None else names)
        unknown = [name for name in names if name not in by_name]
        if unknown:
            raise ValueError(
                f"{self.name} has no {kind} {', '.join(unknown)}. It has {', '.join(by_name)}."
            )
        return [by_name[name] for name in names]


@dataclass(frozen=True)
class Metrics:
    """A metric view bound to a row source, ready to query."""

    view: MetricView
    source: RowSource
    condition: str = "true"

    @property
    def rows(self) -> DataFrame:
        """The unaggregated source rows that match the view's filters."""
        return self._covered(self.source(None))

    def where(self, condition: str) -> Metrics:
        """Return a copy filtered by a SQL condition on the dimensions."""
        return replace(self, condition=f"{self.condition} AND ({condition})")

    def query(
        self, measures: Iterable[str] | None = None, by: Iterable[str] = ()
    ) -> DataFrame:
        """Compute measures (all by default) grouped by the ``by`` dimensions, or as a grand total."""
        group_exprs = self.view.groups(by)
        formulas = self.view.figures(measures)
        return self._described(
            summarize(self._rows_for(group_exprs, formulas), group_exprs, formulas)
        )

    def at_levels(self, measures: Iterable[str], **levels: Sequence[str]) -> DataFrame:
        """Compute measures at several levels in one pass; each keyword names a ``level`` and lists its dimensions."""
        group_exprs = self.view.groups(chain(*levels.values()))
        formulas = self.view.figures(measures)
        df = self._rows_for(group_exprs, formulas)
        return self._described(
            summarize_levels(df, group_exprs, levels, formulas, self._one_per_job(df))
        )

    def by_each_dimension(self, measures: Iterable[str] | None = None) -> DataFrame:
        """Compute measures as a grand total and by each dimension separately, in one pass."""
        group_exprs = self.view.groups()
        formulas = self.view.figures(measures)
        df = self._rows_for(group_exprs, formulas)
        return self._described(
            summarize_by_dimension(df, group_exprs, formulas, self._one_per_job(df))
        )

    def _one_per_job(self, df: DataFrame) -> bool:
        """Check for one row per job: true for the roster, unless built without effective dating (no ``empl_rcd``)."""
        return self.view.source == ROSTER_VIEW and "empl_rcd" in df.columns

    def _rows_for(
        self, group_exprs: Mapping[str, str], formulas: NamedFormulas
    ) -> DataFrame:
        """Return the input rows for a query, using pre-aggregated rows if the formulas support weights."""
        if not supports_weights(formulas):
            return self.rows
        dimensions = group_exprs | self._filtered_by()
        measures = (formula.sql for formula in formulas.values())
        return self._covered(
            self.source(
                extract_identifiers(self.view.filter, *dimensions.values(), *measures)
            )
        )

    def _filtered_by(self) -> dict[str, str]:
        return {
            name: expr
            for name, expr in self.view.groups().items()
            if name.lower() in extract_identifiers(self.condition)
        }

    def _covered(self, df: DataFrame) -> DataFrame:
        """Apply the filters, nesting the source columns in a struct to avoid collisions with dimension names."""
        df = df.where(self.view.filter)
        if self.condition == "true":
            return df
        dimensions = (
            f"{expression} AS {name}"
            for name, expression in self._filtered_by().items()
        )
        return (
            df.selectExpr("struct(*) AS _source", *dimensions)
            .where(self.condition)
            .select("_source.*")
        )

    def _described(self, result: DataFrame) -> DataFrame:
        """Attach each field's display metadata to its column, for tools that display the results."""
        metadata = {
            field.name: {
                key: value for key, value in asdict(field.wording).items() if value
            }
            for field in self.view.fields
        }
        return result.select(
            *(
                F.col(name).alias(name, metadata=metadata.get(name))
                for name in result.columns
            )
        )


def prune_roster_columns(
    roster: DataFrame, views: Iterable[MetricView], *extra_columns: str
) -> DataFrame:
    """Select only the roster columns that ``views`` need, plus ``extra_columns``, for caching across queries."""
    expressions = (
        expr
        for view in views
        for expr in (view.filter, *(field.expression for field in view.fields))
    )
    required_columns = {
        *JOB_KEY,
        "empl_status",
        *extra_columns,
        *extract_identifiers(*expressions),
    }
    return roster.select(
        *(column for column in roster.columns if column in required_columns)
    )


def company_totals(metric_views: Iterable[Metrics]) -> DataFrame:
    """Return one row per ``metric_view`` and ``measure``, with its company-wide ``value``."""

    def compute_totals(metrics: Metrics) -> DataFrame:
        measure_names = list(metrics.view.figures())
        totals_df = metrics.query().select(
            F.lit(metrics.view.name).alias("metric_view"),
            *(F.col(name).cast("double") for name in measure_names),
        )
        return totals_df.unpivot("metric_view", measure_names, "measure", "value")

    return union_all([compute_totals(metrics) for metrics in metric_views])
