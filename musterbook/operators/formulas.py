"""Declarative definitions of aggregate metrics.

A formula separates its aggregates from the arithmetic applied to them. This lets a catalog store it, and lets
:mod:`musterbook.operators.aggregation` choose a scalable strategy for each type of aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from musterbook.functions.figures import AMOUNT_TYPE
from musterbook.functions.sqltext import literal


@dataclass(frozen=True)
class Aggregate:
    """An aggregate ``function`` applied to the SQL expression ``value``, filtered by ``where``.

    ``function`` is 'distinct' for a distinct count, or any Spark aggregate that ignores nulls.
    ``arguments`` holds any constant arguments that follow the value.
    """

    function: str
    value: str
    where: str = "true"
    arguments: str = ""

    def call(self, expr: str) -> str:
        """Return the SQL that applies the function to ``expr``."""
        if self.function == "distinct":
            return f"count(DISTINCT {expr})"
        return (
            f"{self.function}({expr}, {self.arguments})"
            if self.arguments
            else f"{self.function}({expr})"
        )

    @property
    def sql(self) -> str:
        """The aggregate as SQL for a standard GROUP BY, including any FILTER clause."""
        call = self.call(self.value)
        return call if self.where == "true" else f"{call} FILTER (WHERE {self.where})"


@dataclass(frozen=True)
class Formula:
    """A SQL expression template with placeholders ``{0}``, ``{1}``, etc. for its aggregates."""

    text: str
    aggregates: tuple[Aggregate, ...]

    @property
    def sql(self) -> str:
        """The formula as a single SQL expression for a standard GROUP BY."""
        return self.text.format(*(agg.sql for agg in self.aggregates))


NamedFormulas = Mapping[str, Formula]


def aggregate(function: str, expr: str, where: str = "true") -> Formula:
    """Build a formula from a single aggregate."""
    return Formula("{0}", (Aggregate(function, expr, where),))


def count_people(where: str = "true") -> Formula:
    """Count distinct ``emplid`` values, so a person with several rows in a group counts once."""
    return aggregate("distinct", "emplid", where)


def row_count(where: str = "true") -> Formula:
    """Count rows, including duplicates."""
    return aggregate("count", "1", where)


def sum_counts(expr: str, where: str = "true") -> Formula:
    """Sum pre-aggregated counts. Like a count, the result is 0 for empty input."""
    return Formula("coalesce({0}, 0)", (Aggregate("sum", expr, where),))


def sum_amounts(expr: str, where: str = "true", empty: int | None = None) -> Formula:
    """Compute the exact sum of money or hours, defaulting to ``empty`` if there are no non-null values."""
    total = "{0}" if empty is None else f"coalesce({{0}}, {empty})"
    return Formula(f"CAST({total} AS {AMOUNT_TYPE})", (Aggregate("sum", expr, where),))


def mean(expr: str, where: str = "true") -> Formula:
    """Compute the unrounded mean. Dividing whole cents keeps equal means identical, so they tie when ranked."""
    aggregates = (Aggregate("sum", expr, where), Aggregate("count", expr, where))
    return Formula("try_divide(double(100 * {0}), 100 * {1})", aggregates)


def ratio(
    numerator: Formula, denominator: Formula | float, scale: float = 1
) -> Formula:
    """Compute ``scale * numerator / denominator``, or null if the denominator (a formula or constant) is 0."""
    if not isinstance(denominator, Formula):
        denominator = Formula(literal(denominator), ())
    aggregates = numerator.aggregates + denominator.aggregates
    denominator_template = denominator.text.format(
        *(f"{{{i}}}" for i in range(len(numerator.aggregates), len(aggregates)))
    )
    return Formula(
        f"try_divide({scale} * double({numerator.text}), double({denominator_template}))",
        aggregates,
    )
