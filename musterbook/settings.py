"""Organization settings, loaded from a TOML file so the library can be configured without code changes.

See ``examples/settings.toml`` for an example of every section.
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from pathlib import Path
from typing import Any

from musterbook.metrics.definitions import METRIC_VIEWS
from musterbook.metrics.model import Dimension, Measure, MetricView
from musterbook.metrics.vocabulary import wording
from musterbook.operators.formulas import aggregate, ratio
from musterbook.rules import DEFAULT_RULES, Rules
from musterbook.sources.adapters import Adapter
from musterbook.sources.federation import Database
from musterbook.sources.mapping import Overrides, SourceTable

# Special ``as_of`` value: views use the current date at query time, and other jobs use their run date.
TODAY = "today"


@dataclass(frozen=True)
class Settings:
    """An organization's configuration: data source, output target and how results are computed."""

    source: str | None = None
    target: str | None = None
    as_of: date | str | None = None
    rules: Rules = DEFAULT_RULES
    tables: Overrides = field(default_factory=dict)
    database: Database | None = None
    metric_views: tuple[MetricView, ...] = METRIC_VIEWS
    spark: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if isinstance(self.as_of, str) and self.as_of != TODAY:
            object.__setattr__(self, "as_of", date.fromisoformat(self.as_of))

    @property
    def stated(self) -> dict[str, Any]:
        """The rules and metric views, if explicitly configured. Otherwise a target keeps its existing ones."""
        defaults = {"rules": DEFAULT_RULES, "metric_views": METRIC_VIEWS}
        return {
            name: getattr(self, name)
            for name, default in defaults.items()
            if getattr(self, name) is not default
        }

    @property
    def day(self) -> date | None:
        """The reporting date, if one is set."""
        return date.today() if self.as_of == TODAY else self.as_of


def load_settings(path: str) -> Settings:
    """Load settings from a TOML file. Unknown keys raise an error, since they are probably typos."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    parsers = {
        "rules": Rules,
        "tables": _parse_table_overrides,
        "database": _parse_database,
        "metric_views": _parse_metric_views,
    }
    try:
        return Settings(
            **{
                key: parsers[key](**value) if key in parsers else value
                for key, value in config.items()
            }
        )
    except TypeError as error:
        raise ValueError(f"{path} has an unknown or missing key: {error}") from error


def _parse_table_overrides(**stored: str | dict) -> Overrides:
    return {
        name: table if isinstance(table, str) else _parse_source_table(**table)
        for name, table in stored.items()
    }


def _parse_source_table(
    columns: Mapping[str, str] | None = None, where: str | None = None, **stored: Any
) -> SourceTable:
    return SourceTable(
        **stored,
        adapter=Adapter(columns or {}, where or "true") if columns or where else None,
    )


def _parse_database(
    from_environment: Mapping[str, str] | None = None, **stored: Any
) -> Database:
    """Parse the database section. ``from_environment`` maps each secret option to its environment variable."""
    missing_vars = [
        env_var
        for env_var in (from_environment or {}).values()
        if env_var not in os.environ
    ]
    if missing_vars:
        raise ValueError(
            f"The database needs the environment variables {', '.join(missing_vars)}."
        )
    database = Database(**stored)
    secrets = {
        option: os.environ[env_var]
        for option, env_var in (from_environment or {}).items()
    }
    return replace(database, options={**database.options, **secrets})


def _parse_metric_views(**stored: dict) -> tuple[MetricView, ...]:
    standard_views = {view.name: view for view in METRIC_VIEWS}
    custom_views = {
        name: _parse_metric_view(name, standard_views.get(name), **definition)
        for name, definition in stored.items()
    }
    return tuple((standard_views | custom_views).values())


def _parse_metric_view(
    name: str,
    base_view: MetricView | None,
    dimensions: dict | None = None,
    measures: dict | None = None,
    **stored: str,
) -> MetricView:
    """Extend ``base_view`` with the configured fields, or create a new metric view if it is None."""
    view = replace(base_view, **stored) if base_view else MetricView(name, **stored)
    view = view.extended(
        *(
            _parse_dimension(dimension_name, **definition)
            for dimension_name, definition in (dimensions or {}).items()
        )
    )
    for measure_name, definition in (measures or {}).items():
        measure = (
            _parse_ratio(measure_name, view, **definition)
            if "per" in definition
            else _parse_measure(measure_name, **definition)
        )
        view = view.extended(measure)
    return view


def _parse_dimension(
    name: str, expression: str | None = None, **metadata: Any
) -> Dimension:
    return Dimension(name, expression or name, replace(wording(name), **metadata))


def _parse_measure(
    name: str, function: str, value: str, where: str = "true", **metadata: Any
) -> Measure:
    return Measure(
        name, aggregate(function, value, where), replace(wording(name), **metadata)
    )


def _parse_ratio(
    name: str, view: MetricView, of: str, per: str, scale: float = 1, **metadata: Any
) -> Measure:
    formulas = view.figures([of, per])
    return Measure(
        name,
        ratio(formulas[of], formulas[per], scale),
        replace(wording(name), **metadata),
    )
